"""Structured Streaming jobs.

Functions named ``start_*`` take streaming DataFrames and an output path and return the running
query; when restarted with the same path, they resume from the checkpoint. Functions that take
``(spark, data_dir)`` stream all available data from a standard table and return the stored output.
"""
