"""Batch jobs and reports.

Functions named ``*_job`` take explicit inputs and an output location. Functions that take
``(spark, data_dir)`` read a directory of the standard tables and return a DataFrame; any output is
written to a new directory in the shared workspace. Each ``*_sql`` module reproduces the results of
the corresponding Spark module in DuckDB SQL, as an independent reference for the tests.
"""
