"""Readers and writers for tables, deliveries, datasets, tracked runs and reports."""
