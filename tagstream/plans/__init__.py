"""Queries and batch jobs over a deployment folder of tables.

Each function takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; jobs that write also take an output location.
"""
