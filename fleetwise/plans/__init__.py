"""Runnable jobs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per maintenance table, and returns its result as a DataFrame.  Jobs
that have an SQL statement of the same result carry it as a module constant
named after the job; the statements are written for DuckDB over the same
tables registered as views under their table names.
"""
