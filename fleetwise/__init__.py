"""Fleet maintenance analytics on Spark.

The package turns raw aircraft-maintenance exports (fleet register, parts
catalogue, staff register, work orders, engine sensor readings) into clean
tables, KPI views, sensor features, an anomaly classifier, per-aircraft risk
and a maintenance business case.  Every operator is a DataFrame-to-DataFrame
function so that Catalyst plans, prunes and distributes the work.

Layout:

* ``functions``  – Column expressions (cleaning rules, bands, money parsing).
* ``operators``  – DataFrame operators (cleaning, views, measures, profiling,
  features, model, risk, economics).
* ``sources``    – readers and writers (Parquet tables, CSV, catalog tables,
  versioned tables for merges).
* ``streaming``  – Structured Streaming jobs over the sensor feed.
* ``plans``      – runnable jobs: each takes ``(spark, data_dir)`` and returns
  the job's result DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
