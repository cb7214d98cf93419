"""Physical-plan properties of the batch jobs: work stays in the JVM and no
window sorts a whole table in one task."""

from __future__ import annotations

import re

import pytest
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering or a frame, i.e.
    windows without partition keys (the whole input in one task)."""
    out = []
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        first = spec.strip()
        if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
            out.append(first)
    return out


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("k", F.col("id") % 2).withColumn(
        "r", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert unpartitioned_windows(physical_plan(bad)) and not unpartitioned_windows(physical_plan(good))
