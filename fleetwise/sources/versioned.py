"""Versioned Parquet tables for jobs that rewrite a table they also read.

A table is a folder of immutable versions ``v=000001``, ``v=000002``...  A
version holds only the parts ``part=N`` of the table that changed, each whole;
readers take every part from the newest version that has it.  A version
counts only once Spark's job commit has written its ``_SUCCESS`` marker.  A
job stopped part-way leaves an uncommitted folder that readers ignore and the
next write replaces, so reruns converge on the same table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "v="
PART = "part"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed versions under ``root``, ascending."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:06d}"


def newest_parts(spark: SparkSession, root: str) -> dict[int, str]:
    """Each part's number and its folder in the newest committed version that has it."""
    jvm, _, fs = _fs(spark, root)
    found = {}
    for version in committed_versions(spark, root):
        folder = version_path(root, version)
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
            key, _, number = st.getPath().getName().partition("=")
            if key == PART:
                found[int(number)] = f"{folder}/{PART}={number}"
    return found


def read_latest(spark: SparkSession, root: str, schema: StructType, parts: Collection[int] | None = None) -> DataFrame:
    """The table as last committed, or only some of its parts; without any, an empty table of ``schema``."""
    paths = [path for part, path in newest_parts(spark, root).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_next(df: DataFrame, root: str) -> str:
    """Write the changed parts, numbered by the int column ``part`` of ``df``, as the next version and return its path."""
    versions = committed_versions(df.sparkSession, root)
    path = version_path(root, (versions[-1] + 1) if versions else 1)
    (df.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(PART).parquet(path))
    return path
