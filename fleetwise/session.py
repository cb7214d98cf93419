"""Session helpers: the shared checkpoint folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job submitter is expected to pass; none of them is required for
# correctness.  AQE re-plans joins by their runtime size, coalesces small
# shuffle partitions and splits skewed join partitions (one aircraft or
# technician may carry a large share of the work orders).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables, which ``spark.checkpoint.dir`` names.

    Set it when the session is built; Spark doesn't change it later.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: build the session with it, naming a "
            "folder that every executor can reach, or pass the job its output paths"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return "/".join([checkpoint_root(spark), "fleetwise", *parts, uuid.uuid4().hex])
