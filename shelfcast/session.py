"""Spark session settings for the planning jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes and
# splits skewed shuffle partitions (one best seller can dominate sales rows).
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str, extra: dict[str, str] | None = None) -> SparkSession:
    """A session for one job; the cluster's own settings (master, checkpoint folder) are kept."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
