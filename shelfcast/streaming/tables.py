"""A keyed Parquet table updated by upserts, one committed version per batch.

Each upsert writes the merged table as a new version folder ``v=<batch>`` and
then a commit marker; readers take the highest committed version.  Writing a
batch again (after a failure, or when a streaming batch is replayed on
restart) rewrites the same version from the same previous version, so an
upsert is idempotent.  Older versions are kept for audit and time travel;
removing them is left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shelfcast.sources.extracts import _is_missing_path


def _commits(spark: SparkSession, target: str) -> list[int]:
    try:
        rows = spark.read.text(f"{target.rstrip('/')}/_commits/*").collect()
    except AnalysisException as err:
        if _is_missing_path(err):
            return []
        raise
    return sorted(int(r["value"]) for r in rows)


def committed_version(spark: SparkSession, target: str, before: int | None = None) -> int | None:
    """Highest committed version, optionally only those below ``before``."""
    ids = [b for b in _commits(spark, target) if before is None or b < before]
    return ids[-1] if ids else None


def _version_path(target: str, version: int) -> str:
    return f"{target.rstrip('/')}/v={version:012d}"


def read_current(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed version, or None (or an empty frame of ``schema``) if there is none."""
    v = committed_version(spark, target)
    if v is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(_version_path(target, v))


def upsert(batch: DataFrame, target: str, keys: list[str], version: int) -> None:
    """Replace or insert the batch's rows by ``keys`` and commit the result as ``version``."""
    spark = batch.sparkSession
    prev = committed_version(spark, target, before=version)
    if prev is None:
        merged = batch
    else:
        current = spark.read.parquet(_version_path(target, prev))
        merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    merged.write.mode("overwrite").parquet(_version_path(target, version))
    spark.createDataFrame([(str(version),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{target.rstrip('/')}/_commits/{version:012d}"
    )


def add_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Store the batch's rows in a folder of their own; writing a batch again replaces only that folder.

    For tables too large to rewrite per batch.  Rows carry complete values, not
    increments, so ``read_latest`` needs nothing but the newest row of each key,
    and a write that stops half-way leaves all earlier rows in place.
    """
    batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")


def read_latest(spark: SparkSession, target: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of each key over all stored batches; an empty frame of ``schema`` before the first."""
    try:
        stored = spark.read.schema(f"{schema}, batch bigint").parquet(target)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    columns = [c for c in stored.columns if c != "batch"]
    values = F.struct(*[c for c in columns if c not in keys])
    newest = stored.groupBy(*keys).agg(F.max_by(values, "batch").alias("_newest"))
    return newest.select(*keys, "_newest.*").select(*columns)
