"""Weekly sales per SKU maintained from sales export files read as a stream.

A row is too late when its export time is more than ``lateness_days`` after
the Monday of its sale week; too-late rows are quarantined to a side table
and counted, and never change the weekly sums.  On-time rows are deduplicated
on the six business columns across the whole stream (before repair), repaired
and summed per stripped SKU id and week.

Deduplication keeps its keys in the state store rather than evicting them by
watermark, so the result is exact and does not depend on batch sizes or on
the order files arrive in; RocksDB keeps that state on executor disks.
Each micro-batch adds its updated weekly rows to the stored table, whose
readers take the newest row per SKU and week, so no stored week is ever
rewritten and a crash loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import monday
from shelfcast.operators.cleaning import SALES_COLUMNS, repair_columns
from shelfcast.sources import schemas
from shelfcast.sources.extracts import nan_free
from shelfcast.streaming.stock_latest import ROCKSDB
from shelfcast.streaming.tables import add_batch, read_latest

LATENESS_DAYS = 21
MICROS_PER_DAY = 86_400_000_000
RESULT_SCHEMA = "sku_id string, week_start date, units_sold bigint, revenue double, lines bigint, late_rows bigint"


def too_late(lateness_days: int = LATENESS_DAYS) -> Column:
    """Export time after midnight UTC of (Monday of the sale week + ``lateness_days``)."""
    deadline_day = F.unix_date(F.date_add(monday("date"), lateness_days)).cast("long")
    return F.unix_micros(F.col("exported_at")) > deadline_day * F.lit(MICROS_PER_DAY)


def weekly_from_rows(rows: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Dedup, repair and weekly sums over export rows (batch or streaming).

    ``rows`` carries the six business columns, ``exported_at`` and ``_token``,
    a per-row identifier that keeps repeated too-late rows apart.
    """
    flagged = rows.withColumn("_late", too_late(lateness_days)).withColumn(
        "_token", F.when(F.col("_late"), F.col("_token"))
    )
    distinct = flagged.dropDuplicates([*SALES_COLUMNS, "_late", "_token"])
    repaired = distinct.select(*repair_columns(), "_late")
    on_time = ~F.col("_late")
    return (
        repaired.withColumn("week_start", monday("date"))
        .groupBy("sku_id", "week_start")
        .agg(
            F.sum(F.when(on_time, F.col("units_sold"))).alias("_u"),
            F.sum(F.when(on_time, F.col("revenue").cast("decimal(38,9)"))).alias("_r"),
            F.count(F.when(on_time, F.lit(1))).alias("lines"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("late_rows"),
        )
        .select(
            "sku_id",
            "week_start",
            F.coalesce(F.col("_u"), F.lit(0)).cast("long").alias("units_sold"),
            F.coalesce(F.col("_r").cast("double"), F.lit(0.0)).alias("revenue"),
            F.col("lines").cast("long"),
            F.col("late_rows").cast("long"),
        )
    )


def _with_token(df: DataFrame) -> DataFrame:
    return nan_free(df).select(
        *SALES_COLUMNS,
        "exported_at",
        F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")).alias("_token"),
    )


def run_sales_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    quarantine: str,
    checkpoint_location: str,
    lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every export file now under ``source_dir``; return the weekly table."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schemas.SALES_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = _with_token(reader.parquet(source_dir))
    late = (
        stream.where(too_late(lateness_days))
        .drop("_token")
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint_location.rstrip('/')}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    weekly = (
        weekly_from_rows(stream, lateness_days)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: add_batch(df, target, batch_id))
        .option("checkpointLocation", f"{checkpoint_location.rstrip('/')}/weekly")
        .trigger(availableNow=True)
        .start()
    )
    weekly.awaitTermination()
    late.awaitTermination()
    return read_latest(spark, target, ["sku_id", "week_start"], RESULT_SCHEMA)


def weekly_sales_batch(sales_with_export: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """The same result computed in one batch over a static table (for backfills and checks)."""
    rows = sales_with_export.select(*SALES_COLUMNS, "exported_at", F.monotonically_increasing_id().cast("string").alias("_token"))
    return weekly_from_rows(rows, lateness_days)
