"""Current stock position per SKU, maintained from stock snapshot files read as a stream.

The running state is a streaming aggregation keyed by stripped SKU id whose
aggregates are maxima over (date, ...) structs and a count, so the result does
not depend on arrival order: a snapshot arriving late never replaces a newer
one.  Updated keys of each micro-batch are upserted into a keyed Parquet table;
the streaming checkpoint records progress so a restart neither loses nor
double-counts snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import strip
from shelfcast.sources import schemas
from shelfcast.streaming.tables import read_current, upsert

RESULT_SCHEMA = (
    "sku_id string, snapshot_date date, on_hand_units bigint, on_order_units bigint, lead_time_days bigint, "
    "reorder_point bigint, snapshots bigint"
)
# State kept on local disk per executor, with incremental checkpoints.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def latest_stock(snapshots: DataFrame) -> DataFrame:
    """Aggregation of snapshot rows (batch or streaming) into the current position per SKU."""
    def floor0(c):
        return F.when(F.col(c).isNull() | (F.col(c) < 0), F.lit(0).cast("long")).otherwise(F.col(c))

    rows = snapshots.select(
        strip("sku_id").alias("sku_id"),
        "date",
        floor0("on_hand_units").alias("on_hand_units"),
        floor0("on_order_units").alias("on_order_units"),
        "lead_time_days",
        "reorder_point",
    )
    agg = rows.groupBy("sku_id").agg(
        F.max(F.struct("date", "on_hand_units", "on_order_units", "lead_time_days", "reorder_point")).alias("s"),
        F.max(F.when(F.col("lead_time_days").isNotNull(), F.struct("date", "lead_time_days"))).alias("lt"),
        F.max(F.when(F.col("reorder_point").isNotNull(), F.struct("date", "reorder_point"))).alias("rp"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return agg.select(
        "sku_id",
        F.col("s.date").alias("snapshot_date"),
        F.col("s.on_hand_units").alias("on_hand_units"),
        F.col("s.on_order_units").alias("on_order_units"),
        F.col("lt.lead_time_days").alias("lead_time_days"),
        F.col("rp.reorder_point").alias("reorder_point"),
        F.col("snapshots").cast("long"),
    )


def run_latest_stock_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every snapshot file now available under ``source_dir``; return the current table."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schemas.INVENTORY_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    query = (
        latest_stock(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upsert(df, target, ["sku_id"], batch_id))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, target, RESULT_SCHEMA)
