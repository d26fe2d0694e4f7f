"""Small plan utilities shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables at or below this many rows are broadcast to every task; anything larger
# is left to the planner (sort-merge or a runtime switch by adaptive execution).
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Used for the dimension tables whose size is fixed by the calendar rather than
    by the data volume (calendar days, holidays, promotion windows, fold bounds).
    The check is one cheap count; over the limit the join stays a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor must reach."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a plan reading it.

    The stored table survives the loss of an executor, and later reads fetch only
    the columns and row groups they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/shelfcast-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
