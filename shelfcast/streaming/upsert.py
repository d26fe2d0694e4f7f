"""Keep a persistent weekly sales table current by merging each weekly export.

An export is the set of sales rows produced by one weekly file drop; drops
land as folders ``export_week=YYYY-MM-DD`` under a landing folder and are
applied in time order.

Layout under the store folder:

* ``counted/`` the raw identity columns of every counted sales row, partitioned
  by sale week and export;
* ``sums/`` what each export adds to a SKU and week, partitioned likewise;
* ``weekly/`` the target table, partitioned by sale week;
* ``_progress/`` one marker per committed export.

A merge takes one export or, to catch up, several in time order.  It (1) keeps
each raw six-column identity for the first export that holds it, unless an
earlier export has counted it already, reading only the week partitions these
exports touch, (2) writes the new rows into ``counted/``, (3) repairs them and
writes what each export adds per SKU and week into ``sums/``, and (4) adds up
the touched weeks of ``weekly/`` from ``sums/``, so a few late rows never make
the sales lines of their week be summed again.  Every write is a partition
overwrite derived from earlier exports, so re-applying an export changes
nothing, and a restart resumes after the last marker.  Only the touched week
folders are listed and read.  Rows without a date share a week of their own.
"""
from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from shelfcast.functions.columns import monday, utc_date
from shelfcast.operators.cleaning import SALES_COLUMNS, repair_columns
from shelfcast.sources import schemas
from shelfcast.sources.extracts import _is_missing_path, nan_free

RESULT_SCHEMA = "sku_id string, week_start date, units_sold bigint, revenue double, lines bigint, last_export timestamp"
_RAW = [f"raw_{c}" for c in SALES_COLUMNS]
_LANDED = T.StructType([*schemas.SALES_EXPORT.fields, T.StructField("export_week", T.DateType())])
# How Spark names the partition folder of a null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Each merge has a fixed cost of some seconds, so exports that wait are merged together, up to this many.
EXPORTS_AT_ONCE = 32


def export_week(col: str = "exported_at"):
    """The export a sales row belongs to: the Monday (UTC) of its export time."""
    return monday(utc_date(col))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def committed_exports(spark: SparkSession, store: str) -> list[date]:
    """Exports whose marker exists in the store's progress folder."""
    path, fs = _fs(spark, f"{store.rstrip('/')}/_progress")
    if not fs.exists(path):
        return []
    return sorted(date.fromisoformat(st.getPath().getName()) for st in fs.listStatus(path) if st.isFile())


def apply_export(rows: DataFrame, export: date, store: str) -> None:
    """Merge one export's raw rows (six business columns and ``exported_at``) into the store."""
    apply_exports(rows.withColumn("export_week", F.lit(export)), [export], store)


def apply_exports(rows: DataFrame, exports: list[date], store: str) -> None:
    """Merge the raw rows of ``exports``, each marked with its ``export_week``, and commit these exports."""
    base = store.rstrip("/")
    _merge(nan_free(rows), exports, base)
    for export in exports:
        _mark(rows.sparkSession, base, export)


def _merge(rows: DataFrame, exports: list[date], base: str) -> None:
    """Count the rows not counted before and add up the weeks they touch."""
    spark = rows.sparkSession
    rows = rows.withColumn("week_start", monday("date"))
    weeks = [r[0] for r in rows.select("week_start").distinct().collect()]
    if not weeks:
        return
    new = rows.select(*[F.col(c).alias(f"raw_{c}") for c in SALES_COLUMNS], "exported_at", "week_start", "export_week")
    seen = _read_weeks(spark, f"{base}/counted", weeks, new.schema)
    if seen is not None:
        new = new.unionByName(seen.where(~F.col("export_week").isin(exports)))
    # Copies share their SKU and week, so a best seller is spread over its weeks.
    first = new.repartition("raw_sku_id", "week_start").groupBy(*_RAW, "week_start").agg(
        F.min("exported_at").alias("exported_at"), F.min("export_week").alias("export_week")
    )
    fresh = first.where(F.col("export_week").isin(exports)).select(*new.columns)
    # Both tables follow from earlier exports alone, so a stop in between does no harm.
    _overwrite(fresh, f"{base}/counted", "week_start", "export_week")
    counted = _read_weeks(spark, f"{base}/counted", weeks, new.schema).where(F.col("export_week").isin(exports))
    raw = counted.select(*[F.col(f"raw_{c}").alias(c) for c in SALES_COLUMNS], "exported_at", "week_start", "export_week")
    sums = raw.select(*repair_columns(), "exported_at", "week_start", "export_week").groupBy("sku_id", "week_start", "export_week").agg(
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum(F.col("revenue").cast("decimal(38,9)")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("exported_at").alias("last_export"),
    )
    _overwrite(sums, f"{base}/sums", "week_start", "export_week")
    # Later exports are added too, so re-applying an older one leaves the weeks exactly as they were.
    touched = _read_weeks(spark, f"{base}/sums", weeks, sums.schema)
    weekly = touched.groupBy("sku_id", "week_start").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.max("last_export").alias("last_export"),
    )
    _overwrite(weekly, f"{base}/weekly", "week_start")


def _overwrite(df: DataFrame, folder: str, *partitions: str) -> None:
    """Write ``df`` in place of the partitions it has rows for; all others stay.

    Rows are gathered by partition, and large partitions divided, so that few files are written.
    """
    df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(folder)


def _read_weeks(spark: SparkSession, folder: str, weeks: list[date | None], schema) -> DataFrame | None:
    """The week partitions of a store table that exist, read by path so nothing else is listed.

    The schema is given, so no file footers are read to infer it.
    """
    named = [_fs(spark, f"{folder}/week_start={w.isoformat() if w else NO_VALUE}") for w in weeks]
    paths = [fs.makeQualified(path).toString() for path, fs in named if fs.exists(path)]
    if not paths:
        return None
    base, fs = _fs(spark, folder)
    return spark.read.schema(schema).option("basePath", fs.makeQualified(base).toString()).parquet(*paths)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _mark(spark: SparkSession, base: str, export: date) -> None:
    """Commit marker: one small file written through the cluster file system (no Spark job)."""
    path, fs = _fs(spark, f"{base}/_progress/{export.isoformat()}")
    out = fs.create(path, True)
    out.write(bytearray(export.isoformat().encode()))
    out.close()


def landed_exports(spark: SparkSession, landing: str) -> list[tuple[date, str]]:
    """The export folders under ``landing`` as (export week, path), oldest first."""
    path, fs = _fs(spark, landing)
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("export_week="):
            out.append((date.fromisoformat(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(out)


def run_upserts(spark: SparkSession, landing: str, store: str, max_exports: int | None = None) -> DataFrame:
    """Apply, in time order, every landed export not yet committed to ``store``; return the weekly table.

    ``landing`` holds one ``export_week=YYYY-MM-DD`` folder of sales rows (the
    six business columns and ``exported_at``) per weekly drop.
    ``max_exports`` stops after that many exports (a later call resumes).
    """
    done = set(committed_exports(spark, store))
    waiting = [(export, path) for export, path in landed_exports(spark, landing) if export not in done][:max_exports]
    for at in range(0, len(waiting), EXPORTS_AT_ONCE):
        group = waiting[at : at + EXPORTS_AT_ONCE]
        rows = spark.read.schema(_LANDED).option("basePath", landing).parquet(*[path for _, path in group])
        apply_exports(rows, [export for export, _ in group], store)
    return read_weekly(spark, store)


def read_weekly(spark: SparkSession, store: str) -> DataFrame:
    df = _read(spark, f"{store.rstrip('/')}/weekly")
    if df is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return df.select("sku_id", "week_start", "units_sold", "revenue", "lines", "last_export")
