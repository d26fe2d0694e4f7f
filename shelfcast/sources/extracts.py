"""Reading raw extracts and stored tables with declared schemas.

A table lives in a folder as ``<name>.parquet`` (file or directory) or, as a
fallback, ``<name>.csv`` with a header row.  Either way the declared columns are
selected **by name** and cast to their declared types; a missing table or a
missing declared column fails the read, and floating NaN becomes null.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from shelfcast.functions.columns import nan_to_null
from shelfcast.sources import schemas

ORDINAL = "ordinal"


class MissingTableError(FileNotFoundError):
    """Raised when neither the Parquet table nor its CSV copy exists."""


class MissingColumnError(ValueError):
    """Raised when a stored table lacks a declared column."""


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def nan_free(df: DataFrame) -> DataFrame:
    """``df`` with NaN read as null in every floating-point column, as in the extracts."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in floats})


def list_files(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of every file of the tables in ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def _bind(df: DataFrame, schema: T.StructType, where: str) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{where}: missing declared column(s) {missing}")
    cols: list[Column] = []
    for f in schema.fields:
        src = F.col(f"`{present[f.name.lower()]}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(src.cast("double")).cast(f.dataType)
        elif isinstance(f.dataType, T.StringType):
            c = src.cast("string")
        else:
            c = src.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _raw_parquet(spark: SparkSession, path: str, with_ordinal: bool) -> DataFrame:
    df = spark.read.parquet(path)
    if with_ordinal:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return df


def _raw_csv(spark: SparkSession, path: str, with_ordinal: bool) -> DataFrame:
    # Every field is read as text and cast by name afterwards: an explicit CSV
    # schema would bind by position and ignore the header.
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if with_ordinal:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    return df


def _attach_ordinal(df: DataFrame) -> DataFrame:
    """Replace (_file, _row) by a position over all files in path order.

    ``_row`` rises within a file; where it starts at zero without gaps, so does the
    position.  Offsets are one row per file, so they are computed on that small
    table and broadcast back instead of numbering rows globally.
    """
    sizes = df.groupBy("_file").agg(F.min("_row").alias("_first"), (F.max("_row") - F.min("_row") + 1).alias("_n"))
    offsets = sizes.select(
        "_file",
        "_first",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        df.join(F.broadcast(offsets), "_file")
        .withColumn(ORDINAL, (F.col("_off") + F.col("_row") - F.col("_first")).cast("long"))
        .drop("_file", "_row", "_off", "_first")
    )


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    *,
    with_ordinal: bool = False,
) -> DataFrame:
    """Read ``folder/name`` as Parquet, else its CSV copy, bound to ``schema``.

    With ``with_ordinal`` an ``ordinal`` column gives each row's zero-based
    position in file order, for tables where the first row of a key wins.
    """
    base = folder.rstrip("/")
    raw = None
    for path, reader in ((f"{base}/{name}.parquet", _raw_parquet), (f"{base}/{name}.csv", _raw_csv)):
        try:
            raw = reader(spark, path, with_ordinal)
            break
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
    if raw is None:
        raise MissingTableError(f"table {name!r} not found under {folder} as Parquet or CSV")
    if with_ordinal:
        position = [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
        return _attach_ordinal(_bind(raw, T.StructType(schema.fields + position), name))
    return _bind(raw, schema, name)


@dataclass(frozen=True)
class Extracts:
    """The four raw extracts of one weekly drop."""

    sales: DataFrame
    sku_master: DataFrame
    calendar: DataFrame
    inventory: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"sales": self.sales, "sku_master": self.sku_master, "calendar": self.calendar, "inventory": self.inventory}

    def before(self, day: date) -> Extracts:
        """The extracts as they stood before ``day``: without later sales and snapshots."""
        earlier = F.col("date") < F.lit(day)
        return Extracts(self.sales.where(earlier), self.sku_master, self.calendar, self.inventory.where(earlier))


def read_sales(spark: SparkSession, folder: str, *, with_export_time: bool = False) -> DataFrame:
    schema = schemas.SALES_EXPORT if with_export_time else schemas.SALES_DAILY
    return read_table(spark, folder, "sales_daily", schema)


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Load the four raw extracts; the master and calendar carry file order."""
    return Extracts(
        sales=read_table(spark, folder, "sales_daily", schemas.SALES_DAILY),
        sku_master=read_table(spark, folder, "sku_master", schemas.SKU_MASTER, with_ordinal=True),
        calendar=read_table(spark, folder, "retail_calendar", schemas.RETAIL_CALENDAR, with_ordinal=True),
        inventory=read_table(spark, folder, "inventory_snapshots", schemas.INVENTORY_SNAPSHOTS),
    )


def extract_summary(extracts: Extracts) -> DataFrame:
    """One row per raw extract: rows read (repeats included) and declared columns read."""
    parts = []
    for short, (stem, schema) in schemas.RAW_EXTRACTS.items():
        df = extracts.by_name()[short]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(stem).alias("table_name"), "row_count", F.lit(len(schema.fields)).alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
