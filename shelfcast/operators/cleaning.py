"""Cleaning of the four raw extracts.

Order matters and follows the planning team's rules: sales repeats are dropped
*before* repair (so two rows that only become equal after repair both stay),
the product master keeps the first row of each raw id in file order and only
then strips the id, and the calendar is never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import monday, strip, title
from shelfcast.functions.quantiles import exact_median
from shelfcast.operators.common import union_all

SALES_COLUMNS = ["date", "sku_id", "units_sold", "revenue", "unit_price", "promo_flag"]
MASTER_COLUMNS = ["sku_id", "category", "subcategory", "launch_date", "unit_cost", "list_price"]


def dedup_sales(sales: DataFrame) -> DataFrame:
    """One row per distinct combination of the six raw business columns.

    Nulls equal nulls and strings compare exactly, so a padded id or a flipped
    price sign makes a different row.  The export time is not part of the row.
    """
    return sales.select(*SALES_COLUMNS).dropDuplicates(SALES_COLUMNS)


def repair_columns(sku_id: Column | None = None) -> list:
    """Repaired sales columns, in output order, as expressions over raw columns.

    Price takes its absolute value (null stays null); null units become 0; null
    revenue becomes units x price, or 0; negative units and revenue become 0;
    units are truncated toward zero; a null promo flag becomes 0; ids lose
    leading and trailing white space (``sku_id`` gives them if that is done already).
    """
    price = F.abs(F.col("unit_price"))
    units0 = F.coalesce(F.col("units_sold"), F.lit(0.0))
    revenue0 = F.coalesce(F.col("revenue"), F.coalesce(units0 * price, F.lit(0.0)))
    units = F.when(units0 < 0, F.lit(0.0)).otherwise(units0)
    revenue = F.when(revenue0 < 0, F.lit(0.0)).otherwise(revenue0)
    return [
        F.col("date"),
        (strip("sku_id") if sku_id is None else sku_id).alias("sku_id"),
        units.cast("long").alias("units_sold"),
        revenue.cast("double").alias("revenue"),
        price.alias("unit_price"),
        F.coalesce(F.col("promo_flag"), F.lit(0)).cast("int").alias("promo_flag"),
    ]


def repair_sales(sales: DataFrame, keep: list[str] | None = None, sku_id: Column | None = None) -> DataFrame:
    """Repair rows in place; ``keep`` names extra columns carried through unchanged."""
    return sales.select(*repair_columns(sku_id), *(keep or []))


def clean_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate the raw rows, then repair each remaining row."""
    return clean_sales_by_week(sales).drop("week_start")


def clean_sales_by_week(sales: DataFrame) -> DataFrame:
    """Cleaned sales with the Monday of their week as ``week_start``, partitioned by SKU and week.

    Copies agree on the repaired id and the week, so one shuffle by these serves both the
    deduplication and the weekly sums, and a best seller is spread over its weeks.
    """
    keyed = sales.select(*SALES_COLUMNS, strip("sku_id").alias("_id"), monday("date").alias("week_start"))
    once = keyed.repartition("_id", "week_start").dropDuplicates()
    return repair_sales(once, keep=["week_start"], sku_id=F.col("_id"))


def normalize_label(c):
    """Strip white space, then title-case each run of letters."""
    return title(strip(c))


def normalize_labels(sku_master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every distinct raw category, subcategory and season with its normalised label."""
    parts = [
        sku_master.select(F.lit("category").alias("source"), F.col("category").alias("raw_label")),
        sku_master.select(F.lit("subcategory").alias("source"), F.col("subcategory").alias("raw_label")),
        calendar.select(F.lit("season").alias("source"), F.col("season").alias("raw_label")),
    ]
    raw = union_all(parts).where(F.col("raw_label").isNotNull()).distinct()
    return raw.select("source", "raw_label", normalize_label("raw_label").alias("label"))


def first_master_rows(sku_master: DataFrame) -> DataFrame:
    """The first raw row of each exact id in file order, with the number of rows holding that id as ``copies``.

    It is taken with a ``min`` over a struct led by the file ordinal, an aggregate
    that combines map-side, so an id repeated many times never lands whole in one task.
    """
    fields = ["ordinal", *MASTER_COLUMNS[1:]]
    first = sku_master.groupBy("sku_id").agg(F.min(F.struct(*fields)).alias("r"), F.count(F.lit(1)).alias("copies"))
    return first.select("sku_id", "r.*", "copies")


def master_columns() -> list:
    """Cleaned columns of the product master as expressions over its raw ones."""
    return [
        strip("sku_id").alias("sku_id"),
        normalize_label("category").alias("category"),
        normalize_label("subcategory").alias("subcategory"),
        F.col("launch_date"),
        F.col("unit_cost"),
        F.col("list_price"),
    ]


def clean_sku_master(sku_master: DataFrame) -> DataFrame:
    """Normalised labels; the first row of each exact raw id in file order; then stripped ids.

    Padded twins of an id survive and share the stripped id, as the planners' rules require.
    """
    return first_master_rows(sku_master).select("ordinal", *master_columns())


def calendar_columns() -> list:
    """Cleaned calendar columns as expressions over the raw ones."""
    return [
        *[F.col(c) for c in ("date", "week", "month", "year", "day_of_week")],
        normalize_label("season").alias("season"),
        F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int").alias("is_holiday"),
        F.coalesce(F.col("promo_event"), F.lit("None")).alias("promo_event"),
    ]


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Fill missing events with the text 'None' and holiday flags with 0; normalise seasons."""
    keep = [c for c in ("ordinal",) if c in calendar.columns]
    return calendar.select(*keep, *calendar_columns())


def inventory_medians(inventory: DataFrame) -> tuple[float | None, float | None]:
    """Exact medians of the raw lead times and reorder points (two scalars)."""
    m = exact_median(inventory, ["lead_time_days", "reorder_point"])
    return m["lead_time_days"], m["reorder_point"]


def inventory_columns(inventory: DataFrame) -> list:
    """Cleaned stock columns as expressions over the raw ones; the medians are taken of ``inventory``."""
    lead, rop = inventory_medians(inventory)

    def fill(c: str, median: float | None):
        if median is None:
            return F.col(c)
        return F.coalesce(F.col(c), F.lit(int(median)).cast("long"))

    def floor0(c: str):
        return F.when(F.col(c).isNull() | (F.col(c) < 0), F.lit(0).cast("long")).otherwise(F.col(c))

    return [
        F.col("date"),
        strip("sku_id").alias("sku_id"),
        floor0("on_hand_units").alias("on_hand_units"),
        floor0("on_order_units").alias("on_order_units"),
        fill("lead_time_days", lead).alias("lead_time_days"),
        fill("reorder_point", rop).alias("reorder_point"),
    ]


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Floor stock at 0, fill lead time and reorder point with whole-table medians, strip ids."""
    return inventory.select(*inventory_columns(inventory))

