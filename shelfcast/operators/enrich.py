"""Joining cleaned sales to product, calendar and stock, and the weekly rollup.

Sales lines dominate the data and one best seller can hold a large share of
them, so nothing here runs a per-SKU window over daily rows.  Stock is resolved
at (SKU, week) grain, where a SKU has one row per week, and the weekly rollup
sums sales to that grain before it meets the master and the stock.  Repeated
master ids and repeated calendar days multiply sales rows, exactly as a row-level
left join would; the rollup applies those multiplicities as counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import last_valid, monday
from shelfcast.operators.common import bounded_broadcast

STOCK_FIELDS = ["on_hand_units", "on_order_units", "lead_time_days", "reorder_point"]
# Stock used for SKUs that never had a snapshot: nothing on hand or on order,
# a two-week lead time and a reorder point of 30 units.
STOCK_DEFAULTS = {"on_hand_units": 0, "on_order_units": 0, "lead_time_days": 14, "reorder_point": 30}
MASTER_FIELDS = ["category", "subcategory", "launch_date", "unit_cost", "list_price"]
CALENDAR_FIELDS = ["week", "month", "year", "day_of_week", "season", "is_holiday", "promo_event"]

# Money is summed in whole units and millionths.
MILLION = 1e6


def weekly_snapshot(inventory: DataFrame) -> DataFrame:
    """Latest cleaned snapshot per SKU and Monday week (largest stock tuple on a tie)."""
    snap = inventory.withColumn("week_start", monday("date"))
    latest = snap.groupBy("sku_id", "week_start").agg(F.max(F.struct("date", *STOCK_FIELDS)).alias("s"))
    return latest.select(
        "sku_id", "week_start", F.col("s.date").alias("snapshot_date"), *[F.col(f"s.{c}").alias(c) for c in STOCK_FIELDS]
    )


def weekly_stock(sales_weeks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stock fields for each (sku_id, week_start) that has sales, gaps filled over time.

    A week without a snapshot takes the latest earlier week's value, else the
    earliest later one, else the defaults.  After the forward fill only leading
    nulls remain, so the back fill is the partition's first non-null value and
    needs no quadratic following-rows frame.
    """
    weeks = sales_weeks.select("sku_id", "week_start").distinct()
    joined = weeks.join(snapshots.select("sku_id", "week_start", *STOCK_FIELDS), ["sku_id", "week_start"], "left")
    return joined.select("sku_id", "week_start", *_filled_stock())


def _filled_stock() -> list[Column]:
    """Stock fields with their gaps filled, for a table of one row per SKU and week."""
    w = Window.partitionBy("sku_id").orderBy("week_start")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return [
        F.coalesce(
            F.last(c, ignorenulls=True).over(upto),
            F.first(c, ignorenulls=True).over(whole),
            F.lit(STOCK_DEFAULTS[c]).cast("long"),
        ).alias(c)
        for c in STOCK_FIELDS
    ]


def _with_week(sales: DataFrame) -> DataFrame:
    return sales if "week_start" in sales.columns else sales.withColumn("week_start", monday("date"))


def enrich_daily(sales: DataFrame, master: DataFrame, calendar: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Cleaned daily sales with product, calendar and filled weekly stock fields.

    ``sales`` is cleaned sales, ``master`` the cleaned master, ``calendar`` the
    cleaned calendar and ``snapshots`` the output of :func:`weekly_snapshot`.
    """
    s = _with_week(sales)
    stock = weekly_stock(s, snapshots)
    cal = bounded_broadcast(calendar.select("date", *CALENDAR_FIELDS))
    out = (
        s.join(master.select("sku_id", *MASTER_FIELDS), "sku_id", "left")
        .join(cal, "date", "left")
        .join(stock, ["sku_id", "week_start"], "left")
    )
    return out.select(
        "date", "sku_id", "units_sold", "revenue", "unit_price", "promo_flag", *MASTER_FIELDS, *CALENDAR_FIELDS, *STOCK_FIELDS
    )


def _master_by_id(master: DataFrame) -> DataFrame:
    """Per cleaned id: how many master rows carry it, and each field's last non-null value in file order."""
    return master.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("_m"), *[last_valid(c, "ordinal").alias(c) for c in MASTER_FIELDS]
    )


def _calendar_by_date(calendar: DataFrame) -> DataFrame:
    """Per date: calendar rows, holiday flag maximum and the last non-null season in file order."""
    return calendar.groupBy("date").agg(
        F.count(F.lit(1)).alias("_c"),
        F.max("is_holiday").alias("_hol"),
        last_valid("season", "ordinal").alias("_season"),
    )


def _money_sum(value: Column, times: Column) -> Column:
    """Aggregate: ``value`` summed ``times`` times per row, as a struct for :func:`_money`.

    Both parts are sums of whole numbers, which doubles hold exactly, so their order does not matter.
    """
    whole = F.rint(value)
    return F.struct(F.sum(whole * times).alias("whole"), F.sum(F.rint((value - whole) * MILLION) * times).alias("rest"))


def _money(total: str, times: Column | None = None) -> Column:
    """The amount of a :func:`_money_sum`, ``times`` times."""
    n = F.lit(1) if times is None else times
    return (F.col(f"{total}.whole") * n * MILLION + F.col(f"{total}.rest") * n) / MILLION


def weekly_demand(sales: DataFrame, master: DataFrame, calendar: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per SKU and Monday week with demand, price, flags and last known attributes.

    Equal to grouping :func:`enrich_daily` by (sku_id, week_start): units and
    revenue summed over every (multiplied) row, the unweighted mean of non-null
    prices, the maxima of the promo and holiday flags, and for each attribute
    the non-null value on the latest date having one.  Money is summed exactly,
    so the result does not depend on partitioning.
    """
    cal = bounded_broadcast(_calendar_by_date(calendar))
    lines = _with_week(sales).join(cal, "date", "left").withColumn("_c", F.coalesce(F.col("_c"), F.lit(1)).cast("long"))
    weekly = lines.groupBy("sku_id", "week_start").agg(
        F.sum(F.col("units_sold") * F.col("_c")).alias("_units"),
        _money_sum(F.col("revenue"), F.col("_c")).alias("_rev"),
        _money_sum(F.col("unit_price"), F.col("_c")).alias("_psum"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("_c")).otherwise(0)).alias("_pcnt"),
        F.max("promo_flag").alias("promo_weeks"),
        F.max("_hol").alias("is_holiday_week"),
        F.max(F.when(F.col("_season").isNotNull(), F.col("date"))).alias("_season_date"),
    )
    # The season follows from its date: text kept in the sums would have every sales line sorted.
    seasons = cal.select(F.col("date").alias("_season_date"), F.col("_season").alias("season"))
    weekly = weekly.join(seasons, "_season_date", "left").drop("_season_date")
    m = _master_by_id(master)
    # Stock first: it joins on the rollup's own (sku_id, week_start) keys. Its gaps are
    # filled in the rollup itself, which is then neither computed twice nor joined to itself,
    # and leaves the rows partitioned by sku_id for the master join and the feature windows.
    stocked = weekly.join(snapshots.select("sku_id", "week_start", *STOCK_FIELDS), ["sku_id", "week_start"], "left")
    out = stocked.select(*weekly.columns, *_filled_stock()).join(m, "sku_id", "left")
    mult = F.coalesce(F.col("_m"), F.lit(1)).cast("long")
    return out.select(
        "week_start",
        "sku_id",
        (F.col("_units") * mult).cast("long").alias("units_sold"),
        _money("_rev", mult).alias("revenue"),
        (_money("_psum") / F.when(F.col("_pcnt") > 0, F.col("_pcnt"))).alias("avg_unit_price"),
        F.col("promo_weeks").cast("int").alias("promo_weeks"),
        F.col("is_holiday_week").cast("int").alias("is_holiday_week"),
        "season",
        "category",
        "subcategory",
        *STOCK_FIELDS,
        "unit_cost",
        "list_price",
        "launch_date",
    )
