"""Stock over the coming weeks, and whether reorder points fit the demand they must cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.risk import lead_weeks

AMOUNT = "decimal(18,2)"
# Share of past lead times whose demand a reorder point should cover.
SERVICE_LEVEL = 0.9


def stock_projection(risk: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each SKU's stock week by week over its forecast, one row per forecast row.

    Open orders arrive after the full lead time.  Stock never falls below zero: what is missing is
    ``unmet_units``.  With U the running sum of arrivals less demand on top of the first stock, the
    stock left is U less the lowest value below zero that U has had, so no step waits for the one before.
    Amounts that rest on an unknown stock or order are null.
    """
    stock = risk.select("sku_id", "on_hand_units", "on_order_units", "list_price", lead_weeks().alias("lead_weeks"))
    by_week = Window.partitionBy("sku_id").orderBy("week_start")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = forecast.select("sku_id", "week_start", "forecast").join(stock, "sku_id", "left")
    rows = rows.withColumn("step", F.row_number().over(by_week))
    due = F.when(F.col("step") == F.col("lead_weeks") + 1, F.col("on_order_units")).otherwise(0)
    rows = rows.withColumn("arrivals", due.cast(AMOUNT))
    flow = F.col("arrivals") - F.col("forecast").cast(AMOUNT)
    known = F.count(flow).over(so_far) == F.col("step")
    rows = rows.withColumn("_free", F.when(known, F.col("on_hand_units") + F.sum(flow).over(so_far)))
    lowest = F.least(F.min("_free").over(so_far), F.lit(0))
    rows = rows.withColumn("closing_stock", F.col("_free") - lowest)
    opening = F.when(F.col("step") == 1, F.col("on_hand_units")).otherwise(F.lag("closing_stock").over(by_week))
    rows = rows.withColumn("opening_stock", opening.cast("decimal(30,2)"))
    short = F.col("forecast").cast(AMOUNT) - F.col("opening_stock") - F.col("arrivals")
    rows = rows.withColumn("unmet_units", F.when(short < 0, 0).otherwise(short).cast("double"))
    runs_out = F.min(F.when(F.col("unmet_units") > 0, F.col("week_start"))).over(Window.partitionBy("sku_id"))
    return rows.select(
        "sku_id", "week_start", "step", "forecast",
        *[F.col(c).cast("double").alias(c) for c in ("opening_stock", "arrivals", "closing_stock")],
        "unmet_units", (F.col("unmet_units") * F.col("list_price")).alias("unmet_value"), runs_out.alias("runs_out"),
    )


def _quantile(ordered: Column, q: float) -> Column:
    """The ``q`` quantile of an ascending array, interpolated between neighbours; null if it is empty."""
    at = (F.size(ordered) - 1) * F.lit(q)
    below = F.floor(at).cast("int")
    low = F.get(ordered, below)
    return low + (at - below) * (F.coalesce(F.get(ordered, below + 1), low) - low)


def reorder_point_review(weekly: DataFrame, inventory: DataFrame, level: float = SERVICE_LEVEL) -> DataFrame:
    """Each SKU's reorder point against its demand in every past run of weeks as long as its lead time.

    Weeks without sales between a SKU's first and last count as 0.  ``inventory`` has one row per SKU.  A SKU's
    weeks are gathered in one array, which the length of the sales history bounds.  ``covered_share`` and
    ``gap_units`` are null without a reorder point.
    """
    sold = weekly.groupBy("sku_id").agg(F.array_sort(F.collect_list(F.struct("week_start", "units_sold"))).alias("sold"))
    first, last = F.col("sold")[0]["week_start"], F.element_at("sold", -1)["week_start"]
    units = F.map_from_entries("sold")
    every_week = F.transform(F.sequence(first, last, F.expr("interval 7 days")), lambda week: F.coalesce(F.try_element_at(F.col("units"), week), F.lit(0)))
    rows = sold.withColumn("units", units).select("sku_id", every_week.alias("units"))
    rows = inventory.select("sku_id", "reorder_point", lead_weeks().alias("lead_weeks")).join(rows, "sku_id", "left")
    length = F.col("lead_weeks").cast("int")
    spare = F.size("units") - F.col("lead_weeks")
    sums = F.transform(
        F.sequence(F.lit(1), (spare + 1).cast("int")),
        lambda start: F.aggregate(F.slice("units", start, length), F.lit(0).cast("long"), lambda total, u: total + u),
    )
    rows = rows.withColumn("demand", F.when(spare >= 0, F.array_sort(sums)).otherwise(F.array().cast("array<bigint>")))
    n = F.size("demand")
    covered = F.size(F.filter("demand", lambda d: d <= F.col("reorder_point")))
    needed = _quantile(F.col("demand"), level)
    return rows.select(
        "sku_id", "lead_weeks", "reorder_point", n.cast("long").alias("n_windows"),
        F.when((n > 0) & F.col("reorder_point").isNotNull(), covered / n).alias("covered_share"),
        needed.alias("needed_point"), (needed - F.col("reorder_point")).alias("gap_units"),
    )
