"""Stockout and overstock risk per SKU from latest stock and the stored forecast.

Weeks of cover are stock divided by forecast weekly demand, limited to
``[0, MAX_COVER]``.  A SKU is at stockout risk when stock on hand plus on
order covers few weeks, and at overstock risk when stock on hand alone covers
many.  The money at stake is the lost sales over the supplier lead time and the
capital tied up in stock beyond the forecast horizon.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip, last_valid, rnd
from shelfcast.operators.common import cut_lineage

# Cover at or beyond this many weeks counts as fully covered.
MAX_COVER = 16.0
# A score at or above this (after rounding) is high.
HIGH_THRESHOLD = 0.5
# Weekly demand used when the forecast has none, to keep cover finite.
MIN_DEMAND = 0.01
# Lead time assumed for a SKU with no known lead time, in days.
DEFAULT_LEAD_DAYS = 14
DEFAULT_HORIZON = 8

REORDER = "REORDER NOW"
MARKDOWN = "MARKDOWN / CLEAR"
WATCH = "WATCH / VOLATILE"
HEALTHY = "HEALTHY"
# Quadrant -> the fixed recommended action shown to planners.
ACTIONS = {
    REORDER: "Raise a replenishment order before stock runs out.",
    MARKDOWN: "Promote or discount to free up working capital.",
    WATCH: "Investigate — demand is erratic. Review manually.",
    HEALTHY: "No action needed. Leave as is.",
}

RISK_TABLE_COLUMNS = [
    "sku_id", "category", "subcategory", "stockout_risk", "overstock_risk", "quadrant", "recommended_action",
    "on_hand_units", "on_order_units", "projected_stock", "demand_over_lead", "demand_over_horizon",
    "avg_weekly_demand", "shortfall_units", "excess_units", "sales_at_risk", "locked_capital", "value_at_stake",
    "suggested_reorder_qty", "list_price", "unit_cost", "stockout_cover_weeks", "overstock_cover_weeks",
    "lead_time_days", "reorder_point",
]

LATEST_FIELDS = [
    "on_hand_units", "on_order_units", "lead_time_days", "reorder_point", "available_stock", "unit_cost",
    "list_price", "category", "subcategory",
]


def latest_inventory(weekly: DataFrame) -> DataFrame:
    """Per SKU, each field's non-null value in its latest week having one."""
    return weekly.groupBy("sku_id").agg(*[last_valid(c, "week_start").alias(c) for c in LATEST_FIELDS])


def forecast_horizon(forecast: DataFrame) -> DataFrame:
    """The most forecast rows held by one SKU; 8 for an empty forecast."""
    per_sku = forecast.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sku.agg(F.coalesce(F.max("n"), F.lit(DEFAULT_HORIZON)).cast("long").alias("horizon_weeks"))


def lead_weeks() -> Column:
    """Supplier lead time in whole weeks, at least one."""
    days = F.coalesce(F.col("lead_time_days"), F.lit(DEFAULT_LEAD_DAYS))
    return F.greatest(F.lit(1), F.ceil(days / 7)).cast("long")


def demand_windows(forecast: DataFrame, inventory: DataFrame, horizon: int) -> DataFrame:
    """Forecast demand over each SKU's lead time and over the first ``horizon`` weeks.

    A SKU holds at most ``horizon`` forecast rows, so the per-SKU window is
    small whatever the catalogue size.  Sums are exact decimals.
    """
    w = Window.partitionBy("sku_id").orderBy("week_start")
    rows = forecast.select("sku_id", "week_start", F.col("forecast").cast("decimal(38,6)").alias("f")).withColumn(
        "rn", F.row_number().over(w)
    )
    rows = rows.join(inventory.select("sku_id", "lead_time_days"), "sku_id", "left").withColumn("lead_weeks", lead_weeks())
    in_h = F.col("rn") <= F.lit(horizon)
    return rows.groupBy("sku_id").agg(
        F.first("lead_weeks").alias("lead_weeks"),
        F.sum(F.when(F.col("rn") <= F.col("lead_weeks"), F.col("f")).otherwise(F.lit(0))).cast("double").alias("demand_over_lead"),
        F.sum(F.when(in_h, F.col("f"))).cast("double").alias("demand_over_horizon"),
        (F.sum(F.when(in_h, F.col("f"))).cast("double") / F.count(F.when(in_h, F.lit(1)))).alias("avg_weekly_demand"),
    )


def add_risk_scores(stock: DataFrame) -> DataFrame:
    """``stock`` (inventory with its demand windows) plus weeks of cover and the two risk scores per SKU."""
    d = F.greatest(F.coalesce(F.col("avg_weekly_demand"), F.lit(MIN_DEMAND)), F.lit(MIN_DEMAND))
    based = stock.withColumns({"avg_weekly_demand": d, "projected_stock": F.col("on_hand_units") + F.col("on_order_units")})
    covered = based.withColumns(
        {
            "stockout_cover_weeks": clip(F.col("projected_stock") / F.col("avg_weekly_demand"), 0.0, MAX_COVER),
            "overstock_cover_weeks": clip(F.col("on_hand_units") / F.col("avg_weekly_demand"), 0.0, MAX_COVER),
        }
    )
    return covered.withColumns(
        {
            "stockout_risk": F.coalesce(rnd(1 - F.col("stockout_cover_weeks") / MAX_COVER, 4), F.lit(0.0)),
            "overstock_risk": F.coalesce(rnd(F.col("overstock_cover_weeks") / MAX_COVER, 4), F.lit(0.0)),
        }
    )


def quadrant_of(stockout: str = "stockout_risk", overstock: str = "overstock_risk", threshold: float = HIGH_THRESHOLD):
    hi_s = F.col(stockout) >= threshold
    hi_o = F.col(overstock) >= threshold
    return (
        F.when(hi_s & hi_o, F.lit(WATCH))
        .when(hi_s, F.lit(REORDER))
        .when(hi_o, F.lit(MARKDOWN))
        .otherwise(F.lit(HEALTHY))
    )


def action_of(quadrant):
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(ACTIONS.items())])
    return F.try_element_at(m, quadrant)


def risk_quadrant(scores: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    q = quadrant_of(threshold=threshold)
    return scores.select("sku_id", q.alias("quadrant")).withColumn("recommended_action", action_of(F.col("quadrant")))


def _floor0(c):
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def financial_columns() -> dict:
    shortfall = _floor0(F.col("demand_over_lead") - F.col("projected_stock"))
    excess = _floor0(F.col("on_hand_units") - F.col("demand_over_horizon"))
    return {"shortfall_units": shortfall, "excess_units": excess}


def add_financial_impact(df: DataFrame) -> DataFrame:
    """Shortfall and excess units, sales at risk, locked capital and their sum (nulls propagate)."""
    out = df.withColumns(financial_columns())
    out = out.withColumns(
        {
            "sales_at_risk": rnd(F.col("shortfall_units") * F.col("list_price"), 2),
            "locked_capital": rnd(F.col("excess_units") * F.col("unit_cost"), 2),
        }
    )
    return out.withColumn("value_at_stake", F.col("sales_at_risk") + F.col("locked_capital"))


def reorder_qty_column() -> F.Column:
    buffer = F.greatest(F.col("avg_weekly_demand") * F.col("lead_weeks"), F.lit(0.0))
    raw = F.col("demand_over_horizon") - F.col("projected_stock") + buffer
    qty = F.rint(F.greatest(raw, F.lit(0.0))).cast("long")
    return F.when(F.col("quadrant") == REORDER, F.coalesce(qty, F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))


def score_all(inventory: DataFrame, windows: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Every per-SKU risk column in one projection over inventory and its demand windows."""
    base = add_risk_scores(inventory.join(windows, "sku_id", "left"))
    base = base.withColumn("quadrant", quadrant_of(threshold=threshold)).withColumn(
        "recommended_action", action_of(F.col("quadrant"))
    )
    base = add_financial_impact(base)
    return base.withColumn("suggested_reorder_qty", reorder_qty_column())


def scored_skus(inventory: DataFrame, forecast: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """The 25-column risk table in no order."""
    h = forecast_horizon(forecast).first()["horizon_weeks"]
    inventory = cut_lineage(inventory)
    windows = demand_windows(forecast, inventory, int(h))
    return score_all(inventory, windows, threshold).select(*RISK_TABLE_COLUMNS)


def risk_table(inventory: DataFrame, forecast: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """The 25-column risk table, largest value at stake first (nulls last), then by id."""
    scored = scored_skus(inventory, forecast, threshold)
    return scored.orderBy(F.col("value_at_stake").desc_nulls_last(), "sku_id")


def risk_summary(risk: DataFrame) -> DataFrame:
    """SKU and quadrant counts, total money at risk (2 dp) and a map of the quadrants present.

    Partial sums per quadrant (at most four groups) feed one final aggregation.
    """
    per_q = risk.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sales_at_risk").cast("decimal(38,2)")).alias("sar"),
        F.sum(F.col("locked_capital").cast("decimal(38,2)")).alias("lc"),
    )
    named = ((REORDER, "reorder_count"), (MARKDOWN, "markdown_count"), (WATCH, "watch_count"), (HEALTHY, "healthy_count"))
    return per_q.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_skus"),
        *[F.coalesce(F.sum(F.when(F.col("quadrant") == q, F.col("n"))), F.lit(0)).cast("long").alias(name) for q, name in named],
        rnd(F.coalesce(F.sum("sar").cast("double"), F.lit(0.0)), 2).alias("total_sales_at_risk"),
        rnd(F.coalesce(F.sum("lc").cast("double"), F.lit(0.0)), 2).alias("total_locked_capital"),
        F.map_from_entries(
            F.array_sort(F.collect_list(F.when(F.col("quadrant").isNotNull(), F.struct(F.col("quadrant"), F.col("n")))))
        ).alias("quadrant_counts"),
    )
