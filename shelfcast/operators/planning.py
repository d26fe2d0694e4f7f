"""Planning views over the risk table and the weekly history.

Lists (priority actions, reorder plan, stockout alerts, markdown plan) come
from the filtered risk table; KPIs and the revenue outlook use unfiltered
tables.  All return typed columns; formatting is left to the reader.  Scalars
that anchor a view (latest week, row counts) are single values collected from
one aggregation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.common import union_all
from shelfcast.operators.risk import MARKDOWN, REORDER

TOP_ACTIONS = 10
# Literal stockout-risk level for an early warning, independent of the
# quadrant threshold.
ALERT_LEVEL = 0.5
RAISE_NOW_LEVEL = 0.8
CRITICAL_REORDER = 0.8
EXCESS_OVERSTOCK = 0.6
RECOVERY_RATE = 0.8
HISTORY_WEEKS = 30
TIMELINE_WEEKS = 20
# Overstock risk floor -> suggested discount, highest floor first.
DISCOUNT_STEPS = [(0.9, 0.25), (0.75, 0.20), (0.6, 0.15)]
BASE_DISCOUNT = 0.10

MONEY = "decimal(38,6)"


def filter_risk(risk: DataFrame, categories: list[str] | None = None, quadrants: list[str] | None = None) -> DataFrame:
    """Rows whose category and quadrant are in the chosen sets (default: any non-null value)."""
    cat = F.col("category").isNotNull() if categories is None else F.col("category").isin(list(categories))
    quad = F.col("quadrant").isNotNull() if quadrants is None else F.col("quadrant").isin(list(quadrants))
    return risk.where(cat & quad)


def urgency(score: Column | str = "stockout_risk") -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= 0.9, F.lit("Critical")).when(s >= 0.75, F.lit("High")).when(s >= 0.5, F.lit("Medium")).otherwise(F.lit("Low"))
    )


def _by_stake() -> list[Column]:
    return [F.col("value_at_stake").desc_nulls_last(), F.col("sku_id").asc()]


def priority_actions(filtered: DataFrame, k: int = TOP_ACTIONS) -> DataFrame:
    """The ``k`` reorder SKUs with most value at stake, ranked, with days of cover and urgency."""
    top = filtered.where(F.col("quadrant") == REORDER).orderBy(*_by_stake()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_by_stake())).cast("int").alias("rank"),
        "sku_id",
        "category",
        "subcategory",
        "recommended_action",
        "sales_at_risk",
        "value_at_stake",
        "stockout_risk",
        (F.col("stockout_cover_weeks") * 7).alias("days_cover"),
        urgency().alias("urgency"),
    )


def reorder_plan(filtered: DataFrame) -> DataFrame:
    """Every SKU to reorder now with quantity, order value, days left and status."""
    return (
        filtered.where(F.col("quadrant") == REORDER)
        .select(
            "sku_id",
            "category",
            "subcategory",
            "on_hand_units",
            "suggested_reorder_qty",
            "unit_cost",
            (F.col("suggested_reorder_qty") * F.col("unit_cost")).alias("po_value"),
            "lead_time_days",
            (F.col("stockout_cover_weeks") * 7).alias("days_left"),
            "stockout_risk",
            F.when(F.col("stockout_risk") >= RAISE_NOW_LEVEL, F.lit("Raise Now")).otherwise(F.lit("Scheduled")).alias("status"),
            "value_at_stake",
        )
        .orderBy(*_by_stake())
        .drop("value_at_stake")
    )


def reorder_totals(plan: DataFrame) -> DataFrame:
    return plan.agg(
        F.coalesce(F.sum(F.col("po_value").cast(MONEY)).cast("double"), F.lit(0.0)).alias("total_po_value"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "Raise Now").alias("raise_now"),
        F.avg("lead_time_days").alias("mean_lead_time_days"),
    )


def demand_trend(weekly: DataFrame) -> DataFrame:
    """Percent change of the last four weekly rows' units against the four rows before."""
    w = Window.partitionBy("sku_id").orderBy(F.col("week_start").desc())
    ranked = weekly.select("sku_id", "units_sold", F.row_number().over(w).alias("rn")).where(F.col("rn") <= 8)
    agg = ranked.groupBy("sku_id").agg(
        F.sum(F.when(F.col("rn") <= 4, F.col("units_sold"))).alias("recent"),
        F.sum(F.when(F.col("rn") > 4, F.col("units_sold"))).alias("prior"),
    )
    r, p = F.col("recent").cast("double"), F.col("prior").cast("double")
    return agg.select("sku_id", F.when(p.isNotNull() & (p != 0), (r - p) / p * 100).otherwise(F.lit(0.0)).alias("trend_pct"))


def stockout_alerts(filtered: DataFrame, trend: DataFrame, level: float = ALERT_LEVEL) -> DataFrame:
    """SKUs with stockout risk at or above ``level``, with trend, days of cover and urgency."""
    alerts = filtered.where(F.col("stockout_risk") >= level).join(trend, "sku_id", "left")
    return alerts.select(
        "sku_id",
        "category",
        "subcategory",
        "stockout_risk",
        "stockout_cover_weeks",
        (F.col("stockout_cover_weeks") * 7).alias("days_cover"),
        "avg_weekly_demand",
        "sales_at_risk",
        "trend_pct",
        urgency().alias("urgency"),
    ).orderBy(F.col("stockout_risk").desc(), F.col("sku_id").asc())


def alerts_by_category(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("category").agg(F.count(F.lit(1)).alias("alerts")).orderBy("alerts", "category")


def alert_totals(alerts: DataFrame) -> DataFrame:
    """Alert count, their sales at risk and cumulative counts at three urgency levels."""
    r = F.col("stockout_risk")
    return alerts.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.coalesce(F.sum(F.col("sales_at_risk").cast(MONEY)).cast("double"), F.lit(0.0)).alias("sales_at_risk"),
        F.count_if(r >= 0.9).alias("critical"),
        F.count_if(r >= 0.75).alias("high_or_worse"),
        F.count_if(r >= 0.5).alias("medium_or_worse"),
    )


def discount_of(score: Column | str = "overstock_risk") -> Column:
    s = F.col(score) if isinstance(score, str) else score
    out = None
    for floor, disc in DISCOUNT_STEPS:
        out = F.when(s >= floor, F.lit(disc)) if out is None else out.when(s >= floor, F.lit(disc))
    return out.otherwise(F.lit(BASE_DISCOUNT))


def markdown_plan(filtered: DataFrame) -> DataFrame:
    """Overstocked SKUs with discount, action and discounted price."""
    md = filtered.where(F.col("quadrant") == MARKDOWN).withColumn("discount", discount_of())
    action = F.when(F.col("discount") >= 0.2, F.lit("Markdown")).when(F.col("discount") >= 0.15, F.lit("Flash Sale")).otherwise(F.lit("Monitor"))
    return md.select(
        "sku_id",
        "category",
        "subcategory",
        "overstock_risk",
        "excess_units",
        "list_price",
        "discount",
        (F.col("list_price") * (1 - F.col("discount"))).alias("new_price"),
        action.alias("action"),
        "locked_capital",
        "overstock_cover_weeks",
    ).orderBy(F.col("overstock_risk").desc(), F.col("sku_id").asc())


def markdown_totals(plan: DataFrame) -> DataFrame:
    locked = F.coalesce(F.sum(F.col("locked_capital").cast(MONEY)).cast("double"), F.lit(0.0))
    return plan.agg(
        F.count(F.lit(1)).alias("skus"),
        locked.alias("locked_capital"),
        F.avg("overstock_cover_weeks").alias("mean_overstock_cover_weeks"),
        (locked * RECOVERY_RATE).alias("recovery"),
    )


def _latest_week(weekly: DataFrame):
    return weekly.agg(F.max("week_start")).first()[0]


def _pct_change(now: Column, prev: Column) -> Column:
    return F.when(prev != 0, (now - prev) / prev * 100).otherwise(F.lit(0.0))


def revenue_kpi(weekly: DataFrame) -> DataFrame:
    """Revenue of the latest four weeks against the four before."""
    last = _latest_week(weekly)
    spark = weekly.sparkSession
    if last is None:
        return spark.createDataFrame([(None, 0.0, 0.0, 0.0)], "last_week date, revenue_recent double, revenue_previous double, change_pct double")
    ws, rev = F.col("week_start"), F.col("revenue").cast(MONEY)
    recent_from, prev_from = last - timedelta(days=28), last - timedelta(days=56)
    agg = weekly.where((ws > F.lit(prev_from)) & (ws <= F.lit(last))).agg(
        F.sum(F.when(ws > F.lit(recent_from), rev)).alias("r"), F.sum(F.when(ws <= F.lit(recent_from), rev)).alias("p")
    )
    r = F.coalesce(F.col("r").cast("double"), F.lit(0.0))
    p = F.coalesce(F.col("p").cast("double"), F.lit(0.0))
    return agg.select(F.lit(last).alias("last_week"), r.alias("revenue_recent"), p.alias("revenue_previous"), _pct_change(r, p).alias("change_pct"))


def inventory_kpi(weekly: DataFrame) -> DataFrame:
    """Stock value at cost in the latest and previous week, its change, and active SKUs."""
    weeks = [r[0] for r in weekly.select("week_start").distinct().orderBy(F.col("week_start").desc()).limit(2).collect()]
    now_w = weeks[0] if weeks else None
    prev_w = weeks[1] if len(weeks) > 1 else None
    value = (F.col("on_hand_units") * F.col("unit_cost")).cast(MONEY)
    ws = F.col("week_start")
    agg = weekly.agg(
        F.sum(F.when(ws == F.lit(now_w), value)).alias("n") if now_w else F.lit(None).alias("n"),
        F.sum(F.when(ws == F.lit(prev_w), value)).alias("p") if prev_w else F.lit(None).alias("p"),
        F.count_distinct("sku_id").alias("active_skus"),
    )
    n = F.coalesce(F.col("n").cast("double"), F.lit(0.0))
    p = F.coalesce(F.col("p").cast("double"), F.lit(0.0))
    return agg.select(
        F.lit(now_w).cast("date").alias("latest_week"), n.alias("value_now"), p.alias("value_previous"),
        _pct_change(n, p).alias("change_pct"), F.col("active_skus").cast("long"),
    )


def exposure_kpi(risk: DataFrame) -> DataFrame:
    """Money exposed in the reorder and markdown quadrants, with critical counts."""
    q = F.col("quadrant")
    md = q == MARKDOWN
    agg = risk.agg(
        F.sum(F.when(q == REORDER, F.col("sales_at_risk").cast(MONEY))).alias("sar"),
        F.count_if((q == REORDER) & (F.col("stockout_risk") >= CRITICAL_REORDER)).alias("reorder_critical"),
        F.sum(F.when(md, F.col("locked_capital").cast(MONEY))).alias("lc"),
        F.count_if(md & (F.col("overstock_risk") >= EXCESS_OVERSTOCK)).alias("md_hi"),
        F.count_if(md).alias("md_n"),
    )
    return agg.select(
        F.coalesce(F.col("sar").cast("double"), F.lit(0.0)).alias("reorder_sales_at_risk"),
        F.col("reorder_critical").cast("long"),
        F.coalesce(F.col("lc").cast("double"), F.lit(0.0)).alias("markdown_locked_capital"),
        F.when(F.col("md_hi") == 0, F.col("md_n")).otherwise(F.col("md_hi")).cast("long").alias("markdown_excess"),
    )


def revenue_outlook(weekly: DataFrame, forecast: DataFrame, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Weekly actual revenue for the last ``history_weeks`` weeks, then forecast revenue with its band."""
    last = _latest_week(weekly)
    spark = weekly.sparkSession
    schema = "kind string, week_start date, value double, lo double, hi double, label string"
    parts = []
    if last is not None:
        since = last - timedelta(days=7 * history_weeks)
        ws = F.col("week_start")
        actual = weekly.where((ws > F.lit(since)) & (ws <= F.lit(last))).groupBy("week_start").agg(
            F.sum(F.col("revenue").cast(MONEY)).cast("double").alias("value")
        )
        parts.append(actual.select(F.lit("actual").alias("kind"), "week_start", F.coalesce("value", F.lit(0.0)).alias("value"),
                                   F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi")))
    lp = F.col("list_price")

    def money(c: str) -> Column:
        return F.coalesce(F.sum((F.col(c) * lp).cast(MONEY)).cast("double"), F.lit(0.0))

    fc = forecast.groupBy("week_start").agg(money("forecast").alias("value"), money("forecast_lo").alias("lo"), money("forecast_hi").alias("hi"))
    parts.append(fc.select(F.lit("forecast").alias("kind"), "week_start", "value", "lo", "hi"))
    out = union_all(parts) if parts else spark.createDataFrame([], schema)
    return out.withColumn("label", F.date_format("week_start", "MMM yy")).orderBy("week_start", "kind")


def sku_timeline(weekly: DataFrame, forecast: DataFrame, history_weeks: int = TIMELINE_WEEKS) -> DataFrame:
    """Per SKU: its last ``history_weeks`` weekly actuals followed by its forecast and band."""
    w = Window.partitionBy("sku_id").orderBy(F.col("week_start").desc())
    actual = weekly.select("sku_id", "week_start", "units_sold", F.row_number().over(w).alias("rn")).where(
        F.col("rn") <= history_weeks
    )
    return union_all(
        [
            actual.select("sku_id", F.lit("actual").alias("kind"), "week_start", F.col("units_sold").cast("double").alias("value"),
                          F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi")),
            forecast.select("sku_id", F.lit("forecast").alias("kind"), "week_start", F.col("forecast").alias("value"),
                            F.col("forecast_lo").alias("lo"), F.col("forecast_hi").alias("hi")),
        ]
    )


def sku_catalog(risk: DataFrame) -> DataFrame:
    """Scored SKUs by id with category, subcategory and quadrant, and the total count.

    The risk table holds one row per SKU by construction; the total is one
    count collected as a scalar, not a window over every row.
    """
    rows = risk.select("sku_id", "category", "subcategory", "quadrant")
    total = rows.count()
    return rows.withColumn("total", F.lit(total).cast("long")).orderBy("sku_id")
