"""Answering batches of SKU lookup requests from the stored risk table and forecast.

A request table (position, sku_id, horizon_weeks) is answered in one join
plan instead of one lookup per request.  Lookups are built once per distinct
requested id and then joined back to the requests, so an id asked for many
times costs one lookup; adaptive execution splits a heavily repeated id across
tasks in the final join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import rnd, strip
from shelfcast.operators.risk import HEALTHY, action_of

DEFAULT_HORIZON = 8
MAX_HORIZON = 26


def prepare_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise ids and horizons; returns (accepted, rejected) request rows.

    Ids are stripped and upper-cased; null or blank ids are dropped; a null
    horizon means the default; horizons outside 1..26 are rejected.
    """
    norm = requests.select(
        "position",
        F.upper(strip("sku_id")).alias("sku_id"),
        F.coalesce(F.col("horizon_weeks"), F.lit(DEFAULT_HORIZON)).cast("int").alias("horizon_weeks"),
    ).where(F.col("sku_id").isNotNull() & (F.col("sku_id") != ""))
    ok = (F.col("horizon_weeks") >= 1) & (F.col("horizon_weeks") <= MAX_HORIZON)
    return norm.where(ok), norm.where(~ok)


def _known_ids(risk: DataFrame, forecast: DataFrame) -> DataFrame:
    return risk.select("sku_id").unionByName(forecast.select("sku_id")).distinct()


def score_requests(accepted: DataFrame, risk: DataFrame, forecast: DataFrame) -> DataFrame:
    """Risk fields and the first ``horizon_weeks`` forecast rows, nested, per known request."""
    ids = accepted.select("sku_id").distinct().join(_known_ids(risk, forecast), "sku_id", "left_semi")
    r = risk.select(
        "sku_id", "category", "stockout_risk", "overstock_risk", "quadrant", "sales_at_risk", "locked_capital",
        "value_at_stake", "suggested_reorder_qty", "on_hand_units", "avg_weekly_demand",
    )
    # Only requested ids are nested: the semi join runs before the per-SKU grouping.
    f = forecast.join(ids, "sku_id", "left_semi").groupBy("sku_id").agg(
        F.sort_array(
            F.collect_list(F.struct("week_start", "forecast", "forecast_lo", "forecast_hi"))
        ).alias("_fc"),
        F.min_by("model_type", "week_start").alias("_model"),
    )
    lookup = ids.join(r, "sku_id", "left").join(f, "sku_id", "left")
    q = F.coalesce(F.col("quadrant"), F.lit(HEALTHY))
    lookup = lookup.select(
        "sku_id",
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
        rnd(F.coalesce(F.col("stockout_risk"), F.lit(0.0)), 4).alias("stockout_risk"),
        rnd(F.coalesce(F.col("overstock_risk"), F.lit(0.0)), 4).alias("overstock_risk"),
        q.alias("quadrant"),
        action_of(q).alias("recommended_action"),
        rnd(F.coalesce(F.col("sales_at_risk"), F.lit(0.0)), 2).alias("sales_at_risk"),
        rnd(F.coalesce(F.col("locked_capital"), F.lit(0.0)), 2).alias("locked_capital"),
        rnd(F.coalesce(F.col("value_at_stake"), F.lit(0.0)), 2).alias("value_at_stake"),
        F.coalesce(F.col("suggested_reorder_qty"), F.lit(0)).cast("long").alias("suggested_reorder_qty"),
        F.coalesce(F.col("on_hand_units"), F.lit(0)).cast("long").alias("on_hand_units"),
        rnd(F.coalesce(F.col("avg_weekly_demand"), F.lit(0.0)), 2).alias("avg_weekly_demand"),
        F.coalesce(F.col("_model"), F.lit("unknown")).alias("model_type"),
        F.coalesce(F.col("_fc"), F.array().cast("array<struct<week_start:date,forecast:double,forecast_lo:double,forecast_hi:double>>")).alias("_fc"),
    )
    out = accepted.join(lookup, "sku_id", "inner")
    return out.select(
        "position", "sku_id", "horizon_weeks", "category", "stockout_risk", "overstock_risk", "quadrant",
        "recommended_action", "sales_at_risk", "locked_capital", "value_at_stake", "suggested_reorder_qty",
        "on_hand_units", "avg_weekly_demand", "model_type",
        F.slice("_fc", 1, F.col("horizon_weeks")).alias("forecast"),
    )


def unknown_requests(accepted: DataFrame, risk: DataFrame, forecast: DataFrame) -> DataFrame:
    """Accepted requests whose id neither the risk table nor the forecast knows."""
    return accepted.join(_known_ids(risk, forecast), "sku_id", "left_anti").select("position", "sku_id")
