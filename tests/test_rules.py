"""Worked examples of the planning rules, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.columns import iso_week
from shelfcast.operators import baseline, cleaning, features, forecast as fc, planning, risk

D0 = dt.date(2024, 1, 1)  # a Monday


def weekly_frame(spark, units: list[int], sku: str = "SKU-1", **attrs):
    """A weekly demand table of consecutive weeks for one SKU, with the feature columns added."""
    rows = []
    for i, u in enumerate(units):
        rows.append(
            {
                "week_start": D0 + dt.timedelta(days=7 * i),
                "sku_id": sku,
                "units_sold": u,
                "revenue": float(u) * 10.0,
                "avg_unit_price": 10.0,
                "promo_weeks": 0,
                "is_holiday_week": 0,
                "season": attrs.get("season", "Winter"),
                "category": attrs.get("category", "Bath"),
                "subcategory": "Towels",
                "on_hand_units": attrs.get("on_hand", 100),
                "on_order_units": 0,
                "lead_time_days": 14,
                "reorder_point": 30,
                "unit_cost": 5.0,
                "list_price": attrs.get("list_price", 10.0),
                "launch_date": dt.date(2023, 1, 2),
            }
        )
    schema = (
        "week_start date, sku_id string, units_sold bigint, revenue double, avg_unit_price double, promo_weeks int, "
        "is_holiday_week int, season string, category string, subcategory string, on_hand_units bigint, "
        "on_order_units bigint, lead_time_days bigint, reorder_point bigint, unit_cost double, list_price double, "
        "launch_date date"
    )
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    return features.add_features(df)


# ------------------------------------------------------------------ cleaning

def test_clean_sales_repairs_in_order(spark):
    raw = spark.createDataFrame(
        [
            (D0, "A", None, 50.0, 5.0, None),
            (D0, "B", 3.0, None, -5.0, 1),
            (D0, "C", -2.0, None, 5.0, 0),
            (D0, "D", 2.7, None, 10.0, 0),
            (D0, "E", 3.0, None, None, 0),
            (D0, "\t F  ", 1.0, 1.0, 1.0, 0),
        ],
        "date date, sku_id string, units_sold double, revenue double, unit_price double, promo_flag int",
    )
    got = {r["sku_id"]: (r["units_sold"], r["revenue"], r["unit_price"], r["promo_flag"])
           for r in cleaning.clean_sales(raw).collect()}
    assert got["A"] == (0, 50.0, 5.0, 0)
    assert got["B"] == (3, 15.0, 5.0, 1)
    assert got["C"] == (0, 0.0, 5.0, 0)
    assert got["D"] == (2, 27.0, 10.0, 0)
    assert got["E"] == (3, 0.0, None, 0)
    assert "F" in got


def test_dedup_happens_before_repair(spark):
    raw = spark.createDataFrame(
        [(D0, "A", 1.0, 5.0, 5.0, 0), (D0, "A", 1.0, 5.0, 5.0, 0), (D0, "A", 1.0, 5.0, -5.0, 0), (D0, "A ", 1.0, 5.0, 5.0, 0)],
        "date date, sku_id string, units_sold double, revenue double, unit_price double, promo_flag int",
    )
    assert cleaning.dedup_sales(raw).count() == 3
    cleaned = cleaning.clean_sales(raw)
    assert cleaned.count() == 3
    assert cleaned.select("sku_id", "unit_price").distinct().count() == 1


@pytest.mark.parametrize(
    "raw, label",
    [("\tt-SHIRT", "T-Shirt"), ("toys & games ", "Toys & Games"), ("outdoor-living", "Outdoor-Living"),
     ("AUTUMN ", "Autumn"), ("Fall", "Fall")],
)
def test_label_normalisation(spark, raw, label):
    df = spark.createDataFrame([(raw,)], "v string")
    once = df.select(cleaning.normalize_label("v").alias("v"))
    assert once.first()["v"] == label
    assert once.select(cleaning.normalize_label("v").alias("v")).first()["v"] == label


def test_inventory_median_fill(spark):
    inv = spark.createDataFrame(
        [(D0, " S ", -3, None, 7, None), (D0, "S", 5, 2, 10, 40), (D0, "S", None, 1, None, 41)],
        "date date, sku_id string, on_hand_units bigint, on_order_units bigint, lead_time_days bigint, reorder_point bigint",
    )
    rows = cleaning.clean_inventory(inv).collect()
    assert sorted(r["lead_time_days"] for r in rows) == [7, 8, 10]
    assert sorted(r["reorder_point"] for r in rows) == [40, 40, 41]
    assert sorted(r["on_hand_units"] for r in rows) == [0, 0, 5]
    assert {r["sku_id"] for r in rows} == {"S"}


# ------------------------------------------------------------------ features

def test_lags_and_rolling_statistics(spark):
    rows = weekly_frame(spark, [10, 20, 30, 40, 50, 60]).orderBy("week_start").collect()
    assert [r["lag_1w"] for r in rows] == [None, 10, 20, 30, 40, 50]
    assert [r["lag_4w"] for r in rows] == [None, None, None, None, 10, 20]
    assert [r["roll_mean_4w"] for r in rows] == [None, 10, 15, 20, 25, 35]
    std = [r["roll_std_4w"] for r in rows]
    assert std[:2] == [0, 0]
    assert [round(x, 6) for x in std[2:]] == [7.071068, 10.0, 12.909944, 12.909944]


def test_history_features_do_not_see_the_current_week(spark):
    base = weekly_frame(spark, [10, 20, 30, 40, 50, 60]).orderBy("week_start").collect()
    changed = weekly_frame(spark, [10, 20, 30, 400, 500, 600]).orderBy("week_start").collect()
    cols = ["lag_1w", "lag_2w", "lag_4w", "roll_mean_4w", "roll_std_4w", "roll_mean_8w", "stock_cover_weeks"]
    for a, b in zip(base[:4], changed[:4]):
        assert [a[c] for c in cols] == [b[c] for c in cols]


def test_calendar_season_price_and_age(spark):
    df = weekly_frame(spark, [5], season="Fall", list_price=0.0)
    r = df.first()
    assert (r["week_of_year"], r["month"], r["is_q4"]) == (1, 1, 0)
    assert r["season_encoded"] == 2
    assert r["price_ratio"] == 1.0
    assert r["sku_age_weeks"] == 52
    late = spark.createDataFrame([(dt.date(2024, 12, 30),)], "w date").select(iso_week("w").alias("x"))
    assert late.first()["x"] == 1


def test_category_dummies_sum_to_one(spark):
    df = weekly_frame(spark, [1, 2], category="Bath").unionByName(weekly_frame(spark, [3], sku="SKU-2", category=None))
    labels = features.category_labels(df)
    long = features.category_dummies_long(df, labels)
    sums = {r["sku_id"]: r["s"] for r in long.groupBy("sku_id", "week_start").agg(F.sum("value").alias("s")).collect()}
    assert sums == {"SKU-1": 1, "SKU-2": 0}


# ------------------------------------------------------------------ forecasting

def test_seasonal_naive_falls_back_to_the_mean(spark):
    weekly = weekly_frame(spark, [10, 20, 30, 40, 50, 60])
    rows = baseline.seasonal_naive(weekly).orderBy("week_start").collect()
    assert len(rows) == 8
    assert all(r["baseline_forecast"] == 35 for r in rows)
    assert rows[0]["week_start"] == D0 + dt.timedelta(days=42)


def test_fixed_band(spark):
    f = spark.createDataFrame([("A", D0, 10.0), ("A", D0 + dt.timedelta(days=7), 20.0)],
                              "sku_id string, week_start date, baseline_forecast double")
    rows = baseline.fixed_band(f).orderBy("week_start").collect()
    assert rows[0]["forecast_lo"] == 7.5 and rows[1]["forecast_hi"] == 25.0


def test_forecast_metrics(spark):
    p = spark.createDataFrame([(1, 100, 80.0), (1, 200, 250.0), (2, 0, 1.0), (2, 0, 1.0), (3, 5, 5.0)],
                              "fold int, a bigint, p double")
    got = {r["fold"]: r for r in baseline.forecast_metrics(p, "a", "p", ["fold"]).collect()}
    assert got[1]["wape"] == pytest.approx(70 / 300)
    assert got[1]["bias"] == pytest.approx(15.0)
    assert got[2]["wape"] == 0.0
    assert (got[3]["wape"], got[3]["bias"], got[3]["mae"]) == (0.0, 0.0, 0.0)


@pytest.mark.parametrize(
    "model, base, winner",
    [(0.1, 0.2, "gbt"), (0.3, 0.2, "seasonal_naive"), (0.2, 0.2, "seasonal_naive"), (None, 0.2, "seasonal_naive")],
)
def test_select_model(spark, model, base, winner):
    summary = spark.createDataFrame([("gbt", 0, model), ("seasonal_naive", 0, base)], "model string, fold int, wape double")
    row = fc.select_model(summary).first()
    assert row["model_type"] == winner
    if model is not None:
        assert row["improvement_pct"] == round((base - model) / base * 100, 1)
    else:
        assert row["improvement_pct"] is None


def test_residual_band_uses_the_ninetieth_percentile(spark):
    oof = spark.createDataFrame([(10, 10.0), (12, 11.0), (8, 9.0), (11, 13.0)], "units_sold bigint, prediction double")
    d = fc.residual_half_width(oof)
    f = spark.createDataFrame([("A", D0, 15.0)], "sku_id string, week_start date, forecast double")
    r = fc.residual_band(f, d).first()
    assert round(r["forecast_lo"], 6) == 13.3 and round(r["forecast_hi"], 6) == 16.7


# ------------------------------------------------------------------ risk

def _inventory(spark, on_hand, on_order, lead=15, price=100.0, cost=50.0, sku="A"):
    return spark.createDataFrame(
        [(sku, on_hand, on_order, lead, 30, on_hand + on_order, cost, price, "Bath", "Towels")],
        "sku_id string, on_hand_units bigint, on_order_units bigint, lead_time_days bigint, reorder_point bigint, "
        "available_stock bigint, unit_cost double, list_price double, category string, subcategory string",
    )


def _forecast(spark, values, sku="A"):
    return spark.createDataFrame(
        [(sku, D0 + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)],
        "sku_id string, week_start date, forecast double",
    )


def test_risk_table_worked_example(spark):
    r = risk.risk_table(_inventory(spark, 20, 5), _forecast(spark, [10] * 8)).first()
    assert r["stockout_risk"] == 0.8438 and r["overstock_risk"] == 0.125
    assert r["quadrant"] == "REORDER NOW"
    assert r["sales_at_risk"] == 500.0 and r["suggested_reorder_qty"] == 85
    assert (r["demand_over_lead"], r["demand_over_horizon"], r["avg_weekly_demand"]) == (30.0, 80.0, 10.0)


@pytest.mark.parametrize(
    "on_hand, on_order, demand, scores, quadrant",
    [(0, 0, 20, (1.0, 0.0), "REORDER NOW"), (800, 0, 1, (0.0, 1.0), "MARKDOWN / CLEAR"),
     (8, 0, 1, (0.5, 0.5), "WATCH / VOLATILE"), (4, 8, 1, (0.25, 0.25), "HEALTHY")],
)
def test_scores_and_quadrants(spark, on_hand, on_order, demand, scores, quadrant):
    r = risk.risk_table(_inventory(spark, on_hand, on_order), _forecast(spark, [demand] * 8)).first()
    assert (r["stockout_risk"], r["overstock_risk"]) == scores
    assert r["quadrant"] == quadrant


def test_financial_impact_check(spark):
    df = spark.createDataFrame(
        [("A", 10, 40, 100.0, 400.0, 4500.0, 2000.0)],
        "sku_id string, on_hand_units bigint, projected_stock bigint, demand_over_lead double, "
        "demand_over_horizon double, list_price double, unit_cost double",
    )
    r = risk.add_financial_impact(df).first()
    assert (r["sales_at_risk"], r["locked_capital"], r["value_at_stake"]) == (270000.0, 0.0, 270000.0)


def test_sku_without_forecast_keeps_null_money_and_zero_quantity(spark):
    inv = _inventory(spark, 0, 0).unionByName(_inventory(spark, 3, 0, sku="B"))
    rows = {r["sku_id"]: r for r in risk.risk_table(inv, _forecast(spark, [5] * 8)).collect()}
    assert rows["B"]["sales_at_risk"] is None and rows["B"]["suggested_reorder_qty"] == 0
    assert rows["B"]["avg_weekly_demand"] == 0.01


def test_risk_summary_example(spark):
    r = spark.createDataFrame(
        [("A", "REORDER NOW", 80.0, 20.0), ("B", "MARKDOWN / CLEAR", 0.0, 300.0)],
        "sku_id string, quadrant string, sales_at_risk double, locked_capital double",
    )
    s = risk.risk_summary(r).first()
    assert (s["n_skus"], s["reorder_count"], s["markdown_count"], s["watch_count"]) == (2, 1, 1, 0)
    assert (s["total_sales_at_risk"], s["total_locked_capital"]) == (80.0, 320.0)
    assert s["quadrant_counts"] == {"REORDER NOW": 1, "MARKDOWN / CLEAR": 1}


# ------------------------------------------------------------------ planning views

def test_demand_trend_example(spark):
    t = planning.demand_trend(weekly_frame(spark, [10, 20, 30, 40, 50, 60])).first()
    assert t["trend_pct"] == pytest.approx(500.0)
    short = planning.demand_trend(weekly_frame(spark, [10, 20])).first()
    assert short["trend_pct"] == 0.0


def test_alert_totals_are_cumulative(spark):
    alerts = spark.createDataFrame([("A", 0.95, 1.0), ("B", 0.8, None), ("C", 0.6, 2.0)],
                                   "sku_id string, stockout_risk double, sales_at_risk double")
    r = planning.alert_totals(alerts).first()
    assert (r["alerts"], r["critical"], r["high_or_worse"], r["medium_or_worse"]) == (3, 1, 2, 3)
    assert r["sales_at_risk"] == 3.0


def test_filter_risk_defaults_drop_null_categories(spark):
    r = spark.createDataFrame([("A", "Bath", "HEALTHY"), ("B", None, "HEALTHY")], "sku_id string, category string, quadrant string")
    assert [x["sku_id"] for x in planning.filter_risk(r).collect()] == ["A"]
    assert planning.filter_risk(r, categories=[]).count() == 0
