"""Declared schemas of the raw extracts and of the stored tables.

Columns are bound by name, never by position: a stored file may carry extra
columns or a different column order, and only the declared ones are read.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("units_sold", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("promo_flag", T.IntegerType()),
    ]
)

# The weekly export time travels with each sales row; it is not a business
# column (two rows differing only in it are repeats) but it orders arrivals.
SALES_EXPORT = T.StructType(SALES_DAILY.fields + [T.StructField("exported_at", T.TimestampType())])

SKU_MASTER = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("list_price", T.DoubleType()),
    ]
)

RETAIL_CALENDAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("is_holiday", T.IntegerType()),
        T.StructField("promo_event", T.StringType()),
    ]
)

INVENTORY_SNAPSHOTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("on_hand_units", T.LongType()),
        T.StructField("on_order_units", T.LongType()),
        T.StructField("lead_time_days", T.LongType()),
        T.StructField("reorder_point", T.LongType()),
    ]
)

PROMO_WINDOWS = T.StructType(
    [
        T.StructField("window_no", T.LongType()),
        T.StructField("promo_event", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

HOLIDAY_DATES = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

SKU_REQUESTS = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("horizon_weeks", T.IntegerType()),
    ]
)

ACCURACY_TRACKING = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("horizon_weeks", T.LongType()),
        T.StructField("forecast_start", T.DateType()),
        T.StructField("forecast_end", T.DateType()),
        T.StructField("data_end_date", T.DateType()),
        T.StructField("wape_model", T.DoubleType()),
        T.StructField("wape_baseline", T.DoubleType()),
        T.StructField("improvement_pct", T.DoubleType()),
        T.StructField("n_skus", T.LongType()),
    ]
)

FOLD_METRICS = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("train_cutoff", T.DateType()),
        T.StructField("test_start", T.DateType()),
        T.StructField("test_end", T.DateType()),
        T.StructField("n_test_rows", T.LongType()),
        T.StructField("wape", T.DoubleType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
    ]
)

BACKTEST_EVIDENCE = T.StructType(
    [
        T.StructField("n_splits", T.IntegerType()),
        T.StructField("test_size_weeks", T.IntegerType()),
        T.StructField("horizon_weeks", T.IntegerType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("wape_model", T.DoubleType()),
        T.StructField("wape_baseline", T.DoubleType()),
        T.StructField("improvement_pct", T.DoubleType()),
        T.StructField("model_folds", T.ArrayType(FOLD_METRICS)),
        T.StructField("baseline_folds", T.ArrayType(FOLD_METRICS)),
    ]
)

_REFRESH = [f for f in ACCURACY_TRACKING if f.name not in ("horizon_weeks", "forecast_start")]

EVALUATION_RECORD = T.StructType(
    [
        *BACKTEST_EVIDENCE,
        T.StructField("history", T.ArrayType(T.StructType(_REFRESH))),
        T.StructField(
            "last_refresh",
            T.StructType([T.StructField("status", T.StringType()), *_REFRESH, T.StructField("tracking_rows", T.LongType())]),
        ),
    ]
)

FORECAST = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("forecast_lo", T.DoubleType()),
        T.StructField("forecast_hi", T.DoubleType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
    ]
)

# Raw extract name -> (file stem, schema, short name used in quality reports).
_RISK_TEXTS = ("sku_id", "category", "subcategory", "quadrant", "recommended_action")
_RISK_COUNTS = ("on_hand_units", "on_order_units", "projected_stock", "suggested_reorder_qty", "lead_time_days", "reorder_point")
_RISK_NUMBERS = (
    "stockout_risk", "overstock_risk", "demand_over_lead", "demand_over_horizon", "avg_weekly_demand", "shortfall_units",
    "excess_units", "sales_at_risk", "locked_capital", "value_at_stake", "list_price", "unit_cost",
    "stockout_cover_weeks", "overstock_cover_weeks",
)
RISK_SCORES = T.StructType(
    [
        T.StructField(name, kind)
        for names, kind in ((_RISK_TEXTS, T.StringType()), (_RISK_COUNTS, T.LongType()), (_RISK_NUMBERS, T.DoubleType()))
        for name in names
    ]
)

RAW_EXTRACTS = {
    "sales": ("sales_daily", SALES_DAILY),
    "sku_master": ("sku_master", SKU_MASTER),
    "calendar": ("retail_calendar", RETAIL_CALENDAR),
    "inventory": ("inventory_snapshots", INVENTORY_SNAPSHOTS),
}
