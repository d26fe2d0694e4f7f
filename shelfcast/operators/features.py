"""Weekly model features.

All history features count *rows* of a SKU, not calendar weeks: weeks without
sales do not exist in the weekly table, so a lag of one is the previous week
that sold.  Every history window ends before the current row, so a week's
features never see its own demand.  All window columns share one partitioning
and ordering, so the plan needs one shuffle and one sort for all of them.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip, iso_week

LAGS = (1, 2, 4, 52)
# Season label -> numeric code; any other label (including null) maps to the
# code of Monsoon, the middle value.
SEASON_CODES = {"Spring": 0, "Summer": 1, "Monsoon": 2, "Autumn": 3, "Winter": 4}
SEASON_DEFAULT = 2
# Cover above a year is treated as a year.
MAX_COVER_WEEKS = 52.0

MODEL_INPUTS = [
    "lag_1w",
    "lag_2w",
    "lag_4w",
    "roll_mean_4w",
    "roll_std_4w",
    "roll_mean_8w",
    "week_of_year",
    "month",
    "is_q4",
    "season_encoded",
    "price_ratio",
    "promo_weeks",
    "is_holiday_week",
    "sku_age_weeks",
    "stock_cover_weeks",
]

WEEKLY_COLUMNS = [
    "week_start", "sku_id", "units_sold", "revenue", "avg_unit_price", "promo_weeks", "is_holiday_week", "season",
    "category", "subcategory", "on_hand_units", "on_order_units", "lead_time_days", "reorder_point", "unit_cost",
    "list_price", "launch_date",
]
FEATURE_COLUMNS = [
    "lag_1w", "lag_2w", "lag_4w", "lag_52w", "roll_mean_4w", "roll_std_4w", "roll_mean_8w", "week_of_year", "month",
    "is_q4", "season_encoded", "price_ratio", "available_stock", "stock_cover_weeks", "sku_age_weeks",
]


def _sku_weeks() -> Window:
    return Window.partitionBy("sku_id").orderBy("week_start")


def lag_columns() -> list[Column]:
    w = _sku_weeks()
    return [F.lag(F.col("units_sold").cast("double"), n).over(w).alias(f"lag_{n}w") for n in LAGS]


def rolling_columns() -> dict[str, Column]:
    w = _sku_weeks()
    units = F.col("units_sold").cast("double")
    return {
        "roll_mean_4w": F.avg(units).over(w.rowsBetween(-4, -1)),
        "roll_std_4w": F.coalesce(F.stddev_samp(units).over(w.rowsBetween(-4, -1)), F.lit(0.0)),
        "roll_mean_8w": F.avg(units).over(w.rowsBetween(-8, -1)),
    }


def calendar_columns() -> dict[str, Column]:
    month = F.month("week_start")
    return {
        "week_of_year": iso_week("week_start"),
        "month": month,
        "is_q4": (month >= 10).cast("int"),
    }


def season_code(season: Column | str = "season", codes: dict[str, int] | None = None) -> Column:
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable((codes or SEASON_CODES).items())])
    col = F.col(season) if isinstance(season, str) else season
    return F.coalesce(F.try_element_at(m, col), F.lit(SEASON_DEFAULT)).cast("int")


def price_ratio(avg_price: Column | str = "avg_unit_price", list_price: Column | str = "list_price") -> Column:
    a = F.col(avg_price) if isinstance(avg_price, str) else avg_price
    lp = F.col(list_price) if isinstance(list_price, str) else list_price
    ratio = F.coalesce(F.try_divide(a, F.when(lp != 0, lp)), F.lit(1.0))
    return clip(ratio, 0.5, 1.5)


def stock_cover(on_hand: Column, mean_demand: Column) -> Column:
    cover = F.coalesce(F.try_divide(on_hand.cast("double"), F.when(mean_demand != 0, mean_demand)), F.lit(0.0))
    return F.least(cover, F.lit(MAX_COVER_WEEKS))


def sku_age(launch: Column | str = "launch_date", week: Column | str = "week_start") -> Column:
    lc = F.col(launch) if isinstance(launch, str) else launch
    wc = F.col(week) if isinstance(week, str) else week
    weeks = F.floor(F.datediff(wc, lc) / 7)
    return F.when(weeks.isNull() | (weeks < 0), F.lit(0)).otherwise(weeks).cast("long")


def add_features(weekly: DataFrame) -> DataFrame:
    """Weekly rollup plus lags, rolling statistics, calendar, season, price, stock and age.

    The window columns are computed first, then the row-wise features that
    depend on them, so the scalar work stays in one code-generated stage.
    """
    roll = rolling_columns()
    with_windows = weekly.select(
        *WEEKLY_COLUMNS, *lag_columns(), *[c.alias(n) for n, c in roll.items()]
    )
    cal = calendar_columns()
    return with_windows.select(
        *WEEKLY_COLUMNS,
        "lag_1w",
        "lag_2w",
        "lag_4w",
        "lag_52w",
        "roll_mean_4w",
        "roll_std_4w",
        "roll_mean_8w",
        *[c.alias(n) for n, c in cal.items()],
        season_code("season").alias("season_encoded"),
        price_ratio().alias("price_ratio"),
        (F.col("on_hand_units") + F.col("on_order_units")).alias("available_stock"),
        stock_cover(F.col("on_hand_units"), F.col("roll_mean_4w")).alias("stock_cover_weeks"),
        sku_age().alias("sku_age_weeks"),
    )


def category_labels(weekly: DataFrame) -> list[str]:
    """Sorted distinct non-null categories."""
    labels = weekly.select("category").where(F.col("category").isNotNull()).distinct()
    return sorted(r[0] for r in labels.collect())


def dummy_name(label: str) -> str:
    return f"cat_{label}"


def add_category_dummies(weekly: DataFrame, labels: list[str]) -> DataFrame:
    """One 0/1 ``cat_<label>`` column per label, none dropped; a null category is all zeros."""
    return weekly.select(
        "*", *[F.col("category").eqNullSafe(F.lit(lab)).cast("int").alias(dummy_name(lab)) for lab in labels]
    )


def category_dummies_long(weekly: DataFrame, labels: list[str]) -> DataFrame:
    """Indicators in long form: one row per weekly row and label."""
    if not labels:
        spark: SparkSession = weekly.sparkSession
        return spark.createDataFrame([], "sku_id string, week_start date, column_name string, value int")
    pairs = F.array(
        *[
            F.struct(F.lit(dummy_name(lab)).alias("column_name"), F.col("category").eqNullSafe(F.lit(lab)).cast("int").alias("value"))
            for lab in labels
        ]
    )
    return weekly.select("sku_id", "week_start", F.inline(pairs))


def model_input_columns(df: DataFrame) -> list[str]:
    """The model inputs present in ``df``: the fixed list, then every ``cat_*`` column."""
    return [c for c in MODEL_INPUTS if c in df.columns] + sorted(c for c in df.columns if c.startswith("cat_"))
