"""Seasonal baseline forecast, expanding-window folds and the baseline backtest.

The seasonal baseline predicts a future week from the SKU's most recent week
with the same ISO week number, falling back to the SKU's mean.  Everything is
expressed as aggregations and equi-joins on (sku, ISO week), so every SKU is
forecast in one distributed pass rather than in a loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import iso_week
from shelfcast.functions.metrics import bias_expr, mae_expr, wape_expr

HORIZON = 8
N_SPLITS = 5
TEST_SIZE = 4
# A baseline fold needs a full year of training weeks to look up last year's
# same week; a model fold needs enough weeks for the lag features.
BASELINE_MIN_START = 52
MODEL_MIN_START = 8
# Band of the baseline forecast: plus or minus a quarter.
FIXED_BAND = 0.25

BASELINE_OOF = "fold int, sku_id string, week_start date, actual long, baseline_forecast double"


def seasonal_naive(weekly: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Next ``horizon`` weeks per SKU, each after that SKU's own last week."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    w = weekly.select("sku_id", "week_start", F.col("units_sold").cast("double").alias("units"))
    per_sku = w.groupBy("sku_id").agg(F.max("week_start").alias("last_week"), F.avg("units").alias("mean_units"))
    per_week = w.groupBy("sku_id", iso_week("week_start").alias("iso")).agg(
        F.max_by("units", "week_start").alias("same_week_units")
    )
    future = per_sku.select(
        "sku_id", "mean_units", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_week"
    ).select("sku_id", "mean_units", "step", F.date_add("last_week", F.col("step") * 7).alias("week_start"))
    future = future.withColumn("iso", iso_week("week_start"))
    out = future.join(per_week, ["sku_id", "iso"], "left")
    value = F.coalesce(F.col("same_week_units"), F.col("mean_units"))
    return out.select(
        "sku_id", "week_start", F.when(value < 0, F.lit(0.0)).otherwise(value).alias("baseline_forecast")
    )


def fixed_band(forecast: DataFrame, point_col: str = "baseline_forecast", width: float = FIXED_BAND) -> DataFrame:
    """``[max((1 - width) f, 0), (1 + width) f]`` around each point forecast."""
    f = F.col(point_col)
    lo = f * F.lit(1 - width)
    return forecast.select(
        "sku_id",
        "week_start",
        f.alias("forecast"),
        F.when(lo < 0, F.lit(0.0)).otherwise(lo).alias("forecast_lo"),
        (f * F.lit(1 + width)).alias("forecast_hi"),
    )


@dataclass(frozen=True)
class Fold:
    fold: int
    start_index: int
    train_cutoff: object
    test_start: object
    test_end: object
    baseline_ok: bool
    model_ok: bool


def fold_plan(weeks: list, n_splits: int = N_SPLITS, test_size: int = TEST_SIZE) -> list[Fold]:
    """Expanding-window folds over the sorted distinct weeks of the whole table."""
    n = len(weeks)
    out = []
    for f in range(1, n_splits + 1):
        start = n - (n_splits - f + 1) * test_size
        if start < 1:
            continue
        end = min(start + test_size - 1, n - 1)
        out.append(
            Fold(f, start, weeks[start - 1], weeks[start], weeks[end], start > BASELINE_MIN_START, start >= MODEL_MIN_START)
        )
    return out


def distinct_weeks(weekly: DataFrame) -> list:
    """Sorted distinct week starts; one value per calendar week, so the list is small."""
    return [r[0] for r in weekly.select("week_start").distinct().orderBy("week_start").collect()]


def rolling_folds(weekly: DataFrame, n_splits: int = N_SPLITS, test_size: int = TEST_SIZE) -> DataFrame:
    spark: SparkSession = weekly.sparkSession
    folds = fold_plan(distinct_weeks(weekly), n_splits, test_size)
    schema = (
        "fold int, start_index int, train_cutoff date, test_start date, test_end date, baseline_ok boolean, model_ok boolean"
    )
    return spark.createDataFrame([tuple(f.__dict__.values()) for f in folds], schema)


def baseline_backtest(weekly: DataFrame, folds: list[Fold]) -> DataFrame:
    """Out-of-sample baseline predictions on every baseline fold, in one plan.

    One aggregation per SKU and ISO week holds, for every fold, the same week's last
    units before the fold's test start, and the test rows of that ISO week; sums over
    the SKU give its mean.  Test rows of SKUs with no training row are dropped.
    """
    usable = [f for f in folds if f.baseline_ok]
    if not usable:
        return weekly.sparkSession.createDataFrame([], BASELINE_OOF)
    w = weekly.select("sku_id", "week_start", F.col("units_sold").alias("actual"), iso_week("week_start").alias("iso"))
    units, week = F.col("actual").cast("double"), F.col("week_start")
    tested = F.coalesce(*[F.when(week.between(f.test_start, f.test_end), F.lit(i)) for i, f in enumerate(usable)])
    per_fold = []
    for i, f in enumerate(usable):
        before = week < F.lit(f.test_start)
        per_fold += [
            F.max_by(units, F.when(before, week)).alias(f"same_{i}"),
            F.sum(F.when(before, units)).alias(f"sum_{i}"),
            F.count(F.when(before, units)).alias(f"count_{i}"),
        ]
    tests = F.collect_list(F.when(tested.isNotNull(), F.struct(tested.alias("at"), "week_start", "actual"))).alias("tests")
    # Dealt by SKU once, for both the aggregation and the sums over the SKU.
    by_week = w.repartition("sku_id").groupBy("sku_id", "iso").agg(*per_fold, tests)
    sku = Window.partitionBy("sku_id")
    known = F.array(*[
        F.struct(
            F.lit(f.fold).alias("fold"),
            F.sum(f"count_{i}").over(sku).alias("rows"),
            F.coalesce(F.col(f"same_{i}"), F.try_divide(F.sum(f"sum_{i}").over(sku), F.sum(f"count_{i}").over(sku))).alias("value"),
        )
        for i, f in enumerate(usable)
    ])
    rows = by_week.select("sku_id", known.alias("known"), "tests").select("sku_id", "known", F.inline("tests"))
    scored = rows.select("sku_id", "week_start", "actual", F.col("known")[F.col("at")].alias("k")).where("k.rows > 0")
    return scored.select(
        F.col("k.fold").cast("int").alias("fold"),
        "sku_id",
        "week_start",
        F.col("actual").cast("long"),
        F.when(F.col("k.value") < 0, F.lit(0.0)).otherwise(F.col("k.value")).alias("baseline_forecast"),
    )


def forecast_metrics(predictions: DataFrame, actual: str, predicted: str, by: list[str]) -> DataFrame:
    """Row count, WAPE, bias and MAE under any grouping."""
    return predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        wape_expr(actual, predicted).alias("wape"),
        bias_expr(actual, predicted).alias("bias"),
        mae_expr(actual, predicted).alias("mae"),
    )
