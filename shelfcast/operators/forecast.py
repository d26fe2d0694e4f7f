"""Model backtest, accuracy summary, model choice, bands and the delivered forecast."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import last_valid, rnd
from shelfcast.functions.metrics import bias_expr, mae_expr, wape_expr
from shelfcast.functions.quantiles import exact_quantiles
from shelfcast.operators import baseline, model as gbt
from shelfcast.operators.baseline import Fold
from shelfcast.operators.common import bounded_broadcast, union_all
from shelfcast.operators.features import model_input_columns
from shelfcast.operators.recursion import recursive_forecast

MODEL_LABEL = "gbt"
BASELINE_LABEL = "seasonal_naive"
# The band half-width is this quantile of absolute backtest errors: an "80%"
# interval built as (1 + 0.8) / 2, which covers about 90% of backtest rows.
BAND_ALPHA = 0.8

OOF_SCHEMA = "fold int, sku_id string, week_start date, units_sold bigint, prediction double"


def fit_folds(weekly: DataFrame, folds: list[Fold], settings: gbt.GbtSettings | None = None) -> dict[int, PipelineModel]:
    """The model of each fold, fitted on the weeks before its test weeks.

    ``weekly`` must carry the category indicators and should be materialised,
    since it is read several times.  Folds with under 50 training rows or without
    test rows are left out.  All models grow in the same passes over the rows.
    """
    rows = {r["week_start"]: r["count"] for r in weekly.groupBy("week_start").count().collect()}

    def has_rows(f: Fold) -> bool:
        train = sum(n for week, n in rows.items() if week < f.test_start)
        return train >= gbt.MIN_TRAIN_ROWS and any(f.test_start <= week <= f.test_end for week in rows)

    usable = sorted((f for f in folds if f.model_ok and has_rows(f)), key=lambda f: f.test_start)
    if not usable:
        return {}
    models = gbt.train_models(weekly, [f.test_start for f in usable], model_input_columns(weekly), settings)
    return {f.fold: m for f, m in zip(usable, models, strict=True)}


def _test_rows(weekly: DataFrame, f: Fold) -> DataFrame:
    return weekly.where((F.col("week_start") >= F.lit(f.test_start)) & (F.col("week_start") <= F.lit(f.test_end)))


def model_backtest(weekly: DataFrame, folds: list[Fold], fitted: dict[int, PipelineModel]) -> DataFrame:
    """Every fold's test weeks, scored one step ahead by its model of ``fit_folds``; SKUs unseen in training are scored too."""
    own = [f for f in folds if f.fold in fitted]
    if not own:
        return weekly.sparkSession.createDataFrame([], OOF_SCHEMA)
    with ThreadPoolExecutor(max_workers=len(own)) as pool:
        scored = list(pool.map(lambda f: gbt.predict_model(fitted[f.fold], _test_rows(weekly, f)), own))
    return union_all([rows.select(F.lit(f.fold).cast("int").alias("fold"), "*") for f, rows in zip(own, scored, strict=True)])


def _fold_table(spark: SparkSession, folds: list[Fold]) -> DataFrame:
    rows = [(f.fold, f.train_cutoff, f.test_start, f.test_end) for f in folds]
    return spark.createDataFrame(rows, "fold int, train_cutoff date, test_start date, test_end date")


def backtest_summary(model_oof: DataFrame, baseline_oof: DataFrame, folds: list[Fold]) -> DataFrame:
    """Per model and fold: dates, test rows and metrics (4 dp); fold 0 holds the unweighted fold means."""
    spark: SparkSession = model_oof.sparkSession
    preds = union_all(
        [
            model_oof.select(F.lit(MODEL_LABEL).alias("model"), "fold", F.col("units_sold").alias("a"), F.col("prediction").alias("p")),
            baseline_oof.select(F.lit(BASELINE_LABEL).alias("model"), "fold", F.col("actual").alias("a"), F.col("baseline_forecast").alias("p")),
        ]
    )
    per_fold = preds.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n_test_rows"),
        wape_expr("a", "p").alias("wape"),
        bias_expr("a", "p").alias("bias"),
        mae_expr("a", "p").alias("mae"),
    )
    dated = per_fold.join(bounded_broadcast(_fold_table(spark, folds)), "fold", "left")
    models = spark.createDataFrame([(MODEL_LABEL,), (BASELINE_LABEL,)], "model string")
    overall = models.join(
        per_fold.groupBy("model").agg(F.avg("wape").alias("wape"), F.avg("bias").alias("bias"), F.avg("mae").alias("mae")),
        "model",
        "left",
    ).select(
        "model",
        F.lit(0).alias("fold"),
        F.lit(None).cast("date").alias("train_cutoff"),
        F.lit(None).cast("date").alias("test_start"),
        F.lit(None).cast("date").alias("test_end"),
        F.lit(None).cast("long").alias("n_test_rows"),
        "wape",
        "bias",
        "mae",
    )
    cols = ["model", "fold", "train_cutoff", "test_start", "test_end", "n_test_rows", "wape", "bias", "mae"]
    out = union_all([dated.select(*cols), overall.select(*cols)])
    return out.select(
        "model",
        F.col("fold").cast("int"),
        "train_cutoff",
        "test_start",
        "test_end",
        F.col("n_test_rows").cast("long"),
        *[rnd(c, 4).alias(c) for c in ("wape", "bias", "mae")],
    )


def select_model(summary: DataFrame) -> DataFrame:
    """The model wins only on a strictly lower overall WAPE; ties and nulls keep the baseline."""
    overall = summary.where(F.col("fold") == 0).groupBy().agg(
        F.max(F.when(F.col("model") == MODEL_LABEL, F.col("wape"))).alias("wape_model"),
        F.max(F.when(F.col("model") == BASELINE_LABEL, F.col("wape"))).alias("wape_baseline"),
    )
    m, b = F.col("wape_model"), F.col("wape_baseline")
    improvement = F.when(m.isNotNull() & b.isNotNull() & (m != 0) & (b != 0), rnd((b - m) / b * 100, 1))
    return overall.select(
        F.when(m.isNotNull() & b.isNotNull() & (m < b), F.lit(MODEL_LABEL)).otherwise(F.lit(BASELINE_LABEL)).alias("model_type"),
        m.alias("wape_model"),
        b.alias("wape_baseline"),
        improvement.alias("improvement_pct"),
    )


def residual_half_width(model_oof: DataFrame, alpha: float = BAND_ALPHA) -> float | None:
    """Exact, linearly interpolated (1 + alpha) / 2 quantile of absolute backtest errors."""
    q = (1 + alpha) / 2
    residuals = model_oof.select(F.abs(F.col("prediction") - F.col("units_sold")).cast("double").alias("r"))
    return exact_quantiles(residuals, ["r"], q)["r"]


def residual_band_approx(model_oof: DataFrame, alpha: float = BAND_ALPHA, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based half-width next to the exact one; the sketch's memory does not grow with the rows."""
    q = (1 + alpha) / 2
    r = F.abs(F.col("prediction") - F.col("units_sold")).cast("double")
    exact = residual_half_width(model_oof, alpha)
    return model_oof.agg(
        F.count(F.lit(1)).alias("n_residuals"),
        F.percentile_approx(r, q, accuracy).cast("double").alias("half_width"),
    ).select("n_residuals", "half_width", F.lit(exact).cast("double").alias("exact_half_width"))


def band_coverage(model_oof: DataFrame, alpha: float = BAND_ALPHA) -> DataFrame:
    """How often backtest errors fall inside the residual band, per fold and overall.

    For each fold the half-width is the exact (1 + alpha) / 2 quantile of the
    absolute errors of the *other* folds, so the fold's share inside the band
    is an out-of-sample check of the band's coverage.  Fold 0 uses all folds'
    errors for both the width and the share (the in-sample coverage of the
    band actually delivered).  Folds are few, so one quantile per fold is cheap.
    """
    spark: SparkSession = model_oof.sparkSession
    q = (1 + alpha) / 2
    err = model_oof.select("fold", F.abs(F.col("prediction") - F.col("units_sold")).cast("double").alias("r"))
    folds = [r[0] for r in err.select("fold").distinct().collect()]
    widths = [(0, exact_quantiles(err, ["r"], q)["r"])]
    widths += [(f, exact_quantiles(err.where(F.col("fold") != f), ["r"], q)["r"]) for f in folds]
    bands = spark.createDataFrame(widths, "fold int, half_width double")
    scored = err.select("fold", "r").unionByName(err.select(F.lit(0).alias("fold"), "r"))
    return (
        scored.join(F.broadcast(bands), "fold")
        .groupBy("fold", "half_width")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.when(F.col("half_width").isNull(), None).otherwise((F.col("r") <= F.col("half_width")).cast("double"))).alias(
                "covered_share"
            ),
        )
        .select(F.col("fold").cast("int"), "n_rows", "half_width", "covered_share")
    )


def residual_band(forecast: DataFrame, half_width: float | None) -> DataFrame:
    """``[max(f - d, 0), f + d]`` with one width d for all SKUs; the fixed band when there is no d."""
    if half_width is None:
        return baseline.fixed_band(forecast, "forecast").withColumn("half_width", F.lit(None).cast("double"))
    d = F.lit(float(half_width))
    f = F.col("forecast")
    return forecast.select(
        "sku_id",
        "week_start",
        f.alias("forecast"),
        F.greatest(f - d, F.lit(0.0)).alias("forecast_lo"),
        (f + d).alias("forecast_hi"),
        d.alias("half_width"),
    )


def _rounded(df: DataFrame, model_type: str, attrs: DataFrame) -> DataFrame:
    out = df.join(attrs, "sku_id", "left")
    return out.select(
        "sku_id",
        "week_start",
        rnd("forecast", 2).alias("forecast"),
        rnd("forecast_lo", 2).alias("forecast_lo"),
        rnd("forecast_hi", 2).alias("forecast_hi"),
        F.lit(model_type).alias("model_type"),
        "category",
        "list_price",
    )


def last_known_attributes(weekly: DataFrame) -> DataFrame:
    """Per SKU, the last non-null category and list price by week."""
    return weekly.groupBy("sku_id").agg(
        last_valid("category", "week_start").alias("category"), last_valid("list_price", "week_start").alias("list_price")
    )


def last_row_attributes(weekly: DataFrame) -> DataFrame:
    """Per SKU, category and list price of its last weekly row, nulls included."""
    return weekly.groupBy("sku_id").agg(F.max_by(F.struct("category", "list_price"), "week_start").alias("a")).select(
        "sku_id", F.col("a.category").alias("category"), F.col("a.list_price").alias("list_price")
    )


def baseline_forward_forecast(weekly: DataFrame, horizon: int = baseline.HORIZON) -> DataFrame:
    """Delivered forecast from the seasonal baseline with the fixed band (2 dp after banding)."""
    banded = baseline.fixed_band(baseline.seasonal_naive(weekly, horizon))
    return _rounded(banded, BASELINE_LABEL, last_known_attributes(weekly))


def recursion_carry(weekly: DataFrame) -> list[str]:
    keep = ["season_encoded", "price_ratio", "stock_cover_weeks"]
    return [c for c in keep if c in weekly.columns] + sorted(c for c in weekly.columns if c.startswith("cat_"))


def model_forward_forecast(
    weekly: DataFrame, fitted: PipelineModel, half_width: float | None, horizon: int = baseline.HORIZON
) -> DataFrame:
    """Delivered forecast from the fitted model: recursion, residual band, 2 dp after banding."""
    rec = recursive_forecast(weekly, fitted, recursion_carry(weekly), horizon)
    banded = residual_band(rec.select("sku_id", "week_start", "forecast"), half_width)
    return _rounded(banded, MODEL_LABEL, last_row_attributes(weekly))
