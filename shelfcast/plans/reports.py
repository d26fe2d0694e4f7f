"""Report tables over a folder of raw extracts, one function per report.

Each function takes a Spark session and the folder holding the raw tables
(``sales_daily``, ``sku_master``, ``retail_calendar``, ``inventory_snapshots``
and the small lookup tables) and returns a DataFrame.  Stage results that
several reports share (weekly features, backtests, the stored forecast, the
risk table) are computed once per session and folder and checkpointed to the
shared checkpoint folder, so asking for many reports does not recompute the
pipeline; :func:`clear_stage_cache` forgets them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import (
    alerts,
    baseline,
    calendar,
    changes,
    cleaning,
    enrich,
    features,
    forecast as fc,
    horizon,
    launches,
    model as gbt,
    monitoring,
    planning,
    quality,
    readout,
    replenishment,
    requests as req,
    risk,
)
from shelfcast.operators.common import checkpoint_dir, cut_lineage
from shelfcast.operators.recursion import recursive_forecast, stand_in_predictor
from shelfcast.plans import feature_build
from shelfcast.plans.forecast_run import run_forecast
from shelfcast.plans.planning_run import export_list, run_planning
from shelfcast.plans.repair_log import run_repair_log
from shelfcast.plans.risk_run import run_risk
from shelfcast.sources import schemas
from shelfcast.sources.artifacts import write_artifact
from shelfcast.sources.extracts import Extracts, extract_summary, list_files, read_extracts, read_sales, read_table
from shelfcast.sources.history import read_accuracy, write_evidence
from shelfcast.streaming.stock_latest import latest_stock

_STAGES: dict[tuple, object] = {}


def clear_stage_cache() -> None:
    _STAGES.clear()


def _stage(spark: SparkSession, folder: str, name: str, build):
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), list_files(spark, folder), name)
    if key not in _STAGES:
        _STAGES[key] = build()
    return _STAGES[key]


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- shared stages

def _extracts(spark: SparkSession, folder: str) -> Extracts:
    return read_extracts(spark, folder)


def _clean(spark: SparkSession, folder: str) -> feature_build.CleanTables:
    return feature_build.clean_extracts(_extracts(spark, folder))


def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly features (32 columns), materialised once."""
    return _stage(spark, folder, "weekly", lambda: cut_lineage(feature_build.weekly_features(_extracts(spark, folder))))


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly features with category indicators, materialised once."""
    return _stage(
        spark, folder, "wide", lambda: cut_lineage(feature_build.weekly_features_with_dummies(_weekly(spark, folder)))
    )


def _folds(spark: SparkSession, folder: str) -> list[baseline.Fold]:
    return _stage(spark, folder, "folds", lambda: baseline.fold_plan(baseline.distinct_weeks(_weekly(spark, folder))))


def _baseline_oof(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(
        spark, folder, "baseline_oof",
        lambda: cut_lineage(baseline.baseline_backtest(_weekly(spark, folder), _folds(spark, folder))),
    )


def _fold_models(spark: SparkSession, folder: str) -> dict:
    return _stage(spark, folder, "fold_models", lambda: fc.fit_folds(_wide(spark, folder), _folds(spark, folder)))


def _model_oof(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(
        spark, folder, "model_oof",
        lambda: cut_lineage(fc.model_backtest(_wide(spark, folder), _folds(spark, folder), _fold_models(spark, folder))),
    )


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(
        spark, folder, "summary",
        lambda: cut_lineage(fc.backtest_summary(_model_oof(spark, folder), _baseline_oof(spark, folder), _folds(spark, folder))),
    )


def _fitted(spark: SparkSession, folder: str):
    return _stage(spark, folder, "fitted", lambda: gbt.train_model(_wide(spark, folder)))


def _fit_all(spark: SparkSession, folder: str) -> None:
    """The folds' models and the one on all history, side by side if there are not too many rows."""
    if gbt.fits_at_once(_wide(spark, folder).count()) > 1:
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda fit: fit(spark, folder), (_fold_models, _fitted)))


def _baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline branch of the delivered forecast, as stored."""
    return _stage(
        spark, folder, "baseline_forecast", lambda: cut_lineage(fc.baseline_forward_forecast(_weekly(spark, folder)))
    )


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "latest", lambda: cut_lineage(risk.latest_inventory(_weekly(spark, folder))))


def _windows(spark: SparkSession, folder: str) -> DataFrame:
    f = _baseline_forecast(spark, folder)
    h = risk.forecast_horizon(f).first()["horizon_weeks"]
    return risk.demand_windows(f, _latest(spark, folder), int(h))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(
        spark, folder, "scored", lambda: cut_lineage(risk.score_all(_latest(spark, folder), _windows(spark, folder)))
    )


def _risk(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(
        spark, folder, "risk",
        lambda: cut_lineage(risk.risk_table(_latest(spark, folder), _baseline_forecast(spark, folder))),
    ).orderBy(F.col("value_at_stake").desc_nulls_last(), "sku_id")


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    return planning.filter_risk(_risk(spark, folder))


def _requests(spark: SparkSession, folder: str):
    return req.prepare_requests(read_table(spark, folder, "sku_requests", schemas.SKU_REQUESTS))


def _export(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """``df``, after its CSV copy for planners is written."""
    export_list(df, name, scratch_dir(spark, name))
    return df


# ---------------------------------------------------------------- sources and jobs

def read_extracts_report(spark: SparkSession, folder: str) -> DataFrame:
    return extract_summary(_extracts(spark, folder))


def feature_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_build.run_feature_build(spark, folder, scratch_dir(spark, "feature_build"))


def forecast_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_forecast(_wide(spark, folder), scratch_dir(spark, "forecast_run")).forecast


def risk_run_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "risk_run")
    stored = write_artifact(_baseline_forecast(spark, folder), out, "forecast")
    return run_risk(_weekly(spark, folder), stored, out).table


def default_run_at(weekly: DataFrame) -> datetime:
    """A reproducible run time: midnight of the Monday after the last data week."""
    last = weekly.agg(F.max("week_start")).first()[0]
    return datetime.combine(last + timedelta(days=7), datetime.min.time())


def accuracy_record_report(spark: SparkSession, folder: str) -> DataFrame:
    weekly = _wide(spark, folder)
    forecast = _stage(spark, folder, "run_forecast", lambda: run_forecast(weekly, None))
    rr = run_risk(_weekly(spark, folder), forecast.forecast, None)
    return monitoring.accuracy_record(default_run_at(weekly), forecast.forecast, weekly, forecast.selection, rr.table)


def accuracy_history_read(spark: SparkSession, folder: str) -> DataFrame:
    return read_accuracy(spark, f"{folder.rstrip('/')}/accuracy_tracking.parquet")


def accuracy_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.accuracy_trend(accuracy_history_read(spark, folder))


def model_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    wide = _wide(spark, folder)
    fitted = _fitted(spark, folder)
    path = f"{scratch_dir(spark, 'model_store')}/demand_model"
    gbt.save_model(fitted, path)
    reloaded = gbt.load_model(path)
    before = gbt.predict_model(fitted, wide).select("sku_id", "week_start", F.col("prediction").alias("prediction_before"))
    after = gbt.predict_model(reloaded, wide).select("sku_id", "week_start", F.col("prediction").alias("prediction_after"))
    return before.join(after, ["sku_id", "week_start"])


def backtest_evidence_report(spark: SparkSession, folder: str) -> DataFrame:
    ev = monitoring.backtest_evidence(fc.select_model(_summary(spark, folder)), _summary(spark, folder))
    return write_evidence(ev, f"{scratch_dir(spark, 'evidence')}/backtest_evidence.json")


# ---------------------------------------------------------------- data quality

def dq_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_nulls(_extracts(spark, folder))


def dq_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_duplicates(_extracts(spark, folder))


def dq_negatives(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_negatives(_extracts(spark, folder))


def dq_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_date_range(_extracts(spark, folder))


def dq_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_labels(_extracts(spark, folder).sku_master)


def dq_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_orphans(_extracts(spark, folder))


def dq_output_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_output_profile(_weekly(spark, folder), features.WEEKLY_COLUMNS + features.FEATURE_COLUMNS)


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """The long quality report, written (overwriting) and returned as stored."""
    report = quality.dq_report(_extracts(spark, folder), dq_output_profile(spark, folder))
    return write_artifact(report, scratch_dir(spark, "dq_report"), "dq_report", csv_copy=False)


def dq_approx_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_approx_profile(read_sales(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_profile(read_sales(spark, folder, with_export_time=True))


# ---------------------------------------------------------------- cleaning and calendar

def dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_sales(_extracts(spark, folder).sales)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(read_sales(spark, folder))


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    ex = _extracts(spark, folder)
    return cleaning.normalize_labels(ex.sku_master, ex.calendar)


def clean_sku_master(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sku_master(read_table(spark, folder, "sku_master", schemas.SKU_MASTER, with_ordinal=True))


def clean_calendar(spark: SparkSession, folder: str) -> DataFrame:
    days = read_table(spark, folder, "retail_calendar", schemas.RETAIL_CALENDAR, with_ordinal=True)
    return cleaning.clean_calendar(days).drop("ordinal")


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_inventory(read_table(spark, folder, "inventory_snapshots", schemas.INVENTORY_SNAPSHOTS))


def repair_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that cleaning changed and every row it dropped, as stored."""
    return run_repair_log(spark, folder, scratch_dir(spark, "repair_log"))


def tag_calendar(spark: SparkSession, folder: str) -> DataFrame:
    holidays = read_table(spark, folder, "holiday_dates", schemas.HOLIDAY_DATES)
    return calendar.tag_calendar(_extracts(spark, folder).sales, holidays)


def tag_promotions(spark: SparkSession, folder: str) -> DataFrame:
    windows = read_table(spark, folder, "promo_windows", schemas.PROMO_WINDOWS)
    return calendar.tag_promotions(_extracts(spark, folder).calendar, windows)


def weekly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.weekly_snapshot(_clean(spark, folder).inventory)


def enrich_daily(spark: SparkSession, folder: str) -> DataFrame:
    return feature_build.enriched_daily(_clean(spark, folder))


def weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return feature_build.weekly_demand(_clean(spark, folder))


# ---------------------------------------------------------------- features

def _feature_view(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return _weekly(spark, folder).select("sku_id", "week_start", *cols)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_view(spark, folder, ["lag_1w", "lag_2w", "lag_4w", "lag_52w"])


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_view(spark, folder, ["roll_mean_4w", "roll_std_4w", "roll_mean_8w"])


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_view(spark, folder, ["week_of_year", "month", "is_q4"])


def season_code(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_view(spark, folder, ["season_encoded"])


def price_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_view(spark, folder, ["price_ratio"])


def stock_features(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_view(spark, folder, ["available_stock", "stock_cover_weeks"])


def sku_age(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_view(spark, folder, ["sku_age_weeks"])


def category_dummies(spark: SparkSession, folder: str) -> DataFrame:
    weekly = _weekly(spark, folder)
    return features.category_dummies_long(weekly, features.category_labels(weekly))


def weekly_features(spark: SparkSession, folder: str) -> DataFrame:
    return _weekly(spark, folder)


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    weekly = _weekly(spark, folder)
    return gbt.impute_features(weekly, features.MODEL_INPUTS).select("sku_id", "week_start", *features.MODEL_INPUTS)


# ---------------------------------------------------------------- forecasting

def seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    return baseline.seasonal_naive(_weekly(spark, folder))


def fixed_band(spark: SparkSession, folder: str) -> DataFrame:
    return baseline.fixed_band(baseline.seasonal_naive(_weekly(spark, folder)))


def forward_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _baseline_forecast(spark, folder)


def rolling_folds(spark: SparkSession, folder: str) -> DataFrame:
    return baseline.rolling_folds(_weekly(spark, folder))


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _baseline_oof(spark, folder)


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    oof = _baseline_oof(spark, folder).join(_latest(spark, folder).select("sku_id", "category"), "sku_id", "left")
    out = baseline.forecast_metrics(oof, "actual", "baseline_forecast", ["fold", "category"])
    return out.select(F.col("fold").cast("int"), "category", "n_rows", "wape", "bias", "mae")


def backtest_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """WAPE, bias and MAE of both models per fold and category, to see where the model wins.

    Categories come from each SKU's latest known category; a null category is
    its own group.  Both backtests are stacked and measured in one aggregation.
    """
    cats = _latest(spark, folder).select("sku_id", "category")
    preds = _model_oof(spark, folder).select(
        F.lit(fc.MODEL_LABEL).alias("model"), "fold", "sku_id", F.col("units_sold").alias("a"), F.col("prediction").alias("p")
    ).unionByName(
        _baseline_oof(spark, folder).select(
            F.lit(fc.BASELINE_LABEL).alias("model"), "fold", "sku_id", F.col("actual").alias("a"), F.col("baseline_forecast").alias("p")
        )
    )
    out = baseline.forecast_metrics(preds.join(cats, "sku_id", "left"), "a", "p", ["model", "fold", "category"])
    return out.select("model", F.col("fold").cast("int"), "category", "n_rows", "wape", "bias", "mae")


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    return gbt.feature_importance(_fitted(spark, folder))


def predict_model(spark: SparkSession, folder: str) -> DataFrame:
    return gbt.predict_model(_fitted(spark, folder), _wide(spark, folder))


def model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _model_oof(spark, folder)


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    return fc.select_model(_summary(spark, folder))


def _model_recursion(spark: SparkSession, folder: str) -> DataFrame:
    wide = _wide(spark, folder)
    return _stage(
        spark, folder, "model_recursion",
        lambda: recursive_forecast(wide, _fitted(spark, folder), fc.recursion_carry(wide)),
    )


def residual_band(spark: SparkSession, folder: str) -> DataFrame:
    _fit_all(spark, folder)
    d = fc.residual_half_width(_model_oof(spark, folder))
    return fc.residual_band(_model_recursion(spark, folder).select("sku_id", "week_start", "forecast"), d)


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return fc.band_coverage(_model_oof(spark, folder))


def residual_band_approx(spark: SparkSession, folder: str) -> DataFrame:
    return fc.residual_band_approx(_model_oof(spark, folder))


def recursive_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    weekly = _weekly(spark, folder)
    return recursive_forecast(weekly, stand_in_predictor(), fc.recursion_carry(weekly))


def model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    _fit_all(spark, folder)
    wide = _wide(spark, folder)
    d = fc.residual_half_width(_model_oof(spark, folder))
    banded = fc.residual_band(_model_recursion(spark, folder).select("sku_id", "week_start", "forecast"), d)
    return fc._rounded(banded, fc.MODEL_LABEL, fc.last_row_attributes(wide))


def horizon_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the forecast as delivered, each prediction feeding the next, against the seasonal baseline."""
    wide, folds = _wide(spark, folder), _folds(spark, folder)
    forecasts = horizon.fold_forecasts(wide, folds, _fold_models(spark, folder), fc.recursion_carry(wide))
    return horizon.horizon_backtest(forecasts, _baseline_oof(spark, folder), folds)


def promo_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The model's forecast with the coming promotions and holidays, beside the one that assumes none."""
    wide = _wide(spark, folder)
    ends = wide.groupBy("sku_id").agg(F.max("week_start").alias("last")).agg(F.min("last"), F.max("last")).first()
    first, last = (end + timedelta(days=7 * weeks) for end, weeks in zip(ends, (1, baseline.HORIZON), strict=True))
    windows = read_table(spark, folder, "promo_windows", schemas.PROMO_WINDOWS)
    holidays = read_table(spark, folder, "holiday_dates", schemas.HOLIDAY_DATES)
    events = calendar.event_weeks(windows, holidays, first, last)
    return horizon.promo_forecast(wide, _fitted(spark, folder), fc.recursion_carry(wide), events)


def cold_start_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of the SKUs launched within the last year, from their category's season."""
    return launches.cold_start_forecast(_weekly(spark, folder), clean_sku_master(spark, folder))


# ---------------------------------------------------------------- risk

def latest_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder)


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return risk.forecast_horizon(_baseline_forecast(spark, folder))


def demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _windows(spark, folder)


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "sku_id", "avg_weekly_demand", "projected_stock", "stockout_cover_weeks", "overstock_cover_weeks",
        "stockout_risk", "overstock_risk",
    )


def risk_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("sku_id", "quadrant", "recommended_action")


def financial_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "sku_id", "shortfall_units", "excess_units", "sales_at_risk", "locked_capital", "value_at_stake"
    )


def reorder_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("sku_id", "suggested_reorder_qty")


def risk_table(spark: SparkSession, folder: str) -> DataFrame:
    return _risk(spark, folder)


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_summary(_risk(spark, folder))


def filter_risk(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stock that the risk scores rest on beside the newest snapshot of every SKU."""
    snapshots = read_table(spark, folder, "inventory_snapshots", schemas.INVENTORY_SNAPSHOTS)
    return changes.stock_reconciliation(_latest(spark, folder), latest_stock(snapshots))


def alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the SKUs that ran out of stock in each fold's test weeks had been flagged before."""
    snapshots = read_table(spark, folder, "inventory_snapshots", schemas.INVENTORY_SNAPSHOTS)
    return alerts.alert_backtest(_weekly(spark, folder), snapshots, _folds(spark, folder))


def stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every SKU's stock week by week over the forecast."""
    return replenishment.stock_projection(_risk(spark, folder), _baseline_forecast(spark, folder))


def reorder_point_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every SKU's reorder point against the demand of its past lead times."""
    return replenishment.reorder_point_review(_weekly(spark, folder), _latest(spark, folder))


def threshold_study(spark: SparkSession, folder: str) -> DataFrame:
    return readout.threshold_study(_scored(spark, folder))


# ---------------------------------------------------------------- planning views

def executive_readout(spark: SparkSession, folder: str) -> DataFrame:
    last = _weekly(spark, folder).agg(F.max("week_start")).first()[0]
    return readout.executive_readout(_risk(spark, folder), _baseline_forecast(spark, folder), last)


def demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    return planning.demand_trend(_weekly(spark, folder))


def priority_actions(spark: SparkSession, folder: str) -> DataFrame:
    return _export(planning.priority_actions(_filtered(spark, folder)), spark, "priority_actions")


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _export(planning.reorder_plan(_filtered(spark, folder)), spark, "reorder_plan")


def reorder_totals(spark: SparkSession, folder: str) -> DataFrame:
    return planning.reorder_totals(planning.reorder_plan(_filtered(spark, folder)))


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return planning.stockout_alerts(_filtered(spark, folder), planning.demand_trend(_weekly(spark, folder)))


def stockout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _export(_alerts(spark, folder), spark, "stockout_alerts")


def alerts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return planning.alerts_by_category(_alerts(spark, folder))


def alert_totals(spark: SparkSession, folder: str) -> DataFrame:
    return planning.alert_totals(_alerts(spark, folder))


def markdown_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _export(planning.markdown_plan(_filtered(spark, folder)), spark, "markdown_plan")


def markdown_totals(spark: SparkSession, folder: str) -> DataFrame:
    return planning.markdown_totals(planning.markdown_plan(_filtered(spark, folder)))


def export_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the four exported planning lists, read back from their files."""
    return run_planning(_weekly(spark, folder), risk_run_job(spark, folder), scratch_dir(spark, "planning_run"))


def revenue_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return planning.revenue_kpi(_weekly(spark, folder))


def inventory_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return planning.inventory_kpi(_weekly(spark, folder))


def exposure_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return planning.exposure_kpi(_risk(spark, folder))


def revenue_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return planning.revenue_outlook(_weekly(spark, folder), _baseline_forecast(spark, folder))


def sku_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return planning.sku_timeline(_weekly(spark, folder), _baseline_forecast(spark, folder))


def sku_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return planning.sku_catalog(_risk(spark, folder))


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = _requests(spark, folder)
    return req.score_requests(accepted, _risk(spark, folder), _baseline_forecast(spark, folder))


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    _, rejected = _requests(spark, folder)
    return rejected


def unknown_requests(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = _requests(spark, folder)
    return req.unknown_requests(accepted, _risk(spark, folder), _baseline_forecast(spark, folder))
