"""The boosted-tree demand model: fit, scoring, store and reload, backtest rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shelfcast.operators import features, forecast as fc, model as gbt
from shelfcast.plans import reports


@pytest.fixture(scope="module")
def wide(spark, small_dir):
    return reports._wide(spark, small_dir)


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return reports._fitted(spark, small_dir)


def test_importances_cover_every_input(spark, small_dir, wide):
    imp = reports.train_model(spark, small_dir).collect()
    names = [r["feature"] for r in imp]
    assert names == features.model_input_columns(wide)
    assert "lag_52w" not in names
    assert all(r["importance"] >= 0 for r in imp)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)


def test_reload_gives_identical_predictions(spark, small_dir):
    rows = reports.model_store_reload(spark, small_dir)
    assert rows.count() > 0
    assert rows.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_loading_a_missing_model_fails(tmp_path):
    with pytest.raises(Exception):
        gbt.load_model(f"{tmp_path}/nothing")


def test_model_backtest_rows_follow_the_folds(spark, small_dir, wide):
    oof = reports.model_backtest(spark, small_dir)
    folds = {f.fold: f for f in reports._folds(spark, small_dir) if f.model_ok}
    got = oof.groupBy("fold").agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"), F.count("*").alias("n")).collect()
    for r in got:
        f = folds[r["fold"]]
        assert f.test_start <= r["a"] and r["b"] <= f.test_end
        expected = wide.where((F.col("week_start") >= f.test_start) & (F.col("week_start") <= f.test_end)).count()
        assert r["n"] == expected
    assert oof.where(F.col("prediction") < 0).count() == 0


def test_model_forecast_band_is_ordered(spark, small_dir, wide):
    out = reports.model_forecast(spark, small_dir)
    n_skus = wide.select("sku_id").distinct().count()
    assert out.count() == 8 * n_skus
    bad = out.where(~((F.col("forecast_lo") >= 0) & (F.col("forecast_lo") <= F.col("forecast")) & (F.col("forecast") <= F.col("forecast_hi"))))
    assert bad.count() == 0
    assert out.select(F.round(F.col("forecast_hi") - F.col("forecast"), 1)).distinct().count() <= 2
    assert {r[0] for r in out.select("model_type").distinct().collect()} == {fc.MODEL_LABEL}


def test_training_on_many_rows_keeps_tasks_and_memory_bounded():
    assert [gbt.partition_count(n) for n in (0, 50_000, 50_001, 1_200_000)] == [1, 1, 2, 24]
    # Ten times the rows are not ten times the partitions: every tree level shuffles between all of them.
    assert gbt.partition_count(2_000_000) == gbt.partition_count(20_000_000) == 24
    assert gbt.partition_count(120_000_000) == 120
    assert gbt.fits_at_once(2_000_000) >= 6
    assert gbt.fits_at_once(20_000_000) == 2
    assert gbt.fits_at_once(120_000_000) == 1
