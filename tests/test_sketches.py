"""Sketch-based profiles stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.functions.columns import monday
from shelfcast.plans import reports
from shelfcast.sources.extracts import read_sales


def _rank_ok(values: list[float], v: float, q: float, tol: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    target = q * n
    return below - tol * n <= target <= upto + tol * n


def test_approx_profile_within_bounds(spark, mid_dir):
    approx = {r["week_start"]: r for r in reports.dq_approx_profile(spark, mid_dir).collect()}
    sales = read_sales(spark, mid_dir).withColumn("week_start", monday("date"))
    exact = sales.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sku_id").alias("skus"),
        F.collect_list("units_sold").alias("units"),
    ).collect()
    assert len(exact) == len(approx)
    for e in exact:
        a = approx[e["week_start"]]
        assert a["rows"] == e["rows"]
        assert abs(a["approx_skus"] - e["skus"]) <= 0.05 * e["skus"]
        units = [u for u in e["units"] if u is not None]
        if not units:
            assert a["units_p50"] is None and a["units_p95"] is None
            continue
        assert _rank_ok(units, a["units_p50"], 0.5, 0.01)
        assert _rank_ok(units, a["units_p95"], 0.95, 0.01)


def test_approx_band_within_bounds(spark, small_dir):
    row = reports.residual_band_approx(spark, small_dir).first()
    oof = reports.model_backtest(spark, small_dir)
    residuals = [r[0] for r in oof.select(F.abs(F.col("prediction") - F.col("units_sold"))).collect()]
    assert row["n_residuals"] == len(residuals)
    assert _rank_ok(residuals, row["half_width"], 0.9, 0.005)
    exact = oof.agg(F.percentile(F.abs(F.col("prediction") - F.col("units_sold")), 0.9)).first()[0]
    assert abs(row["exact_half_width"] - exact) <= 1e-9 * max(1.0, abs(exact))
