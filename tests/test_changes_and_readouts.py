"""Comparisons of stored tables and summaries for managers, on made-up rows and against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import readout
from shelfcast.operators.changes import refresh_changes, stock_reconciliation
from shelfcast.operators.risk import MARKDOWN, REORDER, WATCH
from shelfcast.plans import reports
from shelfcast.sources import schemas
from shelfcast.streaming.stock_latest import run_latest_stock_stream


def risk_rows(spark, rows):
    names = [f.name for f in schemas.RISK_SCORES]
    return spark.createDataFrame([tuple({"sku_id": s, "quadrant": q, "value_at_stake": v}.get(n) for n in names) for s, q, v in rows], schemas.RISK_SCORES)


def test_stock_is_reconciled_with_the_stream(spark, tmp_path):
    day = dt.date(2024, 6, 3)
    late, early = [("a ", day, 5, 1), ("b", day, 9, 0), ("b", day, 9, 0), ("new", day, 4, None)], [("a", day - dt.timedelta(7), 8, 8), ("b", day - dt.timedelta(9), 1, 1)]
    for name, rows in (("1", late), ("2", early), ("3", late)):
        full = [(d, s, on_hand, on_order, None, None) for s, d, on_hand, on_order in rows]
        spark.createDataFrame(full, "date date, sku_id string, on_hand_units long, on_order_units long, lead_time_days long, reorder_point long").write.parquet(f"{tmp_path}/in/{name}.parquet")
        (tmp_path / "landed").mkdir(exist_ok=True)
        for part in (tmp_path / "in" / f"{name}.parquet").glob("part-*"):
            part.rename(tmp_path / "landed" / f"{name}-{part.name}")
    latest = run_latest_stock_stream(spark, f"{tmp_path}/landed", f"{tmp_path}/table", f"{tmp_path}/progress", 1)
    scored = spark.createDataFrame([("a", 5, 1), ("b", 1, 1), ("lost", None, 2)], "sku_id string, on_hand_units long, on_order_units long")
    got = {r.sku_id: (r.status, r.scored_on_hand, r.latest_on_hand, r.snapshot_date, r.on_hand_change) for r in stock_reconciliation(scored, latest).collect()}
    assert got == {"a": ("same", 5, 5, day, 0), "b": ("stale", 1, 9, day, 8), "new": ("unscored", None, 4, day, None), "lost": ("no snapshot", None, None, None, None)}


def test_readout_equals_brute_force(spark, small_dir):
    risk, forecast = reports.risk_table(spark, small_dir), reports.forward_forecast(spark, small_dir)
    last = reports.weekly_features(spark, small_dir).agg(F.max("week_start")).first()[0]
    got = {(r.scope, r.category): r for r in reports.executive_readout(spark, small_dir).collect()}
    revenue: dict = {}
    for r in forecast.where(F.col("week_start") > last).collect():
        revenue[r.sku_id] = revenue.get(r.sku_id, 0) + r.forecast * (r.list_price or 0)
    rows = risk.collect()
    assert got.keys() == {("portfolio", None)} | {("category", r.category) for r in rows} and ("category", None) in got
    for (scope, category), r in got.items():
        own = [x for x in rows if scope == "portfolio" or x.category == category]
        reorder, markdown = ([x for x in own if x.quadrant == q] for q in (REORDER, MARKDOWN))
        sums = (
            sum(revenue.get(x.sku_id, 0) for x in own), sum(x.sales_at_risk or 0 for x in reorder), sum(x.suggested_reorder_qty * (x.unit_cost or 0) for x in reorder),
            sum(x.locked_capital or 0 for x in markdown), sum(x.excess_units or 0 for x in markdown),
        )
        assert (r.n_skus, r.reorder_skus, r.markdown_skus) == (len(own), len(reorder), len(markdown))
        assert (r.forecast_revenue, r.sales_at_risk, r.po_value, r.locked_capital, r.excess_units) == pytest.approx(sums)
        best = sorted(own, key=lambda x: (x.value_at_stake is None, -(x.value_at_stake or 0), x.sku_id))[:5]
        assert r.top_skus == [x.sku_id for x in best]


def test_thresholds(spark, small_dir):
    rows = reports.threshold_study(spark, small_dir).collect()
    risk = reports.risk_table(spark, small_dir).collect()
    by_pct = {p: {r.quadrant: r for r in rows if r.threshold_pct == p} for p in range(10, 100, 10)}
    assert len(rows) == 36 and all(sum(r.n_skus for r in q.values()) == len(risk) for q in by_pct.values())
    for quadrant, r in by_pct[50].items():
        own = [x for x in risk if x.quadrant == quadrant]
        assert (r.n_skus, r.reorder_units) == (len(own), sum(x.suggested_reorder_qty for x in own))
        assert (r.sales_at_risk, r.locked_capital) == pytest.approx((sum(x.sales_at_risk or 0 for x in own), sum(x.locked_capital or 0 for x in own)))
    high = [by_pct[p][REORDER].n_skus + by_pct[p][WATCH].n_skus for p in sorted(by_pct)]
    assert high == sorted(high, reverse=True)
    assert readout.threshold_study(reports._scored(spark, small_dir).limit(0)).count() == 36
