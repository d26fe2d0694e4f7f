"""Reports without a SQL statement, checked against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import _close
from shelfcast.operators import risk as risk_ops
from shelfcast.plans import reports


def _rnd(x, n):
    return None if x is None else float(round(x * 10**n)) / 10**n


@pytest.fixture(scope="module")
def risk_rows(spark, mid_dir):
    return [r.asDict() for r in reports.risk_table(spark, mid_dir).collect()]


@pytest.fixture(scope="module")
def forecast_rows(spark, mid_dir):
    return [r.asDict() for r in reports.forward_forecast(spark, mid_dir).collect()]


def _requests(spark, folder):
    rows = spark.read.parquet(f"{folder}/sku_requests.parquet").collect()
    out, rejected = [], []
    for r in rows:
        sku = r["sku_id"]
        if sku is None:
            continue
        sku = sku.strip().upper()
        if sku == "":
            continue
        h = 8 if r["horizon_weeks"] is None else r["horizon_weeks"]
        (out if 1 <= h <= 26 else rejected).append((r["position"], sku, h))
    return out, rejected


def test_score_requests(spark, mid_dir, risk_rows, forecast_rows):
    accepted, rejected = _requests(spark, mid_dir)
    risk = {r["sku_id"]: r for r in risk_rows}
    fc = defaultdict(list)
    for r in forecast_rows:
        fc[r["sku_id"]].append(r)
    expected = {}
    for pos, sku, h in accepted:
        if sku not in risk and sku not in fc:
            continue
        rr = risk.get(sku, {})
        rows = sorted(fc.get(sku, []), key=lambda x: x["week_start"])
        expected[pos] = {
            "sku_id": sku,
            "horizon_weeks": h,
            "category": rr.get("category") or "Unknown",
            "stockout_risk": _rnd(rr.get("stockout_risk") or 0.0, 4),
            "quadrant": rr.get("quadrant") or "HEALTHY",
            "sales_at_risk": _rnd(rr.get("sales_at_risk") or 0.0, 2),
            "suggested_reorder_qty": rr.get("suggested_reorder_qty") or 0,
            "model_type": rows[0]["model_type"] if rows else "unknown",
            "forecast": [(x["week_start"], x["forecast"], x["forecast_lo"], x["forecast_hi"]) for x in rows[:h]],
        }
        expected[pos]["recommended_action"] = risk_ops.ACTIONS[expected[pos]["quadrant"]]
    got = {r["position"]: r for r in reports.score_requests(spark, mid_dir).collect()}
    assert set(got) == set(expected) and len(expected) > 0
    for pos, e in expected.items():
        g = got[pos]
        for k, v in e.items():
            if k == "forecast":
                assert [(f["week_start"], f["forecast"], f["forecast_lo"], f["forecast_hi"]) for f in g[k]] == v
            else:
                assert _close(g[k] if not isinstance(g[k], int) else float(g[k]), v if not isinstance(v, int) else float(v)), (pos, k)
    got_rejected = sorted((r["position"], r["sku_id"], r["horizon_weeks"]) for r in reports.rejected_requests(spark, mid_dir).collect())
    assert got_rejected == sorted(rejected)


def test_risk_summary(spark, mid_dir, risk_rows):
    s = reports.risk_summary(spark, mid_dir).first()
    counts = defaultdict(int)
    for r in risk_rows:
        counts[r["quadrant"]] += 1
    assert dict(s["quadrant_counts"]) == dict(counts)
    assert s["n_skus"] == len(risk_rows)
    assert s["reorder_count"] == counts["REORDER NOW"] and s["markdown_count"] == counts["MARKDOWN / CLEAR"]
    assert s["watch_count"] == counts["WATCH / VOLATILE"] and s["healthy_count"] == counts["HEALTHY"]
    total = sum(r["sales_at_risk"] for r in risk_rows if r["sales_at_risk"] is not None)
    assert s["total_sales_at_risk"] == pytest.approx(round(total, 2), abs=0.006)


def test_recursive_forecast_with_the_stand_in(spark, mid_dir):
    weekly = reports.weekly_features(spark, mid_dir).select("sku_id", "week_start", "units_sold").collect()
    hist = defaultdict(list)
    for r in weekly:
        hist[r["sku_id"]].append((r["week_start"], float(r["units_sold"])))
    expected = {}
    for sku, rows in hist.items():
        rows.sort()
        last = rows[-1][0]
        h = [u for _, u in rows][-8:]
        for step in range(1, 9):
            lag1 = h[-1] if h else None
            tail = h[-4:]
            mean4 = sum(tail) / len(tail) if tail else None
            p = 0.5 * lag1 + 0.5 * mean4 if lag1 is not None and mean4 is not None else 0.0
            p = max(p, 0.0)
            expected[(sku, last + dt.timedelta(days=7 * step))] = (step, p)
            h = (h + [p])[-8:]
    got = reports.recursive_forecast_report(spark, mid_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        step, p = expected[(r["sku_id"], r["week_start"])]
        assert r["step"] == step and math.isclose(r["forecast"], p, rel_tol=1e-9, abs_tol=1e-9)


def test_baseline_rows_of_the_summary(spark, mid_dir):
    oof = reports.baseline_backtest(spark, mid_dir).collect()
    folds = {r["fold"]: r for r in reports.rolling_folds(spark, mid_dir).collect()}
    per_fold = defaultdict(list)
    for r in oof:
        per_fold[r["fold"]].append((float(r["actual"]), r["baseline_forecast"]))
    summary = {(r["model"], r["fold"]): r for r in reports.backtest_summary(spark, mid_dir).collect()}
    metrics = []
    for fold, pairs in per_fold.items():
        den = sum(abs(a) for a, _ in pairs)
        wape = sum(abs(a - p) for a, p in pairs) / den if den else 0.0
        bias = sum(p - a for a, p in pairs) / len(pairs)
        mae = sum(abs(a - p) for a, p in pairs) / len(pairs)
        metrics.append((wape, bias, mae))
        row = summary[("seasonal_naive", fold)]
        assert row["n_test_rows"] == len(pairs)
        assert (row["test_start"], row["test_end"]) == (folds[fold]["test_start"], folds[fold]["test_end"])
        assert row["wape"] == pytest.approx(round(wape, 4), abs=1e-9)
        assert row["mae"] == pytest.approx(round(mae, 4), abs=1e-9)
    overall = summary[("seasonal_naive", 0)]
    if metrics:
        assert overall["wape"] == pytest.approx(round(sum(m[0] for m in metrics) / len(metrics), 4), abs=1e-9)
    else:
        assert overall["wape"] is None


def test_dq_report_gathers_every_check(spark, mid_dir):
    report = reports.dq_report(spark, mid_dir)
    rows = report.collect()
    by_check = defaultdict(list)
    for r in rows:
        by_check[r["check_name"]].append(r)
    nulls = reports.dq_nulls(spark, mid_dir).collect()
    assert len(by_check["nulls"]) == len(nulls) + 1  # plus the feature table's total
    orphans = reports.dq_orphans(spark, mid_dir).collect()
    assert sorted(r["value"] for r in by_check["orphan"]) == sorted(r["sku_id"] for r in orphans)
    labels = reports.dq_labels(spark, mid_dir).first()["category_labels"]
    assert sorted(r["value"] for r in by_check["category_label"]) == sorted(labels)
    assert len(by_check["profile_type"]) == 32 and len(by_check["profile_nulls"]) == 32
    assert {r["table_name"] for r in by_check["rows"]} == {"sales", "sku_master", "calendar", "inventory", "weekly_features"}
    dates = {r["table_name"]: r for r in reports.dq_date_range(spark, mid_dir).collect()}
    got = {r["table_name"]: r["value"] for r in by_check["min_date"]}
    assert got["sales"] == dates["sales"]["min_date"].isoformat()


def test_evidence_round_trip(spark, mid_dir):
    ev = reports.backtest_evidence_report(spark, mid_dir).first()
    summary = [r for r in reports.backtest_summary(spark, mid_dir).collect() if r["fold"] > 0]
    base = sorted((r for r in summary if r["model"] == "seasonal_naive"), key=lambda r: r["fold"])
    assert [f["fold"] for f in ev["baseline_folds"]] == [r["fold"] for r in base]
    assert [f["wape"] for f in ev["baseline_folds"]] == [r["wape"] for r in base]
    sel = reports.select_model(spark, mid_dir).first()
    assert (ev["model_type"], ev["wape_baseline"]) == (sel["model_type"], sel["wape_baseline"])
    assert (ev["n_splits"], ev["test_size_weeks"], ev["horizon_weeks"]) == (5, 4, 8)


def test_accuracy_record_parts(spark, mid_dir):
    rec = reports.accuracy_record_report(spark, mid_dir).first()
    weekly = reports.weekly_features(spark, mid_dir)
    assert rec["data_end_date"] == weekly.agg(F.max("week_start")).first()[0]
    assert rec["n_skus"] == weekly.select("sku_id").distinct().count()
    assert rec["forecast_start"] <= rec["forecast_end"]
    sel = reports.select_model(spark, mid_dir).first()
    assert rec["wape_baseline"] == sel["wape_baseline"]


def _quantile(values: list[float], q: float) -> float | None:
    if not values:
        return None
    v = sorted(values)
    pos = (len(v) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] if lo == hi else v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_band_coverage(spark, small_dir):
    oof = reports.model_backtest(spark, small_dir).collect()
    errors = defaultdict(list)
    for r in oof:
        errors[r["fold"]].append(abs(r["prediction"] - r["units_sold"]))
    every = [e for es in errors.values() for e in es]
    got = {r["fold"]: r for r in reports.band_coverage(spark, small_dir).collect()}
    assert set(got) == set(errors) | {0}
    for fold in got:
        own = every if fold == 0 else errors[fold]
        width = _quantile(every if fold == 0 else [e for f, es in errors.items() if f != fold for e in es], 0.9)
        r = got[fold]
        assert r["n_rows"] == len(own)
        if width is None:
            assert r["half_width"] is None and r["covered_share"] is None
            continue
        assert r["half_width"] == pytest.approx(width, rel=1e-9, abs=1e-9)
        assert r["covered_share"] == pytest.approx(sum(e <= r["half_width"] for e in own) / len(own))
    n = len(every)
    assert got[0]["covered_share"] >= (math.floor((n - 1) * 0.9) + 1) / n  # every value up to the interpolated quantile


def test_backtest_by_category_baseline_half_equals_forecast_metrics(spark, mid_dir):
    both = reports.backtest_by_category(spark, mid_dir)
    base = {(r["fold"], r["category"]): r for r in both.where(F.col("model") == "seasonal_naive").collect()}
    metrics = {(r["fold"], r["category"]): r for r in reports.forecast_metrics(spark, mid_dir).collect()}
    assert set(base) == set(metrics) and base
    for k, m in metrics.items():
        b = base[k]
        assert b["n_rows"] == m["n_rows"]
        for c in ("wape", "bias", "mae"):
            assert b[c] == pytest.approx(m[c], rel=1e-12, abs=1e-12)
    model_rows = both.where(F.col("model") == "gbt").groupBy("fold").agg(F.sum("n_rows").alias("n")).collect()
    oof = {r["fold"]: r["n"] for r in reports.model_backtest(spark, mid_dir).groupBy("fold").agg(F.count("*").alias("n")).collect()}
    assert {r["fold"]: r["n"] for r in model_rows} == oof
