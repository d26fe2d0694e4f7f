"""Physical plans of the main reports: all work stays in the JVM, and windows are partitioned.

Python evaluation nodes would leave code generation and ship rows to Python
workers; a window without a partition key would gather a whole table into one
task. The only unpartitioned window allowed is the one over per-file row
counts (one row per input file) that gives master and calendar rows their
position in file order.
"""

from __future__ import annotations

import json

import pytest

from shelfcast.operators import cleaning
from shelfcast.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    "weekly_features", "enrich_daily", "dq_output_profile", "baseline_backtest", "forward_forecast", "risk_table",
    "reorder_plan", "stockout_alerts", "score_requests", "sku_timeline", "revenue_outlook", "demand_trend",
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _windows(df) -> list[dict]:
    """Window nodes of the optimized logical plan, with their partition keys and output names."""
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    out = []
    for n in nodes:
        if n["class"].endswith(".Window"):
            names = [e[0].get("name") for e in n["windowExpressions"] if e and e[0].get("class", "").endswith("Alias")]
            out.append({"partitioned": bool(n["partitionSpec"]), "outputs": names})
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_plan_stays_in_the_jvm_and_windows_are_partitioned(spark, small_dir, name):
    df = getattr(reports, name)(spark, small_dir)
    plan = _plan(df)
    for node in PYTHON_NODES:
        assert node not in plan
    for w in _windows(df):
        assert w["partitioned"] or w["outputs"] == ["_off"], f"unpartitioned window computing {w['outputs']}"


def test_the_window_check_sees_unpartitioned_windows(spark, small_dir):
    master = reports.clean_sku_master(spark, small_dir)
    assert {"partitioned": False, "outputs": ["_off"]} in _windows(master)
    enriched = reports.enrich_daily(spark, small_dir)
    assert any(w["partitioned"] for w in _windows(enriched))


def test_cleaned_sales_need_one_shuffle_up_to_their_weekly_sums(spark):
    schema = "date date, sku_id string, units_sold double, revenue double, unit_price double, promo_flag int"
    sales = spark.createDataFrame([], schema)
    sums = cleaning.clean_sales_by_week(sales.repartition(3).where("units_sold > 0")).groupBy("sku_id", "week_start").count()
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 1


def test_weekly_demand_reads_the_sales_once(spark, small_dir):
    plan = reports.weekly_demand(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet [date#" in line and ",sku_id#" in line]
    assert sum("on_hand_units#" not in line for line in scans) == 1
