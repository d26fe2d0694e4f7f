"""Repair log, warnings, launches and stock over time against plain Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from shelfcast.operators import launches, repairs, replenishment, risk
from shelfcast.operators.baseline import distinct_weeks, fold_plan
from shelfcast.plans import feature_build, reports
from shelfcast.sources import schemas
from shelfcast.sources.extracts import Extracts, read_extracts

WEEK = dt.timedelta(days=7)
MONDAY = dt.date(2024, 1, 1)


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def close(got: dict, want: dict):
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == (pytest.approx(b) if isinstance(b, float) else b), (key, got[key], values)


def made_up_extracts(spark) -> Extracts:
    """Made-up rows with one fault each."""
    day = MONDAY
    sales = [(day, " a", 2.7, 10.0, -5.0, None)] + 3 * [(day, "b", None, None, 2.0, 1)] + [(None, "b", 1.0, 2.0, 2.0, 0)]
    master = [("a", "t-SHIRT ", None, day, 1.0, 2.0, 0), ("a", "Other", "X", day, 1.0, 2.0, 1), ("a ", "Toys", "X", None, None, 2.0, 2)]
    calendar = [(day, 1, 1, 2024, 0, " winter", None, None, 0), (day, 1, 1, 2024, 0, "Winter", 0, "None", 1)]
    stock = [(day, "a", -4, None, 10, 5), (day, "a", 4, 0, None, 8), (day, "a", 4, 0, 20, 8)]
    placed = ", ordinal long"
    return Extracts(
        spark.createDataFrame(sales, schemas.SALES_DAILY),
        spark.createDataFrame(master, "sku_id string, category string, subcategory string, launch_date date, unit_cost double, list_price double" + placed),
        spark.createDataFrame(calendar, "date date, week int, month int, year int, day_of_week int, season string, is_holiday int, promo_event string" + placed),
        spark.createDataFrame(stock, schemas.INVENTORY_SNAPSHOTS),
    )


def test_every_repair_is_logged(spark, monkeypatch):
    monkeypatch.setattr(repairs, "BLOCK", 1)
    day, none = MONDAY, (None, None)
    want = [
        ("sales", day, " a", "corrected", "sku_id", " a", "a", *none), ("sales", day, " a", "corrected", "units_sold", *none, 2.7, 2.0),
        ("sales", day, " a", "corrected", "unit_price", *none, -5.0, 5.0), ("sales", day, " a", "filled", "promo_flag", *none, None, 0.0),
        ("sales", day, "b", "filled", "units_sold", *none, None, 0.0), ("sales", day, "b", "filled", "revenue", *none, None, 0.0),
        *2 * [("sales", day, "b", "dropped", None, *none, *none)],
        ("sku_master", None, "a", "corrected", "category", "t-SHIRT ", "T-Shirt", *none), ("sku_master", None, "a", "dropped", None, *none, *none),
        ("sku_master", None, "a ", "corrected", "sku_id", "a ", "a", *none),
        ("calendar", day, None, "corrected", "season", " winter", "Winter", *none), ("calendar", day, None, "filled", "is_holiday", *none, None, 0.0),
        ("calendar", day, None, "filled", "promo_event", None, "None", *none),
        ("inventory", day, "a", "corrected", "on_hand_units", *none, -4.0, 0.0), ("inventory", day, "a", "filled", "on_order_units", *none, None, 0.0),
        ("inventory", day, "a", "filled", "lead_time_days", *none, None, 15.0),
    ]
    log = repairs.repair_log(made_up_extracts(spark))
    assert Counter(tuple(r) for r in log.collect()) == Counter(want)
    counts = {tuple(r)[:3]: r.repairs for r in repairs.repair_counts(log).collect()}
    assert counts["sales", None, "dropped"] == 2 and sum(counts.values()) == len(want)


def test_dropped_rows_explain_the_clean_counts(spark, folder):
    raw = read_extracts(spark, folder)
    clean = feature_build.clean_extracts(raw)
    log = reports.repair_log(spark, folder)
    dropped = {r.table_name: r["count"] for r in log.where("change = 'dropped'").groupBy("table_name").count().collect()}
    for name, table in raw.by_name().items():
        assert table.count() - dropped.get(name, 0) == getattr(clean, name).count()
    units = raw.sales.dropDuplicates().where("units_sold is null or units_sold < 0 or units_sold != floor(units_sold)").count()
    assert log.where("table_name = 'sales' and column_name = 'units_sold'").count() == units


def test_stock_is_projected_step_by_step(spark, folder):
    stock = {r.sku_id: r for r in reports.risk_table(spark, folder).collect()}
    lead = {r.sku_id: r.lead_weeks for r in reports.demand_windows(spark, folder).collect()}
    forecasts = defaultdict(list)
    for r in reports.forward_forecast(spark, folder).collect():
        forecasts[r.sku_id].append((r.week_start, r.forecast))
    want = {}
    for sku, rows in forecasts.items():
        s, left, steps = stock[sku], float(stock[sku].on_hand_units), []
        for step, (week, demand) in enumerate(sorted(rows), 1):
            arrivals = float(s.on_order_units) if step == lead[sku] + 1 else 0.0
            closing, unmet = max(round(left + arrivals - demand, 2), 0.0), max(round(demand - left - arrivals, 2), 0.0)
            steps.append((week, (step, demand, left, arrivals, closing, unmet, None if s.list_price is None else unmet * s.list_price)))
            left = closing
        runs_out = next((week for week, values in steps if values[5] > 0), None)
        want |= {(sku, week): (*values, runs_out) for week, values in steps}
    close({(r.sku_id, r.week_start): tuple(r)[2:] for r in reports.stock_projection(spark, folder).collect()}, want)


def test_late_orders_and_unknown_stock(spark):
    names = "sku_id string, on_hand_units long, on_order_units long, lead_time_days long, list_price double"
    skus = spark.createDataFrame([("a", 20, 30, 7, None), ("order", 20, None, 7, 2.0), ("stock", None, 5, 7, 2.0)], names)
    weeks = spark.createDataFrame([(s, MONDAY + i * WEEK, 15.0) for s in ("a", "order", "stock") for i in range(4)], "sku_id string, week_start date, forecast double")
    got = defaultdict(list)
    for r in replenishment.stock_projection(skus, weeks).orderBy("sku_id", "step").collect():
        got[r.sku_id].append((r.closing_stock, r.unmet_units, r.runs_out))
    end = MONDAY + 3 * WEEK
    assert got["a"] == [(5, 0, end), (20, 0, end), (5, 0, end), (0, 10, end)]
    assert got["order"] == [(5, 0, None)] + 3 * [(None, None, None)] and got["stock"] == 4 * [(None, None, None)]


def plain_review(units: dict, length: int, point: int | None):
    weeks = [units.get(min(units) + i * WEEK, 0) for i in range((max(units) - min(units)).days // 7 + 1)]
    sums = sorted(sum(weeks[i : i + length]) for i in range(len(weeks) - length + 1))
    if not sums:
        return length, point, 0, None, None, None
    at = 0.9 * (len(sums) - 1)
    low, high = sums[math.floor(at)], sums[math.ceil(at)]
    needed = float(low + (at - math.floor(at)) * (high - low))
    if point is None:
        return length, point, len(sums), None, needed, None
    return length, point, len(sums), sum(s <= point for s in sums) / len(sums), needed, needed - point


def test_reorder_points_against_past_lead_times(spark, folder):
    units = defaultdict(dict)
    for r in reports.weekly_features(spark, folder).collect():
        units[r.sku_id][r.week_start] = r.units_sold
    lead = {r.sku_id: r.lead_weeks for r in reports.demand_windows(spark, folder).collect()}
    want = {r.sku_id: plain_review(units[r.sku_id], lead[r.sku_id], r.reorder_point) for r in reports.latest_inventory(spark, folder).collect()}
    close({r.sku_id: tuple(r)[1:] for r in reports.reorder_point_review(spark, folder).collect()}, want)


def test_weeks_without_sales_count_in_reorder_points(spark):
    weekly = spark.createDataFrame([(s, MONDAY + i * WEEK, u) for s in ("a", "long", "none") for i, u in ((0, 10), (2, 20))], "sku_id string, week_start date, units_sold long")
    skus = spark.createDataFrame([("a", 10, 14), ("long", 10, 70), ("none", None, 14)], "sku_id string, reorder_point long, lead_time_days long")
    got = {r.sku_id: tuple(r)[1:] for r in replenishment.reorder_point_review(weekly, skus).collect()}
    close(got, {"a": (2, 10, 2, 0.5, 19.0, 9.0), "long": (10, 10, 0, None, None, None), "none": (2, None, 2, None, 19.0, None)})


def plain_launches(weekly: list, master: list) -> dict:
    last = max(r.week_start for r in weekly)
    first = {}
    for r in sorted(master, key=lambda r: r.ordinal):
        first.setdefault(r.sku_id, r)
    new = {s: r for s, r in first.items() if r.launch_date and r.launch_date > last - dt.timedelta(364)}
    seen = defaultdict(lambda: defaultdict(list))
    for r in weekly:
        if r.sku_id not in new:
            for pattern in {r.category, None}:
                seen[pattern][r.week_start].append(r.units_sold)
    patterns = {p: {w: sum(u) / len(u) for w, u in weeks.items()} for p, weeks in seen.items()}
    out = {}
    for sku, r in new.items():
        usual = patterns[r.category if r.category in patterns else None]
        own = {x.week_start: x.units_sold for x in weekly if x.sku_id == sku}
        expected = sum(usual[w] for w in own if w in usual)
        level = sum(u for w, u in own.items() if w in usual) / expected if expected else 1.0
        for week in (last + i * WEEK for i in range(1, 9)):
            same = [w for w in usual if w.isocalendar()[1] == week.isocalendar()[1]]
            shape = usual[max(same)] if same else sum(usual.values()) / len(usual)
            ended = week + dt.timedelta(6) < r.launch_date
            out[sku, week] = (r.category, len(own), level, 0.0 if ended else level * shape)
    return out


def test_launches_follow_their_category(spark, folder):
    want = plain_launches(reports.weekly_features(spark, folder).collect(), reports.clean_sku_master(spark, folder).collect())
    close({(r.sku_id, r.week_start): tuple(r)[2:] for r in reports.cold_start_forecast(spark, folder).collect()}, want)


def test_launches_without_category_sales_or_older_skus(spark):
    last = MONDAY + 60 * WEEK
    sold = [("old", "toys", MONDAY + i * WEEK, 10 + i % 5) for i in range(61)] + [("plain", None, MONDAY + i * WEEK, 40) for i in range(50, 61)]
    sold += [("sold", "toys", last - i * WEEK, 30) for i in range(3)]
    weekly = spark.createDataFrame(sold, "sku_id string, category string, week_start date, units_sold long")
    skus = [("old", "toys", MONDAY), ("sold", "toys", last), ("sold", "games", MONDAY), ("unsold", "toys", last + 3 * WEEK), ("other", "games", last), ("bare", None, last)]
    master = spark.createDataFrame([(i, *s) for i, s in enumerate(skus)], "ordinal long, sku_id string, category string, launch_date date")
    got = {(r.sku_id, r.week_start): tuple(r)[2:] for r in launches.cold_start_forecast(weekly, master).collect()}
    close(got, plain_launches(weekly.collect(), master.collect()))
    assert got["unsold", last + 2 * WEEK][3] == 0 < got["unsold", last + 3 * WEEK][3]
    alone = launches.cold_start_forecast(weekly.where("sku_id = 'sold'"), master.where("sku_id = 'sold'")).collect()
    assert len(alone) == 8 and all(r.forecast is None and r.level == 1 for r in alone)
    assert launches.cold_start_forecast(weekly.limit(0), master).count() == 0
