"""The forecast as delivered: its backtest, known events, repeatable training, and what the forecast job hands on."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.operators import calendar, features, model as gbt
from shelfcast.operators.common import cut_lineage
from shelfcast.plans import reports
from shelfcast.plans.feature_build import weekly_features_with_dummies

SMALL = gbt.GbtSettings(max_iter=3)


@pytest.fixture(scope="module")
def wide(spark, small_dir):
    return reports._wide(spark, small_dir)


def test_same_rows_give_the_same_model(wide):
    models = [gbt.train_model(wide.repartition(n, key), None, SMALL) for n, key in ((2, "week_start"), (7, "sku_id"))]
    trees = [m.stages[2].toDebugString.split("\n", 1)[1] for m in models]
    assert trees[0] == trees[1] and "If" in trees[0]


def test_medians_only_of_inputs_with_gaps(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, 5.0), (9.0, 7.0)], "a double, b double")
    assert gbt.column_medians(rows, ["a", "b"]) == {"a": None, "b": 6.0}
    assert sorted(map(tuple, gbt.impute_features(rows, ["a", "b"]).collect())) == [(1.0, 6.0), (2.0, 5.0), (9.0, 7.0)]


def test_event_weeks_equal_day_by_day(spark):
    # Made-up windows: overlapping, reversed, open-ended, within one day, beyond the span.
    d = dt.date
    windows = [(d(2024, 6, 26), d(2024, 7, 9)), (d(2024, 7, 7), d(2024, 7, 7)), (d(2024, 7, 30), d(2024, 7, 20)), (d(2024, 7, 1), None), (d(2024, 8, 11), d(2030, 1, 1))]
    off = [d(2024, 7, 21), d(2024, 7, 21), d(2024, 7, 22), d(2023, 1, 1)]
    got = calendar.event_weeks(
        spark.createDataFrame(windows, "start_date date, end_date date"), spark.createDataFrame([(x,) for x in off], "holiday_date date"),
        d(2024, 7, 1), d(2024, 8, 19),
    )
    expected = set()
    for week in (d(2024, 7, 1) + dt.timedelta(days=7 * i) for i in range(8)):
        days = [week + dt.timedelta(days=i) for i in range(7)]
        flags = int(any(a <= x <= b for a, b in windows if b for x in days)), int(any(x in off for x in days))
        if any(flags):
            expected.add((week, *flags))
    assert set(map(tuple, got.collect())) == expected and got.count() == len(expected) == 7


def test_known_events_enter_from_their_week_on(spark, small_dir):
    rows = reports.promo_forecast(spark, small_dir).orderBy("sku_id", "week_start").collect()
    by_sku: dict = {}
    for r in rows:
        by_sku.setdefault(r.sku_id, []).append(r)
    assert all(len(x) == 8 for x in by_sku.values()) and min(min(r.forecast, r.plain_forecast) for r in rows) >= 0
    for own in by_sku.values():
        flagged = False
        for r in own:
            flagged |= bool(r.promo_weeks or r.is_holiday_week)
            assert flagged or r.forecast == r.plain_forecast
    assert any(r.forecast != r.plain_forecast for r in rows)
