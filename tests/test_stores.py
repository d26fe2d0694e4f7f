"""Stores behave alike whatever form their path has, and tolerate what real files hold."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from shelfcast.operators.features import category_labels
from shelfcast.streaming.tables import add_batch, read_latest
from shelfcast.streaming.upsert import apply_export, read_weekly

SALES = "date date, sku_id string, units_sold double, revenue double, unit_price double, promo_flag int, exported_at timestamp"
DAY, FIRST, SECOND = dt.date(2024, 1, 3), dt.datetime(2024, 1, 8, 6), dt.datetime(2024, 1, 15, 6)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_a_row_sent_twice_counts_once(spark, tmp_path, scheme):
    store = f"{scheme}{tmp_path}/store"
    nan = float("nan")
    rows = [(DAY, "A", 5.0, 10.0, 2.0, 0), (dt.date(2023, 12, 27), "B", nan, 4.0, 2.0, 0)]
    for sent in (FIRST, SECOND):
        apply_export(spark.createDataFrame([(*r, sent) for r in rows], SALES), sent.date(), store)
    # The second export also reaches back to a week no earlier export touched.
    late = [(dt.date(2023, 11, 1), "C", 1.0, 2.0, 2.0, 0, SECOND), (*rows[0], SECOND)]
    apply_export(spark.createDataFrame(late, SALES), dt.date(2024, 1, 22), store)
    got = {r.sku_id: (r.units_sold, r.lines) for r in read_weekly(spark, store).collect()}
    assert got["A"] == (5, 1) and got["C"] == (1, 1) and got["B"][1] == 1


def test_more_than_a_thousand_categories(spark):
    weekly = spark.range(1001).selectExpr("concat('c', id) as category")
    assert len(category_labels(weekly)) == 1001


def test_a_batch_lost_while_written_costs_no_earlier_rows(spark, tmp_path):
    schema, target = "sku string, week int, units long", str(tmp_path / "weekly")
    assert read_latest(spark, target, ["sku", "week"], schema).count() == 0
    batches = [[("A", 1, 5), ("B", 1, 7), (None, 1, 1)], [("A", 1, 6), (None, 1, None)]]

    def stored() -> set:
        return set(map(tuple, read_latest(spark, target, ["sku", "week"], schema).collect()))

    for i, rows in enumerate(batches):
        add_batch(spark.createDataFrame(rows, schema), target, i)
    shutil.rmtree(f"{target}/batch=1")  # as a stop in the middle of the write leaves it
    assert stored() == set(batches[0])
    add_batch(spark.createDataFrame(batches[1], schema), target, 1)
    assert stored() == {("A", 1, 6), ("B", 1, 7), (None, 1, None)}
