"""The weekly rollup of sales lines, on small frames made up here."""

from __future__ import annotations

import datetime as dt
import re

from shelfcast.functions.columns import strip
from shelfcast.operators import enrich

D0 = dt.date(2024, 1, 1)  # a Monday


def rollup(spark):
    day = [D0 + dt.timedelta(days=k) for k in range(4)]
    lines = [(day[k % 4], "A", 1, 0.1, 0.7, k % 2, D0) for k in range(12)] + [(day[3], "B", 2, None, None, 0, D0)]
    sales = spark.createDataFrame(
        lines, "date date, sku_id string, units_sold bigint, revenue double, unit_price double, promo_flag int, week_start date"
    )
    master = spark.createDataFrame(
        [(0, "A", "Bath", "Towels", None, 5.0, 1.0), (1, "A", None, None, None, 6.0, 2.0)],
        "ordinal bigint, sku_id string, category string, subcategory string, launch_date date, unit_cost double, list_price double",
    )
    # The second day is listed twice; the last one has no season.
    calendar = spark.createDataFrame(
        [(0, day[0], "Winter", 0), (1, day[1], "Spring", 0), (2, day[1], "Spring", 1), (3, day[2], "Summer", 0), (4, day[3], None, 0)],
        "ordinal bigint, date date, season string, is_holiday int",
    )
    stock = spark.createDataFrame(
        [(D0, "A", 9, 1, 7, 20)],
        "week_start date, sku_id string, on_hand_units bigint, on_order_units bigint, lead_time_days bigint, reorder_point bigint",
    )
    return enrich.weekly_demand(sales, master, calendar, stock)


def test_sales_lines_are_summed_without_sorting_them(spark):
    plan = rollup(spark)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[sku_id#\d+, week_start#\d+\]", plan)
    assert not re.search(r"SortAggregate\(key=\[sku_id#\d+, week_start#\d+\]", plan)


def test_rollup_adds_money_exactly_and_keeps_the_last_season(spark):
    got = {r.sku_id: r for r in rollup(spark).collect()}
    # 12 lines and 3 more for the repeated day, doubled by the two master rows.
    assert (got["A"].units_sold, got["A"].revenue, got["A"].avg_unit_price) == (30, 3.0, 10.5 / 15)
    assert (got["A"].season, got["A"].is_holiday_week, got["A"].promo_weeks, got["A"].on_hand_units) == ("Summer", 1, 1, 9)
    assert (got["B"].units_sold, got["B"].revenue, got["B"].avg_unit_price, got["B"].season) == (2, None, None, None)


def test_strip_removes_every_white_space(spark):
    texts = ["A", "A B", " A", "A\t", " A", "A ", "\x85A\x1f", "é ", " é", "é", "", " ", "\n", None, "~", "!　"]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(strip("t")).collect()]
    assert got == [t and t.strip() for t in texts]
