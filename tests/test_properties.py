"""Properties: results do not depend on partitioning, and the weekly rollup conserves demand."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import _norm
from shelfcast.operators import cleaning, enrich, features
from shelfcast.plans import feature_build
from shelfcast.sources.extracts import Extracts, read_extracts


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    ex = read_extracts(spark, small_dir)
    one = Extracts(ex.sales.repartition(1), ex.sku_master, ex.calendar, ex.inventory.repartition(1))
    many = Extracts(ex.sales.repartition(7), ex.sku_master, ex.calendar, ex.inventory.repartition(5))
    a = feature_build.weekly_features(one)
    b = feature_build.weekly_features(many)
    assert _rows(a) == _rows(b)


D0 = dt.date(2024, 1, 1)
sale = st.tuples(
    st.integers(0, 40),  # day offset
    st.sampled_from(["SKU-1", "SKU-2", " SKU-2", "sku-3"]),  # made-up ids, one padded
    st.one_of(st.none(), st.floats(-3, 50, allow_nan=False).map(lambda x: round(x, 1))),
    st.one_of(st.none(), st.floats(0, 500, allow_nan=False).map(lambda x: round(x, 2))),
    st.one_of(st.none(), st.floats(-20, 20, allow_nan=False).map(lambda x: round(x, 2))),
    st.one_of(st.none(), st.integers(0, 1)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale, min_size=1, max_size=40))
def test_weekly_rollup_conserves_clean_units(spark, rows):
    sales = spark.createDataFrame(
        [(D0 + dt.timedelta(days=d), s, u, r, p, f) for d, s, u, r, p, f in rows],
        "date date, sku_id string, units_sold double, revenue double, unit_price double, promo_flag int",
    )
    master = spark.createDataFrame(
        [(0, "SKU-1", "Bath", "Towels", D0, 1.0, 2.0), (1, "SKU-2", "Garden", "Pots", D0, 3.0, 4.0)],
        "ordinal long, sku_id string, category string, subcategory string, launch_date date, unit_cost double, list_price double",
    )
    days = [D0 + dt.timedelta(days=i) for i in range(45)]
    calendar = spark.createDataFrame(
        [(i, d, 1, 1, 2024, d.weekday(), "Winter", 0, "None") for i, d in enumerate(days)],
        "ordinal long, date date, week int, month int, year int, day_of_week int, season string, is_holiday int, promo_event string",
    )
    snaps = spark.createDataFrame([], "sku_id string, week_start date, snapshot_date date, on_hand_units long, "
                                      "on_order_units long, lead_time_days long, reorder_point long")
    clean = cleaning.clean_sales(sales)
    weekly = enrich.weekly_demand(clean, master, calendar, snaps)
    want = clean.agg(F.sum("units_sold"), F.sum("revenue")).first()
    got = weekly.agg(F.sum("units_sold"), F.sum("revenue")).first()
    assert (got[0] or 0) == (want[0] or 0)
    assert abs((got[1] or 0.0) - (want[1] or 0.0)) < 1e-6
    assert weekly.select("sku_id", "week_start").distinct().count() == weekly.count()
    assert set(features.WEEKLY_COLUMNS) <= set(weekly.columns)
