"""Incremental jobs: the export upsert and the two streams equal their batch versions.

Inputs are small export folders written by the tests (made-up rows, including
repeats re-sent in a later export, late rows, padded ids and stock snapshots
arriving out of date order).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import _close, _norm
from shelfcast.functions.columns import monday
from shelfcast.operators import cleaning
from shelfcast.sources import schemas
from shelfcast.streaming.sales_weekly import run_sales_stream, weekly_sales_batch
from shelfcast.streaming.stock_latest import latest_stock, run_latest_stock_stream
from shelfcast.streaming import upsert
from shelfcast.streaming.upsert import apply_export, apply_exports, read_weekly, run_upserts

W1 = dt.date(2024, 1, 1)


def ts(day: dt.date, hour: int = 3) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def made_up_sales():
    """Four weekly exports; each row is (date, sku, units, revenue, price, promo, exported_at)."""
    e = [W1 + dt.timedelta(days=7 * k) for k in range(1, 5)]
    return [
        (W1, "SKU-1", 2.0, 20.0, 10.0, 0, ts(e[0])),
        (W1, "SKU-1", 2.0, 20.0, 10.0, 0, ts(e[0])),          # exact repeat in the same export
        (W1, " SKU-1", 1.0, None, 10.0, None, ts(e[0])),     # padded id
        (W1 + dt.timedelta(days=1), "SKU-2", None, 5.0, -5.0, 1, ts(e[0])),
        (W1, "SKU-1", 2.0, 20.0, 10.0, 0, ts(e[1])),          # re-sent a week later
        (W1 + dt.timedelta(days=8), "SKU-1", 3.5, None, 4.0, 0, ts(e[1])),
        (W1 + dt.timedelta(days=2), "SKU-2", 4.0, 8.0, 2.0, 0, ts(e[2])),   # late row for week 1
        (W1 + dt.timedelta(days=15), "SKU-3", -1.0, None, 3.0, 0, ts(e[2])),
        (W1 + dt.timedelta(days=3), "sku-1", 6.0, 60.0, 10.0, 0, ts(e[3])),  # very late, lower case
        (W1 + dt.timedelta(days=22), "SKU-1", 1.0, 9.0, 9.0, 0, ts(e[3])),
    ]


def land(spark, rows, folder):
    df = spark.createDataFrame(rows, schemas.SALES_EXPORT)
    df.withColumn("export_week", monday(F.to_date("exported_at"))).write.partitionBy("export_week").parquet(folder)
    return df


def rows_of(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def assert_rows_equal(a, b, cols):
    ra, rb = rows_of(a, cols), rows_of(b, cols)
    assert len(ra) == len(rb)
    assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)


def batch_weekly(raw):
    clean = cleaning.clean_sales(raw.select(*cleaning.SALES_COLUMNS))
    return clean.groupBy("sku_id", monday("date").alias("week_start")).agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"), F.count("*").alias("lines")
    )


def test_upsert_equals_batch_and_resumes(spark, tmp_path):
    raw = land(spark, made_up_sales(), f"{tmp_path}/landing")
    store = f"{tmp_path}/store"
    partial = run_upserts(spark, f"{tmp_path}/landing", store, max_exports=2)
    assert partial.count() > 0
    final = run_upserts(spark, f"{tmp_path}/landing", store)
    cols = ["sku_id", "week_start", "units_sold", "revenue", "lines"]
    assert_rows_equal(final, batch_weekly(raw), cols)
    first_week = final.where((F.col("sku_id") == "SKU-1") & (F.col("week_start") == W1)).first()
    assert first_week["last_export"] == ts(W1 + dt.timedelta(days=7))
    before = rows_of(read_weekly(spark, store), cols + ["last_export"])
    export2 = W1 + dt.timedelta(days=14)
    again = spark.read.schema(schemas.SALES_EXPORT).parquet(f"{tmp_path}/landing/export_week={export2.isoformat()}")
    apply_export(again, export2, store)
    assert rows_of(read_weekly(spark, store), cols + ["last_export"]) == before


def test_upsert_keeps_rows_without_a_date_apart(spark, tmp_path):
    late = ts(W1 + dt.timedelta(days=14))
    rows = [*made_up_sales(), (None, "SKU-1", 5.0, 50.0, 10.0, 0, ts(W1 + dt.timedelta(days=7))), (None, "SKU-1", 7.0, 7.0, 1.0, 0, late)]
    raw = land(spark, rows, f"{tmp_path}/landing")
    final = run_upserts(spark, f"{tmp_path}/landing", f"{tmp_path}/store")
    assert_rows_equal(final.where("week_start is not null"), batch_weekly(raw).where("week_start is not null"), ["sku_id", "week_start", "units_sold", "revenue", "lines"])
    undated = final.where("week_start is null").collect()
    assert [(r.sku_id, r.units_sold, r.revenue, r.lines, r.last_export) for r in undated] == [("SKU-1", 12, 57.0, 2, late)]


def test_late_rows_do_not_sum_their_week_again(spark, tmp_path):
    land(spark, made_up_sales(), f"{tmp_path}/landing")
    store = f"{tmp_path}/store"
    run_upserts(spark, f"{tmp_path}/landing", store)
    # What an export adds is stored as one row for each SKU and week, whatever its number of lines.
    sums = spark.read.parquet(f"{store}/sums")
    assert sums.groupBy("sku_id", "week_start", "export_week").count().where("count > 1").isEmpty()
    assert sums.agg(F.sum("lines")).first()[0] == spark.read.parquet(f"{store}/counted").count()
    assert "units_sold" not in spark.read.parquet(f"{store}/counted").columns


def test_waiting_exports_are_merged_together_as_one_by_one(spark, tmp_path, monkeypatch):
    land(spark, made_up_sales(), f"{tmp_path}/landing")
    merges = []
    monkeypatch.setattr(upsert, "apply_exports", lambda rows, exports, store: (merges.append(len(exports)), apply_exports(rows, exports, store)))
    stores = {}
    for size in (1, 3):
        monkeypatch.setattr(upsert, "EXPORTS_AT_ONCE", size)
        run_upserts(spark, f"{tmp_path}/landing", f"{tmp_path}/store{size}")
        tables = {name: spark.read.parquet(f"{tmp_path}/store{size}/{name}") for name in ("counted", "sums", "weekly")}
        stores[size] = {name: sorted(map(str, t.select(*sorted(t.columns)).collect())) for name, t in tables.items()}
    assert merges == [1, 1, 1, 1, 3, 1]
    assert stores[1] == stores[3]


def test_sales_stream_matches_batch_whatever_the_batch_size(spark, tmp_path):
    raw = land(spark, made_up_sales(), f"{tmp_path}/landing")
    expected = weekly_sales_batch(raw)
    cols = ["sku_id", "week_start", "units_sold", "revenue", "lines", "late_rows"]
    for size in (1, None):
        base = f"{tmp_path}/run{size}"
        out = run_sales_stream(spark, f"{tmp_path}/landing", f"{base}/weekly", f"{base}/late", f"{base}/ck",
                               max_files_per_trigger=size)
        assert_rows_equal(out, expected, cols)
        rerun = run_sales_stream(spark, f"{tmp_path}/landing", f"{base}/weekly", f"{base}/late", f"{base}/ck",
                                 max_files_per_trigger=size)
        assert_rows_equal(rerun, expected, cols)
    # Rows of the week of W1 exported after W1 + 21 days (22 January 03:00 and later) are too late.
    assert spark.read.parquet(f"{tmp_path}/run1/late").count() == 2
    late_week = sorted((r["sku_id"], r["week_start"], r["late_rows"]) for r in expected.collect() if r["late_rows"] > 0)
    assert late_week == [("SKU-2", W1, 1), ("sku-1", W1, 1)]


def test_stock_stream_ignores_out_of_order_snapshots(spark, tmp_path):
    schema = schemas.INVENTORY_SNAPSHOTS
    newer = [(W1 + dt.timedelta(days=7), "S-1", 40, 5, None, 30), (W1 + dt.timedelta(days=7), "S-1", 50, 1, 10, None)]
    older = [(W1, " S-1", 100, None, 7, 20), (W1, "S-2", -5, 3, 14, 10)]
    spark.createDataFrame(newer, schema).coalesce(1).write.parquet(f"{tmp_path}/landing/b=1")
    spark.createDataFrame(older, schema).coalesce(1).write.parquet(f"{tmp_path}/landing/b=2")
    out = run_latest_stock_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/cur", f"{tmp_path}/ck", max_files_per_trigger=1)
    got = {r["sku_id"]: r.asDict() for r in out.collect()}
    assert got["S-1"]["snapshot_date"] == W1 + dt.timedelta(days=7)
    assert (got["S-1"]["on_hand_units"], got["S-1"]["on_order_units"]) == (50, 1)
    assert (got["S-1"]["lead_time_days"], got["S-1"]["reorder_point"], got["S-1"]["snapshots"]) == (10, 30, 3)
    assert (got["S-2"]["on_hand_units"], got["S-2"]["snapshots"]) == (0, 1)
    batch = latest_stock(spark.createDataFrame(newer + older, schema))
    cols = ["sku_id", "snapshot_date", "on_hand_units", "on_order_units", "lead_time_days", "reorder_point", "snapshots"]
    assert_rows_equal(out, batch, cols)
