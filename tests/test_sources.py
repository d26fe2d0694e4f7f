"""Reading extracts and stored tables: binding by name, failures, NaN, fallbacks, tolerant history."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.sources import schemas
from shelfcast.sources.extracts import MissingColumnError, MissingTableError, read_extracts, read_table

D0 = dt.date(2024, 1, 1)


def test_missing_table_fails(spark, tmp_path):
    with pytest.raises(MissingTableError):
        read_table(spark, str(tmp_path), "sales_daily", schemas.SALES_DAILY)


def test_missing_declared_column_fails(spark, tmp_path):
    spark.createDataFrame([(D0, "A")], "date date, sku_id string").write.parquet(f"{tmp_path}/sales_daily.parquet")
    with pytest.raises(MissingColumnError):
        read_table(spark, str(tmp_path), "sales_daily", schemas.SALES_DAILY)


def test_columns_bind_by_name_and_nan_becomes_null(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, float("nan"), " A ", D0, 2.0, 3.0, "extra")],
        "promo_flag int, unit_price double, sku_id string, date date, revenue double, units_sold double, note string",
    )
    df.write.parquet(f"{tmp_path}/sales_daily.parquet")
    r = read_table(spark, str(tmp_path), "sales_daily", schemas.SALES_DAILY).first()
    assert r.asDict() == {"date": D0, "sku_id": " A ", "units_sold": 3.0, "revenue": 2.0, "unit_price": None, "promo_flag": 1}


def test_master_keeps_file_order(spark, small_dir):
    master = read_extracts(spark, small_dir).sku_master
    ordinals = [r["ordinal"] for r in master.orderBy("ordinal").collect()]
    assert ordinals == list(range(len(ordinals)))
