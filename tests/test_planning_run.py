"""The planning job on a small stored refresh; all rows are made up."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from shelfcast.sources import schemas

TEXTS = ['plain', 'a,b "c" \\', "two\nlines", "back\r\nfeed", " padded\t", "मसाला", "", None, '"', "#x"]


@pytest.fixture(scope="module")
def weekly(spark):
    return spark.createDataFrame([("R1", dt.date(2024, 1, 1), 3)], "sku_id string, week_start date, units_sold long")


def test_first_file_in_path_order_comes_first(spark, tmp_path):
    from shelfcast.sources.extracts import read_table

    folder = tmp_path / "sku_master.csv"
    folder.mkdir()
    for name, cost, n in (("a.csv", 1, 1), ("b.csv", 2, 50)):
        lines = [f"SKU-{i},{cost}" for i in range(n)]
        (folder / name).write_text("\n".join(["sku_id,unit_cost,category,subcategory,launch_date,list_price", *(x + ",,,," for x in lines)]))
    rows = read_table(spark, str(tmp_path), "sku_master", schemas.SKU_MASTER, with_ordinal=True).orderBy("ordinal").collect()
    assert [r.unit_cost for r in rows] == [1.0] + [2.0] * 50
    assert [r.sku_id for r in rows[1:]] == [f"SKU-{i}" for i in range(50)]
