"""The weekly refresh job's run log: append once per run, stamp the outcome, write nothing on a dry run."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from shelfcast.operators.model import GbtSettings
from shelfcast.plans.weekly_refresh import run_weekly_refresh

# A small booster keeps the run short; these tests are about the run log, not accuracy.
QUICK = GbtSettings(max_iter=5)
T1 = dt.datetime(2024, 7, 1, 6, 0)
T2 = dt.datetime(2024, 7, 8, 6, 0)
FIXED = ["model_type", "horizon_weeks", "forecast_start", "forecast_end", "data_end_date", "wape_baseline", "n_skus"]


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("refresh"))


def test_dry_run_writes_nothing(spark, small_dir, out_dir):
    target = f"{out_dir}/dry"
    rec = run_weekly_refresh(spark, small_dir, target, T1, f"{target}/history.parquet", dry_run=True, settings=QUICK)
    assert rec.count() == 1
    assert not os.path.exists(target) or not os.listdir(target)
