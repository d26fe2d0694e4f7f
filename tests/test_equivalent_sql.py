"""Every report table with a DuckDB statement equals that statement's result.

The statements in ``shelfcast.plans.equivalent_sql`` restate the planning rules
row by row in SQL; the Spark reports must give the same rows on the test
tables at scale 0.01 and on the small copy with nulls, repeats and repeated
keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from shelfcast.plans import equivalent_sql, reports

# Report functions whose names differ from their table names.
RENAMED = {
    "feature_build": reports.feature_build_job,
    "risk_run": reports.risk_run_job,
    "read_extracts": reports.read_extracts_report,
}


def report(name: str):
    return RENAMED.get(name) or getattr(reports, name)


@pytest.fixture(scope="module")
def duck_mid(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(equivalent_sql.STATEMENTS))
def test_matches_sql_at_scale(spark, mid_dir, duck_mid, name):
    n = assert_same_rows(report(name)(spark, mid_dir), duck_mid, equivalent_sql.STATEMENTS[name])
    assert n > 0


@pytest.mark.parametrize("name", sorted(equivalent_sql.STATEMENTS))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same_rows(report(name)(spark, odd_dir), duck_odd, equivalent_sql.STATEMENTS[name])
