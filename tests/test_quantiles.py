"""Exact quantiles in two passes equal Spark's single-buffer exact percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import shelfcast.functions.quantiles as quantiles


@pytest.fixture(scope="module")
def frame(spark):
    rng = random.Random(7)
    rows = []
    for i in range(20001):
        rows.append(
            (
                rng.choice([None, 0.0, 1.0, rng.random() * 100, float(rng.randint(0, 5))]),  # heavy ties and nulls
                rng.gauss(0, 1),
                None,
                float("nan") if rng.random() < 0.1 else rng.random(),
                7.0 if i == 0 else None,
            )
        )
    return spark.createDataFrame(rows, "a double, b double, c double, d double, e double")


@pytest.mark.parametrize("accuracy", [quantiles.ACCURACY, 10])
@pytest.mark.parametrize("q", [0.0, 0.37, 0.5, 0.9, 1.0])
def test_matches_percentile(frame, monkeypatch, accuracy, q):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    got = quantiles.exact_quantiles(frame, list("abcde"), q)
    expected = frame.select(*[F.percentile(F.nanvl(c, F.lit(None).cast("double")), q).alias(c) for c in "abcde"]).first()
    for c in "abcde":
        if expected[c] is None:
            assert got[c] is None
        else:
            assert got[c] == pytest.approx(expected[c], rel=1e-12, abs=1e-12)


def test_even_count_median_is_the_mean_of_the_middle_two(spark):
    df = spark.createDataFrame([(7.0,), (10.0,), (None,)], "x double")
    assert quantiles.exact_median(df, ["x"]) == {"x": 8.5}
