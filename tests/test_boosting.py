"""Growing the boosted trees: splits against brute force, and all folds in the same passes."""

from __future__ import annotations

from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.operators import boosting, forecast as fc, model as gbt
from shelfcast.plans import reports


def test_best_split_equals_brute_force():
    rng = np.random.default_rng(3)
    codes, errors = rng.integers(0, 8, (3, 200)), rng.choice([-1, 1], 200)
    errors[codes[1] > 4] = 1
    sums = np.array([[np.bincount(c, minlength=8), np.bincount(c, errors, 8)] for c in codes])
    gains = {}
    for k, c in enumerate(codes):
        for cut in range(8):
            parts = errors[c <= cut], errors[c > cut]
            if min(map(len, parts)) >= 20:
                gains[k, cut] = sum(p.sum() ** 2 / len(p) for p in parts) - errors.sum() ** 2 / 200, *(p.mean() for p in parts)
    best = max(gains, key=lambda x: gains[x][0])
    mean, split = boosting.best_split(sums, 20)
    assert mean == pytest.approx(errors.mean()) and best == split[:2] == (1, 4)
    assert split[2:] == pytest.approx(gains[best])
    assert boosting.best_split(sums, 101)[1] is None


def test_inputs_that_share_a_byte_keep_their_codes():
    rng = np.random.default_rng(5)
    sizes, gaps = [64, 12, 5, 2, 2, 2, 2, 2], [True] + [False] * 6 + [True]
    coding = boosting.Coding(sizes, gaps, 65)
    codes = [rng.integers(0, n, 500) for n in sizes]
    codes[0][:9] = codes[7][3:20] = boosting.MISSING
    packed = coding.pack(codes)
    assert len(packed) == coding.bytes == 3
    for j, code in enumerate(codes):
        assert (coding.digits(j, 1)[packed[coding.place[j]]] == np.where(code == boosting.MISSING, 1, code)).all()
    # Sums by the values of a byte part into sums by the codes of its inputs.
    inputs = np.array([0, 2, 7])
    by_byte = np.array([[np.bincount(packed[b], minlength=65)] * 2 for b in np.unique(coding.place[inputs])])
    parted = boosting.by_input(by_byte, inputs, np.ones(8, int), coding, 64)
    for j, sums in zip(inputs, parted, strict=True):
        assert (sums == np.bincount(np.where(codes[j] == boosting.MISSING, 1, codes[j]), minlength=64)).all()


@pytest.mark.parametrize("most", [gbt.MOST_VALUES, 2])
def test_medians_of_all_periods_in_one_pass(spark, monkeypatch, most):
    monkeypatch.setattr(gbt, "MOST_VALUES", most)
    rng = np.random.default_rng(6)
    values = [None if rng.random() < 0.1 else float(v) / 4 for v in rng.integers(0, 400, 1000)]
    since = rng.integers(0, 3, 1000)
    rows = spark.createDataFrame([(v, int(i)) for v, i in zip(values, since)], "v double, _since int")
    found = gbt.training_medians(rows, "v", np.array(values[:500], float), 3)
    assert found == [np.median([v for v, k in zip(values, since) if v is not None and k <= i]) for i in range(3)]
    assert gbt.training_medians(rows.where("v is null"), "v", np.array([np.nan]), 2) == [None, None]


def test_all_folds_grow_in_the_same_passes(spark, small_dir, monkeypatch):
    calls, grow = [], boosting.grow
    monkeypatch.setattr(boosting, "grow", lambda blocks, periods, *rest: calls.append(periods) or grow(blocks, periods, *rest))
    folds = [f for f in reports._folds(spark, small_dir) if f.model_ok]
    fitted = fc.fit_folds(reports._wide(spark, small_dir), folds, gbt.GbtSettings(max_iter=2))
    assert fitted.keys() == {f.fold for f in folds} and len(folds) == 5
    assert [len(p.scale) for p in calls] == [5]


def test_band_fits_both_kinds_of_model_side_by_side(monkeypatch):
    both, done, rows = Barrier(2, timeout=20), [], [18_000_000, 120_000_000]
    monkeypatch.setattr(reports, "_wide", lambda *_: SimpleNamespace(count=lambda: rows.pop(0)))
    for name in ("_fold_models", "_fitted"):
        monkeypatch.setattr(reports, name, lambda *_, name=name: (both.wait(), done.append(name)))
    reports._fit_all(None, "")
    assert sorted(done) == ["_fitted", "_fold_models"]
    # So many rows are coded for one fit at a time.
    reports._fit_all(None, "")
    assert len(done) == 2
