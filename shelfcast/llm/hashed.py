"""Hashed byte trigrams of a text and linear models over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BITS = 12


def trigram_profile(text: str | None, fold_case: bool) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams over the whole text; zeros if it has none."""
    data = (text or "").encode()
    b = np.frombuffer(data.lower() if fold_case else data, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(1 << BITS, np.float32)
    h = b[:-2] * np.uint32(0x9E3779B1)
    h += b[1:-1] * np.uint32(0x85EBCA77)
    h += b[2:] * np.uint32(0xC2B2AE3D)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    h >>= np.uint32(32 - BITS)
    return np.sqrt(np.bincount(h, minlength=1 << BITS) / len(h)).astype(np.float32)


def collect_profiles(sample: DataFrame, target: str, fold_case: bool) -> tuple[np.ndarray, list]:
    """Profiles of a bounded sample (text and ``target`` columns) and its targets, in a fixed order."""

    def profiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = [trigram_profile(t, fold_case).astype(np.float16).tobytes() for t in f["text"]]
            yield pd.DataFrame({"target": f[target], "profile": rows})

    kind = sample.schema[target].dataType.simpleString()
    rows = sample.select("text", target).mapInPandas(profiles, f"target {kind}, profile binary").collect()
    rows.sort(key=lambda r: (r.target, bytes(r.profile)))
    x = np.frombuffer(b"".join(bytes(r.profile) for r in rows), np.float16).reshape(-1, 1 << BITS)
    return x.astype(np.float32), [r.target for r in rows]


def fit_least_squares(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weighted ridge regression of each column of ``y``: (coefficients, intercepts).

    The system solved is never larger than the number of features.
    """
    share = (weight / weight.sum()).astype(np.float64)
    mean_x, mean_y = share @ x, share @ y
    root = np.sqrt(share * len(x))[:, None]
    ys = (y - mean_y) * root
    if len(x) <= x.shape[1]:
        xs = (x - mean_x) * root
        coefficients = xs.T @ np.linalg.solve(xs @ xs.T + ridge * np.eye(len(x)), ys)
    else:
        # More rows than features: the system over features is the smaller one, summed block by block.
        system, right = ridge * np.eye(x.shape[1]), np.zeros((x.shape[1], ys.shape[1]))
        for at in range(0, len(x), 1024):
            block = (x[at : at + 1024] - mean_x) * root[at : at + 1024]
            system += block.T @ block
            right += block.T @ ys[at : at + 1024]
        coefficients = np.linalg.solve(system, right)
    return coefficients.astype(np.float32), (mean_y - mean_x @ coefficients).astype(np.float32)
