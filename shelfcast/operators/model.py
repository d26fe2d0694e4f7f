"""One global gradient-boosted tree model of weekly units for all SKUs.

The fitted model is a Spark ML ``PipelineModel`` of four stages:

1. an ``SQLTransformer`` filling null inputs with the *training* medians, so
   the medians are saved and loaded with the model;
2. a ``VectorAssembler`` over the model inputs;
3. :class:`~shelfcast.operators.boosting.BoostedTrees` trained with absolute-error
   loss on units divided by a typical error size (each boosting round can move a
   prediction by at most one step, so an unscaled label would need hundreds of rounds);
4. an ``SQLTransformer`` scaling the output back to units and flooring at 0.

Batch scoring first fills nulls with the medians of the scored rows
themselves; recursion relies on the stored training medians.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import nan_to_null
from shelfcast.functions.quantiles import exact_median
from shelfcast.operators import boosting
from shelfcast.operators.features import model_input_columns

FEATURES_COL = "_features"
SCALED_COL = "_scaled_prediction"
# Folds with fewer training rows than this are not fitted.
MIN_TRAIN_ROWS = 50
# Rows are coded in up to FEW_PARTITIONS small partitions, from there on only as the rows need.
# Every tree level is then one short job with a task per core, or more for over TASK_ROWS rows each.
SMALL_PARTITION_ROWS = 50_000
PARTITION_ROWS = 1_000_000
FEW_PARTITIONS = 24
TASK_ROWS = 8_000_000
# Medians are searched among the values between these shares of a sample, if there are not too many.
NEAR_MEDIAN = 0.03
MOST_VALUES = 100_000
# Every call keeps its coded rows in memory and reads them at each tree level; rows that do
# not fit go to disk again and again.
ROWS_AT_ONCE = 40_000_000


@dataclass(frozen=True)
class GbtSettings:
    """Boosting settings: absolute loss, depth 6, at least 20 rows per leaf, 0.8 subsampling."""

    max_iter: int = 40
    step_size: float = 0.2
    max_depth: int = 6
    min_instances_per_node: int = 20
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    max_bins: int = 64
    seed: int = 42


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column that holds nulls (mean of the middle two on an even count); None for the others."""
    found = exact_median(df, columns_with_gaps(df, columns))
    return {c: found.get(c) for c in columns}


def columns_with_gaps(df: DataFrame, columns: list[str]) -> list[str]:
    gaps = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return [c for c, n in zip(columns, gaps, strict=True) if n]


def training_medians(rows: DataFrame, column: str, sample: np.ndarray, periods: int) -> list[float | None]:
    """Exact median of ``column`` in every period, whose rows have a ``_since`` up to its number, in one pass.

    Values near the median of ``sample`` are counted one by one, the others only as smaller or
    larger.  Where that does not settle a period, its rows are searched on their own.
    """
    value, known = nan_to_null(F.col(column).cast("double")), sample[~np.isnan(sample)]
    lo, hi = np.quantile(known, [0.5 - NEAR_MEDIAN, 0.5 + NEAR_MEDIAN]).tolist() if len(known) else (0.0, 0.0)
    near = F.when(value < lo, -math.inf).when(value > hi, math.inf).otherwise(value)
    counts = rows.where(value.isNotNull()).groupBy(near.alias("v"), "_since").count().limit(MOST_VALUES + 1).toPandas()
    out = []
    for i in range(periods):
        own = counts[counts["_since"] <= i].sort_values("v")
        ends, n = own["count"].cumsum().to_numpy(), int(own["count"].sum())
        middle = [own["v"].iloc[np.searchsorted(ends, at, "right")] for at in ((n - 1) // 2, n // 2)] if n else []
        settled = len(counts) <= MOST_VALUES and np.isfinite(middle).all()
        out.append((float(np.mean(middle)) if n else None) if settled else exact_median(rows.where(F.col("_since") <= i), [column])[column])
    return out


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls of each column with its median; a column without a median stays null."""
    fill = {c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in medians.items() if m is not None}
    keep = {c: F.col(c).cast("double") for c, m in medians.items() if m is None}
    return df.withColumns({**keep, **fill})


def impute_features(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Model inputs of every row, nulls filled with the medians of ``df`` itself."""
    cols = columns or model_input_columns(df)
    return impute(df, column_medians(df, cols))


def _impute_stage(medians: dict[str, float | None]) -> SQLTransformer:
    parts = []
    for c, m in medians.items():
        value = repr(float(m)) if m is not None else "0.0"
        parts.append(f"coalesce(CAST(`{c}` AS DOUBLE), CAST({value} AS DOUBLE)) AS `{c}`")
    cols = ", ".join(parts)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(f'`{c}`' for c in medians)}), {cols} FROM __THIS__")


def label_scales(rows: DataFrame, periods: int) -> tuple[int, list[float]]:
    """Number of training rows, and per period the typical one-week change of units.

    It is a power of two: units divided by it are exact, and so are their sums in any order.
    """
    change = F.abs(F.col("units_sold") - F.col("lag_1w"))
    sums = rows.groupBy("_since").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs("units_sold")).alias("level"), F.count(change).alias("changes"), F.sum(change).alias("change")
    ).collect()
    scales = []
    for i in range(periods):
        n, level, changes, change_sum = (sum(r[c] or 0 for r in sums if r["_since"] <= i) for c in ("n", "level", "changes", "change"))
        sizes = (change_sum / max(changes, 1), level / max(n, 1))
        scales.append(2.0 ** round(math.log2(next((v for v in sizes if v > 0), 1.0))))
    return sum(r["n"] for r in sums), scales


def partition_count(rows: int) -> int:
    """Partitions for so many training rows; it depends on nothing else, so that models can be repeated."""
    return max(min(-(-rows // SMALL_PARTITION_ROWS), FEW_PARTITIONS), -(-rows // PARTITION_ROWS), 1)


def fits_at_once(rows: int) -> int:
    """How many models of so many training rows may be fitted together."""
    return max(ROWS_AT_ONCE // max(rows, 1), 1)


def train_model(
    train: DataFrame, feature_cols: list[str] | None = None, settings: GbtSettings | None = None
) -> PipelineModel:
    """Fit the pipeline on ``train`` (weekly feature rows with ``units_sold``, one per SKU and week)."""
    return train_models(train, [None], feature_cols, settings)[0]


def train_models(
    weekly: DataFrame, ends: list[date | None], feature_cols: list[str] | None = None, settings: GbtSettings | None = None
) -> list[PipelineModel]:
    """For each of the rising dates ``ends``, the pipeline fitted on the weeks before it (None: on all).

    All models grow in the same passes over the rows.  Candidate thresholds come from the
    weeks that all of them train on, so no model learns anything of later weeks.  A model keeps a
    fill value for every input: the exact median if training rows lack some, else an
    approximate one for rows scored later.
    """
    s = settings or GbtSettings()
    cols = feature_cols or model_input_columns(weekly)
    earlier = [F.lit(True) if end is None else F.col("week_start") < F.lit(end) for end in ends]
    since = F.coalesce(*[F.when(e, F.lit(i)) for i, e in enumerate(earlier)])
    key_bits = F.xxhash64("sku_id", "week_start").bitwiseAND(F.lit(2**32 - 1))
    rows = weekly.withColumns({"_since": since, "_bits": key_bits}).where(F.col("_since").isNotNull())
    inputs = [F.col(c).cast("double").alias(c) for c in cols]

    n_rows, scales = label_scales(rows, len(ends))
    every = max(n_rows // boosting.THRESHOLD_ROWS, 1)
    some = rows.where((F.col("_since") == 0) & (F.col("_bits") % every == 0)).select(*inputs).toArrow()
    values = [c.to_numpy() for c in some.columns]
    edges = [boosting.thresholds(v, s.max_bins) for v in values]
    typical = [float(np.nanmedian(v)) if (~np.isnan(v)).any() else None for v in values]
    gaps = columns_with_gaps(rows, cols)
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = pool.map(lambda c: training_medians(rows, c, values[cols.index(c)], len(ends)), gaps)
    exact = [dict(zip(gaps, m, strict=True)) for m in zip(*found, strict=True)] or [{} for _ in ends]
    medians = [{c: t if m.get(c) is None else m[c] for c, t in zip(cols, typical, strict=True)} for m in exact]
    fill = [[boosting.encode(np.array([m[c] or 0.0]), e)[0] for c, e in zip(cols, edges, strict=True)] for m in medians]

    coding = boosting.Coding([len(e) + 1 for e in edges], [c in gaps for c in cols], s.max_bins + 1)
    labelled = rows.select(*inputs, F.col("units_sold").cast("double"), "_since", "_bits")
    coded = boosting.code_rows(labelled, edges, coding, len(ends), partition_count(n_rows))
    # A task costs more than its share of a tree level, unless it has very many rows.
    coded = coded.coalesce(max(weekly.sparkSession.sparkContext.defaultParallelism, n_rows // TASK_ROWS))
    grown = boosting.grow(coded, boosting.Periods(scales, np.array(fill, np.uint8)), coding, s)
    return [
        PipelineModel([
            _impute_stage(m),
            VectorAssembler(inputCols=cols, outputCol=FEATURES_COL),
            boosting.BoostedTrees.of(trees, edges, FEATURES_COL, SCALED_COL),
            SQLTransformer(statement=(
                f"SELECT * EXCEPT ({FEATURES_COL}, {SCALED_COL}), "
                f"GREATEST({SCALED_COL} * CAST({scale!r} AS DOUBLE), 0D) AS prediction FROM __THIS__"
            )),
        ])
        for m, trees, scale in zip(medians, grown, scales, strict=True)
    ]


def model_inputs(model: PipelineModel) -> list[str]:
    for st in model.stages:
        if isinstance(st, VectorAssembler):
            return list(st.getInputCols())
    raise ValueError("model has no feature assembler")


def feature_importance(model: PipelineModel) -> DataFrame:
    """One row per model input with its share of the total split gain."""
    spark = SparkSession.getActiveSession()
    names = model_inputs(model)
    rows = list(zip(names, model.stages[2].importances, strict=True))
    return spark.createDataFrame(rows, "feature string, importance double")


def predict_model(model: Transformer, rows: DataFrame) -> DataFrame:
    """Score rows: fill nulls with the scored rows' own medians, predict, floor at 0."""
    scored = model.transform(impute(rows, column_medians(rows, model_inputs(model))))
    return scored.select("sku_id", "week_start", F.col("units_sold").cast("long"), F.col("prediction").cast("double"))


def save_model(model: PipelineModel, path: str) -> None:
    """Store the fitted pipeline, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a stored pipeline; a missing path raises."""
    return PipelineModel.load(path)
