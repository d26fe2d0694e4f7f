"""Summaries for managers: the weekly readout and the choice of a risk threshold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.risk import ACTIONS, MARKDOWN, REORDER, quadrant_of, reorder_qty_column

TOP_SKUS = 5


def largest_stakes(risk: DataFrame, n: int = TOP_SKUS) -> DataFrame:
    """(portfolio, category, top_skus): the ``n`` SKUs with the most money at stake, overall and per category.

    Each task first keeps the ``n`` best of every scope it holds, so no task gathers a whole scope.
    """
    scopes = F.explode(F.array(F.struct(F.lit(True).alias("portfolio"), F.lit(None).cast("string").alias("category")),
                               F.struct(F.lit(False).alias("portfolio"), F.col("category").alias("category"))))
    rows = risk.select("sku_id", "value_at_stake", scopes.alias("s")).select("sku_id", "value_at_stake", "s.*")
    order = Window.partitionBy("portfolio", "category").orderBy(F.col("value_at_stake").desc_nulls_last(), "sku_id")
    best = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    ranked = F.array_sort(F.collect_list(F.struct("place", "sku_id")))
    return best.groupBy("portfolio", "category").agg(F.transform(ranked, lambda x: x["sku_id"]).alias("top_skus"))


def executive_readout(risk: DataFrame, forecast: DataFrame, last_week: date | None) -> DataFrame:
    """Forecast revenue, reorder and markdown exposure and the biggest items, for the portfolio and each category.

    Forecast revenue covers the weeks after ``last_week`` of the SKUs in ``risk``, under their category there.
    Nulls count as 0, and a null category is one of its own.  The category rows add up to the portfolio row.
    """
    ahead = forecast.where(F.col("week_start") > F.lit(last_week).cast("date"))
    revenue = ahead.groupBy("sku_id").agg(F.sum(F.col("forecast") * F.col("list_price")).alias("revenue"))
    rows = risk.drop("revenue").join(revenue, "sku_id", "left")
    reorder, markdown = F.col("quadrant") == REORDER, F.col("quadrant") == MARKDOWN

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    sums = rows.rollup("category").agg(
        (F.grouping("category") == 1).alias("portfolio"),
        F.count(F.lit(1)).alias("n_skus"),
        total(F.lit(True), F.col("revenue")).alias("forecast_revenue"),
        F.count_if(reorder).alias("reorder_skus"),
        total(reorder, F.col("sales_at_risk")).alias("sales_at_risk"),
        total(reorder, F.col("suggested_reorder_qty") * F.col("unit_cost")).alias("po_value"),
        F.count_if(markdown).alias("markdown_skus"),
        total(markdown, F.col("locked_capital")).alias("locked_capital"),
        total(markdown, F.col("excess_units")).alias("excess_units"),
    )
    top = largest_stakes(risk).withColumnsRenamed({"portfolio": "_portfolio", "category": "_category"})
    same = (F.col("portfolio") == F.col("_portfolio")) & F.col("category").eqNullSafe(F.col("_category"))
    scope = F.when(F.col("portfolio"), "portfolio").otherwise("category").alias("scope")
    return sums.join(top, same).select(scope, *[c for c in sums.columns if c != "portfolio"], "top_skus")


def threshold_study(scored: DataFrame, percents: tuple[int, ...] = tuple(range(10, 100, 10))) -> DataFrame:
    """SKUs, money and order quantities per quadrant if another risk threshold counted as high.

    ``scored`` holds every SKU's scores, demand windows and money at stake, which stay as they are.
    One row per threshold and quadrant, zeros where no SKU falls.
    """
    spark = scored.sparkSession
    frame = spark.createDataFrame([(p, q) for p in percents for q in ACTIONS], "threshold_pct int, quadrant string")
    at = scored.withColumn("threshold_pct", F.explode(F.array(*[F.lit(p) for p in percents])))
    placed = at.withColumn("quadrant", quadrant_of(threshold=F.col("threshold_pct") / 100)).withColumn("units", reorder_qty_column())
    sums = placed.groupBy("threshold_pct", "quadrant").agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.sum("sales_at_risk").alias("sales_at_risk"),
        F.sum("locked_capital").alias("locked_capital"),
        F.sum("units").alias("reorder_units"),
        F.sum(F.col("units") * F.col("unit_cost")).alias("po_value"),
    )
    zero = {c: 0 for c in ("n_skus", "sales_at_risk", "locked_capital", "reorder_units", "po_value")}
    return frame.join(sums, ["threshold_pct", "quadrant"], "left").fillna(zero)
