"""Forecast of newly launched SKUs, which have no season of their own yet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import iso_week
from shelfcast.operators.baseline import HORIZON
from shelfcast.operators.common import bounded_broadcast, cut_lineage

# A SKU is new for this many days after its launch.
NEW_DAYS = 364


def seasonal_patterns(weekly: DataFrame) -> DataFrame:
    """Mean units per SKU of each category and week; the pattern of a null category spans all SKUs."""
    sums = [F.sum("units_sold").alias("units"), F.count("units_sold").alias("skus")]
    per_category = weekly.groupBy("category", "week_start").agg(*sums)
    total = per_category.groupBy("week_start").agg(F.sum("units").alias("units"), F.sum("skus").alias("skus"))
    known = per_category.where(F.col("category").isNotNull())
    both = known.unionByName(total.withColumn("category", F.lit(None).cast("string")))
    return both.select(F.col("category").alias("pattern"), "week_start", (F.col("units") / F.col("skus")).alias("usual"))


def cold_start_forecast(weekly: DataFrame, master: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Weekly forecast of every SKU launched within a year of the last week, sold or not.

    The seasonal pattern of its category, made of older SKUs only, is scaled by how the SKU sold so far
    against it.  A SKU without category, or whose category has no older SKU, follows the pattern of all.
    Weeks that end before the launch get 0; without any older SKU the forecast is null.
    """
    last = weekly.agg(F.max("week_start")).first()[0]
    first_rows = master.groupBy("sku_id").agg(F.min(F.struct("ordinal", "category", "launch_date")).alias("r"))
    new = first_rows.select("sku_id", "r.category", "r.launch_date").where(F.col("launch_date") > F.date_sub(F.lit(last), NEW_DAYS))
    sold = weekly.select("sku_id", "category", "week_start", "units_sold")
    patterns = cut_lineage(seasonal_patterns(sold.join(new, "sku_id", "left_anti")))

    named = patterns.where(F.col("pattern").isNotNull()).select("pattern").distinct()
    new = new.join(bounded_broadcast(named), F.col("category") == F.col("pattern"), "left")

    own = sold.drop("category").join(new.select("sku_id", "pattern"), "sku_id").alias("s")
    usual = bounded_broadcast(patterns).alias("p")
    same = F.col("s.pattern").eqNullSafe(F.col("p.pattern")) & (F.col("s.week_start") == F.col("p.week_start"))
    both = F.col("usual").isNotNull()
    levels = own.join(usual, same, "left").groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("weeks_sold"),
        F.try_divide(F.sum(F.when(both, F.col("units_sold"))), F.sum("usual")).alias("level"),
    )

    weeks = [last + timedelta(days=7 * step) for step in range(1, horizon + 1)] if last else []
    ahead = F.explode(F.array(*[F.lit(w) for w in weeks]).cast("array<date>"))
    mean = patterns.groupBy("pattern").agg(F.avg("usual").alias("mean"))
    season = patterns.groupBy("pattern", iso_week("week_start").alias("iso")).agg(F.max_by("usual", "week_start").alias("seasonal"))
    rows = new.join(levels, "sku_id", "left").withColumn("week_start", ahead).withColumn("iso", iso_week("week_start")).alias("n")
    rows = rows.join(bounded_broadcast(mean).alias("m"), F.col("n.pattern").eqNullSafe(F.col("m.pattern")), "left")
    in_season = F.col("n.pattern").eqNullSafe(F.col("y.pattern")) & (F.col("n.iso") == F.col("y.iso"))
    rows = rows.join(bounded_broadcast(season).alias("y"), in_season, "left")
    level = F.coalesce("level", F.lit(1.0))
    unlaunched = F.date_add("week_start", 6) < F.col("launch_date")
    return rows.select(
        "sku_id", "week_start", "category", F.coalesce("weeks_sold", F.lit(0)).cast("long").alias("weeks_sold"), level.alias("level"),
        F.when(unlaunched, 0.0).otherwise(level * F.coalesce("seasonal", "mean")).alias("forecast"),
    )
