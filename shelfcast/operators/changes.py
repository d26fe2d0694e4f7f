"""Two-sided comparisons of stored tables: what moved, what appeared and what is gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = ["quadrant", "stockout_risk", "overstock_risk", "value_at_stake"]


def refresh_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row per SKU whose quadrant differs between two risk tables or that only one of them holds.

    ``change`` is new, gone or moved.  stake_change counts an absent SKU as 0 and is null if the value of a
    present one is.  Both tables have one row per sku_id.
    """

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("sku_id", F.lit(True).alias(f"held_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in COMPARED])

    def stake(name: str) -> Column:
        return F.when(F.col(f"held_{name}").isNull(), F.lit(0.0)).otherwise(F.col(f"value_at_stake_{name}"))

    both = side(before, "before").join(side(now, "now"), "sku_id", "full_outer")
    change = F.when(F.col("held_before").isNull(), "new").when(F.col("held_now").isNull(), "gone").otherwise("moved")
    moved = F.col("held_before").isNull() | F.col("held_now").isNull() | ~F.col("quadrant_before").eqNullSafe(F.col("quadrant_now"))
    return both.where(moved).select(
        "sku_id", change.alias("change"), *[f"{c}_{name}" for c in COMPARED for name in ("before", "now")],
        (stake("now") - stake("before")).alias("stake_change"),
    )


def stock_reconciliation(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """The stock that risk scoring used beside each SKU's newest snapshot, one row per SKU that either side holds.

    ``scored`` is the latest known inventory of the weekly table, which only has snapshots from weeks with
    sales; ``latest`` is the current stock position.  ``status`` is unscored, no snapshot, stale (on-hand or
    on-order units differ) or same.
    """
    a = scored.select("sku_id", F.lit(True).alias("scored"), F.col("on_hand_units").alias("scored_on_hand"), F.col("on_order_units").alias("scored_on_order"))
    b = latest.select("sku_id", F.lit(True).alias("counted"), F.col("on_hand_units").alias("latest_on_hand"),
                      F.col("on_order_units").alias("latest_on_order"), "snapshot_date")
    same = F.col("scored_on_hand").eqNullSafe(F.col("latest_on_hand")) & F.col("scored_on_order").eqNullSafe(F.col("latest_on_order"))
    status = F.when(F.col("scored").isNull(), "unscored").when(F.col("counted").isNull(), "no snapshot").when(same, "same").otherwise("stale")
    return a.join(b, "sku_id", "full_outer").select(
        "sku_id", status.alias("status"), "scored_on_hand", "scored_on_order", "latest_on_hand", "latest_on_order", "snapshot_date",
        (F.col("latest_on_hand") - F.col("scored_on_hand")).alias("on_hand_change"),
    )
