"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every end of ``links`` (a, b): label is the smallest node of its component.

    Every turn takes the smallest label among neighbours and then the label's own
    label, so long chains shrink by half.  Each turn is stored, never collected.
    """
    links = links.select("a", "b").where("a <> b")
    both = cut_lineage(links.union(links.select("b", "a")).distinct())
    labels, before = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), None
    while True:
        labels = cut_lineage(labels)
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total is None or total == before:
            return labels
        before = total
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("label"))
        own = lower.select(F.col("node").alias("at"), F.col("label").alias("next"))
        labels = lower.join(own, F.col("label") == F.col("at")).select("node", F.col("next").alias("label"))
