"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (``a``, ``b``) with the smallest node of its component, ``root``.

    In each round a node takes the smallest label around it and then the label
    of that label, so paths shorten by half or better.  Labels are stored after
    each round; a lost executor costs no more than the round it was in.
    """
    both = materialize(
        links.where("a != b").select("a", "b").union(links.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")), "labels")
    while True:
        around = both.join(labels.select(F.col("a").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(around, "a").select("a", "root", F.least("root", "near").alias("next"))
        hop = labels.select(F.col("a").alias("next"), F.col("root").alias("hop"))
        moved = materialize(lower.join(hop, "next").select("a", F.col("root").alias("old"), F.least("next", "hop").alias("root")), "labels")
        labels = moved.select("a", "root")
        if moved.where("root != old").isEmpty():
            return labels.select(F.col("a").alias("node"), "root")
