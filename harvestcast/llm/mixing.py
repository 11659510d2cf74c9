"""Mixing document sources to target weights.

Every source gets a word budget.  Documents are drawn by a hash: a histogram
of words by source and hash bucket shows in which bucket a source's budget
runs out, only that bucket is split further, and the outcome is one hash
threshold per source.  Choosing documents is then a plain filter, without
sorting them, and the same rows are chosen on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.llm.columns import sets_aside_all_but
from harvestcast.sources.tables import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""

BITS = 12
LEVELS = 2


def cyclic_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by the source's place in code-point order."""
    return F.pmod(rank - 1, F.lit(3)) + 1


def source_targets(sources: DataFrame, weight=cyclic_weight, max_repeats: float = 3.0) -> DataFrame:
    """Add each source's word budget, ``target``.

    ``sources`` has one row per source with ``source`` and ``source_size``.
    The budgets share the words of all sources by weight; a source's budget
    stops at ``max_repeats`` times its size and the excess goes to the others
    by weight.  Going through the sources by the level at which they fill up,
    the first one that the remaining budget cannot fill fixes the level for
    all later ones.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    most = F.col("source_size") * max_repeats
    return (
        sources.withColumn("weight", weight(F.row_number().over(by_name)).cast("double"))
        .withColumn("full_at", most / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("settled", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
        .withColumn("level", F.coalesce(F.min("settled").over(everything)["level"], F.lit(float("inf"))))
        .withColumn("target", F.least(most, F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``below`` to ``budgets``: documents with ``ticket < below`` fill the part budget.

    Each level sums words by source and by the next ``BITS`` bits of the
    ticket, over the documents of the bucket in which the budget ran out.
    """
    cut = budgets.select("source", F.col("part_budget").alias("room"), F.lit(0).cast("long").alias("below"))
    for level in range(1, LEVELS + 1):
        width = 1 << (BITS * (LEVELS - level))
        inside = (
            sized.alias("d")
            .join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .where((F.col("ticket") >= F.col("below")) & (F.col("ticket") < F.col("below") + (width << BITS)))
            .groupBy("c.source", "room", F.floor(F.col("ticket") / width).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        running = Window.partitionBy("source").orderBy("bucket")
        upto = F.sum("words").over(running)
        edge = (
            inside.withColumn("over", upto - F.col("room"))
            .where("over > 0")
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "over", "words")).alias("edge"))
        )
        nearer = F.col("edge.over") < F.col("edge.words") / 2 if level == LEVELS else F.lit(False)
        cut = (
            cut.alias("c")
            .join(edge.alias("e"), F.col("c.source").eqNullSafe(F.col("e.source")), "left")
            .select(
                "c.source",
                F.when(F.col("edge").isNull(), F.col("room")).otherwise(F.col("edge.words") - F.col("edge.over")).alias("room"),
                F.when(F.col("edge").isNull(), F.col("below") + (width << BITS))
                .otherwise((F.col("edge.bucket") + nearer.cast("long")) * width)
                .alias("below"),
            )
        )
    return budgets.join(cut.select(F.col("source").alias("of"), "below"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``size`` in words and its ``ticket``, a hash of id and text."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumns({"size": words, "ticket": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << (BITS * LEVELS)))})


def drawn(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to ``sized`` how often each document is taken under the sources' thresholds."""
    of = plan.withColumnRenamed("source", "planned_source")
    copies = F.col("whole") + ((F.col("ticket") < F.col("below")) & (F.col("part_budget") > 0)).cast("long")
    return (
        sized.join(of, F.col("source").eqNullSafe(F.col("planned_source")))
        .withColumn("copies", copies)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("planned_source", "whole", "below", "part_budget")
    )


@sets_aside_all_but("doc_id", "source", "text")
def drawn_texts(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` with their sizes and how often each document is taken."""
    return drawn(measured(docs, seed), plan)


def plan_mix(sized: DataFrame, weight=cyclic_weight, max_repeats: float = 3.0) -> DataFrame:
    """Size, target, whole repeats and hash threshold of every source, stored as a small table."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    budgets = (
        source_targets(totals, weight, max_repeats)
        .withColumn("whole", F.floor(share + 1e-12))
        .withColumn("part_budget", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    )
    return materialize(hash_thresholds(sized, budgets), "mix-plan")


def mix_sources(docs: DataFrame, weight=cyclic_weight, max_repeats: float = 3.0, seed: int = 7, texts: bool = True) -> DataFrame:
    """Say how often each document enters the mix.

    Returns one row per row of ``docs`` (``doc_id``, ``source`` and ``text``
    are read) with the columns ``size`` in words, ``ticket``, ``source_size``,
    ``target``, ``copies`` and ``taken``, the words taken with repeats counted,
    after those of ``docs``, or after ``doc_id`` and ``source`` only if
    ``texts`` is false; columns of ``docs`` with these names are replaced.  A
    budget above a source's size takes all its documents once or more and part
    of them once again.  A null text has size 0, rows without a source form a
    source of their own, rows equal in id and text share their fate, and an
    empty table gives no rows.
    """
    sized = materialize(measured(docs.select("doc_id", "source", "text"), seed).drop("text"), "mix-sizes")
    plan = plan_mix(sized, weight, max_repeats)
    return drawn_texts(docs, plan, seed) if texts else drawn(sized, plan)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the source mix takes, over all documents."""
    return mix_sources(read_table(spark, base, "documents"), texts=False).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
