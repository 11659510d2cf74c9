"""The training-corpus pipeline: from raw documents to a deduplicated, clean and balanced mix.

Each stage takes ``(spark, docs, base)`` and returns the documents that go on,
with the columns of ``documents``; the last one adds how often each document is
taken.  ``run`` stores every stage's result before the next one reads it, so
a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm import decontamination, line_dedup, mixing, near_duplicates, quality_model
from harvestcast.sources.tables import materialize, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the additive quality model rejects."""
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train(docs, labels)
    return quality_model.score(docs, model, "_quality").where("_quality >= 0.5").drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and documents of which nothing is left."""
    rest = line_dedup.drop_repeated_lines(docs).where("not emptied").select(*docs.columns)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_leaks(docs, read_table(spark, base, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source up to its word budget; ``copies`` says how often a document is taken."""
    return mixing.mix_sources(docs).where("copies > 0").drop("ticket")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table under ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
