"""Columns named like those that operations use inside survive them."""

import pytest
from pyspark.sql import functions as F

from harvestcast.llm import decontamination, line_dedup, mixing, near_duplicates, quality_model

NAMES = [
    "runs", "of_id", "of_version", "_new", "version", "whole", "below", "part_budget", "planned_source", "of", "node", "root", "band", "grams", "item_id", "window",
    "picked", "first", "last", "bucket", "room", "spans", "features", "a.b",
]
LINE = " ".join(f"word{k}" for k in range(60))
TEXTS = [f"one\n{LINE}", f"two\n{LINE}", "a short text of seven words here", None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    return rows.select(*[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in NAMES], "text", "source", "doc_id")


OPERATIONS = {
    "lines": lambda docs: line_dedup.drop_repeated_lines(docs),
    "copies": lambda docs: near_duplicates.keep_one_of_each(docs),
    "leaks": lambda docs: decontamination.drop_leaks(docs, docs.where("doc_id = 2").select(F.col("doc_id").alias("item_id"), "text")),
    "mix": lambda docs: mixing.mix_sources(docs),
    "quality": lambda docs: quality_model.score(docs, quality_model.train(docs, docs.select("doc_id", F.lit(1).alias("label")).limit(0)), "score"),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_other_columns_are_kept(docs, name):
    result = OPERATIONS[name](docs)
    rows = [r.asDict() for r in result.collect()]
    assert result.columns[: len(docs.columns)] == docs.columns
    assert {r["doc_id"] for r in rows} == {"copies": {0, 2, 3}, "leaks": {0, 1, 3}}.get(name, {0, 1, 2, 3})
    assert all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in NAMES)
