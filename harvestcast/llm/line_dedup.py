"""Removing runs of lines that an earlier document, or the same one, already has.

Windows slide over the lines of each text, each just long enough to hold
``min_words`` words, and from every window the line with the smallest hash is
picked.  A repeated run holds a whole window, so the same line is picked in
every copy: picked lines are guaranteed fingerprints, and windows around a line
picked in one place only are dropped.  What is left is compared by the hash of
the whole window, not pair by pair, so that a line common to very many
documents costs no more than its windows.  Windows overlap, which makes up the
full length of a match; those met before are deleted.

A match consists of whole lines.  A passage that begins or ends inside a line
is only removed as far as it has ``min_words`` words in whole lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.columns import sets_aside_all_but
from harvestcast.llm.text import Texts, blocks, mix, signed, stretch
from harvestcast.session import ship_package
from harvestcast.sources.tables import materialize, read_table

MIN_WORDS = 50


def smallest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:last + 1]`` for each pair of ends.

    Any stretch is covered by two of the longest power of two that fits, so
    long stretches, as over many blank lines, cost no more than short ones.
    """
    out, size = values[first], 1
    while len(first) and size <= np.max(last - first + 1):
        fits = last - first + 1 >= size
        out[fits] = np.minimum(values[first[fits]], values[last[fits] - size + 1])
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return out


def line_windows(texts: Texts, min_words: int) -> dict[str, np.ndarray]:
    """Shortest runs of lines with ``min_words`` words, from each line forwards and backwards.

    Together they cover every run of lines that has so many words.
    """
    data, bounds = texts.data, texts.bounds
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks[~np.isin(breaks + 1, bounds)] + 1]))
    doc = np.searchsorted(bounds, start, "right") - 1
    stop = np.append(start[1:] - 1, len(data)) if len(start) else start
    last = np.append(doc[1:] != doc[:-1], True) if len(start) else np.zeros(0, bool)
    stop = np.where(last, bounds[doc + 1], stop)
    stop = np.where(last & (stop > start) & (data[stop - 1] == 10), stop - 1, stop) if len(start) else stop
    words = texts.words()
    before = np.searchsorted(words.start, np.append(start, len(data)))
    count = np.diff(before)
    first, n = np.searchsorted(doc, doc), len(start)
    final = np.searchsorted(doc, doc, "right") - 1
    at = np.arange(n)
    forth = np.searchsorted(before, before[:-1] + min_words) - 1
    back = np.searchsorted(before, before[1:] - min_words, "right") - 1
    pairs = np.concatenate([
        np.column_stack([at, forth])[(count > 0) & (forth <= final)],
        np.column_stack([back, at])[(count > 0) & (back >= first)],
    ]).astype(np.int64)
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs.reshape(0, 2)
    s, e = pairs.T
    running = texts.running()
    line = mix(stretch(running, start, stop) + (stop - start).astype(np.uint64))
    return {
        "doc": doc[s], "first": s - first[s], "last": e - first[s],
        "window": mix(stretch(running, start[s], stop[e]) + (stop[e] - start[s]).astype(np.uint64)), "picked": smallest(line, s, e),
    }


def _windows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            w = line_windows(texts, min_words)
            of = pa.array(w["doc"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("version").take(of), pa.array(w["first"]), pa.array(w["last"]), signed(w["window"]), signed(w["picked"])],
                ["doc_id", "version", "first", "last", "window", "picked"],
            )

    return run


def cut_lines(text: str, first: np.ndarray, last: np.ndarray) -> str:
    """``text`` without the lines of the given runs, counted from 0, ends included."""
    lines = text.split("\n")
    depth = np.zeros(len(lines) + 1, int)
    np.add.at(depth, np.minimum(first, len(lines)), 1)
    np.add.at(depth, np.minimum(last + 1, len(lines)), -1)
    gone = np.cumsum(depth)[:-1] > 0
    return "\n".join(x for x, out in zip(lines, gone, strict=True) if not out)


@sets_aside_all_but("doc_id", "text")
def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of runs of lines with at least ``min_words`` words.

    Documents come in the order of ``doc_id``, equal ids in the order of a
    hash of the text.  Every deleted line has an equal line at an earlier
    place that stays.  Returns all rows and columns of ``docs`` with the new
    ``text``, ``n_lines_removed`` and ``emptied`` (true where no word is left
    of a text that had repeated lines).  Null and empty texts stay as they are,
    and rows equal in id and text get the same result, which is that of one
    such row.
    """
    ship_package(docs.sparkSession)
    version = F.xxhash64("text").alias("version")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(
        docs.select("doc_id", version, "text").where("text is not null").mapInArrow(
            _windows(min_words), f"doc_id {id_type}, version long, first long, last long, window long, picked long"
        ),
        "line-windows",
    )
    place = F.struct("doc_id", "version", "first")
    shared = found.groupBy("picked").agg(F.min("window").alias("a"), F.max("window").alias("b"), F.min(place).alias("p"), F.max(place).alias("q"))
    seeds = shared.where("a != b or p != q").select("picked")
    near = found.join(seeds, "picked", "left_semi")
    origin = near.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin != latest").select("window", "origin")
    runs = (
        near.join(origin, "window").where(place > F.col("origin"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
        .select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "runs")
    )

    @F.pandas_udf("string")
    def cut(text: pd.Series, runs: pd.Series) -> pd.Series:
        def one(t, r):
            if r is None:
                return t
            ends = np.array([(x["first"], x["last"]) for x in r], np.int64)
            return cut_lines(t, ends[:, 0], ends[:, 1])

        return pd.Series([one(t, r) for t, r in zip(text, runs, strict=True)], dtype=object)

    old, new = F.size(F.split("text", "\n")), F.when(F.length("_new") > 0, F.size(F.split("_new", "\n"))).otherwise(0)
    joined = docs.alias("d").join(runs, F.col("d.doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_version")), "left")
    columns = [F.col("_new").alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns if c not in ("n_lines_removed", "emptied")]
    touched = F.col("runs").isNotNull()
    return joined.withColumn("_new", F.when(touched, cut("text", "runs")).otherwise(F.col("text"))).select(
        *columns,
        F.when(touched, old - new).otherwise(0).alias("n_lines_removed"),
        (touched & ~F.col("_new").rlike(r"[^\x20\x09-\x0D]")).alias("emptied"),
    )


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one has."""
    return drop_repeated_lines(read_table(spark, base, "documents"))
