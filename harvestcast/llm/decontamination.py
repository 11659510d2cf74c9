"""Finding benchmark passages in documents by greedy string tiling.

A benchmark item counts as leaked when enough of its words can be laid out
with tiles: runs of words that also stand in the document, longest first, no
word used twice.  The order of the tiles doesn't matter, so passages that were
cut up and reordered are found as well.

Documents and items first meet by shared runs of five words.  A bit map of
fixed size says which runs can occur in the benchmark at all; documents give
away only the words around such runs, never their whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.columns import sets_aside_all_but
from harvestcast.llm.text import IS_MARK, SMALL, blocks, signed
from harvestcast.session import ship_package
from harvestcast.sources.tables import materialize, read_table

TILE = 5
COVERAGE = 0.5
MAP_BITS = 24


def _runs(tokens: list[int], used: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """Karp-Rabin hashes of all runs of ``length`` unused tokens, each from the one before."""
    modulus, base = (1 << 61) - 1, 1_000_003
    top, code, fresh = pow(base, length, modulus), 0, 0
    for i, token in enumerate(tokens):
        code = (code * base + token) % modulus
        if i >= length:
            code = (code - tokens[i - length] * top) % modulus
        fresh = 0 if used[i] else fresh + 1
        if fresh >= length:
            yield code, i - length + 1


def tile(item: list[int], text: list[int], least: int = TILE) -> int:
    """How many tokens of ``item`` greedy string tiling covers with runs found in ``text``."""
    used_item, used_text = [False] * len(item), [False] * len(text)
    covered, most = 0, min(len(item), len(text))

    def matches(length: int) -> list[tuple[int, int]]:
        at: dict[int, list[int]] = {}
        for code, i in _runs(item, used_item, length):
            at.setdefault(code, []).append(i)
        return [(i, j) for code, j in _runs(text, used_text, length) for i in at.get(code, ()) if item[i : i + length] == text[j : j + length]]

    while most >= least:
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if matches(middle) else (low, middle - 1)
        if low < least:
            break
        for i, j in matches(low):
            if not any(used_item[i : i + low]) and not any(used_text[j : j + low]):
                used_item[i : i + low] = used_text[j : j + low] = [True] * low
                covered += low
        most = low
    return covered


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        words = texts.words(IS_MARK, SMALL)
        grams, first = words.grams(TILE)
        long = words.counts() >= TILE
        of = np.repeat(np.arange(len(texts)), np.diff(first))
        keep = long[of]
        code, ends = words.hash, words.first.astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), signed(code))
        own = pa.array(of[keep])
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(own), signed(grams[keep]), pa.array((np.arange(len(of)) - first[of])[keep]), tokens.take(own)],
            ["item_id", "gram", "at", "tokens"],
        )


def _touching(bits: np.ndarray):
    """Per document the runs that can occur in the benchmark, and the words that they cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            words = texts.words(IS_MARK, SMALL)
            grams, first = words.grams(TILE)
            spot = grams >> np.uint64(64 - MAP_BITS)
            hit = np.flatnonzero((bits[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1))
            of = np.searchsorted(first, hit, "right") - 1
            hit, of = hit[words.counts()[of] >= TILE], of[words.counts()[of] >= TILE]
            rows, tokens, codes = [], [], []
            for d in np.unique(of):
                own = hit[of == d] if len(of) < 64 else hit[np.searchsorted(of, d) : np.searchsorted(of, d, "right")]
                cover = np.zeros(words.first[d + 1] - words.first[d] + 1, bool)
                for k in range(TILE):
                    cover[own - first[d] + k] = True
                place = np.flatnonzero(cover)
                parts = np.split(words.hash[words.first[d] + place].view(np.int64), np.flatnonzero(np.diff(place) > 1) + 1)
                rows.append(d)
                tokens.append([x for p in parts for x in (*p.tolist(), 0)])
                codes.append(np.unique(grams[own]).view(np.int64))
            at = pa.array(np.array(rows, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("version").take(at), pa.array(codes, pa.list_(pa.int64())), pa.array(tokens, pa.list_(pa.int64()))],
                ["doc_id", "version", "grams", "found"],
            )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold at least ``coverage`` of the words of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Returns one row per leaking document: ``doc_id``, ``version`` (a
    hash of its text), ``item_id`` and ``coverage`` of the item found most
    completely (the smallest id among equals), and ``n_items``.  Words are
    compared without case and punctuation.  Null texts, texts under five words
    and items under five words match nothing; repeated rows count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = lambda df, c: df.schema[c].dataType.simpleString()
    items = materialize(
        benchmark.select("item_id", "text").mapInArrow(
            _grams, f"item_id {kind(benchmark, 'item_id')}, gram long, at long, tokens array<long>"
        ),
        "benchmark-grams",
    )
    spot = F.shiftrightunsigned("gram", 64 - MAP_BITS)
    words = items.groupBy(F.shiftright(spot, 6).alias("i")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - MAP_BITS}) & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[words["i"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    found = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("version"), "text").where("text is not null").mapInArrow(
            _touching(bits.view(np.uint64)), f"doc_id {kind(docs, 'doc_id')}, version long, grams array<long>, found array<long>"
        ).dropDuplicates(["doc_id", "version"]),
        "benchmark-hits",
    )
    length = F.size("tokens")
    pairs = (
        found.select("doc_id", "version", F.explode("grams").alias("gram"))
        .join(items.select("gram", "item_id", "at", length.alias("n")), "gram")
        .groupBy("doc_id", "version", "item_id", "n")
        .agg(F.count_distinct("at").alias("shared"))
        .where(F.col("shared") * TILE >= coverage * F.col("n"))
        .select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "item_id")
    )

    @F.pandas_udf("double")
    def covered(item: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([tile(a.tolist(), b.tolist()) / len(a) for a, b in zip(item, text, strict=True)], dtype=float)

    texts = items.where("at = 0").select("item_id", "tokens").distinct()
    tiled = (
        pairs.join(found, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")))
        .join(texts, "item_id")
        .select("doc_id", "version", "item_id", covered("tokens", "found").alias("coverage"))
        .where(F.col("coverage") >= coverage)
    )
    best = F.min(F.struct((-F.col("coverage")).alias("less"), "item_id"))
    return tiled.groupBy("doc_id", "version").agg(best.alias("best"), F.count_distinct("item_id").alias("n_items")).select(
        "doc_id", "version", "best.item_id", (-F.col("best.less")).alias("coverage"), "n_items"
    )


@sets_aside_all_but("doc_id", "text")
def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages."""
    leaks = find_leaks(docs, benchmark, coverage).select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"))
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_version")), "left_anti")


def leaking_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents that hold benchmark passages."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).drop("version")
