"""Document quality by a generalised additive model with pairwise interactions.

Each text becomes a few dozen numbers (``FEATURES``).  Boosting visits the
features one after another, over and over, and adds a small step to that
feature's lookup table; then it does the same for pairs of features.  A score
is the sum of one table entry per feature and pair, so it can be read and
explained, and whole batches are scored with array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.text import Texts, blocks
from harvestcast.session import ship_package
from harvestcast.sources.tables import read_table

FEATURES = (
    "log_bytes", "log_words", "mean_word", "space_share", "upper_share", "digit_share", "mark_share", "symbol_share",
    "stop_share", "exclaim_share", "pipe_share", "line_words", "log_lines", "distinct_share", "top_share",
    "repeat_share", "entropy", "capital_word_share", "end_mark_share", "short_word_share", "other_alphabet_share",
)
BINS = 32
PAIR_BINS = 8


def _class(letters: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(letters)] = True
    return table


UPPER, DIGIT = _class(range(65, 91)), _class(range(48, 58))
SYMBOL, STOP = _class(b"#*$%&<>@^~_=+\\{}[]"), _class(b".,;:?")
MARK = _class([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def text_features(texts: Texts) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros throughout."""
    data, words, n = texts.data, texts.words(), len(texts)
    size, count = np.diff(texts.bounds), words.counts()
    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(total[texts.bounds]) / np.maximum(size, 1)

    def by_word(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values)])
        return np.diff(total[words.first]) / np.maximum(count, 1)

    doc = np.repeat(np.arange(n), count)
    order = np.lexsort((words.hash, doc))
    code, own = words.hash[order], doc[order]
    fresh = np.ones(len(code), bool)
    fresh[1:] = (code[1:] != code[:-1]) | (own[1:] != own[:-1])
    at = np.flatnonzero(fresh)
    times, of = np.diff(np.append(at, len(code))), own[at]
    top = np.zeros(n)
    np.maximum.at(top, of, times)
    part = times / np.maximum(count[of], 1)
    entropy = np.bincount(of, -part * np.log2(np.maximum(part, 1e-12)), n)
    again = np.zeros(len(code))
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (doc[1:] == doc[:-1])
    long = words.stop - words.start
    lines = share(data == 10) * size + (size > 0)
    last = data[words.stop - 1] if len(long) else data[:0]
    first = data[words.start] if len(long) else data[:0]
    out = np.column_stack([
        np.log1p(size), np.log1p(count), by_word(long), share(np.isin(data, [32, 10])), share(UPPER[data]), share(DIGIT[data]),
        share(MARK[data]), share(SYMBOL[data]), share(STOP[data]), share(data == 33), share(data == 124),
        count / np.maximum(lines, 1), np.log1p(lines), np.bincount(of, minlength=n) / np.maximum(count, 1),
        top / np.maximum(count, 1), by_word(again), entropy, by_word(UPPER[first]), by_word(MARK[last]), by_word(long <= 3), share(data >= 128),
    ])
    return np.where(size[:, None] > 0, out, 0.0)


@dataclass
class AdditiveModel:
    """``edges[f]`` cuts feature ``f`` into bins; ``single`` and ``paired`` hold the lookup tables."""

    edges: np.ndarray
    coarse: np.ndarray
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    paired: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        fine, coarse = _bins(x, self.edges), _bins(x, self.coarse)
        total = np.full(len(x), self.base)
        for f in range(x.shape[1]):
            total += self.single[f, fine[:, f]]
        for k, (a, b) in enumerate(self.pairs):
            total += self.paired[k, coarse[:, a] * PAIR_BINS + coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(edges[f], x[:, f], "right") for f in range(x.shape[1])])


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0).T
    return np.ascontiguousarray(cuts)


def _stump_step(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4, ridge: float = 5.0) -> np.ndarray:
    """A tree over ordered bins with a few leaves: split where the gain is largest, again and again."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    value = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a > 1:
                m = np.arange(a + 1, b)
                gain = value(a, m) + value(m, b) - value(a, b)
                k = int(np.argmax(gain))
                best = max(best, (float(gain[k]), int(m[k])), key=lambda c: c[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:], strict=False):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return step


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 60, pair_rounds: int = 20, n_pairs: int = 10, rate: float = 0.3) -> AdditiveModel:
    """Fit the lookup tables by cyclic boosting on logistic loss.

    Pairs are chosen by how much of the remaining error a table over both
    features explains.  Without examples of both labels the model scores the
    share of label 1 (0.5 without any example).
    """
    share = (y.sum() + 1) / (len(y) + 2)
    k = x.shape[1]
    if len(np.unique(y)) < 2:
        nothing = np.zeros((k, 0))
        return AdditiveModel(nothing, nothing, float(np.log(share / (1 - share))), np.zeros((k, 1)), [], np.zeros((0, 1)))
    edges, coarse = _edges(x, BINS), _edges(x, PAIR_BINS)
    fine, rough = _bins(x, edges), _bins(x, coarse)
    base = float(np.log(share / (1 - share)))
    single, total = np.zeros((k, BINS)), np.full(len(y), base)
    for _ in range(rounds):
        for f in range(k):
            p = 1 / (1 + np.exp(-total))
            step = rate * _stump_step(np.bincount(fine[:, f], y - p, BINS), np.bincount(fine[:, f], p * (1 - p), BINS))
            single[f] += step
            total += step[fine[:, f]]
    cells = {c: rough[:, c[0]] * PAIR_BINS + rough[:, c[1]] for c in combinations(range(k), 2)}
    size = PAIR_BINS * PAIR_BINS
    p = 1 / (1 + np.exp(-total))
    gain = {c: np.sum(np.bincount(at, y - p, size) ** 2 / (np.bincount(at, p * (1 - p), size) + 5)) for c, at in cells.items()}
    pairs = sorted(gain, key=gain.get, reverse=True)[:n_pairs]
    paired = np.zeros((len(pairs), size))
    for _ in range(pair_rounds):
        for i, c in enumerate(pairs):
            p = 1 / (1 + np.exp(-total))
            step = rate * np.bincount(cells[c], y - p, size) / (np.bincount(cells[c], p * (1 - p), size) + 5)
            paired[i] += step
            total += step[cells[c]]
    return AdditiveModel(edges, coarse, base, single, pairs, paired)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        rows = text_features(texts)
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "x"])


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> AdditiveModel:
    """Fit the model on labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  When there are more than
    ``max_examples`` labels, those with the smallest hash of the id are used;
    this bounds what reaches the driver.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where("label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = sample.mapInArrow(_features_of, "label int, x array<double>").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(len(found), len(FEATURES))
    order = np.lexsort([*x.T, found["label"]])
    return fit_additive(x[order], found["label"].to_numpy(float)[order])


def score(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """Add the probability of good quality to every row of ``docs``.

    A null text counts as empty; empty texts get a score as well.  All columns
    of ``docs`` are kept, and one that has the name ``column`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def scores(text: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([text], ["text"])
        parts = [model.score(text_features(texts)) for _, texts in blocks([whole], limit=1 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(column, scores(F.coalesce("text", F.lit(""))))


def part(modulus: int):
    """Which of ``modulus`` parts a document falls into, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out to test them."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(docs, labels.where(part(3) != 1))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", (part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
