"""Removing long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes that starts in two places is repeated, and
every byte under such a string goes.  Sorting all suffixes of a corpus would
move each byte hundreds of times, so the suffix array is a sparse one:

1. From each string the 64 bytes with the smallest hash are its anchor.  Equal
   strings have equal anchors, so only anchors found twice matter.  Successive
   strings with one anchor form a cell; a cell whose text is found twice as a
   whole is repeated without a closer look.
2. The other cells of a shared anchor are compared.  Their suffixes from the
   anchor on are sorted, and a stack scan over the common prefixes gives the
   tree of prefix intervals.  In each interval the texts before the anchor tell
   how far the match reaches to the left: where they differ, a maximal repeat
   begins, and all its occurrences are marked.
3. An anchor with very many different surroundings (a common line) is cut into
   narrower cells by the text that whole strings around it need to share, in
   the end into single strings, which are simply counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.text import Texts, blocks, mix, powers, signed, stretch
from harvestcast.session import ship_package
from harvestcast.sources.tables import materialize, read_table

LENGTH = 400
GRAM = 64
NARROW = 48
CROWD = 1000
"""Cells of one anchor that are compared in one task; more are cut narrower first."""


def anchor_cells(texts: Texts, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Cells of a block: strings starting from ``start`` to before ``stop`` have the anchor at ``at``."""
    n, grams = len(texts.data), length - gram + 1
    running, bounds = texts.running(), texts.bounds
    many = max(n - length + 1, 0)
    code = mix((running[gram:] - running[:-gram]) * powers(n)[1][: max(n - gram + 1, 0)]) if n >= gram else np.zeros(0, np.uint64)
    least = (code & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(code), dtype=np.uint64)
    width = 1
    while width * 2 <= grams:
        least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
        width *= 2
    if grams > width:
        least = np.minimum(least[: many], least[grams - width :][: many])
    start = np.arange(many)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))[:many]
    fits = start + length <= bounds[doc + 1]
    at, start, doc = (least[:many] & np.uint64(0xFFFFFFFF)).astype(np.int64)[fits], start[fits], doc[fits]
    new = np.append(True, (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])) if len(at) else np.zeros(0, bool)
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)] if len(start) else start
    at, doc = at[new], doc[new]
    whole = mix(stretch(running, first, last + length) + (at - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64))
    return {"doc": doc, "anchor": code[at], "whole": whole, "start": first - bounds[doc], "stop": last + 1 - bounds[doc], "at": at - bounds[doc]}


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        c = anchor_cells(texts)
        of = pa.array(c["doc"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(of), batch.column("version").take(of), signed(c["anchor"]), signed(c["whole"]), *[pa.array(c[k].astype(np.int32)) for k in ("start", "stop", "at")]],
            ["doc_id", "version", "anchor", "whole", "start", "stop", "at"],
        )


def shared_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their beginnings."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """The tree of prefix intervals of a sorted list of suffixes, by one scan with a stack.

    ``common[i]`` is the prefix that suffixes ``i`` and ``i + 1`` share.
    Yields depth, first and last suffix, and the depth of the interval above.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            inner, first = stack.pop()
            yield inner, first, i, max(depth, stack[-1][0] if stack else -1)
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def repeated_starts(pieces: list[tuple[bytes, int]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """Where strings of ``length`` bytes start that two pieces share around their anchors.

    A piece is its text and the place of the anchor in it.  Returns ranges of
    starts, ends included, for each piece.
    """
    order = sorted(range(len(pieces)), key=lambda i: pieces[i][0][pieces[i][1] :])
    right = [pieces[i][0][pieces[i][1] :] for i in order]
    left = [pieces[i][0][: pieces[i][1]][::-1] for i in order]
    by_left = sorted(range(len(order)), key=left.__getitem__)
    rank = {k: i for i, k in enumerate(by_left)}
    found: list[list[tuple[int, int]]] = [[] for _ in pieces]
    common = [shared_prefix(a, b) for a, b in zip(right, right[1:], strict=False)]
    for depth, first, last, above in prefix_intervals(common):
        least, most = max(length - depth, 0), length - 1 - max(above, 0)
        members = sorted(range(first, last + 1), key=rank.__getitem__)
        reach = [shared_prefix(left[a], left[b]) for a, b in zip(members, members[1:], strict=False)]
        for k, m in enumerate(members):
            far = min(max(reach[k - 1] if k else 0, reach[k] if k < len(reach) else 0), most)
            if far >= least:
                at = pieces[order[m]][1]
                found[order[m]].append((at - far, at - least))
    return found


def recut(piece: bytes, at: int, width: int, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """Narrower cells of a piece: key, place in the piece, end, and the new anchor's place.

    Strings that start at most ``width`` - 1 bytes apart share the text that
    all of them hold, and this text is the key.
    """
    last = len(piece) - length
    for step in range((at - last) // width if at > last else 0, at // width + 1):
        anchor = at - step * width
        low, high = max(anchor - width + 1, 0), min(anchor, last)
        if low <= high:
            core = piece[anchor : anchor - width + 1 + length]
            yield int.from_bytes(hashlib.blake2b(core + step.to_bytes(4, "big"), digest_size=8).digest(), "big", signed=True), low, high + length, anchor


PIECE = "level int, key long, doc_id {0}, version long, start int, at int, single boolean, piece binary"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the cells to compare, those of crowded anchors cut narrower."""
    for batch in batches:
        for i, (text, cells) in enumerate(zip(batch.column("text"), batch.column("cells").to_pylist(), strict=True)):
            data, rows = text.as_py().encode(), []
            for c in cells:
                piece = data[c["start"] : c["stop"] - 1 + LENGTH]
                if c["crowded"]:
                    rows += [(2, key, c["start"] + a, m - a, c["single"], piece[a:b]) for key, a, b, m in recut(piece, c["at"] - c["start"], NARROW)]
                else:
                    rows.append((1, c["anchor"], c["start"], c["at"] - c["start"], c["single"], piece))
            level, key, start, at, single, piece = zip(*rows, strict=True) if rows else [()] * 6
            one = pa.array([i] * len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(level, pa.int32()), pa.array(key, pa.int64()), batch.column("doc_id").take(one), batch.column("version").take(one),
                 pa.array(start, pa.int32()), pa.array(at, pa.int32()), pa.array(single, pa.bool_()), pa.array(piece, pa.binary())],
                ["level", "key", "doc_id", "version", "start", "at", "single", "piece"],
            )


SPAN = ["doc_id", "version", "start", "stop"]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated text from pieces that arrive sorted by level and key."""

    kinds: list[pa.DataType] = []

    def rows() -> Iterator[dict]:
        for batch in batches:
            kinds[:] = [batch.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int32()]
            yield from batch.to_pylist()

    def spans() -> Iterator[tuple]:
        for _, group in groupby(rows(), key=lambda r: (r["level"], r["key"])):
            own = list(group)
            if len(own) > 1:
                for r, starts in zip(own, repeated_starts([(r["piece"], r["at"]) for r in own]), strict=True):
                    if r["single"]:
                        for a, b in starts:
                            yield r["doc_id"], r["version"], r["start"] + a, r["start"] + b + LENGTH

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], SPAN)

    held: list[tuple] = []
    for span in spans():
        held.append(span)
        if len(held) >= 20_000:
            yield batch_of(held)
            held = []
    if held:
        yield batch_of(held)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every string in the pieces of crowds that even narrow cells left."""
    for batch in batches:
        for i, (piece, start) in enumerate(zip(batch.column("piece"), batch.column("start"), strict=True)):
            texts = Texts(np.frombuffer(piece.as_py(), np.uint8), np.array([0, len(piece.as_py())]))
            at = np.arange(len(texts.data) - LENGTH + 1)
            one = pa.array(np.full(len(at), i))
            yield pa.RecordBatch.from_arrays(
                [signed(mix(stretch(texts.running(), at, at + LENGTH))), batch.column("doc_id").take(one), batch.column("version").take(one), pa.array((start.as_py() + at).astype(np.int32))],
                ["string", "doc_id", "version", "start"],
            )


def find_repeats(docs: DataFrame) -> DataFrame:
    """Byte spans (``start``, ``stop``) of ``docs`` under strings that start twice or more."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = ["doc_id", "version"]
    cells = materialize(docs.mapInArrow(_cells, f"doc_id {kind}, version long, anchor long, whole long, start int, stop int, at int"), "cells")
    anchors = cells.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b")).where("n > 1")
    shared = materialize(cells.join(anchors.select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "anchor"), "shared-cells")
    place = F.struct(*key, "start", "stop", "at")
    kinds = materialize(
        shared.where("mixed").groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("one")), "cell-kinds"
    )
    span = lambda df: df.select(*key, "start", (F.col("stop") - 1 + LENGTH).alias("stop"))
    copied = kinds.where("copies > 1").select("anchor", "whole")
    plain = span(shared.where("not mixed")).union(span(shared.where("mixed").join(copied, ["anchor", "whole"], "left_semi")))
    crowds = kinds.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded"))
    wanted = (
        kinds.join(crowds, "anchor")
        .groupBy(F.col("one.doc_id").alias("of_id"), F.col("one.version").alias("of_version"))
        .agg(F.collect_list(F.struct("anchor", "crowded", "one.start", "one.stop", "one.at", (F.col("copies") == 1).alias("single"))).alias("cells"))
    )
    texts = docs.dropDuplicates(key).join(wanted, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")))
    pieces = materialize(texts.select(*key, "text", "cells").mapInArrow(_pieces, PIECE.format(kind)), "pieces")
    group = ["level", "key"]
    sizes = pieces.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
    near = pieces.join(sizes, group)
    few = near.where((F.col("level") == 1) | (F.col("n") <= CROWD)).drop("n")
    compared = few.repartition(*group).sortWithinPartitions(*group).mapInArrow(_compared, f"doc_id {kind}, version long, start int, stop int")
    strings = near.where((F.col("level") == 2) & (F.col("n") > CROWD)).mapInArrow(_single_strings, f"string long, doc_id {kind}, version long, start int")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = strings.join(twice, "string", "left_semi").select(*key, "start", (F.col("start") + LENGTH).alias("stop"))
    return plain.union(compared).union(counted)


def merge_spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joined spans in order; spans that touch become one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data, removed, n = (text.as_py() or "").encode(), 0, 0
            digest, at = hashlib.sha256(), 0
            if spans.as_py():
                own = spans.values.flatten()
                for a, b in zip(*merge_spans(*[x.to_numpy().astype(np.int64) for x in own]), strict=True):
                    digest.update(data[at:a])
                    removed, n, at = removed + b - a, n + 1, b
            digest.update(data[at:])
            out.append((len(data), int(removed), n, digest.hexdigest()))
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string()), batch.column("spans")],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without its repeated strings.

    Returns one row per row of ``docs`` (``doc_id`` and ``text`` are read):
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining UTF-8 bytes, and ``spans``, the byte
    ranges found, which may overlap.  A null text is empty, texts shorter than
    a string stay whole, and a repeated row repeats its text.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    spans = (
        find_repeats(keyed.where("text is not null")).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        .select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "spans")
    )
    rows = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,stop:int>>"
    )


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the byte strings that the corpus has twice or more."""
    return remove_repeats(read_table(spark, base, "documents")).drop("spans")
