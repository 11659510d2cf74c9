"""Which tokens of two vocabularies stand for the same text, by inverted bitmaps of token pairs.

Both tokenizers cut the same bytes.  Where a token of each ends at one byte,
the two are linked, and the text up to there is a group that both spell out in
full.  Documents are numbered within blocks, and every linked pair keeps a
compressed bitmap of the block's documents that have it, with further bitmaps,
one per binary digit, for documents that have it more than once.  Counting the
set bits of a pair over all blocks gives its documents and links.  The bitmaps
then carry the finished counts back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.text import blocks
from harvestcast.llm.token_counts import PATTERN
from harvestcast.session import ship_package
from harvestcast.sources.tables import materialize, read_table

SPAN = 8192
"""Most documents in a block; a plain bitmap has a bit for each."""
PLAIN = SPAN // 8
BLOCK = 8 << 20
SALTS = 16


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if visible, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabularies:
    """A byte-level vocabulary (``tokenizers`` JSON) and a ``sentencepiece`` model, with the bytes of their tokens."""

    def __init__(self, first: bytes, second: bytes):
        byte_of = byte_level()
        model = json.loads(first)["model"]
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary must follow the order of its merges")
        special = {t["id"] for t in json.loads(first).get("added_tokens", [])}
        self.ranked = tiktoken.Encoding("links", pat_str=PATTERN, mergeable_ranks={t: i for t, i in ranks.items() if i not in special}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.first = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first[i] = token
        piece = self.pieces.id_to_piece
        self.second = [bytes([int(piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.pieces.vocab_size())]
        self.first_size, self.second_size = (np.array([len(t) for t in tokens]) for tokens in (self.first, self.second))
        names = [f"{i}{end}" for i in range(len(self.first)) for end in ",|"] + [f"{i}{end}" for i in range(len(self.second)) for end in ",;"]
        self.names = np.array(names, object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text`` after a space in both vocabularies; none if either does not spell it byte by byte."""
        data = b" " + text.encode()
        a, b = self.ranked.encode_ordinary(" " + text), self.pieces.encode(text)
        if not text or b"".join(map(self.first.__getitem__, a)) != data or b"".join(map(self.second.__getitem__, b)) != data:
            a = b = []
        return np.array(a, np.int64), np.array(b, np.int64)

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``a`` and ``b`` of the tokens that end at the same byte."""
        ends, others = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        at = np.searchsorted(others, ends)
        same = np.flatnonzero(others[at] == ends) if len(b) else at
        return same, at[same]

    def groups(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
        """The groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        before = np.append(0, in_b[:-1] + 1)[: len(in_b)]
        order = np.empty(len(a) + len(b), np.int64)
        is_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        is_last[0][in_a] = is_last[1][in_b] = 1
        order[np.arange(len(a)) + np.repeat(before, np.diff(in_a, prepend=-1))] = 2 * a + is_last[0]
        order[np.arange(len(b)) + np.repeat(in_a + 1, np.diff(in_b, prepend=-1))] = 2 * (b + len(self.first)) + is_last[1]
        return "".join(self.names[order].tolist())[:-1]


@lru_cache(maxsize=1)
def vocabularies(first: bytes, second: bytes) -> Vocabularies:
    return Vocabularies(first, second)


def pack(bitmap: np.ndarray, doc: np.ndarray, count: int) -> pa.Array:
    """Compressed bitmaps from set bits, sorted by ``bitmap`` and ``doc``: a list of 16-bit places or plain bits, whichever is shorter."""
    sizes = np.bincount(bitmap, minlength=count)
    plain = 2 * sizes >= PLAIN
    offsets = np.append(0, np.cumsum(np.where(plain, PLAIN, 2 * sizes)))
    out = np.zeros(offsets[-1], np.uint8)
    rank = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    listed = ~plain[bitmap]
    out.view(np.uint16)[offsets[bitmap[listed]] // 2 + rank[listed]] = doc[listed]
    np.add.at(out, offsets[bitmap[~listed]] + doc[~listed] // 8, (1 << (doc[~listed] % 8)).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])


def unpack(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The set bits of compressed bitmaps: which bitmap, which document."""
    if not len(bitmaps):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = pa.types.is_large_binary(bitmaps.type)
    _, ends, data = bitmaps.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[bitmaps.offset : bitmaps.offset + len(bitmaps) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[: ends[-1]] if data is not None else np.zeros(0, np.uint8)
    sizes = np.diff(ends)
    plain = np.flatnonzero(sizes == PLAIN)
    counts = np.where(sizes == PLAIN, 0, sizes // 2)
    which = np.repeat(np.arange(len(sizes)), counts)
    rank = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    listed = data.view(np.uint16)[ends[which] // 2 + rank].astype(np.int64)
    row, doc = np.nonzero(np.unpackbits(data[ends[plain][:, None] + np.arange(PLAIN)], axis=1, bitorder="little"))
    return np.concatenate([which, plain[row]]), np.concatenate([listed, doc])


def postings(a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """One row per linked pair of a block: ids, its documents, and planes that hold how many more links each has."""
    links, times = np.unique(((a << 20 | b) << 13) | doc, return_counts=True)
    pair, doc = links >> 13, links & (SPAN - 1)
    new = np.diff(pair, prepend=-1) != 0
    row, pair = np.cumsum(new) - 1, pair[new]
    more = times - 1
    most = np.maximum.reduceat(more, np.flatnonzero(new)) if len(more) else more
    digits = np.ceil(np.log2(most + 1)).astype(np.int64)
    first = np.append(0, np.cumsum(digits))
    bits = [(first[row[has]] + k, doc[has]) for k in range(int(digits.max(initial=0))) for has in [np.flatnonzero(more >> k & 1)]]
    plane, of = (np.concatenate(c) for c in zip(*bits, strict=True)) if bits else (row[:0], doc[:0])
    order = np.lexsort((of, plane))
    planes = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pack(plane[order], of[order], int(first[-1])))
    return pair >> 20, pair & ((1 << 20) - 1), pack(row, doc, len(pair)), planes


FIELDS = "block long, place int, doc_id {0}, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, a int, b int, docs binary, planes array<binary>"


def link_tokens(docs: DataFrame, first: str, second: str, keep_groups: bool = False) -> DataFrame:
    """Encode every text with both vocabularies and store its links.

    The stored table has two kinds of rows: one per row of ``docs`` (``a`` is
    null) with its counts and its groups (``groups`` only if ``keep_groups``),
    and one per block and linked pair with the bitmaps.  ``first`` is the path
    of a byte-level vocabulary, ``second`` of a ``sentencepiece`` model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path in (first, second):
        with open(path, "rb") as f:
            files.append(f.read())
    shared = spark.sparkContext.broadcast(tuple(files))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(*shared.value)
        small = (batch.slice(i, SPAN) for batch in batches for i in range(0, batch.num_rows, SPAN))
        for n, (batch, _) in enumerate(blocks(small, limit=BLOCK)):
            block = TaskContext.get().partitionId() << 32 | n
            rows, found = [], []
            for place, text in enumerate(batch.column("text")):
                a, b = both.encode(text.as_py() or "")
                in_a, in_b = both.links(a, b)
                groups = both.groups(a, b, in_a, in_b)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((len(a), len(b), len(in_a), len(in_a), groups if keep_groups else None, digest))
                found.append((a[in_a], b[in_b], np.full(len(in_a), place)))
            a, b, bitmaps, planes = postings(*(np.concatenate(c) for c in zip(*found, strict=True))) if found else ([], [], [], [])
            size = len(rows), len(a)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            texts = [pa.concat_arrays([pa.array(c, k), pa.nulls(size[1], k)]) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            pairs = [pa.concat_arrays([pa.nulls(size[0], c.type), c]) for c in (pa.array(a, pa.int32()), pa.array(b, pa.int32()), bitmaps, planes)]
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(sum(size), block)), pa.concat_arrays([pa.array(np.arange(size[0], dtype=np.int32)), pa.nulls(size[1], pa.int32())]),
                 pa.concat_arrays([ids, pa.nulls(size[1], ids.type)]), *texts, *pairs],
                ["block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "groups_sha256", "a", "b", "docs", "planes"],
            )

    return materialize(docs.select("doc_id", "text").mapInArrow(linked, FIELDS.format(docs.schema["doc_id"].dataType.simpleString())), "token-links")


def set_bits(bitmap: Column) -> Column:
    """How many documents a compressed bitmap holds."""
    return F.when(F.length(bitmap) == PLAIN, F.bitmap_count(bitmap)).otherwise(F.length(bitmap) / 2).cast("long")


def pair_counts(links: DataFrame) -> DataFrame:
    """Per linked pair of ids (``a``, ``b``): ``n_docs``, ``n_links`` and ``best``, whether no other ``a`` has more links with this ``b``."""
    more = F.aggregate(F.transform("planes", lambda p, k: F.pow(F.lit(2), k).cast("long") * set_bits(p)), F.lit(0).cast("long"), lambda s, p: s + p)
    counts = (
        links.where("a is not null")
        .groupBy("a", "b")
        .agg(F.sum(set_bits(F.col("docs"))).alias("n_docs"), F.sum(set_bits(F.col("docs")) + more).alias("n_links"))
    )
    most = counts.groupBy(F.col("b").alias("of_b")).agg(F.max("n_links").alias("most"))
    return counts.join(most, F.col("b") == F.col("of_b")).select("a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each block, which arrive one after another, the links that are best and the sum of all links' counts."""
    block, best, total = None, np.zeros(SPAN, np.int64), np.zeros(SPAN, np.int64)

    def finished() -> pa.RecordBatch:
        place = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(place), block, np.int64)), pa.array(place.astype(np.int32)), pa.array(best[place]), pa.array(total[place])],
            ["block", "place", "n_best", "count_sum"],
        )

    for batch in batches:
        of = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(of)) + 1), len(of)] if len(of) else [0]
        for first, last in zip(cuts, cuts[1:], strict=False):
            if of[first] != block:
                if block is not None:
                    yield finished()
                block, best, total = of[first], np.zeros(SPAN, np.int64), np.zeros(SPAN, np.int64)
            part = batch.slice(first, last - first)
            n, is_best = part.column("n_links").to_numpy(), part.column("best").to_numpy(zero_copy_only=False).astype(np.int64)
            planes = part.column("planes")
            sizes = planes.value_lengths().to_numpy()
            digit = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            for bitmaps, row, times in (
                (part.column("docs"), np.arange(len(n)), np.ones(len(n), np.int64)),
                (planes.flatten(), np.repeat(np.arange(len(n)), sizes), 1 << digit),
            ):
                which, doc = unpack(bitmaps)
                np.add.at(total, doc, (n[row] * times)[which])
                np.add.at(best, doc, (is_best[row] * times)[which])
    if block is not None:
        yield finished()


def document_scores(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Per row of the encoded table: its counts, ``n_best`` and ``count_sum``.

    Frequent pairs occur in every block, so each pair's rows are spread over ``SALTS`` keys.
    """
    salts = F.explode(F.array(*map(F.lit, range(SALTS)))).alias("salt")
    rows = links.where("a is not null").select("block", "a", "b", "docs", "planes", F.pmod(F.hash("block"), F.lit(SALTS)).alias("salt"))
    scored = (
        rows.join(counts.select("a", "b", "n_links", "best", salts), ["a", "b", "salt"])
        .select("block", "docs", "planes", "n_links", "best")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_scores, "block long, place int, n_best long, count_sum long")
    )
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return (
        links.where("a is null").drop("a", "b", "docs", "planes").join(scored, ["block", "place"], "left")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zero, "groups", "groups_sha256")
    )


def align_tokens(docs: DataFrame, first: str, second: str, keep_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """Which tokens of two vocabularies stand for each other, over a whole corpus and in each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    the linked pairs with their counts, and one row per row of ``docs``.  A
    text that is null, empty, or not spelled byte by byte by both vocabularies
    has no tokens: its counts are zero.  A repeated row counts again; an empty
    table gives two empty tables.
    """
    links = link_tokens(docs, first, second, keep_groups)
    counts = materialize(pair_counts(links), "token-pairs")
    return counts, document_scores(links, counts)


def linked_documents(spark: SparkSession, base: str) -> DataFrame:
    """How two public vocabularies cut all documents, and how usual each document's cuts are."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, base, "documents"), *files, keep_groups=False)[1].drop("groups")
