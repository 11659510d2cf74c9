"""Turning texts into fill-in-the-middle examples, with a piece table per document.

A text is never copied while it is rearranged.  It stays in a buffer, the
marks between parts stay in another, and a document is a list of pieces that
point into them.  Cutting splits a piece in two, an arrangement puts pieces in
another order, and the order that undoes it gives the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.session import ship_package
from harvestcast.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = PREFIX + SUFFIX + MIDDLE
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
"""The place in the text of the parts that each form shows first, second and third."""
SIGNS = (PREFIX, MIDDLE, SUFFIX)


class Piece(NamedTuple):
    """Characters ``start`` to ``stop`` of a buffer."""

    buffer: str
    start: int
    stop: int


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """The same text with a border between pieces at character ``at``."""
    out = []
    for piece in pieces:
        size = piece.stop - piece.start
        if 0 < at < size:
            middle = piece.start + at
            out += [piece._replace(stop=middle), piece._replace(start=middle)]
        else:
            out.append(piece)
        at -= size
    return out


def span(pieces: list[Piece], start: int, stop: int) -> list[Piece]:
    """The pieces of characters ``start`` to ``stop``, after cutting at both."""
    out, at = [], 0
    for piece in cut(cut(pieces, start), stop):
        if start <= at < stop:
            out.append(piece)
        at += piece.stop - piece.start
    return out


def spell(pieces: list[Piece]) -> str:
    return "".join(buffer[start:stop] for buffer, start, stop in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text that the pieces spell, read piece by piece."""
    out = hashlib.sha256()
    for buffer, start, stop in pieces:
        out.update(buffer[start:stop].encode())
    return out.hexdigest()


def arrange(text: str, form: str, first: int, second: int) -> list[Piece]:
    """Pieces of a text whose middle lies between two places, each part behind its mark."""
    whole, size = [Piece(text, 0, len(text))], len(text)
    parts = [span(whole, 0, first), span(whole, first, second), span(whole, second, size)]
    out = []
    for k in ORDERS[form]:
        at = MARKS.index(SIGNS[k])
        out += [Piece(MARKS, at, at + len(SIGNS[k])), *parts[k]]
    return out


def restore(output: str, form: str) -> list[Piece]:
    """Pieces of an example in the order of the text that it was made from."""
    whole = [Piece(output, 0, len(output))]
    if form not in ORDERS:
        return whole
    order = ORDERS[form]
    starts = [output.index(SIGNS[k]) for k in order]
    stops = [*starts[1:], len(output)]
    parts = {k: span(whole, a + len(SIGNS[k]), b) for k, a, b in zip(order, starts, stops, strict=True)}
    return parts[0] + parts[1] + parts[2]


def plan(doc_id: object, text: str, seed: int, rate: int, suffix_first: int) -> tuple[str, int, int]:
    """Form and the two cuts of a document, drawn from its id."""
    code = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(code[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(sign in text for sign in SIGNS) or three % 100 >= rate:
        return "plain", 0, 0
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return "spm" if four % 100 < suffix_first else "psm", first, second


def _columns(batch: pa.RecordBatch, names: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    """The batch with further columns, given row by row."""
    values = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *[pa.array(v, kind) for v, kind in zip(values, names.values(), strict=True)]], [*batch.schema.names, *names]
    )


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``rate`` percent of the texts so that a model learns to fill in their middle.

    ``suffix_first`` percent of these show the suffix first.  Cuts and form
    follow from ``seed`` and ``doc_id``, so reruns agree and repeated rows get
    the same.  Returns per row of ``docs``: ``doc_id``, ``n`` (characters),
    ``form`` (plain, psm or spm), ``prefix_chars`` and ``middle_chars`` (null if
    plain), ``output`` and ``output_sha256``.  Null texts count as empty; empty
    texts and texts that hold a mark stay plain; a null id draws as an empty one.
    """
    ship_package(docs.sparkSession)
    names = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string(), "output_sha256": pa.string()}

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py() or ""
                form, first, second = plan(doc_id, text, seed, rate, suffix_first)
                if form == "plain":
                    pieces, sizes = [Piece(text, 0, len(text))], (None, None)
                else:
                    pieces, sizes = arrange(text, form, first, second), (first, second - first)
                rows.append((len(text), form, *sizes, spell(pieces), digest(pieces)))
            yield _columns(batch.select(["doc_id"]), names, rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    )


def restore_texts(examples: DataFrame) -> DataFrame:
    """The original texts (``text``) of examples, read from ``output`` and ``form`` alone; other columns stay."""
    ship_package(examples.sparkSession)

    @F.pandas_udf("string")
    def restored(output: pd.Series, form: pd.Series) -> pd.Series:
        return output.combine(form, lambda text, kind: spell(restore(text, kind)))

    return examples.withColumn("text", restored("output", "form"))


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, with digests of each example and of the text restored from it."""
    examples = restore_texts(fill_in_middle(read_table(spark, base, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
