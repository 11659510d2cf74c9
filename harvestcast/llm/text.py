"""Reading the words and grams of many texts at once, as NumPy arrays.

Inside a Spark task a batch of texts is one byte buffer.  Hashes come from
running polynomial sums over that buffer (modulo 2**64), so that the hash of
any stretch of bytes is one subtraction and one multiplication away.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1_000_000
"""Bytes of text handled at a time; one longer text is a block of its own."""

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_MARK = np.ones(256, bool)
"""ASCII characters other than letters and digits."""
IS_MARK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit numbers over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, UNBASE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    return _powers(1 << max(20, int(size).bit_length()))


class Texts:
    """Texts in one buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """From an Arrow string column; a null is an empty text."""
        if column.null_count:
            column = pc.fill_null(column, "")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, ends, data = column.buffers()
        at = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
        return cls(data, at - at[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def running(self, data: np.ndarray | None = None) -> np.ndarray:
        """Polynomial sums over the buffer, for ``stretch``."""
        data = self.data if data is None else data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * powers(len(data))[0][: len(data)], out=sums[1:])
        return sums

    def words(self, gap: np.ndarray = IS_SPACE, letters: np.ndarray | None = None) -> Words:
        """All words: runs of bytes that ``gap`` doesn't mark; none crosses texts.

        By default ASCII white space parts words.  ``letters`` replaces bytes
        before hashing, for example capitals by small letters.
        """
        solid = ~gap[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
        after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
        start = np.flatnonzero(solid & (~before | edge[:-1]))
        stop = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return Words(self, start, stop, letters)


class Words:
    """Words of a block in order, with the place in this order where each text begins."""

    def __init__(self, texts: Texts, start: np.ndarray, stop: np.ndarray, letters: np.ndarray | None = None):
        self.start, self.stop = start, stop
        self.first = np.searchsorted(start, texts.bounds)
        running = texts.running(None if letters is None else letters[texts.data])
        self.hash = mix(stretch(running, start, stop) + (stop - start).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of runs of ``size`` words within a text, and where each text's begin.

        A text with fewer words, but at least one, has one run: all its words.
        """
        code, n = self.hash, len(self.hash)
        whole = np.zeros(n, np.uint64)
        for k in range(min(size, n)):
            whole[: n - k] += code[k:] * powers(size)[0][k + 1]
        counts = self.counts()
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        out = mix(whole[np.repeat(self.first[:-1] - first[:-1], runs) + np.arange(first[-1])])
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            own = code[self.first[i] : self.first[i + 1]]
            out[first[i]] = mix(np.array([np.sum(own * powers(size)[0][1 : len(own) + 1])], np.uint64) + np.uint64(len(own)))[0]
        return out, first


def stretch(running: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:stop]``, the same wherever the stretch lies in the buffer."""
    return (running[stop] - running[start]) * powers(len(running))[1][start]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into pieces of about ``limit`` bytes of text."""
    for batch in batches:
        texts = Texts.of(batch.column(column))
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(texts.bounds, texts.bounds[begin] + limit, "right")) - 1)
            at = texts.bounds[begin : end + 1]
            yield batch.slice(begin, end - begin), Texts(texts.data[at[0] : at[-1]], at - at[0])
            begin = end


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed integers that Spark stores."""
    return pa.array(x.view(np.int64))
