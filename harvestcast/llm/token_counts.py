"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves at places where no token can cross: between a
visible character and the white space after it.  A tree over the leaves sums
characters and tokens.  An edit replaces the leaves that it touches, together
with neighbours whose border it disturbed, and only these are encoded again.
The sizes and token counts of the leaves are kept beside the text, so that a
later batch of edits starts from them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's tokenizer splits a text before merging bytes."""

BORDER = re.compile(r"(?<=[!-~])(?=[ \n])")
LEAF = 512


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, given by the file's content."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def cut(text: str) -> list[str]:
    """The leaves of a text."""
    cuts, at = [0], LEAF
    while at < len(text) and (border := BORDER.search(text, at)):
        cuts.append(border.start())
        at = border.start() + LEAF
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class TokenTree:
    """Leaves of a text under a tree of sums: node ``i`` has the children ``2 i`` and ``2 i + 1``."""

    def __init__(self, text: str, count, known: list[tuple[int, int]] | None = None):
        """``known`` has the characters and tokens of each leaf, as ``sizes`` gave them for this text."""
        self.count, self.encoded = count, 0
        if known:
            ends = list(accumulate(chars for chars, _ in known))
            self.leaves = [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        else:
            self.leaves = cut(text)
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.chars[self.width + i], self.tokens[self.width + i] = len(leaf), known[i][1] if known else self._encode(leaf)
        for i in range(self.width - 1, 0, -1):
            self._sum(i)

    def _encode(self, leaf: str) -> int:
        self.encoded += len(leaf)
        return self.count(leaf) if leaf else 0

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        i = self.width + leaf
        self.chars[i], self.tokens[i] = len(text), self._encode(text)
        while i > 1:
            i //= 2
            self._sum(i)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and the place of its first character."""
        i, before = 1, 0
        while i < self.width:
            i *= 2
            if at >= before + self.chars[i] and self.chars[i + 1]:
                before += self.chars[i]
                i += 1
        return i - self.width, before

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text on one side."""
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None

    def edit(self, start: int, stop: int, text: str) -> None:
        """Replace the characters from ``start`` to ``stop``; places beyond the text mean its end."""
        start = max(0, min(start, self.chars[1]))
        stop = max(start, min(stop, self.chars[1]))
        first, begin = self._find(start)
        last, _ = self._find(max(start, stop - 1))
        old = "".join(self.leaves[first : last + 1])
        new = old[: start - begin] + text + old[stop - begin :]
        while (left := self._beside(first, -1)) is not None and not BORDER.match(self.leaves[left][-1] + new[:1], 1):
            new, first = self.leaves[left] + new, left
        while (right := self._beside(last, 1)) is not None and not (new and BORDER.match(new[-1] + self.leaves[right][0], 1)):
            new, last = new + self.leaves[right], right
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")
        self._set(first, new)

    def text(self) -> str:
        return "".join(self.leaves)

    def sizes(self) -> list[tuple[int, int]]:
        """Characters and tokens of each leaf; leaves that edits made long are cut first."""
        out = []
        for i, leaf in enumerate(self.leaves, self.width):
            pieces = cut(leaf) if len(leaf) > 2 * LEAF else [leaf]
            if len(pieces) > 1:
                out += [(len(piece), self._encode(piece)) for piece in pieces]
            elif leaf:
                out.append((len(leaf), self.tokens[i]))
        return out


def edit_texts(docs: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Apply a batch of edits to every document and follow its token count.

    ``edits`` has ``doc_id``, ``seq``, ``start``, ``stop`` and ``text``: in the
    order of ``seq``, the characters from ``start`` to ``stop`` of the text as
    it is by then are replaced by ``text``.  ``tokenizer`` is a rank file.
    Returns per row of ``docs``: ``doc_id``, the new ``text``, ``leaf_chars``
    and ``leaf_tokens``, ``n_tokens_before``, ``n_tokens``, ``n_chars`` after
    the edits, and ``n_chars_encoded`` for all of this.  Store the result and
    give it as ``docs`` with the next batch: rows that have leaves are encoded
    only where edits touch them, the others once in full.  Null texts count as
    empty; edits without a document, or with a null place, are left out; a
    repeated row gets the same edits.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    own = (
        edits.where("start is not null and stop is not null")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.sort_array(F.collect_list(F.struct("seq", F.col("start").cast("long").alias("start"), F.col("stop").cast("long").alias("stop"), F.coalesce("text", F.lit("")).alias("text")))).alias("edits"))
    )
    names = ["text", "leaf_chars", "leaf_tokens", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"]

    @F.pandas_udf("text string, leaf_chars array<int>, leaf_tokens array<int>, n_tokens_before long, n_tokens long, n_chars long, n_chars_encoded long")
    def followed(text: pd.Series, edits: pd.Series, chars: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        ranked = encoding(ranks.value)

        def one(t: str, changes, chars, tokens) -> tuple:
            known = None if chars is None or tokens is None else list(zip(map(int, chars), map(int, tokens), strict=True))
            tree = TokenTree(t, lambda leaf: len(ranked.encode_ordinary(leaf)), known)
            before = tree.tokens[1]
            for e in changes if changes is not None else ():
                tree.edit(e["start"], e["stop"], e["text"])
            sizes = tree.sizes()
            return tree.text(), [c for c, _ in sizes], [n for _, n in sizes], before, tree.tokens[1], tree.chars[1], tree.encoded

        return pd.DataFrame([one(*row) for row in zip(text, edits, chars, tokens, strict=True)], columns=names)

    leaves = [F.col(c) if c in docs.columns else F.lit(None).cast("array<int>").alias(c) for c in ("leaf_chars", "leaf_tokens")]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *leaves)
    return rows.join(own, F.col("doc_id") == F.col("of"), "left").withColumn("c", followed("text", "edits", "leaf_chars", "leaf_tokens")).select("doc_id", "c.*")


def count_tokens(docs: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """The counts of ``edit_texts`` alone, for a batch that no other follows."""
    return edit_texts(docs, edits, tokenizer).select("doc_id", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
