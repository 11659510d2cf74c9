"""Linked tokens against a plain count over small texts, and bitmaps against sets."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from harvestcast.llm import token_links
from harvestcast.llm.token_links import align_tokens, byte_level, pack, unpack

TEXTS = [
    None, "", " ", "one two  three", "one two  three", "the the the cat\n\nsat", "über ñandú 🐟", "<|endoftext|> and </s>", "tab\there  x", "ﬁne ligature",
    "don't 12345 stop!!! " * 40, "word " * 3000, "x" * 5000, "▁ block",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spelled(files):
    """Both tokenizers as functions from a text to ids and their bytes."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte_of = byte_level()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    return (
        lambda t: [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + t, add_special_tokens=False).ids],
        lambda t: [(i, piece(i)) for i in second.encode(t)],
    )


def plain_links(text, encoders):
    """Links and groups of one text, token by token."""
    both = [encode(text or "") for encode in encoders]
    if not text or any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in both):
        return 0, 0, [], ""
    ends = []
    for tokens in both:
        at, own = 0, {}
        for k, (_, token) in enumerate(tokens):
            at += len(token)
            own[at] = k
        ends.append(own)
    links, groups, before = [], [], (-1, -1)
    for at in sorted(ends[0].keys() & ends[1].keys()):
        now = ends[0][at], ends[1][at]
        links.append(tuple(tokens[k][0] for tokens, k in zip(both, now, strict=True)))
        groups.append("|".join(",".join(str(i) for i, _ in tokens[a + 1 : b + 1]) for tokens, a, b in zip(both, before, now, strict=True)))
        before = now
    return len(both[0]), len(both[1]), links, ";".join(groups)


def test_links_match_a_plain_count(spark, files, monkeypatch):
    rows = [(i if i else None, t, "x", i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a long").repartition(3)
    encoders = spelled(files)
    known = {i if i else None: plain_links(t, encoders) for i, t in enumerate(TEXTS)}
    count = Counter(link for _, _, links, _ in known.values() for link in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    monkeypatch.setattr(token_links, "BLOCK", 300)
    pairs, scored = align_tokens(docs, *files)
    assert {(r.a, r.b): r.n_links for r in pairs.collect()} == dict(count)
    within = Counter(link for _, _, links, _ in known.values() for link in set(links))
    assert {(r.a, r.b): r.n_docs for r in pairs.collect()} == dict(within)
    found = scored.collect()
    assert len(found) == len(TEXTS)
    for r in found:
        n_a, n_b, links, groups = known[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(links), len(links), groups)
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert [df.count() for df in align_tokens(docs.limit(0), *files)] == [0, 0]


def test_bitmaps_keep_their_bits():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(8192, size, replace=False)) for size in (1, 0, 511, 512, 513, 8192, 3)]
    packed = pack(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), len(sets))
    which, doc = unpack(packed)
    assert all((np.sort(doc[which == k]) == s).all() for k, s in enumerate(sets))
    assert max(len(x) for x in packed.to_pylist()) == 1024
