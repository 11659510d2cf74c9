"""Examples made from small texts give these texts back."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from harvestcast.llm.fill_in_middle import ORDERS, Piece, arrange, cut, digest, fill_in_middle, restore, restore_texts, spell


@given(st.text(alphabet="ab<PSM>é🐟\n", max_size=30), st.sampled_from(sorted(ORDERS)), st.integers(0, 30), st.integers(0, 30))
def test_pieces_give_the_text_back(text, form, one, two):
    if any(sign in text for sign in ("<P>", "<S>", "<M>")):
        return
    first, second = sorted((min(one, len(text)), min(two, len(text))))
    pieces = arrange(text, form, first, second)
    parts = text[:first], text[first:second], text[second:]
    expected = f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}" if form == "psm" else f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    assert spell(pieces) == expected and digest(pieces) == hashlib.sha256(expected.encode()).hexdigest()
    assert spell(restore(expected, form)) == text


def test_cuts_split_pieces():
    pieces = [Piece("abc", 0, 3), Piece("xyz", 1, 3)]
    assert cut(pieces, 4) == [Piece("abc", 0, 3), Piece("xyz", 1, 2), Piece("xyz", 2, 3)]
    assert cut(pieces, 3) == cut(pieces, 0) == cut(pieces, 9) == pieces


def test_examples_of_odd_rows(spark):
    texts = [None, "", "a", "holds <S> itself", "über ñandú 🐟 " * 9, "long " * 100_000, *[f"text number {k} of many" for k in range(200)]]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(4, texts[4], "x", 4), (None, "no id", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n long").repartition(3)
    made = restore_texts(fill_in_middle(docs)).collect()
    known = dict(enumerate(texts)) | {None: "no id"}
    assert len(made) == len(rows)
    for r in made:
        assert r.text == (known[r.doc_id] or "") and r.n == len(r.text) and r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert (r.form == "plain") == (r.prefix_chars is None) == (r.output == r.text)
    forms = [r.form for r in made]
    assert forms.count("plain") < 50 and forms.count("psm") > forms.count("spm") > 10
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0
