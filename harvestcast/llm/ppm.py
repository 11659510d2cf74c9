"""Scoring texts by prediction by partial matching over bytes.

How often does each byte of the training texts follow the last one, two or up
to six bytes?  A byte is predicted from the longest context known.  If it was
never seen there, an escape is paid and the next shorter context predicts it,
leaving out the bytes that the longer one had ruled out.  The code length of a
text is the sum over its bytes.

All contexts count, however rare, so what is known grows with the training
texts.  No machine holds all of them: texts are dealt into groups, and a group
asks for the chances of just the strings that its texts have.  Strings whose
contexts end in the same three bytes are counted in one place; only what is
shorter, at most 2**24 strings, is known everywhere.

A second, plainer score looks every word up in the exact word counts of the
training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.text import SMALL, Texts, blocks, mix, signed
from harvestcast.session import ship_package, task_slots
from harvestcast.sources.tables import materialize, read_table

ORDER = 6
SHORT = 2
"""Contexts up to this length are known everywhere."""

END, NONE = 255, 254
"""Bytes that UTF-8 doesn't have: between texts, and beyond the reach of a context."""

END_WORD = np.uint64(1)
GROUP_BYTES = 32 << 20
ROWS = 256


def ended(texts: Texts) -> np.ndarray:
    """The texts in small letters, each with an end mark."""
    n = len(texts)
    data = np.full(len(texts.data) + n, END, np.uint8)
    keep = np.ones(len(data), bool)
    keep[texts.bounds[1:] + np.arange(n)] = False
    data[keep] = SMALL[texts.data]
    return data


def byte_strings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``ORDER`` bytes before it, and the text it belongs to.

    The predicted byte is the highest one of the number, then come the bytes
    before it, the nearest first, so that strings with shorter contexts are
    prefixes.  Contexts reach back to the end mark before their text.
    """
    data = ended(texts)
    size = np.diff(texts.bounds) + 1
    before = np.concatenate([np.full(ORDER, END, np.uint8), data])
    code = data.astype(np.uint64)
    for k in range(1, ORDER + 1):
        code <<= np.uint64(8)
        code |= before[ORDER - k : len(before) - k]
    start = texts.bounds[:-1] + np.arange(len(texts))
    for reach in range(1, ORDER):
        at, beyond = start[size >= reach] + reach - 1, ORDER - reach
        code[at] = code[at] >> np.uint64(8 * beyond) << np.uint64(8 * beyond) | np.uint64(int.from_bytes([NONE] * beyond))
    return code, np.repeat(np.arange(len(texts)), size)


def merged(code: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order with the sums of their counts."""
    if not len(code):
        return code, count
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    return code[first], np.add.reduceat(count[order], first)


def merged_parts(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """``merged`` over many pieces, holding little more than the result."""
    code, count, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > max(2_000_000, len(code)):
            code, count = merged(*map(np.concatenate, zip((code, count), *waiting, strict=True)))
            waiting, size = [], 0
    return merged(*map(np.concatenate, zip((code, count), *waiting, strict=True)))


def packed(x: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side because they are alike."""
    return pa.compress(x.view(np.uint8).reshape(len(x), -1).T.tobytes(), codec="lz4", asbytes=True)


def unpacked(data: bytes, kind: type, size: int) -> np.ndarray:
    wide = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * wide, codec="lz4"), np.uint8)
    return np.ascontiguousarray(planes.reshape(wide, size).T).view(kind).ravel()


def _strings_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct byte strings of a group of texts and how often its training texts have them."""

    def pieces():
        for batch, texts in blocks(table.to_batches()):
            code, doc = byte_strings(texts)
            code = code << np.uint64(1) | np.asarray(batch.column("train")).astype(np.uint64)[doc]
            code.sort()
            first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
            learned = (code[first] & np.uint64(1)).astype(np.int64)
            yield code[first] >> np.uint64(1), np.diff(np.append(first, len(code))) * learned

    return merged_parts(pieces())


def string_places(code: np.ndarray, places: int) -> np.ndarray:
    """Where strings are counted: the last ``SHORT + 1`` bytes of the context choose the place."""
    context = code >> np.uint64(8 * (ORDER - SHORT - 1)) & np.uint64((1 << 8 * (SHORT + 1)) - 1)
    return mix(context + np.uint64(1)) % np.uint64(places)


def word_places(code: np.ndarray, places: int) -> np.ndarray:
    return code % np.uint64(places)


def by_place(place: np.ndarray, places: int) -> dict[int, np.ndarray]:
    """For each place the codes that belong there, in order."""
    place = place.astype(np.min_scalar_type(places))
    order = np.argsort(place, kind="stable")
    begin = np.searchsorted(place[order], np.arange(places + 1).astype(place.dtype))
    return {i: order[a:b] for i, (a, b) in enumerate(zip(begin[:-1], begin[1:], strict=True)) if b > a}


def _questions(part: int, words: bool, code: np.ndarray, count: np.ndarray, place: np.ndarray, places: int) -> pa.Table:
    own = by_place(place, places)
    return pa.table({
        "part": pa.array([part] * len(own), pa.int64()), "place": pa.array(list(own), pa.int64()), "words": pa.array([words] * len(own), pa.bool_()),
        "size": pa.array([len(at) for at in own.values()], pa.int64()),
        "codes": pa.array([packed(np.diff(code[at], prepend=np.uint64(0))) for at in own.values()], pa.binary()),
        "counts": pa.array([packed(count[at]) for at in own.values()], pa.binary()),
    })


def _answers(answers: pa.Table, words: bool, place: np.ndarray, places: int, kind: type) -> np.ndarray:
    """What was found out about each of a group's words or strings."""
    found, own = np.zeros(len(place), kind), by_place(place, places)
    for row in answers.filter(pc.equal(answers["words"], words)).to_pylist():
        at = own[row["place"]]
        found[at] = unpacked(row["found"], kind, len(at))
    return found


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the strings with contexts of ``SHORT`` bytes."""

    def pieces():
        for batch in batches:
            for size, codes, counts in zip(*(batch.column(c).to_pylist() for c in ("size", "codes", "counts")), strict=True):
                count = unpacked(counts, np.int64, size)
                seen = count > 0
                yield np.cumsum(unpacked(codes, np.uint64, size))[seen] >> np.uint64(8 * (ORDER - SHORT)), count[seen]

    code, count = merged_parts(pieces())
    yield pa.RecordBatch.from_arrays([signed(code), pa.array(count)], ["code", "n"])


def lengthen(code: np.ndarray, n: np.ndarray, lengths: range, shorter: list[np.ndarray]) -> list[np.ndarray]:
    """Follow the chance of each string's byte from short contexts to longer ones.

    ``code`` holds distinct strings in order, with contexts of the last of
    ``lengths``, and ``n`` their counts.  Returns for every string how often the
    byte followed this longest context, how often any byte did, and the byte's
    chance; ``shorter`` has the same for the context before the first of ``lengths``.
    """
    for k in lengths:
        string = code >> np.uint64(8 * (lengths[-1] - k))
        first = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
        back = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code))))
        string, count = string[first], np.add.reduceat(n, first)
        short_count, short_total, chance = (x[first] for x in shorter)
        context = np.unique(string & np.uint64((1 << 8 * k) - 1), return_inverse=True)[1]
        seen = count > 0
        total, kinds, ruled = (np.bincount(context, x)[context] for x in (count, seen, seen * short_count))
        known = total > 0
        if k:
            known &= string & np.uint64(255) != NONE
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = kinds / 2 / total * short_total / (short_total - ruled + kinds / 2)
            chance = np.where(known, np.where(seen, (count - 0.5) / total, escape * chance), chance)
        shorter = [x[back] for x in (count, total, chance)]
    return shorter


def log_chances(code: np.ndarray, n: np.ndarray, short: np.ndarray, short_n: np.ndarray) -> np.ndarray:
    """log10 chance of the byte of each string.

    ``code`` and ``n`` hold all training strings whose contexts share their
    last ``SHORT + 1`` bytes with one of them, and ``short`` with ``short_n``
    all that have contexts of ``SHORT`` bytes.
    """
    own = code >> np.uint64(8 * (ORDER - SHORT))
    every = np.union1d(short, own)
    count = np.zeros(len(every), np.int64)
    count[np.searchsorted(every, short)] = short_n
    even = [np.full(len(every), x) for x in (1.5, 256.0, 1 / 256)]  # as (n - 0.5) / total, every byte is equally likely
    at = np.searchsorted(every, own)
    shorter = [x[at] for x in lengthen(every, count, range(SHORT + 1), even)]
    return np.log10(lengthen(code, n, range(SHORT + 1, ORDER + 1), shorter)[2]).astype(np.float32)


def _answer(short=None):
    """Add up the counts that all groups have for the codes of a place, and tell each group about its own.

    Words get their counts, strings the chances that follow from them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("part", "place", "size", "codes", "counts")), strict=True)]
        codes = lambda row: np.cumsum(unpacked(row[3], np.uint64, row[2]))
        code, n = merged_parts((codes(row), unpacked(row[4], np.int64, row[2])) for row in asked)
        value = log_chances(code, n, *short.value) if short else n
        for i in range(0, len(asked), ROWS):
            rows = asked[i : i + ROWS]
            once = np.arange(i, i + len(rows)) == 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.int64()), pa.array([short is None] * len(rows)),
                    pa.array([packed(value[np.searchsorted(code, codes(row))]) for row in rows], pa.binary()), pa.array(n.sum() * once), pa.array((n > 0).sum() * once),
                ],
                ["part", "place", "words", "found", "n", "kinds"],
            )

    return run


ANSWERS = "part long, place long, words boolean, found binary, n long, kinds long"


def string_chances(asked: DataFrame) -> DataFrame:
    """Chances of the byte strings that groups of texts ask for."""
    counts = asked.select("size", "codes", "counts").mapInArrow(_short_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    short = asked.sparkSession.sparkContext.broadcast((counts["code"].to_numpy().astype(np.uint64), counts["n"].to_numpy().astype(np.int64)))
    return asked.groupBy("place").applyInArrow(_answer(short), ANSWERS)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in small letters and of an end after each text, with the text they belong to."""
    words = texts.words(letters=SMALL)
    doc = np.concatenate([np.repeat(np.arange(len(texts)), words.counts()), np.arange(len(texts))])
    return np.concatenate([words.hash, np.full(len(texts), END_WORD)]), doc


def _ask(places: int):
    def run(table: pa.Table) -> pa.Table:
        """The distinct tokens and byte strings of a group of texts and how often training texts of the group have them."""
        part = table["part"][0].as_py()
        word, n = merged_parts((code, np.asarray(batch.column("train")).astype(np.int64)[doc]) for batch, texts in blocks(table.to_batches()) for code, doc in [_tokens(texts)])
        code, count = _strings_of(table)
        return pa.concat_tables([
            _questions(part, True, word, n, word_places(word, places), places), _questions(part, False, code, count, string_places(code, places), places)
        ])

    return run


def _score_group(places: int):
    def run(texts_of: pa.Table, answers: pa.Table) -> pa.Table:
        known, _ = merged_parts((code, np.zeros(len(code), np.int64)) for _, texts in blocks(texts_of.to_batches()) for code, _ in [_tokens(texts)])
        count = _answers(answers, True, word_places(known, places), places, np.int64)
        strings, _ = _strings_of(texts_of)
        chance = _answers(answers, False, string_places(strings, places), places, np.float32)
        out = []
        for batch, texts in blocks(texts_of.to_batches()):
            code, doc = _tokens(texts)
            c = count[np.searchsorted(known, code)]
            n = len(texts)
            string, of = byte_strings(texts)
            order = np.argsort(string)
            score = np.bincount(of[order], chance[np.searchsorted(strings, string[order])], n)
            out.append(pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("train"), pa.array(np.bincount(doc, minlength=n)),
                    pa.array(np.bincount(doc[c > 0], minlength=n)), pa.array(np.bincount(doc, np.log10(c + 1.0), n)), pa.array(score),
                ],
                ["doc_id", "train", "n_tokens", "n_known", "seen", "score"],
            ))
        return pa.Table.from_batches(out)

    return run


def score_texts(docs: DataFrame, train) -> DataFrame:
    """Score every row of ``docs``, learning from the rows for which ``train`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (word counts plus one) and
    ``score`` (byte contexts), both log10 probabilities.  Tokens are words in
    small letters and one end per text.  Null texts count as empty, repeated
    rows are rows of their own, and without training rows every byte is
    equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(size // GROUP_BYTES, min(size >> 20, task_slots(spark))) + 1
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    asked = materialize(
        dealt.groupBy("part").applyInArrow(_ask(parts), "part long, place long, words boolean, size long, codes binary, counts binary"), "strings-and-words"
    )
    counted = materialize(asked.where("words").groupBy("place").applyInArrow(_answer(), ANSWERS), "word-counts")
    known = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("v")).first()
    answers = counted.union(string_chances(asked.where("not words"))).select("part", "place", "words", "found")
    scored = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _score_group(parts), f"doc_id {id_type}, train boolean, n_tokens long, n_known long, seen double, score double"
    )
    every = float(np.log10(known["n"] + known["v"] + 1))
    return scored.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(known["n"]).cast("long").alias("train_tokens"),
        (F.col("seen") - F.col("n_tokens") * every).alias("base_score"), "score",
    )


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from training."""
    return score_texts(read_table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
