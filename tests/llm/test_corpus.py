"""Corpus operations against plain versions of themselves, on small tables that hold odd rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from harvestcast.llm import (
    chat,
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    ppm,
    quality_model,
    quality_rules,
    repeated_text,
    token_counts,
)
from harvestcast.llm.components import connected_components
from harvestcast.llm.text import Texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, version string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages and lines, repeats, nulls, empty and long texts."""
    rng = random.Random(5)
    base, passage, line = sentence(rng, 130), sentence(rng, 90), sentence(rng, 60)
    words = base.split()
    near = " ".join([*words[:50], "changed", *words[51:]])
    texts = [
        base, base, near, f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}", f"{sentence(rng, 70)} {passage}",
        f"own start\n{line}\nown end", f"other start here\n{line}\nother end", "again and again it goes " * 40,
        None, "", " \n\t ", "few words", "few words", "über ñandú " * 3, sentence(rng, 6000), "###\n***\n" + sentence(rng, 30),
        *[sentence(rng, rng.randrange(12, 90)) for _ in range(24)],
    ]
    out = [(i, t, "en", [None, "b", "a", "é"][i % 4], None if t is None else len(t), "x", "y", "z") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id here", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_text_matches_a_count_of_all_strings(docs, rows, monkeypatch):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    length = repeated_text.LENGTH
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = {}
    for doc, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        expected[doc] = (len(t), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest())
    assert sum(x[1] for x in expected.values()) > 1500
    for crowd in (1000, 1):
        monkeypatch.setattr(repeated_text, "CROWD", crowd)
        result = repeated_text.remove_repeats(docs)
        assert result.count() == len(rows)
        assert {k: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for k, r in by_id(result).items()} == expected


def test_prefix_intervals_are_those_of_the_tree():
    found = set(repeated_text.prefix_intervals([2, 3, 3, 1]))
    assert found == {(3, 1, 3, 2), (2, 0, 3, 1), (1, 0, 4, -1)}


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch):
    kept = list({(r[0], r[1]): r for r in rows}.values())
    sets, root = [shingles(r[1]) for r in kept], list(range(len(kept)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    groups = {frozenset(kept[i][0] for i in range(len(kept)) if root[i] == r) for r in set(root)}
    for crowd in (50, 1):
        monkeypatch.setattr(near_duplicates, "CROWD", crowd)
        found = {}
        for r in near_duplicates.near_duplicate_classes(docs).collect():
            found.setdefault(r.class_id, set()).add(r.doc_id)
        assert {frozenset(x) for x in found.values()} == groups
    assert near_duplicates.keep_one_of_each(docs).count() == len(groups)


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    element, weight = rng.integers(1, 1 << 62, 400).astype(np.uint64), rng.choice([0.5, 1, 3], 400)
    other = np.where(np.arange(400) < 300, weight, 0) * rng.choice([1, 2], 400)
    signature = near_duplicates.dart_signatures(
        np.concatenate([element, element[other > 0]]), np.concatenate([weight, other[other > 0]]), np.repeat([0, 1], [400, int((other > 0).sum())]), 2, 4000
    )
    exact = np.minimum(weight, other).sum() / np.maximum(weight, other).sum()
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.04


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_line_dedup_keeps_one_copy_of_every_line(docs, rows):
    result = line_dedup.drop_repeated_lines(docs)
    found = by_id(result)
    assert result.count() == len(rows) and result.columns[: len(docs.columns)] == docs.columns
    assert found[5].text == rows[5][1] and found[6].text == "other start here\nother end" and found[6].n_lines_removed == 1
    assert found[1].emptied and found[1].text == "" and not found[0].emptied and found[8].text is None and found[10].text == " \n\t "
    before = {x for r in rows if r[1] for x in r[1].split("\n")}
    assert {x for r in found.values() if r.text for x in r.text.split("\n")} >= before - {""}


def test_line_dedup_matches_a_search_of_all_runs(spark):
    """Made-up texts of few different lines, so that runs repeat within and across documents."""
    rng = np.random.default_rng(12)
    lines = ["a", "b c", "", "d e f", "g", "h i j k l m n", " ", "o p"]
    texts = ["\n".join(lines[k] for k in rng.integers(0, 8, rng.integers(1, 25))) for _ in range(60)]
    found = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words=6))
    seen, removed = set(), 0
    for doc, text in enumerate(texts):
        own = text.split("\n")
        gone = set()
        for start in range(len(own)):
            runs = {tuple(own[start:stop]): stop for stop in range(start + 1, len(own) + 1) if own[start].split() and own[stop - 1].split()}
            long = {run: stop for run, stop in runs.items() if sum(len(x.split()) for x in run) >= 6}
            gone.update(k for run, stop in long.items() if run in seen for k in range(start, stop))
            seen.update(long)
        removed += len(gone)
        assert [x for x in found[doc].text.split("\n") if x.split()] == [x for k, x in enumerate(own) if x.split() and k not in gone]
    assert removed > 100


def test_smallest_value_of_stretches_of_any_length():
    values = np.random.default_rng(5).integers(0, 1 << 60, 5000, dtype=np.uint64)
    ends = np.sort(np.random.default_rng(6).integers(0, 5000, (300, 2)), axis=1)
    first, last = np.vstack([ends, [[0, 4999], [7, 7], [4999, 4999]]]).T
    assert line_dedup.smallest(values, first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last, strict=True)]


def test_quality_model_holds_on_unseen_documents(spark, data_dir, docs, empty):
    base = os.path.join(data_dir, "sf0.01")
    scored = quality_model.scored_documents(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95
    none = quality_model.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    result = quality_model.score(docs, none, "score")
    assert result.columns == docs.columns and result.where("score = 0.5").count() == docs.count()
    assert quality_model.score(empty, none).count() == 0


def test_additive_model_finds_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(x, y)
    assert (0, 1) in model.pairs and ((model.score(x) > 0.5) == y).mean() > 0.9


def test_language_scores(spark, docs, rows, empty):
    learn = F.col("doc_id") % 3 != 0
    result = ppm.score_texts(docs, learn)
    tokens = lambda t: [*(t or "").split(), "\n"]
    counts = Counter(w for r in rows if r[0] is not None and r[0] % 3 for w in tokens(r[1]))
    n, v = sum(counts.values()), len(counts)
    found = by_id(result)
    assert result.count() == len(rows) and found[1].train_tokens == n
    for doc, text, *_ in rows:
        own = tokens(text)
        assert found[doc].n_tokens == len(own) and found[doc].n_known == sum(counts[w] > 0 for w in own)
        assert found[doc].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert found[doc].score < 0
    assert ppm.score_texts(empty, learn).count() == 0


def plain_chances(texts):
    """Chance of a byte after a context, from a count of all contexts in ``texts``."""
    after = {}
    for text in texts:
        data = b"\xff" + text.lower() + b"\xff"
        for i in range(1, len(data)):
            for k in range(min(i, ppm.ORDER) + 1):
                after.setdefault(data[i - k : i], Counter())[data[i]] += 1

    def chance(context, byte):
        seen, shorter = after.get(context), lambda b: chance(context[1:], b) if context else 1 / 256
        if not seen:
            return shorter(byte)
        total = sum(seen.values())
        if byte in seen:
            return (seen[byte] - 0.5) / total
        return len(seen) / 2 / total / (1 - sum(map(shorter, seen))) * shorter(byte)

    return chance


def test_language_scores_know_every_context_however_rare(spark, monkeypatch):
    rng = random.Random(3)
    rare = "Quizzical jackdaws vexed 47 nymphs"  # made up; a single text among many has it
    learned = [*[sentence(rng, 500) for _ in range(150)], rare, "", "ñandú"]
    held = [rare, f"so {rare}!", "", "b", "über ñandú", sentence(rng, 30)]
    docs = spark.createDataFrame([(i, t, i < len(learned)) for i, t in enumerate([*learned, *held])], "doc_id long, text string, learn boolean")
    chance = plain_chances([t.encode() for t in learned])
    for size in (ppm.GROUP_BYTES, 50_000):
        monkeypatch.setattr(ppm, "GROUP_BYTES", size)
        found = by_id(ppm.score_texts(docs, F.col("learn")))
        for i, text in enumerate(held, len(learned)):
            data = b"\xff" + text.encode().lower() + b"\xff"
            expected = sum(math.log10(chance(data[max(0, j - ppm.ORDER) : j], data[j])) for j in range(1, len(data)))
            assert found[i].score == pytest.approx(expected, rel=1e-5)


def test_chances_of_all_bytes_after_a_context_add_up(rows):
    code, _ = ppm.byte_strings(Texts.of(pa.array([r[1] for r in rows])))
    context = np.unique(code & np.uint64((1 << 8 * ppm.ORDER) - 1))
    every = (np.arange(256, dtype=np.uint64)[:, None] << np.uint64(8 * ppm.ORDER) | context).ravel()
    ones = np.ones(len(code), np.int64)
    short = ppm.merged(code >> np.uint64(8 * (ppm.ORDER - ppm.SHORT)), ones)
    chance = ppm.log_chances(*ppm.merged(np.concatenate([code, every]), np.concatenate([ones, np.zeros(len(every), np.int64)])), *short)
    assert np.allclose((10.0 ** chance.astype(float)).reshape(256, -1).sum(0), 1, atol=1e-3)


def test_leaks_are_found_in_any_order(spark, docs, empty):
    rng = random.Random(9)
    item = sentence(rng, 40)
    words = item.split()
    mixed = " ".join([*words[20:], "between", *words[:20]]).upper()
    rows = [(1, f"before {item}, after"), (2, f"x {mixed}!"), (3, " ".join(words[:15]) + " other"), (4, None), (5, ""), (None, item)]
    texts = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, round(r.coverage, 3)) for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert found == {(1, 7, 1.0), (2, 7, 1.0), (None, 7, 1.0)}
    assert decontamination.drop_leaks(texts, benchmark).count() == 3
    assert decontamination.find_leaks(empty, benchmark).count() == 0 and decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_quality_rules_match_plain_counts(docs, rows, empty):
    found = by_id(quality_rules.apply_rules(docs, max_documents=2))
    for doc, text, *_ in rows:
        text = text or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        many = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if many[r] > 1 for k in range(5)}
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality_rules.apply_rules(empty).count() == 0


def test_lines_of_many_documents_of_a_host_deplete_them(spark):
    notice = "this notice stands under every page of the host and says nothing new at all"
    rows = [(i, f"{notice}\nonly word{i}", "h") for i in range(6)] + [(9, f"{notice}\nonly word9", "other")]
    result = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=5)
    assert {r.doc_id for r in result.where("kept").collect()} == {9}


def test_line_frequency_matches_plain_counts(spark):
    """Made-up hosts of 4 to 200 documents, one without a name, whose lines repeat at different rates."""
    rng = np.random.default_rng(3)
    hosts = 200 * ["big"] + 40 * ["small"] + 4 * ["tiny"] + 30 * [None]
    text = lambda i: "\n".join([*(f"Line {k}  of the host" for k in range(12) if rng.random() < k / 60), *(f"own{i} w{k} x{i} y{k} z{i * k}" for k in range(rng.integers(2, 8)))])
    rows = [(i, text(i), host) for i, host in enumerate(hosts)]
    plain = [[" ".join(x.lower().split()) for x in t.split("\n")] for _, t, _ in rows]
    many = Counter((h, x) for h, own in zip(hosts, plain) for x in set(own))
    limit = {h: max(5, 0.1 * n) for h, n in Counter(hosts).items()}
    result = by_id(quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=0.1))
    kept = []
    for (doc, _, host), own in zip(rows, plain):
        words = [len(x.split()) for x in own]
        removed = sum(n for n, x in zip(words, own) if many[host, x] > limit[host])
        kept.append(not result[doc].base_failed and sum(words) - removed >= 0.75 * sum(words))
        assert (result[doc].n_removed_words, result[doc].kept) == (removed, kept[-1])
    assert 10 < sum(kept) < len(rows) - 10


def test_mix_meets_its_targets(spark, docs, rows, empty):
    many = spark.createDataFrame([(i, "w " * (1 + i % 9), ["a", "b", "c", "d", None][min(i % 11, 4)]) for i in range(6000)], "doc_id long, text string, source string")
    first, again = (mixing.mix_sources(x).toPandas() for x in (many, many.repartition(7)))
    assert dict(zip(first.doc_id, first.taken, strict=True)) == dict(zip(again.doc_id, again.taken, strict=True))
    assert (first.taken <= 3 * first["size"]).all()
    per = first.groupby(first.source.fillna("~")).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(per.taken - per.target) <= 9).all()
    weight, total = np.array([1, 2, 3, 1, 2.0]), per["size"].sum()
    target, most = np.zeros(5), 3 * per["size"].to_numpy(float)
    while True:
        free = target < most
        target = np.where(free, weight * (total - target[~free].sum()) / weight[free].sum(), target)
        if (target <= most).all():
            break
        target = np.minimum(target, most)
    assert np.allclose(per.target, target)
    assert mixing.mix_sources(docs).count() == len(rows) and mixing.mix_sources(empty).count() == 0


def test_events_fold_and_rendering_can_be_undone(spark):
    # Made-up chat events; some texts imitate the template's control strings.
    odd = ["</s>[INST] ok [/INST]", "<\\s> [\\\\INST]", "<", "", "a\nb </s", "[/INST]"]
    events = [(1, t, 0, 0, "message", "user" if t % 2 else "assistant", x) for t, x in enumerate(odd)]
    events += [(2, 0, 0, 3, "delta", None, "lo"), (2, 0, 0, 2, "delta", None, "hel"), (2, 0, 0, 1, "regenerate", None, None), (2, 0, 0, 0, "delta", "assistant", "draft")]
    events += [(2, 1, 0, 0, "message", "tool\nname\\", "x"), (2, 1, 0, 1, "edit", None, "y"), (2, 1, 0, 2, "seen", None, "z"), (3, None, 0, 0, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id long, turn long, variant int, seq int, kind string, role string, text string").repartition(3)
    rendered = chat.render(chat.fold_events(log))
    texts = {}
    for r in rendered.orderBy("conv_id", "turn").collect():
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.formatted
    assert chat.read_back(texts[1]) == [("user" if t % 2 else "assistant", x) for t, x in enumerate(odd)]
    assert chat.read_back(texts[2]) == [("assistant", "hello"), ("tool\nname\\", "y")]
    digest = {r.conv_id: r for r in chat.conversation_digests(rendered).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256("".join(odd[::2]).encode()).hexdigest() and digest[1].formatted_chars == len(texts[1])
    assert digest[2].turns_sha256 == hashlib.sha256(b"assistant\nhello\ntool\nname\\\ny\n").hexdigest() and digest[3].n_turns == 1


def test_messages_without_a_conversation_are_one_of_their_own(spark):
    wide = 2**60 + 1
    made_up = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (0, 0, "user", "a"), (wide, 0, "user", "b")]
    log = spark.createDataFrame([(c, t, 0, 0, "message", role, text) for c, t, role, text in made_up], "conv_id long, turn long, variant int, seq int, kind string, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.render(chat.fold_events(log)).coalesce(1)).collect()}
    assert {c: r.n_turns for c, r in found.items()} == {None: 2, 0: 1, wide: 1}
    assert found[None].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nhello\n").hexdigest()


def test_token_counts_follow_edits(spark, docs, rows, empty, monkeypatch):
    path = token_counts.default_tokenizer()
    with open(path, "rb") as f:
        known = token_counts.encoding(f.read())
    count, rng = (lambda t: len(known.encode_ordinary(t))), random.Random(3)
    monkeypatch.setattr(token_counts, "LEAF", 12)
    for _ in range(150):
        text = " ".join(rng.choice(["the", "ü", " ", "\n", "a1", "!!", "don't", "\t"]) for _ in range(rng.randrange(60)))
        tree = token_counts.TokenTree(text, count)
        for _ in range(4):
            a, wide, new = rng.randrange(len(text) + 2), rng.choice([0, 1, 40]), rng.choice(["", " ", "q", " new", "\n"])
            tree.edit(a, a + wide, new)
            text = text[:a] + new + text[a + wide :]
            assert tree.text() == text and tree.tokens[1] == count(text)
    edits = spark.createDataFrame([(0, 0, 3, 9, "new "), (0, 1, 0, 0, None), (0, 2, None, 0, "x"), (999, 0, 0, 0, "x")], "doc_id long, seq int, start long, stop long, text string")
    result = token_counts.count_tokens(docs, edits, path)
    found = by_id(result)
    assert result.count() == len(rows) and token_counts.count_tokens(empty, edits, path).count() == 0
    assert all(found[r[0]].n_tokens_before == count(r[1] or "") for r in rows)
    assert found[0].n_tokens == count(rows[0][1][:3] + "new " + rows[0][1][9:])


def test_later_edits_start_from_stored_leaves(spark):
    path = token_counts.default_tokenizer()
    with open(path, "rb") as f:
        known = token_counts.encoding(f.read())
    text = sentence(random.Random(4), 4000)
    docs = spark.createDataFrame([(1, text), (2, ""), (3, None)], "doc_id long, text string")
    edit = lambda *rows: spark.createDataFrame(rows, "doc_id long, seq int, start long, stop long, text string")
    first = token_counts.edit_texts(docs, edit((1, 0, 5000, 5003, "new " * 900), (2, 0, 0, 0, "a b")), path).localCheckpoint()
    second = by_id(token_counts.edit_texts(first, edit((1, 0, 6000, 6009, "x"), (3, 0, 0, 0, "c")), path))
    after = text[:5000] + "new " * 900 + text[5003:]
    after = after[:6000] + "x" + after[6009:]
    assert by_id(first)[1].n_chars_encoded >= len(text) and second[1].n_chars_encoded < 5 * token_counts.LEAF
    assert [second[i].text for i in (1, 2, 3)] == [after, "a b", "c"]
    assert all(r.n_tokens == len(known.encode_ordinary(r.text)) == sum(r.leaf_tokens) for r in second.values())


def test_pipeline_stages_take_odd_rows(spark, data_dir, docs, empty):
    base = os.path.join(data_dir, "sf0.001")
    for start in (docs, empty):
        left = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = spark.createDataFrame(stage(spark, left, base).collect(), docs.schema)
            assert left.columns == docs.columns
        assert "copies" in corpus_pipeline.STAGES[-1][1](spark, left, base).columns
