"""Near-duplicate documents by DartMinHash signatures.

Darts are thrown at a board that has one strip per shingle, as wide as the
shingle's weight.  Where darts land depends on hashes of the shingle alone, so
texts that share shingles share darts.  Each dart carries a coordinate and a
time; the earliest dart of every coordinate makes up the signature.  Two texts
agree in a coordinate with a probability equal to their weighted Jaccard
similarity.  The number of darts does not depend on the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.columns import sets_aside_all_but
from harvestcast.llm.components import connected_components
from harvestcast.llm.text import Texts, blocks, mix, signed
from harvestcast.session import ship_package
from harvestcast.sources.tables import materialize, read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
"""At a similarity of 0.8, 25 bands of 5 coordinates miss 1 pair in 20,000."""

CROWD = 50
"""Bands with more nodes are searched by rare shingles instead of pair by pair."""

PROBES = 12
"""Members of a crowded band's largest component that every text outside it is compared with first."""

BLOCK = 1 << 19
"""Bytes of text whose shingles are held at a time."""

SKETCH = 8
"""64-bit numbers in a sketch of a shingle set."""

COUNT_BITS = 18
"""First bits of a shingle's hash by which its frequency is counted."""

POISSON = np.cumsum([np.exp(-1) / np.prod(np.arange(1, k + 1), initial=1.0) for k in range(12)])
"""How likely a cell of area 1 holds at most 0, 1, 2, ... darts."""


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def dart_signatures(element: np.ndarray, weight: np.ndarray, doc: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures of ``n`` weighted sets, ``size`` numbers each.

    ``element`` (hashes, each at most once in a set), ``weight`` (over 0) and
    ``doc`` (the set, in ascending order) describe the sets together.  A set
    without elements gets zeros.
    """
    out = np.zeros((n, size), np.uint64)
    total = np.bincount(doc, weight, n)
    until = np.divide(size * (np.log(size) + 3), total, out=np.zeros(n), where=total > 0)
    open_ = total > 0
    while open_.any():
        use = open_[doc]
        e, w, d = element[use], weight[use], doc[use]
        values, times, slots = [], [], []
        low, high = 0.0, 1.0
        while len(e):
            width = high - low
            cells = np.ceil(until[d] * width).astype(np.int64)
            of = np.repeat(np.arange(len(e)), cells)
            cell = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
            code = mix(e[of] + mix(cell.astype(np.uint64) * np.uint64(2) + np.uint64(int(high) << 40)))
            darts = np.searchsorted(POISSON, _unit(code), "right")
            hit = np.repeat(np.arange(len(of)), darts)
            number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(code[hit] + number.astype(np.uint64) + np.uint64(1))
            time = (cell[hit] + _unit(mix(dart + np.uint64(77)))) / width
            owner = of[hit]
            inside = (time < until[d[owner]]) & (low + width * _unit(mix(dart + np.uint64(78))) < w[owner])
            values.append(dart[inside])
            times.append(time[inside])
            slots.append(d[owner][inside] * size + (dart[inside] >> np.uint64(20)).astype(np.int64) % size)
            low, high = high, high * 2
            rest = w > low
            e, w, d = e[rest], w[rest], d[rest]
        value, time, slot = map(np.concatenate, (values, times, slots))
        order = np.lexsort((time, slot))
        slot = slot[order]
        first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else np.zeros(0, int)
        fresh = np.zeros(n * size, np.uint64)
        fresh[slot[first]] = value[order][first] | np.uint64(1)
        fresh = fresh.reshape(n, size)
        out[open_] = fresh[open_]
        open_ = open_ & (fresh == 0).any(axis=1)
        until = until * 2
    return out


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word shingles of each text and the text they belong to."""
    grams, first = texts.words().grams(SHINGLE)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    fresh = np.append(True, (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])) if len(grams) else np.zeros(0, bool)
    return grams[fresh], doc[fresh]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches, limit=BLOCK):
        grams, doc = shingle_sets(texts)
        n = len(texts)
        signature = dart_signatures(grams, np.ones(len(grams)), doc, n, BANDS * ROWS)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1)) + np.uint64(1)
        for k in range(ROWS):
            band = mix(band * np.uint64(31) + signature[:, k::ROWS])
        content = np.zeros(n, np.uint64)
        np.add.at(content, doc, mix(grams + np.uint64(5)))
        size = np.bincount(doc, minlength=n)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), signed(band.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), signed(mix(content)), pa.array(size), bands],
            ["doc_id", "version", "node", "size", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches, limit=BLOCK):
        grams, doc = shingle_sets(texts)
        n = len(texts)
        ends = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
        sketch = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * SKETCH), signed(parity_sketches(grams, doc, n).ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(ends), signed(grams)), sketch], ["node", "grams", "sketch"])


def parity_sketches(grams: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """``SKETCH`` numbers for each of ``n`` sets, whose bits every shingle flips at one place.

    Two sketches differ in no more bits than the sets do in shingles.
    """
    width = 64 * SKETCH
    place = doc * width + (mix(grams + np.uint64(9)) % np.uint64(width)).astype(np.int64)
    odd = (np.bincount(place, minlength=n * width) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64).reshape(n, SKETCH)


def can_be_similar(similarity: float) -> Column:
    """False for pairs whose sketches alone (``sketch_a``, ``sketch_b``) show that they are less similar."""
    differing = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH))
    return differing <= (1 - similarity) / (1 + similarity) * (F.col("size_a") + F.col("size_b")) + 1e-6


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are at least so similar."""
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(both >= similarity * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _rarest(counts: np.ndarray, similarity: float):
    """Per node its rarest shingles by ``counts``, as many as it takes to meet every set so similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("grams")
            gram, size = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((gram, counts[gram.view(np.uint64) >> np.uint64(64 - COUNT_BITS)], of))
            before = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
            first = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
            keep = before < first[of]
            own = pa.array(of[keep])
            rest = batch.select(["node", "root", "apart", "sketch"]).take(own)
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(size.astype(np.int64)[of[keep]]), pa.array((size[of] - before)[keep].astype(np.int64)), pa.array(gram[order][keep])],
                ["node", "root", "apart", "sketch", "size", "left", "gram"],
            )

    return run


def sharing_rare_shingles(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes of different components that can reach the similarity.

    ``placed`` has ``node``, ``root`` and ``apart``, ``sets`` the shingles.  Of
    two sets so similar, the rarest shingles must have one in common; how many
    to look at follows from the size.  Shingles of a passage that very many
    texts share are never among them, so such texts don't meet.  How rare a
    shingle is follows from a table of fixed size that counts shingles by
    their first bits, in the texts that still look for others: any order finds
    all pairs as long as all nodes use the same one.  Shingles that only one
    component has are left out.
    """
    crowd = sets.join(placed, "node")
    spot = F.shiftrightunsigned("gram", 64 - COUNT_BITS).alias("spot")
    seen = crowd.where("apart").select(F.explode("grams").alias("gram")).groupBy(spot).agg(F.count("*").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[seen["spot"].to_numpy(np.int64)] = seen["n"].to_numpy(np.int64)
    keyed = materialize(
        crowd.select("node", "root", "apart", "sketch", "grams").mapInArrow(
            _rarest(counts, similarity), "node long, root long, apart boolean, sketch array<long>, size long, left long, gram long"
        ),
        "rare-shingles",
    )
    between = keyed.groupBy("gram").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.bool_or("apart").alias("any")).where("r != s and any")
    keyed = keyed.join(between, "gram", "left_semi")
    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("root", "size", "sketch", "left")]
    a = keyed.where("apart").select("gram", F.col("node").alias("a"), *side("a"))
    b = keyed.select("gram", F.col("node").alias("b"), *side("b"), F.col("apart").alias("both"))
    # Similar sets have this many shingles in common, none of them before their first common one.
    common = similarity / (1 + similarity) * (F.col("size_a") + F.col("size_b")) - 1e-6
    alike = (F.least("left_a", "left_b") >= common) & can_be_similar(similarity)
    return a.join(b, "gram").where("root_a != root_b and (not both or a < b)").where(alike).select("a", "b").distinct()


def probes(crowd: DataFrame) -> DataFrame:
    """Pairs of a text (``a``) apart from the main component of a crowded band and members of that component (``b``).

    One link is enough to join the component, and in a large group of similar
    texts almost any text has one within few tries.
    """
    code = F.xxhash64("node", "band")
    members = crowd.where("root = main").groupBy("band", F.pmod(code, F.lit(PROBES)).alias("slot")).agg(F.min_by("node", code).alias("b"))
    apart = crowd.where("root != main").groupBy(F.col("node").alias("a")).agg(F.min(F.struct("band", "root", "main")).alias("at"))
    return apart.select("a", "at.*").join(members.select("band", "b"), "band").select("a", "b", "root", "main")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents that are linked by near-equality.

    Returns one row per row of ``docs`` (``doc_id`` and ``text`` are read):
    ``doc_id``, ``version`` (a hash of the text), ``class_id``, the smallest
    ``doc_id`` of the class, ``class_size`` and ``first``, true for one row of
    each class.  Texts with equal shingle sets are one node, however many
    copies there are.  Nodes that share a band are compared with the most
    central node of the band; those that remain apart from it are compared
    with the nodes of the band outside their own component.  In crowded bands
    they first try a few members of the largest component, and what is left
    meets those that share a rare shingle, as all similar ones do.  So no link
    within a band is lost and no large group is expanded into all pairs.
    Texts without words, null ones included, are alone in their classes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    found = materialize(
        keyed.mapInArrow(_signed, f"doc_id {id_type}, version long, node long, size long, bands array<long>"), "signatures"
    )
    nodes = found.where("size > 0").groupBy("node").agg(F.min(F.struct("doc_id", "version")).alias("at"), F.any_value("bands").alias("bands"))
    in_band = nodes.select("node", "at", F.explode("bands").alias("band"))
    crowded = in_band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(in_band.join(crowded, "band"), "bands")
    rank = members.groupBy("node").agg(F.sum("n").alias("rank"))
    ranked = members.join(rank, "node")
    center = ranked.groupBy("band").agg(F.max(F.struct("rank", "node"))["node"].alias("center"))
    stars = materialize(members.select("band", "node", "n").join(center, "band"), "stars")
    texts = members.select("node", "at.doc_id", "at.version").distinct()
    of = texts.select("node", F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"))
    chosen = keyed.join(of, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))).select("node", "text")
    sets = materialize(chosen.mapInArrow(_sets, "node long, grams array<long>, sketch array<long>").dropDuplicates(["node"]), "shingles")
    first = materialize(confirmed(stars.where("node != center").select(F.col("node").alias("a"), F.col("center").alias("b")).distinct(), sets, similarity), "near-links")
    roots = connected_components(first)
    label = lambda c: F.coalesce(F.col(c), F.col("node")).alias("root")
    placed = materialize(
        stars.join(roots, "node", "left").select("band", "node", "n", "center", label("root"))
        .join(roots.select(F.col("node").alias("center"), F.col("root").alias("main")), "center", "left")
        .select("band", "node", "n", "root", F.coalesce("main", "center").alias("main")),
        "placed",
    )
    small, crowd = placed.where(F.col("n") <= CROWD), placed.where(F.col("n") > CROWD)
    apart = small.where("root != main").select("band", F.col("node").alias("a"), F.col("root").alias("root_a"))
    others = apart.join(small.select("band", F.col("node").alias("b"), F.col("root").alias("root_b"), "main"), "band").where(
        "root_a != root_b and (root_b = main or a < b)"
    )
    tried = materialize(probes(crowd), "probes")
    joined = materialize(confirmed(tried.select("a", "b"), sets, similarity), "probe-links")
    settled = tried.join(joined, ["a", "b"]).select("root", "main").distinct()
    left = materialize(crowd.where("root != main").join(settled, ["root", "main"], "left_anti").select("band", "node"), "left-apart")
    crowded = (
        crowd.join(left.select("band").distinct(), "band", "left_semi").join(left.withColumn("left", F.lit(True)), ["band", "node"], "left")
        .groupBy("node", "root").agg(F.coalesce(F.bool_or("left"), F.lit(False)).alias("apart"))
    )
    pairs = others.select("a", "b").union(sharing_rare_shingles(crowded, sets, similarity)).distinct()
    second = confirmed(pairs, sets, similarity)
    roots = connected_components(first.union(joined).union(second))
    grouped = (
        found.join(roots, "node", "left")
        .withColumn("group", F.when(F.col("size") > 0, F.struct(F.lit(0).alias("kind"), F.coalesce("root", "node").alias("of")))
                    .otherwise(F.struct(F.lit(1).alias("kind"), F.xxhash64("doc_id").alias("of"))))
        .select("doc_id", "version", "group")
    )
    classes = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "version")).alias("least"), F.count("*").alias("class_size"))
    return grouped.join(classes, "group").select(
        "doc_id", "version", F.col("least.doc_id").alias("class_id"), "class_size",
        (F.struct("doc_id", "version") == F.col("least")).alias("first"),
    )


@sets_aside_all_but("doc_id", "text")
def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id."""
    first = near_duplicate_classes(docs, similarity).where("first").select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version")).distinct()
    version = F.xxhash64("text")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (version == F.col("of_version"))
    return docs.join(first, same, "left_semi").withColumn("of_version", version).dropDuplicates(["doc_id", "of_version"]).select(*[f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, base, "documents")).drop("version")
