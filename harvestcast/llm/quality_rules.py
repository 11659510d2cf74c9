"""Quality rules for web text, with line frequency across a host's documents.

A document first has to pass rules on its own text.  Then lines that many
documents of the same host share (menus, notices, footers) are discounted, and
a document of which too little is left is rejected.  Everything runs in Spark
SQL functions; the texts are read once and only counts and line hashes move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.sources.tables import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_in_repeats(words: Column) -> Column:
    """How many words lie in a window of five words that the text has twice or more."""

    def windows(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        each = F.transform(first, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return F.when(F.size(hashes) < WINDOW, F.array().cast("array<bigint>")).otherwise(each)

    def starts(ordered: Column) -> Column:
        same = lambda x, i: (F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
                             | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        each = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(each, F.lit(0), lambda a, b: a + b)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(bind(ordered, starts), covered)
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(repeated)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(bind(hashes, windows), count)


def measure(docs: DataFrame) -> DataFrame:
    """Counts over each text and the hashes and lengths of its normalised lines.

    Lines differ neither by case nor by white space.  ``row`` numbers the rows
    and is stable once the result is stored.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda a: F.size(a).cast("long")
    with_word = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    plain = lambda x: F.lower(F.trim(F.regexp_replace(x, SPACE, " ")))
    measured = docs.select(
        "doc_id",
        F.col("source").alias("host"),
        F.monotonically_increasing_id().alias("row"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            lambda w: F.struct(count(w).alias("n_words"), words_in_repeats(w).cast("long").alias("n_repeat_words")),
        ).alias("w"),
        bind(
            with_word,
            lambda x: F.struct(
                (count(x) - count(F.array_distinct(x))).alias("n_dup_lines"),
                F.transform(
                    x, lambda y: F.struct(F.xxhash64(plain(y)).alias("line"), F.regexp_count(y, F.lit(WORD)).alias("words"))
                ).alias("lines"),
            ),
        ).alias("l"),
    )
    return measured.select("doc_id", "host", "row", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.lines")


def apply_rules(docs: DataFrame, max_share: float = 0.02, max_documents: int = 5, min_left: float = 0.75) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``source`` as the host, ``text``).

    A line that more than ``max_share`` of a host's documents contain, and more
    than ``max_documents`` of them, is removed: the share means the same on
    small and large hosts.  A document that keeps fewer than ``min_left`` of its
    words, or fails a rule on its own text, gets ``kept`` false.  Repeated rows count as
    documents of their own, rows without a host form one host, null and empty
    texts have no words and fail, and an empty table gives no rows.
    """
    measured = materialize(measure(docs), "line-hashes")
    lines = measured.select("row", "host", F.explode("lines").alias("l")).groupBy("host", "l.line", "row")
    of_docs = lines.agg(F.sum("l.words").alias("words"))
    sizes = measured.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("n_host"))
    common = (
        measured.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
        .groupBy("host", "line")
        .count()
        .where(F.col("count") > max_documents)
        .join(sizes, F.col("host").eqNullSafe(F.col("of")))
        .where(F.col("count") > max_share * F.col("n_host"))
        .select(F.col("host").alias("at"), F.col("line").alias("common"))
    )
    removed = (
        of_docs.join(common, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("common")))
        .groupBy("row")
        .agg(F.sum("words").alias("n_removed_words"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return (
        measured.drop("lines")
        .join(removed, "row", "left")
        .na.fill(0, ["n_removed_words"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))
        .drop("row")
    )


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return apply_rules(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words", "host",
    )
