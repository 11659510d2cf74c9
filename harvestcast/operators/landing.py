"""Checks and reports over landed price-file lines and the delivery manifest.

``quote_lines`` is the largest table: one row per data line of every
delivered file, with about 0.2% of rows landed twice.  Every operator here is
an aggregation or a join keyed by file, feed or (feed, date); none collects a
feed or a file into one task, so a feed holding a large share of all lines
(a benchmark re-sent by many relays) is spread over its many dates and files,
and Spark's partial aggregation combines map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestcast.functions.parsing import (
    header_names_ok,
    hours_between,
    is_valid_date_text,
    is_valid_value_text,
    parse_date_text,
    parse_value_text,
    utc_day,
)


def mark_lines(lines: DataFrame) -> DataFrame:
    """Add ``day`` (parsed date), ``number`` (parsed value), ``valid`` and ``reason``.

    ``reason`` is 'bad_date' when the date text is unreadable, whatever the
    value; 'bad_value' when only the value is; null for a valid line.  The
    verdict depends on the line alone.
    """
    date_ok = is_valid_date_text("date")
    value_ok = is_valid_value_text("value")
    return lines.select(
        "*",
        parse_date_text("date").alias("day"),
        parse_value_text("value").alias("number"),
        (date_ok & value_ok).alias("valid"),
        F.when(~date_ok, F.lit("bad_date")).when(~value_ok, F.lit("bad_value")).alias("reason"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): rows landed twice are identical copies."""
    return lines.dropDuplicates(["file_id", "line_no"])


def valid_lines_with_delivery(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Valid landed lines with their file's delivery time.

    Columns: feed_id, file_id, line_no, date (date), price (double), delivered_at.
    Copies are not removed: every consumer is a max or a distinct count, which
    copies cannot change.  Lines whose file is missing from the manifest keep
    a null delivery time and so lose to any delivered file.
    """
    valid = mark_lines(lines).where("valid").select(
        "feed_id", "file_id", "line_no", F.col("day").alias("date"), F.col("number").alias("price")
    )
    return valid.join(files.select("file_id", "delivered_at"), "file_id", "left")


def build_daily_series(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One current price per feed and day, the latest delivery winning.

    Among a (feed, date)'s valid rows the winner is the row of the file with
    the latest ``delivered_at``, ties to the larger file_id, then the larger
    line_no.  ``n_files`` counts distinct files with a valid row.

    Plan: lines are combined by (feed_id, date, file_id) first, so a day that
    very many files restate is spread over tasks; the winners of the files are
    then combined before the exchange by (feed_id, date).
    """
    v = valid_lines_with_delivery(lines, files)
    per_file = v.groupBy("feed_id", "date", "file_id").agg(
        F.max_by(F.struct("price", "line_no"), F.col("line_no")).alias("best"),
        F.first("delivered_at").alias("delivered_at"),
    )
    per_day = per_file.groupBy("feed_id", "date").agg(
        F.max_by(
            F.struct(F.col("best.price").alias("price"), "file_id", "delivered_at"),
            F.struct("delivered_at", "file_id", F.col("best.line_no")),
        ).alias("w"),
        F.count("*").alias("n_files"),
    )
    return per_day.select(
        "feed_id", "date", F.col("w.price").alias("price"), F.col("w.file_id").alias("file_id"),
        F.col("w.delivered_at").alias("delivered_at"), F.col("n_files").cast("bigint"),
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Distinct landed lines whose date or value cannot be read, with the reason."""
    return (
        mark_lines(distinct_lines(lines))
        .where(~F.col("valid"))
        .select("feed_id", "file_id", "line_no", "date", "value", "reason")
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Distinct valid landed lines, typed: the complement of the quarantine."""
    return (
        mark_lines(distinct_lines(lines))
        .where("valid")
        .select("feed_id", "file_id", "line_no", F.col("day").alias("date"), F.col("number").alias("price"))
    )


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: distinct landed lines and how many are valid or invalid.

    Lines are shuffled once by file: the de-duplication on (file_id,
    line_no) and the per-file count then share that partitioning.  A file
    holds at most a few thousand lines, so no partition outgrows its file.
    """
    marked = mark_lines(distinct_lines(lines.repartition("file_id")))
    return marked.groupBy("file_id").agg(
        F.count("*").alias("landed_lines"),
        F.count_if("valid").alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
    )


def validate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivered file: header shape, landed against declared lines."""
    counts = file_line_counts(lines)
    j = files.join(counts, "file_id", "left")
    landed = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("bigint")
    return j.select(
        "file_id",
        "feed_id",
        header_names_ok("header").alias("header_ok"),
        "declared_lines",
        landed.alias("landed_lines"),
        F.coalesce(F.col("declared_lines").isNotNull() & (landed < F.col("declared_lines")), F.lit(False)).alias("short"),
        F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.col("invalid_lines"), F.lit(0)).cast("bigint").alias("invalid_lines"),
    )


def detect_resent_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier file of the same feed, name and content.

    A file's content is the set of its distinct (line_no, date, value) rows.
    It is summarised per file by an order-independent fingerprint (count and
    sums of two independent 64-bit row hashes) computed by one aggregation;
    files are then grouped by (feed, name, fingerprint).  Candidate copies are
    confirmed row by row with a join on the full content, so a hash collision
    can never make two different files copies.
    """
    d = lines.select("file_id", "line_no", "date", "value").dropDuplicates()
    row_h1 = F.xxhash64("line_no", "date", "value", F.isnull("date"), F.isnull("value"))
    row_h2 = F.hash("line_no", "date", "value", F.isnull("date"), F.isnull("value"))
    prints = d.groupBy("file_id").agg(
        F.count("*").alias("n"),
        F.sum(row_h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(row_h2.cast("decimal(38,0)")).alias("h2"),
    )
    f = files.select("file_id", "feed_id", "file_name", "delivered_at").join(prints, "file_id", "left")
    f = f.select(
        "file_id", "feed_id", "file_name", "delivered_at",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("h1", F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce("h2", F.lit(0).cast("decimal(38,0)")).alias("h2"),
    )
    group = ["feed_id", "file_name", "n", "h1", "h2"]
    w = Window.partitionBy(*group).orderBy("delivered_at", "file_id")
    ranked = f.withColumn("pos", F.row_number().over(w)).withColumn(
        "orig_id", F.first("file_id").over(w)
    ).withColumn("orig_at", F.first("delivered_at").over(w))
    cand = ranked.where(F.col("pos") > 1)
    # Confirm content equality: every row of the candidate must appear in the
    # original; equal distinct-row counts then make the sets equal.
    pairs = cand.select("file_id", "orig_id", "n")
    a = d.alias("a").join(pairs.alias("p"), F.col("a.file_id") == F.col("p.file_id"))
    matched = (
        a.join(
            d.alias("b"),
            (F.col("b.file_id") == F.col("p.orig_id"))
            & (F.col("a.line_no") == F.col("b.line_no"))
            & F.col("a.date").eqNullSafe(F.col("b.date"))
            & F.col("a.value").eqNullSafe(F.col("b.value")),
        )
        .groupBy(F.col("p.file_id").alias("file_id"))
        .agg(F.count("*").alias("m"))
    )
    confirmed = cand.join(matched, "file_id", "left").where(
        (F.col("n") == 0) | (F.coalesce("m", F.lit(0)) == F.col("n"))
    )
    return confirmed.select(
        "file_id",
        F.col("orig_id").alias("original_file_id"),
        "feed_id",
        "file_name",
        hours_between("delivered_at", "orig_at").alias("hours_late"),
    )


def orphan_references(feeds: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files and lines pointing at a feed or file the catalogue or manifest lacks."""
    fid = feeds.select("feed_id").distinct()
    no_feed = files.join(fid, "feed_id", "left_anti").select(
        F.lit("file_without_feed").alias("kind"), "feed_id", "file_id", F.lit(None).cast("int").alias("line_no")
    )
    dl = lines.select("feed_id", "file_id", "line_no").dropDuplicates(["file_id", "line_no"])
    no_file = dl.join(files.select("file_id"), "file_id", "left_anti").select(
        F.lit("line_without_file").alias("kind"), "feed_id", "file_id", "line_no"
    )
    mismatch = (
        dl.join(files.select("file_id", F.col("feed_id").alias("file_feed")), "file_id")
        .where(~F.col("feed_id").eqNullSafe(F.col("file_feed")))
        .select(F.lit("line_feed_mismatch").alias("kind"), "feed_id", "file_id", "line_no")
    )
    return no_feed.unionByName(no_file).unionByName(mismatch)


def revision_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Feed days whose valid delivered rows hold at least two different numbers."""
    v = valid_lines_with_delivery(distinct_lines(lines), files)
    agg = v.groupBy("feed_id", "date").agg(
        F.count_distinct("price").alias("n_values"),
        F.count_distinct("file_id").alias("n_files"),
        F.min_by("price", F.struct(
            F.coalesce(F.col("delivered_at").isNull(), F.lit(False)), "delivered_at",
            "file_id", "line_no")).alias("first_price"),
        F.max_by("price", F.struct("delivered_at", "file_id", "line_no")).alias("current_price"),
        (F.max("price") - F.min("price")).alias("max_abs_change"),
    )
    return agg.where(F.col("n_values") >= 2).select(
        "feed_id", "date", F.col("n_values").cast("bigint"), F.col("n_files").cast("bigint"),
        "first_price", "current_price", "max_abs_change",
    )


def price_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every price that a feed's day has had, and from when to when it was current.

    Of the files delivered at one instant the one with the largest id counts,
    as in the daily series.  A delivery that restates the current price
    starts no version; a price that returns after another one does.  Lines of
    files that the manifest lacks are left out.
    """
    v = valid_lines_with_delivery(lines, files).where(F.col("delivered_at").isNotNull())
    at = v.groupBy("feed_id", "date", "delivered_at").agg(F.max_by("price", F.struct("file_id", "line_no")).alias("price"))
    w = Window.partitionBy("feed_id", "date").orderBy("delivered_at")
    changed = at.withColumn("before", F.lag("price").over(w)).where("before is null or before != price")
    return changed.select(
        "feed_id", "date", F.row_number().over(w).alias("version"), "price",
        F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(w).alias("valid_to"),
    )


def late_lines_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Feed days first delivered after a later day of the same feed was delivered.

    The first delivery per (feed, date) is an aggregation; the comparison
    with later dates is a reverse running minimum over the feed's dates.
    Each feed has at most one row per calendar day, so the window's
    partitions are bounded by the feed's date span, not by data volume.
    """
    v = valid_lines_with_delivery(lines, files).where(F.col("delivered_at").isNotNull())
    first = v.groupBy("feed_id", "date").agg(
        F.min_by(F.struct("delivered_at", "file_id"), F.struct("delivered_at", "file_id")).alias("f")
    )
    w = Window.partitionBy("feed_id").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first = first.withColumn("later_min", F.min("f.delivered_at").over(w))
    late = first.where(F.col("f.delivered_at") > F.col("later_min"))
    return late.select(
        "feed_id",
        "date",
        F.col("f.delivered_at").alias("first_delivered_at"),
        F.col("f.file_id").alias("first_file_id"),
        F.datediff(utc_day(F.col("f.delivered_at")), F.col("date")).alias("days_late"),
    )


def distinct_dates_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed, an approximate count of distinct valid dates (HyperLogLog++)."""
    v = mark_lines(lines).where("valid")
    return v.groupBy("feed_id").agg(
        F.approx_count_distinct("day", rsd).cast("bigint").alias("approx_dates")
    )


def feeds_per_day_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar date, an approximate count of feeds with a valid price."""
    v = mark_lines(lines).where("valid")
    return v.groupBy(F.col("day").alias("date")).agg(
        F.approx_count_distinct("feed_id", rsd).cast("bigint").alias("approx_feeds")
    )


def delivery_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed and UTC delivery day: files, distinct lines, invalid lines, short files."""
    per_file = validate_deliveries(files, lines).join(
        files.select("file_id", "delivered_at"), "file_id"
    )
    return per_file.groupBy("feed_id", utc_day("delivered_at").alias("delivery_day")).agg(
        F.count("*").alias("files"),
        F.sum("landed_lines").cast("bigint").alias("lines"),
        F.sum("invalid_lines").cast("bigint").alias("invalid_lines"),
        F.count_if("short").alias("short_files"),
    )


def number_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """All distinct landed lines, numbered 1, 2, ... (``seq``) in order of delivery, file and line.

    No task holds all lines: a line's number is its place in its file, after
    the lines of earlier files of the same hour, after those of earlier hours.
    Only the totals per hour are added up in one place.  Lines of unknown
    files come last.
    """
    known = distinct_lines(lines).join(files.select("file_id", "delivered_at"), "file_id", "left")
    hour = F.date_trunc("hour", "delivered_at")
    sizes = known.groupBy("file_id", "delivered_at").agg(F.count("*").alias("n")).withColumn("hour", hour)
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = sizes.groupBy("hour").agg(F.sum("n").alias("n"))
    hours = hours.select(F.col("hour").alias("of_hour"), earlier(Window.orderBy(F.col("hour").asc_nulls_last())).alias("before_hour"))
    within = Window.partitionBy("hour").orderBy("delivered_at", "file_id")
    starts = sizes.withColumn("before_file", earlier(within)).join(hours, F.col("hour").eqNullSafe(F.col("of_hour")))
    place = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    return known.withColumn("place", place).join(starts.select("file_id", "before_hour", "before_file"), "file_id").select(
        (F.col("before_hour") + F.col("before_file") + F.col("place")).alias("seq"),
        "feed_id", "file_id", "line_no", "delivered_at", "date", "value",
    )
