"""Daily price series: typing the loaded history, merging deliveries, calendars.

A series has one row per feed and calendar day.  However large the landed
data grows, a feed's series is bounded by the days in its listing span
(about 3,900 for ten years), so per-feed windows here operate on bounded
partitions; every step that touches raw rows is an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestcast.functions.parsing import (
    clean_label,
    is_valid_value_text,
    parse_date_text,
    parse_value_text,
)


def _typed_history(history: DataFrame) -> DataFrame:
    return history.select(
        "feed_id",
        F.col("date").alias("date_text"),
        F.col("price").alias("price_text"),
        "date_load_hour",
        parse_date_text("date").alias("day"),
        parse_value_text("price").alias("number"),
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Type the loaded history: one row per feed and readable date.

    ``price`` is the mean of the day's readable prices (null when none),
    ``n_rows`` counts the day's rows and ``n_prices`` the readable prices;
    ``date_load_hour`` is the latest load stamp of the day.
    """
    t = _typed_history(history).where(F.col("day").isNotNull())
    return t.groupBy("feed_id", F.col("day").alias("date")).agg(
        F.avg("number").alias("price"),
        F.count("*").alias("n_rows"),
        F.count("number").alias("n_prices"),
        F.max("date_load_hour").alias("date_load_hour"),
    )


def priced(series: DataFrame) -> DataFrame:
    """Rows of a series that carry a price."""
    return series.where(F.col("price").isNotNull())


def history_bad_rows(history: DataFrame) -> DataFrame:
    """Distinct loaded history rows whose date or price cannot be read."""
    t = _typed_history(history)
    bad = t.where(F.col("day").isNull() | F.col("number").isNull())
    return bad.groupBy("feed_id", F.col("date_text").alias("date"), F.col("price_text").alias("price")).agg(
        F.when(F.first(F.col("day").isNull()), F.lit("bad_date")).otherwise(F.lit("bad_price")).alias("reason"),
        F.count("*").alias("n_rows"),
    )


def history_duplicates(history: DataFrame) -> DataFrame:
    """Loaded history days stored more than once, as stored (text, spaces, case)."""
    g = history.select(
        "feed_id", "date", "price",
        F.when(is_valid_value_text("price"), parse_value_text("price")).alias("number"),
    ).groupBy("feed_id", "date").agg(
        F.count("*").alias("n_rows"),
        (F.count_distinct("price") + F.max(F.col("price").isNull().cast("int"))).alias("n_distinct_prices"),
        (F.min("number") < F.max("number")).alias("conflicting"),
    )
    return g.where(F.col("n_rows") > 1).select(
        "feed_id", "date", F.col("n_rows").cast("bigint"), F.col("n_distinct_prices").cast("bigint"),
        F.coalesce("conflicting", F.lit(False)).alias("conflicting"),
    )


def history_prices(history: DataFrame) -> DataFrame:
    """Per feed and readable date, the mean readable history price (priced days only)."""
    return priced(clean_history(history)).select("feed_id", "date", "price")


def merge_into_history(history: DataFrame, daily: DataFrame) -> DataFrame:
    """One price per feed and day: the delivered price, else the history price.

    ``daily`` is the delivered daily series.  Deliveries win because every
    landed file arrived after the history load.  The merge is a full outer
    join on (feed_id, date); both sides are already one row per key.
    """
    h = history_prices(history).withColumnRenamed("price", "h_price")
    d = daily.select("feed_id", "date", F.col("price").alias("d_price"))
    m = h.join(d, ["feed_id", "date"], "full")
    return m.select(
        "feed_id",
        "date",
        F.coalesce("d_price", "h_price").alias("price"),
        F.when(F.col("d_price").isNotNull(), F.lit("delivery")).otherwise(F.lit("history")).alias("source"),
    )


def history_restatements(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Per feed, history days restated by later deliveries and how many changed."""
    h = history_prices(history).withColumnRenamed("price", "h_price")
    d = daily.select("feed_id", "date", F.col("price").alias("d_price"))
    both = h.join(d, ["feed_id", "date"])
    diff = F.abs(F.col("d_price") - F.col("h_price"))
    changed = diff > F.lit(1e-9)
    return both.groupBy("feed_id").agg(
        F.count("*").alias("n_restated"),
        F.count_if(changed).alias("n_changed"),
        F.coalesce(F.max(F.when(changed, diff)), F.lit(0.0)).alias("max_abs_change"),
        F.min("date").alias("first_restated"),
        F.max("date").alias("last_restated"),
    )


def daily_grid(series: DataFrame) -> DataFrame:
    """One row per feed and calendar day from its first to last date.

    Days without a price (added days or unreadable prices) keep a null price;
    nothing is filled or carried forward.  The day range per feed comes from
    a small min/max aggregation; the calendar is generated with
    ``sequence``/``explode`` and joined back on (feed_id, date).
    """
    bounds = series.groupBy("feed_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select("feed_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    g = days.join(series.select("feed_id", "date", "price"), ["feed_id", "date"], "left")
    return g.select("feed_id", "date", "price", F.col("price").isNotNull().alias("observed"))


def daily_differences(series: DataFrame) -> DataFrame:
    """Price change from each priced observation to the next, gaps dropped."""
    w = Window.partitionBy("feed_id").orderBy("date")
    p = priced(series).select(
        "feed_id", "date", "price",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
    )
    return p.where(F.col("prev_date").isNotNull()).select(
        "feed_id", "date", "prev_date",
        (F.col("price") - F.col("prev_price")).alias("diff"),
        F.datediff("date", "prev_date").alias("gap_days"),
    )


def last_n(series: DataFrame, n: int = 30) -> DataFrame:
    """Each feed's ``n`` latest priced observations, ranked 1 = latest.

    A per-feed rank window; Spark plans it as a window group limit, so each
    partition keeps only ``n`` rows per feed before the final rank.
    """
    w = Window.partitionBy("feed_id").orderBy(F.col("date").desc())
    return (
        priced(series)
        .select("feed_id", "date", "price", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
    )


def commodity_labels(feeds: DataFrame) -> DataFrame:
    """feed_id with its cleaned commodity name (trimmed, lower case)."""
    return feeds.select("feed_id", clean_label("commodity").alias("commodity"))


def feed_coverage(feeds: DataFrame, series: DataFrame, lines_marked: DataFrame) -> DataFrame:
    """Per catalogue feed: days priced, span, missing days, longest gap, bad-line share."""
    w = Window.partitionBy("feed_id").orderBy("date")
    gaps = series.select(
        "feed_id", "date", (F.datediff("date", F.lag("date").over(w)) - 1).alias("gap")
    )
    per = gaps.groupBy("feed_id").agg(
        F.count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("gap").alias("longest_gap_days"),
    )
    bad = lines_marked.groupBy("feed_id").agg(
        (F.count_if(~F.col("valid")) / F.count("*")).alias("invalid_share")
    )
    j = feeds.select("feed_id").join(per, "feed_id", "left").join(bad, "feed_id", "left")
    n_days = F.coalesce("n_days", F.lit(0)).cast("bigint")
    return j.select(
        "feed_id",
        n_days.alias("n_days"),
        "first_date",
        "last_date",
        F.coalesce(F.datediff("last_date", "first_date") + 1 - n_days, F.lit(0)).cast("bigint").alias("missing_days"),
        F.coalesce("longest_gap_days", F.lit(0)).cast("int").alias("longest_gap_days"),
        "invalid_share",
    )


def feed_price_summary(feeds: DataFrame, series: DataFrame) -> DataFrame:
    """Per priced feed: count, min, max, mean and sample deviation of its prices."""
    s = priced(series).groupBy("feed_id").agg(
        F.count("*").alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )
    return s.join(commodity_labels(feeds), "feed_id", "left").select(
        "feed_id", "commodity", "n", "min_price", "max_price", "mean_price",
        F.when(F.col("n") >= 2, F.col("stddev_price")).alias("stddev_price"),
    )


def price_quantiles_approx(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed, approximate quartiles of its prices (Greenwald-Khanna sketch).

    ``percentile_approx`` merges per-partition sketches, so no feed's prices
    are gathered in one place; ``accuracy`` 10000 bounds the rank error by
    1/10000 of the count.
    """
    return priced(series).groupBy("feed_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("feed_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def top_trending_feeds(feeds: DataFrame, series: DataFrame, top: int = 5, min_dates: int = 60) -> DataFrame:
    """Per commodity, the ``top`` feeds whose prices rose fastest relative to level.

    trend = least-squares slope of price on day number × 365 / mean price,
    computed with ``regr_slope`` in one aggregation per feed.
    """
    s = priced(series).groupBy("feed_id").agg(
        F.count("*").alias("n"),
        F.avg("price").alias("mean_price"),
        F.regr_slope("price", F.unix_date("date").cast("double")).alias("slope"),
    )
    q = s.where((F.col("n") >= min_dates) & (F.col("mean_price") > 0)).join(
        commodity_labels(feeds), "feed_id"
    ).select("commodity", "feed_id", (F.col("slope") * 365 / F.col("mean_price")).alias("trend"))
    w = Window.partitionBy("commodity").orderBy(F.col("trend").desc(), F.col("feed_id").asc())
    return q.where(F.col("trend").isNotNull()).select(
        "commodity", F.row_number().over(w).alias("rank"), "feed_id", "trend"
    ).where(F.col("rank") <= top)


def feed_cadence_check(feeds: DataFrame, series: DataFrame) -> DataFrame:
    """Per catalogue feed: the publishing cadence its prices show against the declared one.

    From the feed's priced dates: the share falling on a Saturday or Sunday
    and the median gap in days between consecutive dates.  A median gap of
    five days or more reads as 'weekly', otherwise a weekend share below 1%
    reads as 'weekdays', else 'daily'; null without two dates.
    """
    w = Window.partitionBy("feed_id").orderBy("date")
    p = priced(series).select(
        "feed_id", "date",
        F.datediff("date", F.lag("date").over(w)).alias("gap"),
        F.dayofweek("date").isin(1, 7).cast("double").alias("weekend"),
    )
    per = p.groupBy("feed_id").agg(
        F.count("*").alias("n_days"),
        F.avg("weekend").alias("weekend_share"),
        F.median("gap").alias("median_gap_days"),
    )
    observed = (
        F.when(F.col("median_gap_days").isNull(), F.lit(None).cast("string"))
        .when(F.col("median_gap_days") >= 5, F.lit("weekly"))
        .when(F.col("weekend_share") < 0.01, F.lit("weekdays"))
        .otherwise(F.lit("daily"))
    )
    j = feeds.select("feed_id", clean_label("cadence").alias("cadence")).join(per, "feed_id", "left")
    return j.select(
        "feed_id", "cadence",
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        "weekend_share", "median_gap_days",
        observed.alias("observed_cadence"),
    ).withColumn("matches", F.col("observed_cadence") == F.col("cadence"))
