"""Time index, reproducible splits and scaling statistics per feed.

The index numbers each feed's days 1..n in date order.  It is a per-feed
``row_number`` window: the feed is the partition, and a feed holds at most
one row per calendar day, so no partition grows with the data volume.  The
split is a hash of (feed, date), so it never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestcast.functions.parsing import split_label


def index_series(series: DataFrame) -> DataFrame:
    """Add ``idx``: 1..n per feed in date order, counting unpriced days too."""
    w = Window.partitionBy("feed_id").orderBy("date")
    return series.withColumn("idx", F.row_number().over(w).cast("bigint"))


def hash_split(indexed: DataFrame) -> DataFrame:
    """Add ``split``: 'test' for about 20% of days by the (feed, date) hash."""
    return indexed.withColumn("split", split_label("feed_id", "date"))


def prepare_train_test(series: DataFrame) -> DataFrame:
    """Indexed, split rows with the one-element feature array ``[idx]``."""
    p = hash_split(index_series(series.select("feed_id", "date", "price")))
    return p.select(
        "feed_id", "date", "idx", "price", "split",
        F.array(F.col("idx").cast("double")).alias("features"),
    )


def train_test_split(indexed: DataFrame, method: str = "hash", test_share: float = 0.2,
                     seed: int = 1234) -> DataFrame:
    """Add ``split`` to indexed rows.

    ``hash`` (default) keeps about 20% of days as test by the (feed, date)
    hash and never depends on partitioning; ``time`` makes each feed's
    latest ``test_share`` the test set; ``random`` uses ``randomSplit``
    semantics (seeded, but dependent on partitioning).
    """
    if method == "hash":
        return hash_split(indexed)
    if method == "time":
        return time_holdout_split(indexed, test_share)
    if method == "random":
        return indexed.withColumn(
            "split", F.when(F.rand(seed) < test_share, F.lit("test")).otherwise(F.lit("train"))
        )
    raise ValueError(f"unknown split method {method!r}")


def time_holdout_split(indexed: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Split by time: rows with idx > floor((1 - test_share)·n) are test rows."""
    w = Window.partitionBy("feed_id")
    n = F.count("*").over(w)
    cut = F.floor(F.lit(1.0 - test_share) * n)
    return indexed.select(
        "feed_id", "date", "idx", "price",
        F.when(F.col("idx") > cut, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def last_k_split(indexed: DataFrame, k: int = 30) -> DataFrame:
    """Priced rows only; the last ``k`` priced rows per feed are 'test'."""
    w = Window.partitionBy("feed_id").orderBy(F.col("date").desc())
    p = indexed.where(F.col("price").isNotNull())
    return p.withColumn(
        "split", F.when(F.row_number().over(w) <= k, F.lit("test")).otherwise(F.lit("train"))
    )


def split_balance(prepared: DataFrame) -> DataFrame:
    """Per feed: rows, train rows, test rows, priced test rows and the test share."""
    is_test = F.col("split") == "test"
    return prepared.groupBy("feed_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & F.col("price").isNotNull()).alias("n_test_priced"),
    ).withColumn("test_share", F.col("n_test") / F.col("n_rows"))


def scaler_stats(prepared: DataFrame) -> DataFrame:
    """Per feed, training mean and population deviation of idx and price.

    A zero deviation becomes 1, so constant columns standardise to 0.
    """
    train = prepared.where((F.col("split") == "train") & F.col("price").isNotNull())
    s = train.groupBy("feed_id").agg(
        F.count("*").alias("n_train"),
        F.avg(F.col("idx").cast("double")).alias("x_mean"),
        F.stddev_pop(F.col("idx").cast("double")).alias("x_sd"),
        F.avg("price").alias("y_mean"),
        F.stddev_pop("price").alias("y_sd"),
        (F.min("idx") < F.max("idx")).alias("x_varies"),
        (F.min("price") < F.max("price")).alias("y_varies"),
    )

    def scale(c: str) -> F.Column:
        """1 for a constant series, whose merged deviation may be a rounding error over 0, and where the deviation rounds to 0."""
        return F.when(F.col(f"{c}_varies") & (F.col(f"{c}_sd") > 0), F.col(f"{c}_sd")).otherwise(F.lit(1.0))

    return s.select(
        "feed_id", "n_train", "x_mean", scale("x").alias("x_scale"),
        "y_mean", scale("y").alias("y_scale"),
    )


def standardize_rows(prepared: DataFrame, stats: DataFrame) -> DataFrame:
    """x_std and y_std of every priced row with its feed's training statistics."""
    p = prepared.where(F.col("price").isNotNull()).join(stats, "feed_id")
    return p.select(
        "feed_id", "date", "split", "idx", "price",
        ((F.col("idx") - F.col("x_mean")) / F.col("x_scale")).alias("x_std"),
        ((F.col("price") - F.col("y_mean")) / F.col("y_scale")).alias("y_std"),
    )


def unstandardize(z: F.Column, mean: str, scale: str) -> F.Column:
    """Return a standardised value to original units."""
    return z * F.col(scale) + F.col(mean)
