"""Least-squares linear trend of price on the time index, per feed.

The fit is a single grouped aggregation (``regr_slope`` / ``regr_intercept``),
so it needs no model object and no Python: Spark computes the moments with
partial aggregation and merges them per feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.session import ship_package


def linear_fit(prepared: DataFrame) -> DataFrame:
    """One row per feed with priced train rows: n_train, slope, intercept, r2_train.

    slope and intercept are null when the rows hold fewer than two distinct
    idx values; r2_train is null when the price does not vary.
    """
    train = prepared.where((F.col("split") == "train") & F.col("price").isNotNull())
    x = F.col("idx").cast("double")
    g = train.groupBy("feed_id").agg(
        F.count("*").alias("n_train"),
        F.regr_slope("price", x).alias("slope"),
        F.regr_intercept("price", x).alias("intercept"),
        F.regr_r2("price", x).alias("r2_raw"),
        (F.min("price") < F.max("price")).alias("y_varies"),
        (F.min(x) < F.max(x)).alias("has_fit"),
    )
    has_fit = F.col("has_fit")
    return g.select(
        "feed_id",
        "n_train",
        F.when(has_fit, F.col("slope")).alias("slope"),
        F.when(has_fit, F.col("intercept")).alias("intercept"),
        F.when(has_fit & F.col("y_varies"), F.col("r2_raw")).alias("r2_train"),
    )


def linear_predict(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """prediction = intercept + slope · idx for rows of feeds with a fit."""
    f = fits.where(F.col("slope").isNotNull()).select("feed_id", "slope", "intercept")
    return rows.join(f, "feed_id").select(
        "feed_id", "date", "idx", "price",
        (F.col("intercept") + F.col("slope") * F.col("idx")).alias("prediction"),
    )


SEASON = ["cos1", "sin1", "cos2", "sin2"]
IDX_UNIT = 1000.0
"""The time index is fitted in this unit, which keeps all features of similar size."""


def seasonal_features() -> dict[str, Column]:
    """Features of a trend with yearly waves, by the name of their coefficient."""
    turn = 2 * np.pi * F.unix_date("date") / 365.25
    waves = [F.cos(turn), F.sin(turn), F.cos(2 * turn), F.sin(2 * turn)]
    return {"intercept": F.lit(1.0), "slope": F.col("idx") / IDX_UNIT, **dict(zip(SEASON, waves, strict=True))}


def fit_features(train: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Least squares of ``price`` on several features per feed: ``feed_id``, ``n_train`` and one coefficient per feature.

    Spark sums the features' cross-products, combining them where the rows
    are; only a small matrix per feed is then solved.
    """
    names = list(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in [*names[i:], "price"]]
    sums = train.select("feed_id", "price", *[c.alias(k) for k, c in features.items()]).groupBy("feed_id").agg(
        F.count("*").alias("n_train"), F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("sums")
    )
    ship_package(train.sparkSession)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feed, n, values in batch.itertuples(index=False):
                known = dict(zip(pairs, values, strict=True))
                cross = [[known.get((a, b), known.get((b, a))) for b in names] for a in names]
                rows.append((feed, n, *np.linalg.lstsq(np.array(cross), np.array([known[a, "price"] for a in names]), rcond=1e-12)[0]))
            yield pd.DataFrame(rows, columns=["feed_id", "n_train", *names])

    return sums.mapInPandas(solved, "feed_id bigint, n_train bigint, " + ", ".join(f"{name} double" for name in names))


def seasonal_trend(train: DataFrame) -> DataFrame:
    """Coefficients of a trend with yearly waves, for feeds whose train rows fall in all twelve months."""
    months = F.bit_or(F.expr("shiftleft(1, month(date) - 1)"))
    whole = train.groupBy("feed_id").agg(months.alias("months")).where(F.col("months") == (1 << 12) - 1)
    fits = fit_features(train.join(whole, "feed_id", "left_semi"), seasonal_features())
    return fits.withColumn("slope", F.col("slope") / IDX_UNIT)


def seasonal_predict(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """``prediction`` for rows of feeds with a seasonal trend."""
    parts = seasonal_features() | {"slope": F.col("idx")}
    known = fits.select("feed_id", *[F.col(c).alias(f"of_{c}") for c in parts])
    prediction = sum((F.col(f"of_{c}") * value for c, value in parts.items()), F.lit(0.0))
    return rows.join(known, "feed_id").select("feed_id", "date", "idx", "price", prediction.alias("prediction"))
