"""One support-vector curve per feed through every price ever delivered.

A benchmark is delivered by many relays, so its lines are not bounded by the
calendar.  Spark counts equal prices of a day first, wherever the lines lie,
and what reaches the fit is one row per day and price cell, with its number of
lines.  The fit weighs each row by that number: every line shapes the curve,
while the size of a feed's task depends on its days and on how far a day's
prices are apart, not on how often they were delivered.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.operators.landing import mark_lines
from harvestcast.operators.svr import fit_svr
from harvestcast.session import ship_package, task_slots
from harvestcast.sources.tables import materialize

CELL = 0.0005
"""Prices of a day closer than this share of the feed's deviation may be fitted as their mean."""

CURVE_SCHEMA = "feed_id bigint, date date, n_lines bigint, curve double, max_gap double"


def counted_prices(lines: DataFrame) -> DataFrame:
    """How many valid landed lines give a feed's day a price: ``feed_id``, ``date``, ``price``, ``n``.

    Rows that landed twice count once.
    """
    points = mark_lines(lines).where("valid").select("feed_id", "file_id", "line_no", F.col("day").alias("date"), F.col("number").alias("price"))
    return points.distinct().groupBy("feed_id", "date", "price").agg(F.count("*").alias("n"))


def price_scales(counted: DataFrame) -> DataFrame:
    """Mean and population deviation of each feed's day numbers and prices over all lines; 1 where they don't vary.

    Feeds with a single line are left out.
    """
    day = F.unix_date("date")
    means = counted.groupBy("feed_id").agg(
        (F.sum(day * F.col("n")) / F.sum("n")).alias("x_mean"), (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("y_mean"),
        (F.min("date") < F.max("date")).alias("x_varies"), (F.min("price") < F.max("price")).alias("y_varies"), F.sum("n").alias("lines"),
    ).where("lines > 1")

    def scale(value: F.Column, c: str) -> F.Column:
        spread = F.sqrt(F.sum(F.col("n") * (value - F.col(f"{c}_mean")) ** 2) / F.sum("n"))
        return F.when(F.first(f"{c}_varies"), spread).otherwise(1.0).alias(f"{c}_scale")

    return counted.join(means, "feed_id").groupBy("feed_id").agg(
        F.first("x_mean").alias("x_mean"), F.first("y_mean").alias("y_mean"), scale(day, "x"), scale(F.col("price"), "y")
    )


def delivered_curves(lines: DataFrame) -> DataFrame:
    """The curve and the largest distance of a delivered price from it, per feed and day with a valid line.

    ``lines`` are landed lines.  Feeds with fewer than two valid lines give no rows.
    """
    counted = materialize(counted_prices(lines), "counted-prices")
    standard = (F.col("price") - F.col("y_mean")) / F.col("y_scale")
    cells = (
        counted.join(price_scales(counted), "feed_id")
        .withColumn("y", standard)
        .groupBy("feed_id", "date", F.round(F.col("y") / CELL).alias("cell"))
        .agg(
            F.sum("n").alias("n"), (F.sum(F.col("y") * F.col("n")) / F.sum("n")).alias("y"),
            F.min("price").alias("low"), F.max("price").alias("high"),
            F.first((F.unix_date("date") - F.col("x_mean")) / F.col("x_scale")).alias("x"),
            F.first("y_mean").alias("y_mean"), F.first("y_scale").alias("y_scale"),
        )
    )
    ship_package(lines.sparkSession)

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["date", "y"])
        days = rows.groupby(["feed_id", "date"], as_index=False).agg(n_lines=("n", "sum"), x=("x", "first"), low=("low", "min"), high=("high", "max"))
        curve = fit_svr(rows["x"].to_numpy(), rows["y"].to_numpy(), counts=rows["n"].to_numpy(float))
        days["curve"] = curve(days["x"].to_numpy()) * rows["y_scale"].iat[0] + rows["y_mean"].iat[0]
        days["max_gap"] = (days["high"] - days["curve"]).abs().combine((days["low"] - days["curve"]).abs(), max)
        return days[["feed_id", "date", "n_lines", "curve", "max_gap"]]

    spread = cells.repartition(task_slots(lines.sparkSession), "feed_id")
    return spread.groupBy("feed_id").applyInPandas(fitted, CURVE_SCHEMA)
