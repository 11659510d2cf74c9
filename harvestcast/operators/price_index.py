"""A daily price index per commodity, from feeds of any unit and currency, and the feeds that run ahead of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestcast.operators.series import commodity_labels


def carried_prices(series: DataFrame) -> DataFrame:
    """Every feed's price on each calendar day from its first to its last priced one, the latest price standing until the next.

    Days come from the gaps between prices: each row is repeated up to the day
    before the next one, so no calendar is joined.
    """
    order = Window.partitionBy("feed_id").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(order), 1), F.col("date"))
    return series.select("feed_id", "date", "price", until.alias("until")).select(
        "feed_id", F.explode(F.sequence("date", "until")).alias("date"), "price"
    )


def comparable_prices(feeds: DataFrame, series: DataFrame) -> DataFrame:
    """Prices that an index can use, with their feed's ``commodity``: above 0, and no differentials to another price."""
    return series.where("price > 0").join(commodity_labels(feeds.where("quote_type != 'basis'")), "feed_id")


def commodity_index(feeds: DataFrame, series: DataFrame) -> DataFrame:
    """Chained geometric index: 100 on a commodity's first day, then moved by the mean relative change of its feeds.

    ``series`` has one price per feed and day.  Differentials to another price
    (quote type 'basis'), feeds without a catalogue entry and prices that are
    not above 0 are left out.  ``n_feeds`` counts the feeds with a price on a
    day and the day before; without any the index stays.  The changes of a
    day's feeds are summed before they are brought together, and a
    commodity's chain has one row per day, however many feeds it has.
    """
    labels = commodity_labels(feeds)
    prices = carried_prices(comparable_prices(feeds, series))
    order = Window.partitionBy("feed_id").orderBy("date")
    change = F.ln("price") - F.ln(F.lag("price").over(order))
    daily = (
        prices.select("feed_id", "date", change.alias("change")).join(labels, "feed_id")
        .groupBy("commodity", "date").agg(F.count("change").alias("n_feeds"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"))
    )
    spans = daily.groupBy("commodity").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("commodity", F.explode(F.sequence("first", "last")).alias("date")).join(daily, ["commodity", "date"], "left")
    chain = Window.partitionBy("commodity").orderBy("date")
    return days.select(
        "commodity", "date", F.coalesce("n_feeds", F.lit(0)).cast("long").alias("n_feeds"),
        (100 * F.exp(F.coalesce(F.sum("change").over(chain), F.lit(0.0)))).alias("index"),
    )


HORIZONS = (1, 7, 30)
SAME = 1e-9
"""Relative changes closer than this differ by rounding only."""


def leading_feeds(feeds: DataFrame, series: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """How closely each feed's price moves go with what its commodity's index does in the days after them.

    One row per feed and horizon in days with at least two moves that the
    index outlasts: their number ``n`` and the ``correlation``, null where
    either side never varies.
    """
    order = Window.partitionBy("feed_id").orderBy("date")
    move = F.col("price") / F.lag("price").over(order) - 1
    moves = comparable_prices(feeds, series).select("feed_id", "commodity", "date", move.alias("move")).where("move is not null")
    days = Window.partitionBy("commodity").orderBy("date")
    names = [f"after_{h}" for h in horizons]
    after = commodity_index(feeds, series).select(
        "commodity", "date", *[(F.lead("index", h).over(days) / F.col("index") - 1).alias(c) for h, c in zip(horizons, names, strict=True)]
    )
    sides = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("later")) for h, c in zip(horizons, names, strict=True)])
    pairs = moves.join(after, ["commodity", "date"]).select("feed_id", "commodity", "move", F.inline(sides)).where("later is not null")
    together = F.try_divide(F.covar_pop("move", "later"), F.stddev_pop("move") * F.stddev_pop("later"))
    varies = (F.max("move") - F.min("move") > SAME) & (F.max("later") - F.min("later") > SAME)
    return (
        pairs.groupBy("feed_id", "commodity", "horizon")
        .agg(F.count("*").alias("n"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))).alias("correlation"))
        .where("n > 1")
    )
