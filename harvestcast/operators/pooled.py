"""One regression forest on the price changes of all feeds together.

Changes are divided by their feed's own spread, so that feeds of any unit or
currency can share one model.  A row's features are the changes before it;
the forest says how large the next one will be.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LAGS = 5
TREES = 100
DEPTH = 5
CUTS = 32
FEATURES_PER_SPLIT = 2
SEED = 1234


def scaled_changes(rows: DataFrame, lags: int = LAGS) -> DataFrame:
    """Each priced row's change from the price before it and the ``lags`` changes before that, in units of the feed's spread.

    ``rows`` has ``feed_id``, ``date``, ``price`` and ``split``.  Returns the
    rows with all ``lags`` changes: also ``previous`` (the price before),
    ``scale`` (population deviation of the feed's changes on train rows),
    ``label`` and ``features``.  Feeds whose train changes are all equal, or
    that have none, are left out.
    """
    order = Window.partitionBy("feed_id").orderBy("date")
    changes = rows.where("price is not null").select("feed_id", "date", "price", "split", F.lag("price").over(order).alias("previous"))
    changes = changes.withColumn("change", F.col("price") - F.col("previous"))
    before = changes.select("*", *[F.lag("change", k).over(order).alias(f"change_{k}") for k in range(1, lags + 1)])
    known = F.when(F.col("split") == "train", F.col("change"))
    feed = Window.partitionBy("feed_id")
    spread = before.select("*", F.stddev_pop(known).over(feed).alias("scale"), F.min(known).over(feed).alias("low"), F.max(known).over(feed).alias("high"))
    return spread.where((F.col("low") < F.col("high")) & F.col(f"change_{lags}").isNotNull()).select(
        "feed_id", "date", "split", "price", "previous", "scale", (F.col("change") / F.col("scale")).alias("label"),
        array_to_vector(F.array(*[F.col(f"change_{k}") / F.col("scale") for k in range(1, lags + 1)])).alias("features"),
    )


def fit_pooled_forest(changes: DataFrame, seed: int = SEED) -> RandomForestRegressionModel | None:
    """A forest of ``TREES`` trees on the train rows of all feeds; None without such rows."""
    train = changes.where("split = 'train'").select("features", "label")
    if train.isEmpty():
        return None
    forest = RandomForestRegressor(
        numTrees=TREES, maxDepth=DEPTH, maxBins=CUTS + 1, featureSubsetStrategy=str(FEATURES_PER_SPLIT), subsamplingRate=1.0, seed=seed
    )
    return forest.fit(train)


def next_price_errors(changes: DataFrame, model: RandomForestRegressionModel | None) -> DataFrame:
    """Per feed, how far predicted prices of test rows are off, beside repeating the previous price."""
    test = changes.where("split = 'test'")
    guess = F.lit(0.0).alias("prediction")
    predicted = model.transform(test) if model else test.select("*", guess)
    error = F.col("price") - F.col("previous") - F.col("scale") * F.col("prediction")
    naive = F.col("price") - F.col("previous")
    return predicted.groupBy("feed_id").agg(
        F.count("*").alias("n"), F.first("scale").alias("scale"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
    )
