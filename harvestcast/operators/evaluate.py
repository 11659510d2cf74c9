"""Error metrics, leaderboards and chart-ready reshapes.

Every metric pairs a prediction with its own actual in the same row, and all
metrics of a (feed, model, eval_set) come from one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestcast.operators.series import commodity_labels

LEADERBOARD_COLUMNS = ["feed_id", "model", "eval_set", "n", "mae", "mse", "rmse", "r2"]


def error_metrics(pairs: DataFrame, keys: list[str], actual: str = "price",
                  prediction: str = "prediction") -> DataFrame:
    """n, mae, mse, rmse and r2 of ``actual − prediction`` per group of ``keys``.

    r2 = 1 − mse / population variance of the actuals, null when all actuals are equal.
    """
    e = F.col(actual) - F.col(prediction)
    g = pairs.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(actual).alias("var_a"),
        (F.min(actual) < F.max(actual)).alias("varies"),
    )
    return g.select(
        *keys,
        F.col("n").cast("bigint"),
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("varies"), 1 - F.col("mse") / F.col("var_a")).alias("r2"),
    )


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Add constant string columns, e.g. ``model='linear'``."""
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], "*")


def error_chart_table(board: DataFrame) -> DataFrame:
    """Two rows per leaderboard row: metric 'mae' and metric 'rmse'."""
    return board.select("feed_id", "model", "eval_set", "mae", "rmse").unpivot(
        ["feed_id", "model", "eval_set"], ["mae", "rmse"], "metric", "value"
    )


def best_model_per_feed(board: DataFrame) -> DataFrame:
    """Per feed, the out-of-sample winner by rmse and the runner-up."""
    cand = board.where(
        F.struct("model", "eval_set").isin(
            F.struct(F.lit("linear"), F.lit("test")),
            F.struct(F.lit("forest"), F.lit("test")),
            F.struct(F.lit("svr"), F.lit("test")),
            F.struct(F.lit("arima"), F.lit("holdout")),
        )
    ).where(F.col("rmse").isNotNull())
    w = Window.partitionBy("feed_id").orderBy("rmse", "model")
    r = cand.select("feed_id", "model", "rmse", F.row_number().over(w).alias("pos"),
                    F.count("*").over(Window.partitionBy("feed_id")).alias("n_models"))
    g = r.where(F.col("pos") <= 2).groupBy("feed_id").agg(
        F.max(F.when(F.col("pos") == 1, F.col("model"))).alias("best"),
        F.max(F.when(F.col("pos") == 1, F.col("rmse"))).alias("best_rmse"),
        F.max(F.when(F.col("pos") == 2, F.col("model"))).alias("runner_up"),
        F.max(F.when(F.col("pos") == 2, F.col("rmse"))).alias("runner_up_rmse"),
        F.max("n_models").cast("bigint").alias("n_models"),
    )
    return g


def model_win_counts(best: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per cleaned commodity and model: feeds won and the share of the commodity's feeds."""
    b = best.join(commodity_labels(feeds), "feed_id", "left")
    wins = b.groupBy("commodity", F.col("best").alias("model")).agg(F.count("*").alias("wins"))
    total = F.sum("wins").over(Window.partitionBy("commodity"))
    return wins.select("commodity", "model", "wins", (F.col("wins") / total).alias("share"))


def number_series(df: DataFrame, name: str, value: str, order: str = "date") -> DataFrame:
    """Rows of one named chart series, numbered from 0 per feed in ``order``."""
    w = Window.partitionBy("feed_id").orderBy(order)
    return df.select(
        "feed_id",
        F.lit(name).alias("name"),
        (F.row_number().over(w) - 1).cast("int").alias("ordinal"),
        "date",
        F.col(value).cast("double").alias("value"),
    )


RANGES = {80: 1.2816, 95: 1.96}
"""Deviations on both sides of a forecast within which a normal price falls that many times in a hundred."""


def range_coverage(pairs: DataFrame) -> DataFrame:
    """Per step ahead and level: forecasts (``n``), prices within their range (``covered``) and their ``share``.

    ``pairs`` has ``ordinal`` (the step), ``actual``, ``forecast`` and ``sd``.
    """
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(wide).alias("wide")) for level, wide in RANGES.items()])
    inside = F.abs(F.col("actual") - F.col("forecast")) <= F.col("range.wide") * F.col("sd")
    counts = pairs.withColumn("range", F.explode(levels)).groupBy(F.col("ordinal").alias("step"), "range.level").agg(
        F.count("*").alias("n"), F.count_if(inside).alias("covered")
    )
    return counts.withColumn("share", F.col("covered") / F.col("n"))
