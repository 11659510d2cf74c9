"""Property checks with generated inputs."""

import datetime as dt

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestcast.operators import evaluate, prepare

FLOATS = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), FLOATS, FLOATS), min_size=1, max_size=40))
def test_metric_laws(spark, rows):
    df = spark.createDataFrame(rows, "feed_id bigint, price double, prediction double")
    for r in evaluate.error_metrics(df, ["feed_id"]).collect():
        assert r["mae"] <= r["rmse"] * (1 + 1e-12) + 1e-9
        assert abs(r["rmse"] ** 2 - r["mse"]) <= 1e-9 * max(1.0, r["mse"])


@settings(max_examples=10, deadline=None)
@given(st.lists(FLOATS, min_size=2, max_size=30))
@example([0.0, 2.5977552148276543e-259])
def test_standardising_round_trips(spark, prices):
    start = dt.date(2024, 1, 1)
    rows = [(7, start + dt.timedelta(days=i), p) for i, p in enumerate(prices)]
    df = prepare.index_series(spark.createDataFrame(rows, "feed_id bigint, date date, price double"))
    df = df.withColumn("split", F.lit("train"))
    stats = prepare.scaler_stats(df)
    back = prepare.standardize_rows(df, stats).join(stats, "feed_id").select(
        "price", prepare.unstandardize(F.col("y_std"), "y_mean", "y_scale").alias("again")
    )
    for r in back.collect():
        assert abs(r["price"] - r["again"]) <= 1e-6 * max(1.0, abs(r["price"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 50), st.integers(0, 4000)), min_size=1, max_size=60, unique=True),
       st.integers(1, 7))
def test_split_ignores_partitioning(spark, keys, parts):
    base = dt.date(2016, 1, 1)
    rows = [(f, base + dt.timedelta(days=d)) for f, d in keys]
    df = spark.createDataFrame(rows, "feed_id bigint, date date")
    a = prepare.hash_split(df)
    b = prepare.hash_split(df.repartition(parts))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == len(rows)
