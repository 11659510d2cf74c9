"""The published forecast: the best model of each feed, fitted to all its prices."""

import os

import numpy as np
import pandas as pd
import pytest
from harvestcast.plans import jobs

SCHEMA = "feed_id bigint, date date, price double"


@pytest.fixture(scope="module")
def series():
    """A made-up series of 60 prices for each model, with a gap in its dates."""
    rng = np.random.default_rng(2)
    dates = pd.date_range("2024-01-01", periods=80)[np.r_[0:30, 50:80]].date
    rows = [pd.DataFrame({"feed_id": k, "date": dates, "price": 20 + k * np.arange(60) / 10 + rng.normal(size=60).cumsum()}) for k in range(1, 5)]
    return pd.concat(rows)


@pytest.fixture(params=["10MB", "-1"])
def broadcast_limit(spark, request):
    """Joins of small tables, and joins as large tables need them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_the_best_model_of_the_merged_series_is_published(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    found = jobs.publish_price_forecast(spark, base).toPandas()
    prices = jobs.merge_into_history(spark, base).toPandas().groupby("feed_id").size()
    assert set(found.feed_id) == set(prices[prices >= 41].index) and found.forecast.notna().all()
    assert (found.groupby("feed_id").agg({"step": "nunique", "model": "nunique", "rmse": "nunique"}) == [30, 1, 1]).all().all()
    assert spark.table("price_desk.price_forecasts").count() == len(found)
