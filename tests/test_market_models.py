"""The models across feeds and orders, against simulated series and plain calculations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from harvestcast.operators import arima, arima_orders, evaluate, linear, pooled, prepare, price_index

SCHEMA = "feed_id bigint, date date, price double"


def table(spark, feeds, start="2020-01-01"):
    """A made-up price series per feed, one price a day."""
    parts = [pd.DataFrame({"feed_id": k, "date": pd.date_range(start, periods=len(p)).date, "price": p}) for k, p in feeds.items()]
    return spark.createDataFrame(pd.concat(parts), SCHEMA)


def walk(phi, n, seed, spread=1.0):
    """Prices whose changes follow an autoregression."""
    noise = np.random.default_rng(seed).normal(size=n + 200) * spread
    change = np.zeros(n + 200)
    for t in range(len(phi), n + 200):
        change[t] = np.dot(phi, change[t - len(phi) : t][::-1]) + noise[t]
    return 100 * spread + np.cumsum(change[200:])


def dense_likelihood(phi, noise, changes):
    """Log-likelihood from the full covariance matrix."""
    m, p = len(changes), len(phi)
    gamma = np.zeros(m)
    if p:
        gamma[:p] = arima.stationary_cov(np.array(phi))[0][0]
        for k in range(p, m):
            gamma[k] = np.dot(phi, gamma[k - p : k][::-1])
    else:
        gamma[0] = 1
    cov = noise * gamma[np.abs(np.subtract.outer(np.arange(m), np.arange(m)))]
    return -0.5 * (m * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + changes @ np.linalg.solve(cov, changes))


def test_order_criteria_are_those_of_dense_likelihoods(spark):
    series = {1: walk([0.6, -0.3], 260, 1), 2: walk([], 40, 2), 3: walk([0.9], 14, 3), 4: np.arange(30.0), 5: np.ones(3)}
    found = arima_orders.select_orders(table(spark, series)).toPandas()
    assert set(found.feed_id) == {1, 2, 3}
    rng = np.random.default_rng(5)
    for feed, rows in found.groupby("feed_id"):
        aic = rows.sort_values("p").aic.to_numpy()
        assert (np.diff(aic) <= 2 + 1e-6).all() and rows.sort_values("p").selected.to_numpy().argmax() == aic.argmin() and rows.selected.sum() == 1
        changes = np.diff(series[feed])
        assert aic[0] == pytest.approx(2 - 2 * dense_likelihood([], np.mean(changes**2), changes))
        for p in (1, 2, 5):
            for phi in arima.pacf_to_phi(rng.uniform(-0.9, 0.9, (40, p))):
                best = max(dense_likelihood(phi, s, changes) for s in np.var(changes) * np.geomspace(0.2, 5, 15))
                assert 2 * (p + 1) - 2 * best >= aic[p] - 1e-6
    assert found[found.selected].set_index("feed_id").p[1] == 2


def test_fewer_lags_keep_the_likelihood_of_the_same_changes():
    changes = np.diff(walk([0.5], 60, 9))
    lagged = np.array([changes[j - 5 : j + 1][::-1] for j in range(5, len(changes))])
    head, cross = arima_orders.statistics_of_order(changes[:5], lagged.T @ lagged, 1)
    assert head == changes[:1] and cross[0, 1] == pytest.approx(changes[1:] @ changes[:-1]) and cross[0, 0] == pytest.approx(changes[1:] @ changes[1:])


def test_forecast_deviations_match_simulated_futures(spark):
    phi = [0.5, -0.2, 0.1, 0.0, 0.05]
    fits = spark.createDataFrame([(1, "ok", *phi, 4.0, 10.0, [0.0] * 5), (2, "too_few", *[None] * 6, 1.0, None)],
                                 "feed_id long, status string, phi1 double, phi2 double, phi3 double, phi4 double, phi5 double, noise double, last_price double, last_diffs array<double>")
    sd = arima.forecast_deviations(fits, horizon=12).toPandas().sort_values("step")
    assert len(sd) == 12 and sd.sd.iloc[0] == pytest.approx(2)
    noise = np.random.default_rng(1).normal(size=(200_000, 12)) * 2
    change = np.zeros((200_000, 17))
    for h in range(12):
        change[:, h + 5] = change[:, h : h + 5][:, ::-1] @ phi + noise[:, h]
    assert np.allclose(sd.sd, np.cumsum(change[:, 5:], 1).std(0), rtol=0.01)


def test_ranges_hold_as_often_as_they_claim(spark):
    prices = table(spark, {k: walk([0.4, 0.1], 360, k) for k in range(150)})
    step = F.datediff("date", F.lit("2020-01-01")) - 329
    fits = arima.fit_observed(prices.where(step < 1))
    assert fits.agg(F.avg("noise")).first()[0] == pytest.approx(1, abs=0.03)
    actual = prices.select("feed_id", step.alias("step"), F.col("price").alias("actual")).where("step > 0")
    pairs = arima.forecast_observed(fits).join(arima.forecast_deviations(fits), ["feed_id", "step"]).join(actual, ["feed_id", "step"])
    counts = evaluate.range_coverage(pairs.withColumnRenamed("step", "ordinal")).toPandas()
    assert len(counts) == 60 and (counts.n == 150).all() and (counts.share == counts.covered / 150).all()
    by_step = counts.pivot(index="step", columns="level", values="covered")
    assert (by_step[95] >= by_step[80]).all()
    assert abs(by_step[80].sum() / 4500 - 0.8) < 0.06 and abs(by_step[95].sum() / 4500 - 0.95) < 0.03


@pytest.fixture(scope="module")
def changes(spark):
    """Feeds of very different size whose changes swing back, one without changes and one with a single price."""
    series = {k: walk([-0.7], 300, k, spread=10.0 ** (k - 3)) for k in range(6)} | {8: np.ones(50), 9: np.ones(1)}
    rows = prepare.time_holdout_split(prepare.index_series(table(spark, series)))
    return pooled.scaled_changes(rows).cache()


def test_changes_are_scaled_by_train_rows(changes):
    found = changes.where("feed_id = 2").toPandas().sort_values("date")
    change = np.diff(walk([-0.7], 300, 2, spread=0.1))
    assert found.scale.iloc[0] == pytest.approx(change[:239].std()) and len(found) == 294
    assert np.allclose(found.label * found.scale, change[5:]) and np.allclose(found.features.iloc[0] * found.scale.iloc[0], change[:5][::-1])
    assert {r.feed_id for r in changes.select("feed_id").distinct().collect()} == set(range(6))


def test_pooled_forest_learns_from_all_feeds(changes):
    one, two = (pooled.next_price_errors(changes, pooled.fit_pooled_forest(changes, seed)).toPandas().set_index("feed_id") for seed in (1234, 99))
    assert set(one.index) == set(range(6)) and (one.n == 60).all()
    assert (one.rmse < 0.85 * one.naive_rmse).all() and (one.mae <= one.rmse).all()
    assert ((one.rmse - two.rmse).abs() <= 0.05 * np.maximum(one.scale, one.rmse)).all()
    total = [(f.n * (f.rmse / f.scale) ** 2).sum() for f in (one, two)]
    assert total[0] == pytest.approx(total[1], rel=0.01)
    none = changes.where("false")
    assert pooled.next_price_errors(none, pooled.fit_pooled_forest(none)).count() == 0


def test_index_follows_relative_changes(spark):
    day = lambda k: dt.date(2024, 1, k)
    feeds = spark.createDataFrame([(1, " Corn", "spot"), (2, "corn", "spot"), (3, "corn", "basis"), (4, "rye", "spot")], "feed_id long, commodity string, quote_type string")
    rows = [(1, 1, 2.0), (1, 2, 4.0), (1, 5, 4.0), (2, 2, 100.0), (2, 4, 400.0), (3, 1, -5.0), (3, 9, 7.0), (4, 3, 0.0), (4, 4, 8.0), (7, 1, 1.0), (2, 8, 100.0)]

    def index(factor):
        series = spark.createDataFrame([(f, day(d), p * (factor if f == 2 else 1)) for f, d, p in rows], SCHEMA)
        return {(r.commodity, r.date.day): (r.n_feeds, round(r["index"], 6)) for r in price_index.commodity_index(feeds, series).collect()}

    corn = {1: (0, 100.0), 2: (1, 200.0), 3: (2, 200.0), 4: (2, 400.0), 5: (2, 400.0), 6: (1, 400.0), 7: (1, 400.0), 8: (1, 100.0)}
    assert index(1) == index(7.5) == {("corn", d): v for d, v in corn.items()} | {("rye", 4): (0, 100.0)}


def test_feeds_that_lead_their_index(spark):
    """Feed 1 moves a day before nine others; feed 20 never moves."""
    move = np.random.default_rng(6).normal(size=201) * 0.02
    series = {1: np.exp(np.cumsum(move[1:]))} | {k: k * np.exp(np.cumsum(move[:-1])) for k in range(2, 11)} | {20: np.ones(200), 21: np.ones(2)}
    feeds = spark.createDataFrame([(k, "rye" if k == 20 else "corn", "spot") for k in series], "feed_id long, commodity string, quote_type string")
    found = price_index.leading_feeds(feeds, table(spark, series)).toPandas().set_index(["feed_id", "horizon"])
    assert found.correlation[1, 1] > 0.95 and found.correlation[2, 1] < 0.5 and found.correlation.abs().max() <= 1
    assert list(found.n[1]) == [198, 192, 169] and found.correlation[20].isna().all() and 21 not in found.index


def test_seasonal_trend_equals_least_squares(spark):
    dates = pd.date_range("2019-03-01", periods=700)
    turn = 2 * np.pi * np.array([(d - pd.Timestamp("1970-01-01")).days for d in dates]) / 365.25
    idx = np.arange(1, 701)
    columns = np.array([np.ones(700), idx, np.cos(turn), np.sin(turn), np.cos(2 * turn), np.sin(2 * turn)]).T
    price = columns @ [50, 0.01, 3, -2, 0.5, 1] + np.random.default_rng(3).normal(size=700)
    rows = pd.DataFrame({"feed_id": 1, "date": dates.date, "idx": idx, "price": price})
    short = rows.head(200).assign(feed_id=2)
    table = spark.createDataFrame(pd.concat([rows, short]), "feed_id long, date date, idx long, price double").repartition(4)
    fits = linear.seasonal_trend(table)
    found = fits.toPandas()
    expected = np.linalg.lstsq(columns, price, rcond=None)[0]
    assert list(found.feed_id) == [1] and found.n_train[0] == 700
    assert np.allclose(found[["intercept", "slope", "cos1", "sin1", "cos2", "sin2"]].to_numpy()[0], expected, rtol=1e-7, atol=1e-9)
    predicted = linear.seasonal_predict(table, fits).toPandas().sort_values("date")
    assert np.allclose(predicted.prediction, columns @ expected)
