"""Numeric checks of the model operators against independent calculations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from harvestcast.operators import arima, evaluate, landing, linear, prepare


def _series(spark, prices, start="2024-01-01", feed=1):
    dates = pd.date_range(start, periods=len(prices), freq="D")
    pdf = pd.DataFrame({"feed_id": feed, "date": dates.date, "price": prices})
    return spark.createDataFrame(pdf, "feed_id bigint, date date, price double")


def _simulate_ar(phi, n, seed):
    rng = np.random.default_rng(seed)
    d = np.zeros(n + 300)
    e = rng.normal(size=n + 300)
    for t in range(len(phi), n + 300):
        d[t] = np.dot(phi, d[t - len(phi) : t][::-1]) + e[t]
    return 100 + np.cumsum(d[300:])


def _dense_negloglik(phi, x):
    m = len(x)
    v = arima.stationary_cov(phi[None, :])[0]
    gam = np.zeros(m)
    gam[:5] = v[0, :5]
    for k in range(5, m):
        gam[k] = sum(phi[i] * gam[k - 1 - i] for i in range(5))
    cov = gam[np.abs(np.subtract.outer(np.arange(m), np.arange(m)))]
    q = x @ np.linalg.solve(cov, x)
    return 0.5 * m * np.log(q / m) + 0.5 * np.linalg.slogdet(cov)[1]


def test_error_metrics_four_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 1.5), (1, 2.0, 2.0), (1, 3.0, 2.0), (1, 4.0, 5.0)],
                               "feed_id bigint, price double, prediction double")
    r = evaluate.error_metrics(df, ["feed_id"]).first()
    assert r["mae"] == pytest.approx(0.625)
    assert r["mse"] == pytest.approx(0.5625)
    assert r["rmse"] == pytest.approx(0.75)
    assert r["r2"] == pytest.approx(0.55)


def test_known_forecast_recursion(spark):
    models = spark.createDataFrame(
        [(1, "ok", 0.5, 0.0, 0.0, 0.0, 0.0, 10.0, [2.0, 0.0, 0.0, 0.0, 0.0])],
        "feed_id bigint, status string, phi1 double, phi2 double, phi3 double, phi4 double, phi5 double, "
        "last_price double, last_diffs array<double>",
    )
    rows = arima.forecast_observed(models, horizon=3).orderBy("step").collect()
    assert [r["forecast"] for r in rows] == pytest.approx([11.0, 11.5, 11.75])
    assert all(r["date"] is None for r in rows)


def test_observed_fit_is_the_exact_maximiser(spark):
    y = _simulate_ar(np.array([0.4, -0.2, 0.1, 0.05, -0.1]), 400, seed=3)
    fit = arima.fit_observed(_series(spark, y)).first()
    assert fit["status"] == "ok" and fit["n_obs"] == 400
    phi = np.array([fit[f"phi{i}"] for i in range(1, 6)])
    x = np.diff(y)
    best = _dense_negloglik(phi, x)
    for i in range(5):
        for s in (-0.01, 0.01):
            assert _dense_negloglik(phi + s * np.eye(5)[i], x) > best
    assert fit["last_diffs"] == pytest.approx(list(x[::-1][:5]))
    assert fit["last_price"] == pytest.approx(y[-1])


def test_observed_fit_statuses(spark):
    short = _series(spark, [1.0, 2.0, 3.0, 5.0, 4.0], feed=1)
    ramp = _series(spark, [float(i) for i in range(20)], feed=2)
    rows = {r["feed_id"]: r for r in arima.fit_observed(short.unionByName(ramp)).collect()}
    assert rows[1]["status"] == "too_few" and rows[1]["phi1"] is None and rows[1]["last_diffs"] is None
    assert rows[2]["status"] == "singular" and rows[2]["phi1"] is None


def test_calendar_fit_matches_observed_without_gaps(spark):
    y = _simulate_ar(np.array([0.3, -0.1, 0.1, 0.0, -0.05]), 300, seed=5)
    s = _series(spark, y)
    obs = arima.fit_observed(s).first()
    cal = arima.fit_calendar(s).first()
    for i in range(1, 6):
        assert cal[f"phi{i}"] == pytest.approx(obs[f"phi{i}"], abs=0.02)
    assert cal["n_days"] == cal["n_obs"] == 300


def test_calendar_fit_recovers_weekday_only_series(spark):
    truth = np.array([0.4, -0.2, 0.1, 0.05, -0.1])
    y = _simulate_ar(truth, 3000, seed=7)
    dates = pd.date_range("2020-01-06", periods=len(y), freq="D")
    keep = dates.dayofweek < 5
    pdf = pd.DataFrame({"feed_id": 1, "date": dates.date, "price": np.where(keep, y, np.nan)})
    grid = spark.createDataFrame(pdf, "feed_id bigint, date date, price double").withColumn(
        "price", F.when(~F.isnan("price"), F.col("price"))
    )
    fit = arima.fit_calendar(grid).first()
    phi = np.array([fit[f"phi{i}"] for i in range(1, 6)])
    assert np.max(np.abs(phi - truth)) < 0.1
    assert len(fit["forecast"]) == 30


def test_linear_fit_matches_lstsq(spark):
    prices = [4.0, 4.25, 4.5, 4.25, 4.75, 5.0, 4.75, 5.25, 5.5, 5.75]
    p = prepare.index_series(_series(spark, prices)).withColumn("split", F.lit("train"))
    r = linear.linear_fit(p).first()
    slope, intercept = np.polyfit(np.arange(1, 11), prices, 1)
    assert r["slope"] == pytest.approx(slope)
    assert r["intercept"] == pytest.approx(intercept)
    assert r["slope"] == pytest.approx(0.181818, abs=1e-6)
    assert r["r2_train"] == pytest.approx(0.916730, abs=1e-6)


def test_scaler_uses_population_deviation(spark):
    prices = [4.0, 4.25, 4.5, 4.25, 4.75, 5.0, 4.75, 5.25, 5.5, 5.75]
    p = prepare.index_series(_series(spark, prices)).withColumn("split", F.lit("train"))
    r = prepare.scaler_stats(p).first()
    assert r["y_mean"] == pytest.approx(4.8)
    assert r["y_scale"] == pytest.approx(0.545436, abs=1e-6)
    assert r["x_scale"] == pytest.approx(2.872281, abs=1e-6)


def _exact_svr(x, y, c=100.0, eps=0.1, passes=20000):
    k = np.exp(-np.subtract.outer(x, x) ** 2) + 1e-10 * np.eye(len(x))
    w, v = np.linalg.eigh(k)
    keep = w > 1e-12 * w.max()
    phi = v[:, keep] * np.sqrt(w[keep])
    n, m = phi.shape
    d = np.hstack([phi, np.ones((n, 1))])
    reg = np.eye(m + 1)
    reg[m, m] = 0
    coef = np.linalg.solve(d.T @ d * c + reg, d.T @ y * c)
    for _ in range(passes):
        r = y - d @ coef
        u = 1 / np.maximum(abs(r - eps), 1e-9)
        q = 1 / np.maximum(abs(r + eps), 1e-9)
        wt = 0.5 * c * (u + q)
        coef = np.linalg.solve(d.T @ (d * wt[:, None]) + reg, d.T @ (wt * (y - eps * (u - q) / (u + q))))
    return d @ coef


def _grow_tree(sw: np.ndarray, swy: np.ndarray, swy2: np.ndarray, max_depth: int):
    """One greedy variance-reduction tree over contiguous bin ranges, node by node: leaf values, reduction and splits."""
    nb = len(sw)
    values = np.full(nb, np.nan)
    gain_total = 0.0
    n_splits = 0
    stack = [(0, nb - 1, 0)]
    while stack:
        lo, hi, depth = stack.pop()
        w, wy, wy2 = sw[lo : hi + 1], swy[lo : hi + 1], swy2[lo : hi + 1]
        tw, twy, twy2 = w.sum(), wy.sum(), wy2.sum()
        if tw <= 0:
            continue
        best = None
        if depth < max_depth and hi > lo:
            cw, cwy, cwy2 = np.cumsum(w)[:-1], np.cumsum(wy)[:-1], np.cumsum(wy2)[:-1]
            rw, rwy, rwy2 = tw - cw, twy - cwy, twy2 - cwy2
            ok = (cw >= 1) & (rw >= 1)
            if ok.any():
                parent = twy2 - twy * twy / tw
                with np.errstate(divide="ignore", invalid="ignore"):
                    left = cwy2 - cwy * cwy / cw
                    right = rwy2 - rwy * rwy / rw
                gain = np.where(ok, parent - left - right, -np.inf)
                k = int(np.argmax(gain))
                if gain[k] > 1e-12 * max(abs(parent), 1e-300):
                    best = (k, gain[k])
        if best is None:
            values[lo : hi + 1] = twy / tw
            continue
        k, g = best
        gain_total += g
        n_splits += 1
        stack.append((lo, lo + k, depth + 1))
        stack.append((lo + k + 1, hi, depth + 1))
    return values, gain_total, n_splits


def test_unit_root_like_series_do_not_fail_the_job(spark):
    quad = _series(spark, [float(t * t) + 0.001 * (t % 3) for t in range(60)], feed=1)
    noisy = _series(spark, list(_simulate_ar(np.array([0.2, 0.0, 0.0, 0.0, 0.0]), 80, seed=11)), feed=2)
    rows = {r["feed_id"]: r for r in arima.fit_observed(quad.unionByName(noisy)).collect()}
    assert rows[1]["status"] in ("ok", "failed")
    assert rows[2]["status"] == "ok"
    grid = arima.fit_calendar(quad.unionByName(noisy)).collect()
    assert {r["feed_id"] for r in grid} == {1, 2}


def test_weekly_prices_are_fitted_at_the_highest_maximum():
    y = np.full(7 * 200, np.nan)
    y[::7] = _simulate_ar(np.array([0.4, -0.2, 0.1, 0.05, -0.1]), len(y), seed=21)[::7]
    y = y[: 7 * 199 + 1]
    best = min(arima.climb(y, starts)[1] for starts in arima.climb_starts(y))
    starts = arima.pacf_to_phi(np.random.default_rng(77).uniform(-0.9, 0.9, (24, 5)))
    others, _ = arima.fit_calendar_many([y] * len(starts), starts=starts)
    assert best <= arima.calendar_negloglik_batch(others, y).min() + 1e-3


def test_price_versions(spark):
    files = spark.createDataFrame([(i, f"2024-01-0{i}") for i in range(1, 6)], "file_id long, day string").selectExpr("file_id", "cast(day as timestamp) as delivered_at")
    prices = ["4.3", "4.30", "5", "4.3", "x"]
    lines = [(1, i + 1, 2, "2023-12-29", x) for i, x in enumerate(prices)] + [(1, 9, 2, "2023-12-29", "7")]
    table = spark.createDataFrame([*lines, lines[0]], "feed_id long, file_id long, line_no int, date string, value string")
    rows = landing.price_versions(table, files).orderBy("version").collect()
    assert [(r.version, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows] == [(1, 4.3, 1, 3), (2, 5.0, 3, 4), (3, 4.3, 4, None)]


def test_calendar_fits_filter_many_series_in_the_passes_of_one(monkeypatch):
    rng = np.random.default_rng(5)
    changes = rng.normal(size=(12, 300))
    changes[:, 1:] += 0.5 * changes[:, :-1]
    levels = 50 + changes.cumsum(axis=1)
    levels[:, 5::7] = levels[:, 6::7] = np.nan
    series = [y[: 300 - i] for i, y in enumerate(levels)]
    passes, whole = [], arima.kalman_lockstep
    monkeypatch.setattr(arima, "kalman_lockstep", lambda *args: passes.append(1) or whole(*args))
    alone = [arima.fit_levels([y], 30)[0] for y in series]
    one_by_one = len(passes)
    together = arima.fit_levels(series, 30)
    assert len(passes) - one_by_one < one_by_one / 4
    for (phi, ahead), (other_phi, other_ahead) in zip(alone, together):
        assert np.allclose(phi, other_phi, atol=1e-5)
        assert np.allclose(ahead, other_ahead, rtol=1e-5)
