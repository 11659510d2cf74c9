"""ARIMA(p, 1, 0) fits and forecasts for many price series at once.

With ``d_t = y_t − y_{t−1}`` the model is
``d_t = φ1·d_{t−1} + … + φp·d_{t−p} + e_t`` with Gaussian noise and no
constant.  Two fits are offered:

* **observed** — the series of priced observations with gaps dropped, so a
  lag is one observation.  The exact Gaussian likelihood of d_2..d_n depends
  on the data only through the first ``p`` differences and the
  (p+1)×(p+1) matrix of lagged cross-products of the rest.  Spark computes
  those sufficient statistics with one window pass and one aggregation per
  series; the maximisation then runs on a one-row-per-series summary, so its
  cost does not grow with series length or data volume.

* **calendar** — the daily calendar with missing days integrated out by a
  Kalman filter on the state (level, last p differences), conditioning on
  the first observed price.  Each task filters its series side by side; a
  series holds at most one value per calendar day, so its size is bounded by
  its date span.

Forecasts of the observed model are a JVM-side ``aggregate`` recursion over
the model row; calendar forecasts come from the filter's final state.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestcast.session import ship_package, task_slots
from harvestcast.sources.tables import materialize

P_ORDER = 5
MIN_OBS = 11
HORIZON = 30


# ---------------------------------------------------------------------------
# Exact AR likelihood helpers (NumPy, batched over parameter vectors)
# ---------------------------------------------------------------------------

def pacf_to_phi(r: np.ndarray) -> np.ndarray:
    """Map partial autocorrelations in (−1, 1) to stationary AR coefficients.

    Durbin–Levinson recursion, batched over rows of ``r`` (shape (B, p)).
    """
    r = np.clip(np.atleast_2d(r), -1.0 + 1e-9, 1.0 - 1e-9)
    b, p = r.shape
    phi = np.zeros((b, p))
    for k in range(p):
        prev = phi[:, :k].copy()
        phi[:, k] = r[:, k]
        if k:
            phi[:, :k] = prev - r[:, k : k + 1] * prev[:, ::-1]
    return phi


def phi_to_pacf(phi: np.ndarray) -> np.ndarray:
    """Inverse of :func:`pacf_to_phi` for one stationary coefficient vector."""
    a = np.array(phi, dtype=float)
    p = len(a)
    r = np.zeros(p)
    for k in range(p - 1, -1, -1):
        rk = a[k]
        r[k] = rk
        if k:
            denom = 1.0 - rk * rk
            if denom <= 1e-12:
                return np.clip(r, -0.99, 0.99)
            a = (a[:k] + rk * a[:k][::-1]) / denom
    return r


def is_stationary(phi: np.ndarray) -> bool:
    p = len(phi)
    comp = np.zeros((p, p))
    comp[0, :] = phi
    comp[1:, :-1] = np.eye(p - 1)
    return bool(np.max(np.abs(np.linalg.eigvals(comp))) < 1.0 - 1e-9)


def stationary_cov(phi: np.ndarray) -> np.ndarray:
    """Covariance of p consecutive values of a unit-noise AR(p), batched.

    Solves the Yule–Walker equations ``γ_k − Σ φ_i γ_|k−i| = δ_k0`` for
    γ_0..γ_p and returns the p×p Toeplitz matrix of γ_0..γ_{p−1}.
    """
    phi = np.atleast_2d(phi)
    b, p = phi.shape
    a = np.zeros((b, p + 1, p + 1))
    idx = np.arange(p + 1)
    a[:, idx, idx] = 1.0
    for k in range(p + 1):
        for i in range(1, p + 1):
            a[:, k, abs(k - i)] -= phi[:, i - 1]
    rhs = np.zeros((b, p + 1, 1))
    rhs[:, 0, 0] = 1.0
    try:
        gamma = np.linalg.solve(a, rhs)[:, :, 0]
    except np.linalg.LinAlgError:
        # A unit root makes some rows singular: solve row by row, and give
        # those rows an infinite variance so their likelihood is rejected.
        gamma = np.full((b, p + 1), np.inf)
        for i in range(b):
            try:
                gamma[i] = np.linalg.solve(a[i], rhs[i])[:, 0]
            except np.linalg.LinAlgError:
                pass
    lag = np.abs(np.subtract.outer(np.arange(p), np.arange(p)))
    return gamma[:, lag]


def observed_negloglik(u: np.ndarray, head: np.ndarray, cross: np.ndarray, m: int) -> np.ndarray:
    """Concentrated negative exact log-likelihood at PACF parameters ``tanh(u)``.

    ``head`` holds the first p differences, ``cross`` the (p+1)×(p+1) lagged
    cross-products of the remaining ones, ``m`` the number of differences.
    """
    phi = pacf_to_phi(np.tanh(u))
    with np.errstate(all="ignore"):
        v = stationary_cov(phi)
        finite = np.all(np.isfinite(v), axis=(1, 2))
        v = np.where(finite[:, None, None], v, np.eye(v.shape[1]))
        sign, logdet = np.linalg.slogdet(v)
        try:
            sol = np.linalg.solve(v, np.broadcast_to(head, phi.shape)[..., None])[..., 0]
        except np.linalg.LinAlgError:
            sol = np.stack([np.linalg.lstsq(v[i], head, rcond=None)[0] for i in range(len(v))])
        q0 = np.einsum("i,bi->b", head, sol)
        c = np.concatenate([np.ones((phi.shape[0], 1)), -phi], axis=1)
        q1 = np.einsum("bi,ij,bj->b", c, cross, c)
        q = np.maximum(q0 + q1, 1e-300)
        out = 0.5 * m * np.log(q / m) + 0.5 * logdet
    return np.where((sign > 0) & finite & np.isfinite(out), out, np.inf)


def _newton_minimize(f, x0: np.ndarray, max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Damped Newton with a batched finite-difference gradient and Hessian.

    ``f`` maps a (B, k) array of points to B values; each iteration makes one
    batched call for all 1 + 2k + 2k(k−1) stencil points.
    """
    k = len(x0)
    h = 1e-4
    eye = np.eye(k) * h
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    x = np.array(x0, dtype=float)
    fx = f(x[None, :])[0]
    for _ in range(max_iter):
        pts = [x]
        pts += [x + eye[i] for i in range(k)] + [x - eye[i] for i in range(k)]
        for i, j in pairs:
            pts += [x + eye[i] + eye[j], x + eye[i] - eye[j], x - eye[i] + eye[j], x - eye[i] - eye[j]]
        vals = f(np.array(pts))
        f0 = vals[0]
        fp, fm = vals[1 : 1 + k], vals[1 + k : 1 + 2 * k]
        g = (fp - fm) / (2 * h)
        hess = np.diag((fp - 2 * f0 + fm) / (h * h))
        for n, (i, j) in enumerate(pairs):
            pp, pm, mp, mm = vals[1 + 2 * k + 4 * n : 5 + 2 * k + 4 * n]
            hess[i, j] = hess[j, i] = (pp - pm - mp + mm) / (4 * h * h)
        if not np.all(np.isfinite(g)) or not np.all(np.isfinite(hess)):
            break
        w, vecs = np.linalg.eigh(hess)
        w = np.maximum(np.abs(w), 1e-6)
        step = -(vecs @ ((vecs.T @ g) / w))
        t = 1.0
        improved = False
        while t > 1e-10:
            cand = x + t * step
            fc = f(cand[None, :])[0]
            if np.isfinite(fc) and fc <= fx - 1e-4 * t * abs(g @ step):
                improved = True
                break
            t *= 0.5
        if not improved:
            break
        done = abs(fx - fc) < tol * (1 + abs(fx)) and np.max(np.abs(t * step)) < 1e-7
        x, fx = cand, fc
        if done:
            break
    return x


def fit_observed_row(head: np.ndarray, cross: np.ndarray, m: int) -> np.ndarray:
    """Exact maximum-likelihood φ for one series' sufficient statistics."""
    p = len(head)
    # Start from conditional least squares, pulled inside the stationary region.
    a, b = cross[1:, 1:], cross[1:, 0]
    try:
        start = np.linalg.solve(a + 1e-12 * np.trace(a) * np.eye(p), b)
    except np.linalg.LinAlgError:
        start = np.zeros(p)
    r0 = np.clip(phi_to_pacf(start) if is_stationary(start) else np.zeros(p), -0.95, 0.95)
    u = _newton_minimize(lambda uu: observed_negloglik(uu, head, cross, m), np.arctanh(r0))
    return pacf_to_phi(np.tanh(u))[0]


def noise_variance(phi: np.ndarray, head: np.ndarray, cross: np.ndarray, m: int) -> float:
    """The most likely variance of the noise, given φ."""
    c = np.append(1.0, -phi)
    return float((head @ np.linalg.solve(stationary_cov(phi)[0], head) + c @ cross @ c) / m)


# ---------------------------------------------------------------------------
# Observed (gap-dropped) fit: Spark sufficient statistics + per-row solve
# ---------------------------------------------------------------------------

def observed_statistics(priced: DataFrame, keys: list[str], p: int = P_ORDER) -> DataFrame:
    """Per series: n, last date/price, first p and last p differences, cross-products.

    One window pass (partitioned by the series keys, ordered by date) numbers
    the observations and takes the lags; one aggregation sums the
    (p+1)×(p+1) cross-products of (d_j, d_{j−1}, …, d_{j−p}) over j > p.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    d = F.col("price") - F.lag("price").over(w)
    base = priced.select(*keys, "date", "price", F.row_number().over(w).alias("pos"), d.alias("d0"))
    base = base.select(
        "*", *[F.lag("d0", i).over(w).alias(f"d{i}") for i in range(1, p + 1)]
    )
    j = F.col("pos") - 1  # index of the difference d_j, j = 1..m
    full = j > p
    aggs = [
        F.count("*").alias("n_obs"),
        F.max("date").alias("last_date"),
        F.max_by("price", "date").alias("last_price"),
        F.min("d0").alias("d_min"),
        F.max("d0").alias("d_max"),
        F.max_by(F.array(*[F.col(f"d{i}") for i in range(p)]), "pos").alias("tail"),
        F.min_by(F.array(*[F.col(f"d{i}") for i in range(p - 1, -1, -1)]),
                 F.when(j == p, F.col("pos"))).alias("head"),
    ]
    for a in range(p + 1):
        for b in range(a, p + 1):
            aggs.append(F.sum(F.when(full, F.col(f"d{a}") * F.col(f"d{b}"))).alias(f"s{a}_{b}"))
    return base.groupBy(*keys).agg(*aggs)


def _solve_observed_batches(batches, keys: list[str], p: int):
    for pdf in batches:
        out = {k: pdf[k].to_numpy() for k in keys}
        for c in ("n_obs", "last_date", "last_price", "tail"):
            out[c] = pdf[c].to_numpy()
        n = len(pdf)
        status = np.empty(n, dtype=object)
        phis = np.full((n, p), np.nan)
        noise = np.full(n, np.nan)
        for r in range(n):
            n_obs = int(pdf["n_obs"].iat[r])
            d_min, d_max = pdf["d_min"].iat[r], pdf["d_max"].iat[r]
            if n_obs < MIN_OBS:
                status[r] = "too_few"
                continue
            if d_min == d_max:
                status[r] = "singular"
                continue
            cross = np.zeros((p + 1, p + 1))
            for a in range(p + 1):
                for b in range(a, p + 1):
                    cross[a, b] = cross[b, a] = pdf[f"s{a}_{b}"].iat[r]
            head = np.asarray(pdf["head"].iat[r], dtype=float)
            try:
                phi = fit_observed_row(head, cross, n_obs - 1)
            except (np.linalg.LinAlgError, FloatingPointError, ValueError):
                phi = np.full(p, np.nan)
            if np.all(np.isfinite(phi)):
                status[r] = "ok"
                phis[r] = phi
                noise[r] = noise_variance(phi, head, cross, n_obs - 1)
            else:
                status[r] = "failed"
        out["status"] = status
        for i in range(p):
            out[f"phi{i + 1}"] = phis[:, i]
        out["noise"] = noise
        yield pd.DataFrame(out)


def fit_observed(priced: DataFrame, keys: list[str] | None = None, p: int = P_ORDER) -> DataFrame:
    """Exact-likelihood ARIMA(p,1,0) on each series' priced observations.

    ``priced`` has the series keys, ``date`` and a non-null ``price``.  Returns
    keys, n_obs, status ('ok', 'too_few' when n < 11, 'singular' when all
    differences are equal, 'failed' when no finite fit was found), phi1..phip
    and noise, the variance of e (null unless 'ok'), last_date, last_price and
    last_diffs [d_n, …, d_{n−p+1}] (null when n ≤ p).
    """
    keys = keys or ["feed_id"]
    stats = observed_statistics(priced, keys, p)
    types = dict(stats.dtypes)
    key_types = ", ".join(f"{k} {types[k]}" for k in keys)
    schema = (
        f"{key_types}, n_obs bigint, last_date date, last_price double, tail array<double>, status string, "
        + ", ".join(f"phi{i} double" for i in range(1, p + 1)) + ", noise double"
    )
    ship_package(stats.sparkSession)
    solve_in = stats.repartition(task_slots(stats.sparkSession), *keys)
    solved = solve_in.mapInPandas(lambda it: _solve_observed_batches(it, keys, p), schema)
    phis = [F.when(F.col("status") == "ok", F.col(f"phi{i}")).alias(f"phi{i}") for i in range(1, p + 1)]
    model = solved.select(
        *keys,
        F.col("n_obs").cast("bigint"),
        "status",
        *phis,
        F.when(F.col("status") == "ok", F.col("noise")).alias("noise"),
        "last_date",
        "last_price",
        F.when(F.col("n_obs") > p, F.col("tail")).alias("last_diffs"),
    )
    return materialize(model, "arima-observed")


def forecast_observed(models: DataFrame, keys: list[str] | None = None, horizon: int = HORIZON,
                      p: int = P_ORDER) -> DataFrame:
    """``horizon`` recursive point forecasts per 'ok' model row, in price units.

    D_h = φ·(D_{h−1}, …, D_{h−p}) starting from last_diffs; the forecast at
    step h is last_price + D_1 + … + D_h.  Runs as a JVM higher-order
    ``aggregate`` over ``sequence(1, horizon)``; no Python is involved.
    """
    keys = keys or ["feed_id"]
    ok = models.where((F.col("status") == "ok") & F.col("last_diffs").isNotNull())

    def step(acc: Column, _i: Column) -> Column:
        nxt = sum((F.col(f"phi{i}") * acc["d"][i - 1] for i in range(1, p + 1)), F.lit(0.0))
        lvl = acc["lvl"] + nxt
        return F.struct(
            F.concat(F.array(nxt), F.slice(acc["d"], 1, p - 1)).alias("d"),
            lvl.alias("lvl"),
            F.concat(acc["out"], F.array(lvl)).alias("out"),
        )

    init = F.struct(
        F.col("last_diffs").alias("d"),
        F.col("last_price").alias("lvl"),
        F.array().cast("array<double>").alias("out"),
    )
    paths = ok.select(*keys, F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"].alias("out"))
    return paths.select(*keys, F.posexplode("out").alias("pos", "forecast")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("step"), F.lit(None).cast("date").alias("date"),
        "forecast",
    )


def forecast_deviations(models: DataFrame, keys: list[str] | None = None, horizon: int = HORIZON, p: int = P_ORDER) -> DataFrame:
    """Standard deviation (``sd``) of the price at each step ahead, under the fitted model.

    What one unit of noise does to all later prices is the forecast of a
    series that jumps from 0 to 1.  The noise of each step adds the squares of
    its effects up to the step that is forecast.
    """
    keys = keys or ["feed_id"]
    jump = F.array(F.lit(1.0), *[F.lit(0.0)] * (p - 1))
    effects = forecast_observed(models.withColumn("last_price", F.lit(1.0)).withColumn("last_diffs", jump), keys, horizon, p)
    noise = models.where("status = 'ok'").select(*keys, "noise")
    before = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    square = F.col("forecast") * F.col("forecast")
    return effects.join(noise, keys).select(*keys, "step", F.sqrt(F.col("noise") * (1 + F.coalesce(F.sum(square).over(before), F.lit(0.0)))).alias("sd"))


# ---------------------------------------------------------------------------
# Calendar fit: Kalman filter with missing days
# ---------------------------------------------------------------------------

def _transition(phis: np.ndarray) -> np.ndarray:
    b, p = phis.shape
    t = np.zeros((b, p + 1, p + 1))
    t[:, 0, 0] = 1.0
    t[:, 0, 1:] = phis
    t[:, 1, 1:] = phis
    for i in range(2, p + 1):
        t[:, i, i - 1] = 1.0
    return t


def _calendar_start(y: np.ndarray, p: int) -> np.ndarray:
    """Least-squares start from stretches of p + 2 consecutive observed days."""
    d = np.diff(y)
    rows, targets = [], []
    for t in range(p, len(d)):
        window = d[t - p : t + 1]
        if not np.any(np.isnan(window)):
            rows.append(window[:-1][::-1])
            targets.append(window[-1])
    if len(rows) >= 4 * p:
        x, z = np.array(rows), np.array(targets)
        phi = np.linalg.lstsq(x, z, rcond=None)[0]
        if is_stationary(phi):
            return phi
    return np.zeros(p)


SCORED, SPREAD, CLIMBS, FINISHED = 500, 20_000, 16, 12
"""For a series of scattered prices: points scored by the filter and by the spectrum, climbs begun from each kind of start, and those finished."""
TOGETHER = 64
"""Series of daily prices whose climbs are filtered side by side."""


def _jumps(phis: np.ndarray, gaps: set[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Transition and noise of steps of several days, with the rows of ``phis`` along the last axis."""
    tr = _transition(phis)
    one = np.zeros_like(tr)
    one[:, :2, :2] = 1.0
    power, noise, out = tr, one, {}
    for g in range(2, max(gaps, default=1) + 1):
        noise = np.matmul(np.matmul(tr, noise), np.transpose(tr, (0, 2, 1))) + one
        power = np.matmul(tr, power)
        if g in gaps:
            out[g] = tuple(np.ascontiguousarray(np.moveaxis(x, 0, -1)) for x in (power, noise))
    return out


def kalman_lockstep(phis: np.ndarray, y: np.ndarray, horizon: int = 0, ends: np.ndarray | None = None):
    """Filter many level series at once, one parameter vector per row.

    ``y`` is (B, T): each row starts at its first observed day, NaN marks a
    missing day (and padding after the row's end).  Returns innovations and
    their variances as (B, T) arrays (NaN where nothing was observed, and on
    the first day) and level forecasts for ``horizon`` days after each row's
    last day, column ``ends[row]`` (default: the last column).

    The state of all rows is one array with the rows along its last axis, so
    that a day takes a few operations on long vectors, however many rows there
    are.  Its rows are the level and the last p differences; its columns are
    their mean and their covariance with the level and with each difference.
    Days on which no row is observed are jumped over: g days are one step with
    the transition power T^g and the accumulated noise Σ_{i<g} T^i R Rᵀ T^iᵀ.
    """
    b, p = phis.shape
    n_t = y.shape[1]
    phi = np.ascontiguousarray(phis.T)
    days = np.ascontiguousarray(y.T)
    seen = ~np.isnan(days)
    some, every = seen.any(axis=1), seen.all(axis=1)
    ends = np.full(b, n_t - 1) if ends is None else np.asarray(ends)
    v_out, f_out = np.full((2, n_t, b), np.nan)
    state, ahead = np.zeros((2, p + 1, p + 2, b))
    state[0, 0] = days[0]
    state[1:, 2:] = np.moveaxis(stationary_cov(phis), 0, -1)
    mean = state[:, 0].T.copy()
    end_days = set(ends.tolist())
    events = sorted({*np.flatnonzero(some).tolist(), *end_days, 0})
    jumps = _jumps(phis, set(np.diff(events).tolist()) - {1})
    for before, t in pairwise(events):
        if t - before > 1:
            move, noise = jumps[t - before]
            moved = np.einsum("ikb,kjb->ijb", move, state)
            ahead[:, 0] = moved[:, 0]
            np.add(np.einsum("ijb,kjb->ikb", moved[:, 1:], move), noise, out=ahead[:, 1:])
        else:
            new = np.einsum("kb,kjb->jb", phi, state[1:])  # the next difference: its mean and covariances
            spread = np.einsum("kb,kb->b", phi, new[2:]) + 1.0
            np.add(state[0, :-1], new[:-1], out=ahead[0, :-1])
            ahead[0, 3:] = ahead[0, 2:-1]
            ahead[0, 2] = new[1] + spread
            ahead[0, 1] += ahead[0, 2]
            ahead[1, 0], ahead[1, 1], ahead[1, 2], ahead[1, 3:] = new[0], ahead[0, 2], spread, new[2:-1]
            ahead[2:, 0], ahead[2:, 3:] = state[1:-1, 0], state[1:-1, 2:-1]
            ahead[2:, 1], ahead[2:, 2] = ahead[0, 3:], ahead[1, 3:]
        if some[t]:
            error = ahead[0].copy()
            error[0] -= days[t]
            f = np.maximum(error[1], 1e-12)
            gain = ahead[:, 1] / f
            v_out[t], f_out[t] = -error[0], f
            if not every[t]:
                missing = ~seen[t]
                f_out[t, missing] = np.nan
                gain[:, missing] = error[0, missing] = 0.0
            ahead -= gain[:, None] * error
        state, ahead = ahead, state
        if t in end_days:
            mean[ends == t] = state[:, 0, ends == t].T
    out, tr = np.zeros((b, horizon)), _transition(phis)
    for h in range(horizon):
        mean = np.matmul(tr, mean[:, :, None])[:, :, 0]
        out[:, h] = mean[:, 0]
    return v_out.T, f_out.T, out


def _scaled(v: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Scaled innovations per row (NaN where unobserved)."""
    logf = np.log(f)
    gm = np.exp(0.5 * np.nanmean(logf, axis=1, keepdims=True))
    return v / np.sqrt(f) * gm


def _padded(ys: list[np.ndarray]) -> np.ndarray:
    """Level series as rows of one array, with NaN after their ends."""
    out = np.full((len(ys), max(len(y) for y in ys)), np.nan)
    for row, y in zip(out, ys):
        row[: len(y)] = y
    return out


def fit_calendar_many(ys: list[np.ndarray], p: int = P_ORDER, max_iter: int = 30,
                      starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood φ for several daily level series, filtered in lockstep.

    Each series starts at its first observed day.  Levenberg–Marquardt runs
    per series on its scaled innovations; every iteration filters all active
    series' trial points and their p finite-difference neighbours in one
    batched pass.  Also returns, per series, whether the steps met the
    convergence test (rather than the iteration cap or a stalled damping
    factor).  ``starts`` gives the first φ of each series.
    """
    n = len(ys)
    y_mat = _padded(ys)
    h = 1e-6
    eye = np.eye(p) * h
    phi = np.array([_calendar_start(y, p) for y in ys] if starts is None else starts, dtype=float)
    lam = np.full(n, 1e-3)
    ss = np.full(n, np.inf)
    r_cur: list = [None] * n
    jac: list = [None] * n
    active = np.ones(n, dtype=bool)
    converged = np.zeros(n, dtype=bool)

    def evaluate(rows: np.ndarray, centers: np.ndarray):
        pts = np.concatenate([centers[:, None, :], centers[:, None, :] + eye[None, :, :]], axis=1)
        yy = np.repeat(y_mat[rows], p + 1, axis=0)
        v, f, _ = kalman_lockstep(pts.reshape(-1, p), yy)
        r = _scaled(v, f).reshape(len(rows), p + 1, -1)
        res = []
        for j, row in enumerate(rows):
            m = ~np.isnan(r[j, 0])
            base = r[j, 0, m]
            res.append((base, (r[j, 1:, m] - base[:, None]) / h if m.any() else None))
        return res

    first = evaluate(np.arange(n), phi)
    for i, (base, jj) in enumerate(first):
        r_cur[i], jac[i] = base, jj
        ss[i] = base @ base
    for _ in range(max_iter):
        rows, cands = [], []
        for i in np.nonzero(active)[0]:
            jtj = jac[i].T @ jac[i]
            g = jac[i].T @ r_cur[i]
            for _try in range(30):
                step = -np.linalg.solve(jtj + lam[i] * (np.diag(np.diag(jtj)) + 1e-12 * np.eye(p)), g)
                if np.max(np.abs(step)) < 1e-8 or -(g @ step) < 1e-9 * ss[i]:
                    active[i] = False
                    converged[i] = True
                    break
                if is_stationary(phi[i] + step):
                    rows.append(i)
                    cands.append(phi[i] + step)
                    break
                lam[i] *= 4.0
            else:
                active[i] = False
        if not rows:
            break
        rows_arr = np.array(rows)
        results = evaluate(rows_arr, np.array(cands))
        for i, cand, (base, jj) in zip(rows, cands, results):
            ss_c = base @ base
            if np.isfinite(ss_c) and ss_c < ss[i]:
                small = np.max(np.abs(cand - phi[i])) < 1e-7 or (ss[i] - ss_c) < 1e-12 * ss[i]
                phi[i], r_cur[i], jac[i], ss[i] = cand, base, jj, ss_c
                lam[i] = max(lam[i] / 3.0, 1e-9)
                if small:
                    active[i] = False
                    converged[i] = True
            else:
                lam[i] *= 4.0
                if lam[i] > 1e12:
                    active[i] = False
        if not active.any():
            break
    return phi, converged


def calendar_negloglik_batch(phis: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Concentrated negative log-likelihood of one level series at many φ rows."""
    with np.errstate(all="ignore"):
        v, f, _ = kalman_lockstep(phis, np.repeat(y[None, :], len(phis), axis=0))
        m = ~np.isnan(y)
        m[0] = False
        v, f = v[:, m], f[:, m]
        n = v.shape[1]
        s2 = np.sum(v * v / f, axis=1) / n
        out = 0.5 * (n * np.log(s2) + np.sum(np.log(f), axis=1))
    return np.where(np.isfinite(out), out, np.inf)


def polish_calendar(y: np.ndarray, phi: np.ndarray, max_iter: int = 25) -> np.ndarray:
    """Damped Newton from ``phi`` on the exact likelihood, in the PACF space.

    Flat likelihoods (a daily model seen once a week) can stop the
    Levenberg–Marquardt steps short of the maximum; Newton steps with a
    batched finite-difference Hessian finish the climb and never leave the
    stationary region.
    """
    if not is_stationary(phi):
        return phi
    r0 = np.clip(phi_to_pacf(phi), -0.9999, 0.9999)

    def f(u: np.ndarray) -> np.ndarray:
        return calendar_negloglik_batch(pacf_to_phi(np.tanh(u)), y)

    u = _newton_minimize(f, np.arctanh(r0), max_iter=max_iter)
    cand = pacf_to_phi(np.tanh(u))[0]
    both = calendar_negloglik_batch(np.vstack([phi, cand]), y)
    return cand if both[1] <= both[0] else phi


def spectral_cost(y: np.ndarray):
    """A quick stand-in for the likelihood of a series of evenly scattered prices, for many φ at once.

    It compares the power spectrum of the changes between prices ``gap`` days
    apart with the one that φ implies (Whittle's approximation).
    """
    at = np.flatnonzero(~np.isnan(y))
    gap = int(np.median(np.diff(at)))
    steps = at / gap
    change = np.diff(np.interp(np.arange(int(round(steps[-1])) + 1), steps, y[at]))
    n = len(change)
    power = np.abs(np.fft.rfft(change)) ** 2 / n
    weight = np.where((np.arange(len(power)) == 0) | (2 * np.arange(len(power)) == n), 1.0, 2.0)
    angle = ((2 * np.pi * np.arange(len(power)) / n)[None, :] + 2 * np.pi * np.arange(gap)[:, None]).ravel() / gap
    half = np.sin(angle / 2)
    summed = np.where(np.abs(half) < 1e-9, gap * gap, (np.sin(gap * angle / 2) / np.where(half == 0, 1, half)) ** 2)
    waves = np.array([np.ones(len(angle)), *[2 * np.cos(k * angle) for k in range(1, P_ORDER + 1)]])

    def cost(phi: np.ndarray) -> np.ndarray:
        out = []
        for part in np.array_split(phi, max(1, len(phi) // 1000)):
            c = np.hstack([np.ones((len(part), 1)), -part])
            lagged = np.stack([(c[:, : P_ORDER + 1 - k] * c[:, k:]).sum(1) for k in range(P_ORDER + 1)], 1)
            implied = (summed / np.maximum(lagged @ waves, 1e-12)).reshape(len(part), gap, -1).sum(1) / gap
            out.append(0.5 * n * np.log((weight * power / implied).sum(1) / n) + 0.5 * (weight * np.log(implied)).sum(1))
        return np.concatenate(out)

    return cost


def apart(points: np.ndarray, costs: np.ndarray, distance: float, count: int) -> np.ndarray:
    """Up to ``count`` of the cheapest points, none closer than ``distance`` to another."""
    chosen: list[int] = []
    for i in np.argsort(costs, kind="stable"):
        if np.isfinite(costs[i]) and all(np.max(np.abs(points[i] - points[j])) > distance for j in chosen):
            chosen.append(i)
        if len(chosen) == count:
            break
    return points[chosen]


def spectral_starts(y: np.ndarray, count: int) -> np.ndarray:
    """Distinct good points of the spectral stand-in, each improved by random steps of shrinking size."""
    cost, rng = spectral_cost(y), np.random.default_rng(1234)
    phi_of = lambda u: pacf_to_phi(np.tanh(u))
    u = np.arctanh(rng.uniform(-0.98, 0.98, (SPREAD, P_ORDER)))
    best = np.argsort(cost(phi_of(u)))[:150]
    u, size = u[best], np.full(len(best), 0.3)
    least = cost(phi_of(u))
    for _ in range(25):
        tried = u[:, None] + rng.normal(size=(len(u), 12, P_ORDER)) * size[:, None, None]
        costs = cost(phi_of(tried.reshape(-1, P_ORDER))).reshape(len(u), 12)
        k = costs.argmin(1)
        better = costs.min(1) < least
        u = np.where(better[:, None], tried[np.arange(len(u)), k], u)
        least, size = np.minimum(least, costs.min(1)), size * np.where(better, 1.1, 0.7)
    return apart(phi_of(np.clip(u, -3.5, 3.5)), least, 0.1, count)


def _mostly_daily(y: np.ndarray) -> bool:
    return bool(np.mean(np.diff(np.flatnonzero(~np.isnan(y))) == 1) > 0.5)


def climb_starts(y: np.ndarray) -> list[np.ndarray]:
    """Groups of points from which to look for the highest maximum of one series' likelihood.

    Where most prices are a day apart, the daily lags show and one start
    leads to the maximum.  Where they are further apart, as in weekly series,
    the likelihood has many narrow maxima.
    """
    first = _calendar_start(y, P_ORDER)
    if _mostly_daily(y):
        return [first[None, :]]
    points = np.vstack([first, pacf_to_phi(np.random.default_rng(1234).uniform(-0.97, 0.97, (SCORED, P_ORDER)))])
    scored = apart(points, calendar_negloglik_batch(points, y), 0.25, CLIMBS)
    return [np.vstack([scored, spectral_starts(y, 2 * CLIMBS)])]


def turned(phi: np.ndarray, gap: int) -> np.ndarray:
    """Other φ that prices ``gap`` days apart hardly tell from this one: its waves, faster by whole turns per gap."""
    roots = np.roots(np.append(1, -phi))
    roots = roots / np.maximum(1, np.abs(roots) / 0.995)
    waves, real = roots[roots.imag > 1e-9], roots[np.abs(roots.imag) <= 1e-9].real
    turns = np.exp(2j * np.pi * np.array(list(product(range(gap), repeat=len(waves)))) / gap).reshape(-1, len(waves))
    return np.array([-np.real(np.poly(np.concatenate([real, w, np.conj(w)])))[1:] for w in waves * turns])


def climb(y: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, float]:
    """The best maximum reached from some points, and from what the prices hardly tell from it; with its cost."""
    best, least = starts[0], np.inf
    gap = min(int(np.median(np.diff(np.flatnonzero(~np.isnan(y))))), 7)
    while len(starts):
        if len(starts) > FINISHED:
            begun, _ = fit_calendar_many([y] * len(starts), max_iter=8, starts=starts)
            starts = apart(begun, calendar_negloglik_batch(begun, y), 0.02, FINISHED)
        phis, converged = fit_calendar_many([y] * len(starts), starts=starts)
        if len(phis) == 1 and not converged[0]:
            phis = polish_calendar(y, phis[0])[None, :]
        costs = calendar_negloglik_batch(phis, y)
        if not costs.min() < least - 1e-4:
            break
        best, least = phis[np.argmin(costs)], float(costs.min())
        ends = [(turned(phi, gap), 0.01) for phi in apart(phis, costs, 0.02, 3)] if gap > 1 else []
        starts = np.vstack([phis[:0], *[apart(others, calendar_negloglik_batch(others, y), distance, CLIMBS) for others, distance in ends]])
    return best, least


def _side_by_side(ys: list[np.ndarray]) -> list[np.ndarray | None]:
    """The most likely φ of series of mostly daily prices; None where no finite fit was found."""
    try:
        phis, converged = fit_calendar_many(ys)
        return [phi if ok else polish_calendar(y, phi) for y, phi, ok in zip(ys, phis, converged)]
    except (np.linalg.LinAlgError, FloatingPointError, ValueError):
        return [None] if len(ys) == 1 else [phi for y in ys for phi in _side_by_side([y])]


def _by_climbs(y: np.ndarray) -> np.ndarray | None:
    """The most likely φ of a series of scattered prices; None where no finite fit was found."""
    try:
        phi, _ = min((climb(y, starts) for starts in climb_starts(y)), key=lambda end: end[1])
        return polish_calendar(y, phi)
    except (np.linalg.LinAlgError, FloatingPointError, ValueError):
        return None


def _with_forecasts(ys: list[np.ndarray], phis: list[np.ndarray | None], horizon: int) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """Each φ with the series' next ``horizon`` levels; None where φ gives no finite likelihood."""
    found = [i for i, phi in enumerate(phis) if phi is not None and np.isfinite(phi).all()]
    out: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(ys)
    if found:
        levels = _padded([ys[i] for i in found])
        with np.errstate(all="ignore"):
            v, f, ahead = kalman_lockstep(np.array([phis[i] for i in found]), levels, horizon, np.array([len(ys[i]) - 1 for i in found]))
            squares = np.where(np.isnan(levels), 0.0, v * v / f)[:, 1:].sum(axis=1)
        for i, phi, steps, total in zip(found, (phis[i] for i in found), ahead, squares):
            out[i] = (phi, steps) if 0 < total < np.inf else None
    return out


def fit_levels(ys: list[np.ndarray], horizon: int = 0) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """The most likely φ and the next levels of each daily level series; None where no finite fit was found.

    Series of mostly daily prices are fitted side by side with others of about
    their length.
    """
    out = [None if _mostly_daily(y) else _with_forecasts([y], [_by_climbs(y)], horizon)[0] for y in ys]
    daily = sorted((i for i, y in enumerate(ys) if _mostly_daily(y)), key=lambda i: len(ys[i]))
    for first in range(0, len(daily), TOGETHER):
        some = daily[first : first + TOGETHER]
        levels = [ys[i] for i in some]
        for i, fit in zip(some, _with_forecasts(levels, _side_by_side(levels), horizon)):
            out[i] = fit
    return out


def _levels(row) -> np.ndarray:
    """Daily prices of a series from its first priced day on."""
    y = np.array(row.prices, float)
    return y[np.flatnonzero(~np.isnan(y))[0] :]


def fit_calendar(grid: DataFrame, horizon: int = HORIZON, keys: list[str] | None = None) -> DataFrame:
    """ARIMA(5,1,0) per series on its daily grid, missing days integrated out.

    ``grid`` has the series keys (``feed_id`` by default), date and a nullable
    price with one row per day.  Each task fits its series side by side.
    Returns one model row per series with status 'ok', 'too_few', 'singular'
    (all prices equal) or 'failed' (no finite fit was found) and the
    ``horizon``-day level forecast from the end of the grid as an array (null
    unless 'ok').
    """
    keys = keys or ["feed_id"]
    spark = grid.sparkSession
    ship_package(spark)
    types = dict(grid.dtypes)
    named = ", ".join(f"{k} {types[k]}" for k in keys)
    days = F.array_sort(F.collect_list(F.struct("date", "price")))
    known = F.when(F.col("price").isNotNull(), F.col("date"))
    series = materialize(
        grid.groupBy(*keys).agg(
            days["price"].alias("prices"), F.count("price").alias("n_obs"), F.count("*").alias("n_days"), F.max("date").alias("grid_end"),
            F.max(known).alias("last_date"), F.max_by("price", known).alias("last_price"),
            F.when(F.count("price") < MIN_OBS, "too_few").when(F.min("price") == F.max("price"), "singular").alias("status"),
        ),
        "calendar-series",
    )

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = fit_levels([_levels(r) for r in batch.itertuples()], horizon)
            rows = [(*[getattr(r, k) for k in keys], *fit) for r, fit in zip(batch.itertuples(), fits) if fit]
            yield pd.DataFrame(rows, columns=[*keys, "phi", "forecast"])

    open_series = series.where("status is null").select(*keys, "prices").repartition(task_slots(spark), *keys)
    fits = open_series.mapInPandas(fitted, f"{named}, phi array<double>, forecast array<double>")
    status = F.coalesce("status", F.when(F.col("phi").isNotNull(), "ok"), F.lit("failed")).alias("status")
    phis = [F.col("phi")[i].alias(f"phi{i + 1}") for i in range(P_ORDER)]
    models = series.drop("prices").join(fits, keys, "left").select(
        *keys, "n_obs", "n_days", status, *phis, "last_date", "last_price", "grid_end", "forecast"
    )
    return materialize(models, "arima-calendar")


def calendar_forecasts(fits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows (keys, step, date, forecast) for 'ok' calendar fits.

    date = the series' last grid day + step days.
    """
    keys = keys or ["feed_id"]
    ok = fits.where(F.col("status") == "ok")
    step = (F.col("pos") + 1).cast("int")
    return ok.select(*keys, "grid_end", F.posexplode("forecast").alias("pos", "forecast")).select(
        *keys, step.alias("step"), F.date_add("grid_end", step).alias("date"), "forecast"
    )
