"""Choosing how many lags a feed's price changes need.

The exact likelihoods of all orders come from the statistics that Spark sums
for the longest one: the first changes and the cross-products of the rest.  A
shorter order uses more of the first changes as ordinary ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.operators.arima import MIN_OBS, P_ORDER, _newton_minimize, observed_negloglik, observed_statistics
from harvestcast.session import ship_package, task_slots
from harvestcast.sources.tables import materialize

STARTS = np.arctanh(np.random.default_rng(7).uniform(-0.95, 0.95, (200, P_ORDER)))
"""Points among which the climb to an order's maximum also looks for a start."""


def statistics_of_order(head: np.ndarray, cross: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """First changes and lagged cross-products for order ``p``, from those of a longer order."""
    later = [head[j - p : j + 1][::-1] for j in range(p, len(head))]
    return head[:p], cross[: p + 1, : p + 1] + sum((np.outer(v, v) for v in later), np.zeros((p + 1, p + 1)))


def order_criteria(head: np.ndarray, cross: np.ndarray, m: int) -> list[float]:
    """Akaike's criterion 2 (p + 1) - 2 log L for p = 0 to the order of the statistics, L being the greatest exact likelihood."""
    least = [0.5 * m * np.log((head @ head + cross[0, 0]) / m)]
    best = np.zeros(0)
    for p in range(1, len(head) + 1):
        own = statistics_of_order(head, cross, p)
        cost = lambda u, own=own: observed_negloglik(u, *own, m)
        spread = STARTS[:, :p]
        starts = [np.append(best, 0.0), spread[int(np.argmin(cost(spread)))]]
        ends = [_newton_minimize(cost, start) for start in starts]
        values = [cost(end[None, :])[0] for end in ends]
        best = ends[int(np.argmin(values))]
        least.append(min(values))
    constant = 0.5 * m * (1 + np.log(2 * np.pi))
    return [2 * (p + 1) + 2 * (value + constant) for p, value in enumerate(least)]


def select_orders(priced: DataFrame) -> DataFrame:
    """Per feed and number of lags (``p``): ``aic``, and whether it is the feed's lowest (``selected``).

    ``priced`` has ``feed_id``, ``date`` and a non-null ``price``.  Feeds with
    fewer than ``MIN_OBS`` prices, or whose changes are all equal, have no rows.
    """
    stats = observed_statistics(priced, ["feed_id"]).where((F.col("n_obs") >= MIN_OBS) & (F.col("d_min") < F.col("d_max")))
    ship_package(priced.sparkSession)
    size = P_ORDER + 1

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                cross = np.array([[getattr(row, f"s{min(a, b)}_{max(a, b)}") for b in range(size)] for a in range(size)])
                aic = order_criteria(np.array(row.head, float), cross, row.n_obs - 1)
                if np.isfinite(aic).all():
                    out += [(row.feed_id, p, value, p == int(np.argmin(aic))) for p, value in enumerate(aic)]
            yield pd.DataFrame(out, columns=["feed_id", "p", "aic", "selected"])

    kind = priced.schema["feed_id"].dataType.simpleString()
    spread = stats.repartition(task_slots(priced.sparkSession), "feed_id")
    return materialize(spread.mapInPandas(judged, f"feed_id {kind}, p int, aic double, selected boolean"), "arima-orders")
