"""Support-vector curves: through all delivered prices, against a fit on every line, and with settings chosen by validation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from harvestcast.operators import price_curve

SCHEMA = "feed_id long, file_id long, line_no int, date string, value string"


@pytest.fixture(scope="module")
def lines():
    """Made-up deliveries: 40 relays send most days of feed 1, some with another price; the other feeds are small."""
    rng = np.random.default_rng(8)
    rows = []
    for day in range(120):
        date = (dt.date(2024, 1, 1) + dt.timedelta(day)).isoformat()
        for relay in range(40 if day % 7 else 1):
            price = 50 + 5 * np.sin(day / 15) + (rng.normal() if relay % 9 == 0 else 0)
            rows.append((1, relay, day + 2, date, f" {price:.2f}"))
    rows += [(2, 100, 2, "2024-01-01", "7"), (2, 100, 3, "2024-01-02", "n/a"), (3, 101, 2, "2024-01-01", "4"), (3, 101, 3, "2024-01-05", "4.0")]
    rows += [(4, 102, 2, "2024-02-30", "4"), (4, 102, 3, None, "4"), (5, 103, 2, "2024-01-01", "1"), (5, 104, 2, "2024-01-01", "3")]
    return pd.DataFrame(rows, columns=["feed_id", "file_id", "line_no", "date", "value"])


def test_no_lines_give_no_curves(spark):
    assert price_curve.delivered_curves(spark.createDataFrame([], SCHEMA)).count() == 0
