"""Loading delivered price files, as they were received, from CSV."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.sources.tables import csv_scan, trim_column_names

FILE_NAME = r"(\d+)-(\d+)\.csv$"
"""A file's name tells its feed and its own key."""
FIELDS = ["date", "price"]
OPEN_COST = "spark.sql.files.openCostInBytes"


@contextmanager
def many_small_files(spark: SparkSession, cost: str = "64k") -> Iterator[None]:
    """While this holds, a task reads up to some thousand small files, not the usual few dozen.

    Deliveries are files of a few lines each; a task and a stored part for
    every few dozen of them would cost far more than their lines.
    """
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, cost)
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST, before)


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data lines of all price files under ``folder``: ``feed_id``, ``file_id``, ``date`` and ``price`` as text.

    Files are named ``<feed_id>-<file_id>.csv``, which ties every line to its
    file.  The first line of each file is its header.  Headers may
    differ in case, padding, a byte-order mark and a trailing delimiter, but
    name a date and then a value, so that one header serves all files.  Texts
    stay as they are, line breaks, quotes and outer spaces included; an empty
    field is null, and a line of two empty fields is a row.
    """
    lines = csv_scan(spark, folder, multiline=True)
    texts = trim_column_names(lines)
    named = [c for c in texts.columns if not c.startswith("_c")]
    if [c.lower() for c in named] != ["date", "value"]:
        raise ValueError(f"price files must have a date and a value, got {texts.columns}")
    keys = [F.regexp_extract("_metadata.file_name", FILE_NAME, k + 1).cast("long").alias(c) for k, c in enumerate(("feed_id", "file_id"))]
    fields = [F.when(F.col(f"`{old}`") != "", F.col(f"`{old}`")).alias(new) for old, new in zip(lines.columns, FIELDS, strict=False)]
    return lines.select(*keys, *fields)
