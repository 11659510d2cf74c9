"""Run-by-run loading of delivered files into the daily price series.

Each run takes the files delivered at or before its cutoff that no earlier
run loaded, folds their valid lines into the series table, and records
which files it loaded.  State lives in a folder:

``ledger/``
    Append-only Parquet table: one row per loaded file (run, file_id,
    cutoff, series_path), then one marker row per run.  The files of a run
    count as loaded only once its marker is there, so a run that stopped
    midway is simply repeated; it can neither be lost nor counted twice.
``series-<run>-<id>/``
    The series after that run; every attempt writes a folder of its own.
``quarantine-<run>-<id>/``
    Invalid lines of the files that run loaded.

Because every file is loaded by exactly one committed run, the upsert of a
run can merge the previous winner of each (feed, date) with the new files'
rows and add the new files to ``n_files`` without rescanning history.  The
result equals a one-shot build over all files, whatever the cutoffs.

A file that has lines but is missing from the manifest is loaded by the first
run that sees it, without a delivery time, so it loses to any delivered file.
It keeps that rank if the manifest lists it later.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.operators import landing

SERIES_COLUMNS = ["feed_id", "date", "price", "file_id", "delivered_at", "n_files"]
SERIES_SCHEMA = (
    "feed_id bigint, date date, price double, file_id bigint, delivered_at timestamp, n_files bigint"
)
LEDGER_SCHEMA = "run bigint, file_id bigint, cutoff timestamp, series_path string"


def merge_winners(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert per-(feed, date) winners of newly loaded files into a series.

    ``delta`` holds, per (feed, date), the winner among files never loaded
    before and their count; the later (delivered_at, file_id) wins and the
    file counts add up.
    """
    p = previous.select(
        "feed_id", "date",
        F.struct("delivered_at", "file_id", "price").alias("pw"), F.col("n_files").alias("pn"),
    )
    d = delta.select(
        "feed_id", "date",
        F.struct("delivered_at", "file_id", "price").alias("dw"), F.col("n_files").alias("dn"),
    )
    m = p.join(d, ["feed_id", "date"], "full")
    w = F.when(F.col("pw").isNull(), F.col("dw")).when(F.col("dw").isNull(), F.col("pw")).otherwise(
        F.greatest("pw", "dw")
    )
    return m.select(
        "feed_id", "date", w["price"].alias("price"), w["file_id"].alias("file_id"),
        w["delivered_at"].alias("delivered_at"),
        (F.coalesce("pn", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("bigint").alias("n_files"),
    )


class IncrementalLoader:
    """Loads newly delivered files run by run; safe to stop and restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger_path = os.path.join(root, "ledger")

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def _latest(self):
        row = self.ledger().where(F.col("file_id").isNull()).orderBy(F.col("run").desc()).first()
        return (int(row["run"]), row["series_path"]) if row else (0, None)

    def series(self) -> DataFrame:
        """The series table after the last committed run."""
        _, path = self._latest()
        if path is None:
            return self.spark.createDataFrame([], SERIES_SCHEMA)
        return self.spark.read.schema(SERIES_SCHEMA).parquet(path).select(*SERIES_COLUMNS)

    def run(self, lines: DataFrame, files: DataFrame, cutoff, stop_before_commit: bool = False) -> int:
        """Load files delivered at or before ``cutoff`` not loaded yet; return the run number.

        ``stop_before_commit`` abandons the run after writing its data and
        files but before its marker, as a crash would.
        """
        last_run, _ = self._latest()
        run = last_run + 1
        ledger = self.ledger()
        committed = ledger.where(F.col("file_id").isNull()).select("series_path")
        loaded = ledger.where(F.col("file_id").isNotNull()).join(committed, "series_path", "left_semi").select("file_id")
        unlisted = (
            lines.where(F.col("file_id").isNotNull()).select("file_id").distinct()
            .join(files, "file_id", "left_anti")
            .select("file_id", F.lit(None).cast("timestamp").alias("delivered_at"))
        )
        new_files = (
            files.where(F.col("delivered_at") <= F.lit(cutoff).cast("timestamp"))
            .select("file_id", "delivered_at")
            .union(unlisted)
            .join(loaded, "file_id", "left_anti")
        )
        new_lines = lines.join(new_files.select("file_id"), "file_id", "left_semi")
        tag = f"{run}-{uuid.uuid4().hex[:8]}"
        landing.quarantine_bad_lines(new_lines).write.parquet(os.path.join(self.root, f"quarantine-{tag}"))
        delta = landing.build_daily_series(new_lines, new_files)
        series_path = os.path.join(self.root, f"series-{tag}")
        merge_winners(self.series(), delta).write.parquet(series_path)
        entries = new_files.select(
            F.lit(run).cast("bigint").alias("run"), "file_id",
            F.lit(cutoff).cast("timestamp").alias("cutoff"), F.lit(series_path).alias("series_path"),
        )
        marker = self.spark.createDataFrame([(run, None, None, series_path)], LEDGER_SCHEMA).withColumn(
            "cutoff", F.lit(cutoff).cast("timestamp")
        )
        entries.write.mode("append").parquet(self.ledger_path)
        if stop_before_commit:
            return run
        marker.write.mode("append").parquet(self.ledger_path)
        return run
