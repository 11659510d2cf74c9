"""Reading the landed tables and managing stored tables.

Input tables live as Parquet under a base folder, one ``<name>.parquet`` per
table.  Stored outputs (the loaded price table, written train/test sets,
leaderboards, stream sinks) go under the shared work folder named by the
session's ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_COLUMNS = {
    "feeds": [
        "feed_id", "series_code", "commodity", "market", "quote_type", "currency", "unit",
        "vendor", "cadence", "listed_on", "delisted_on", "description",
    ],
    "feed_files": [
        "file_id", "feed_id", "file_name", "header", "kind", "delivered_at", "declared_lines",
    ],
    "quote_lines": ["feed_id", "file_id", "line_no", "date", "value"],
    "price_history": ["feed_id", "date", "price", "date_load_hour"],
}
"""Columns of the four landed tables of the price desk."""


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` stored as Parquet under ``base``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored outputs and lineage cuts.

    It is the session's ``spark.checkpoint.dir``.  When that is unset, a local
    session (tests, a laptop) gets one fresh temporary folder per
    application; a cluster session must name shared storage itself.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster session"
            )
        path = _LOCAL_WORK.get(sc.applicationId)
        if path is None:
            path = tempfile.mkdtemp(prefix="harvestcast-")
            _LOCAL_WORK[sc.applicationId] = path
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder for one run's output."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the work folder and read it back.

    Used for model tables and other results read more than once: later
    steps read the stored rows instead of recomputing the fit, and the
    lineage is cut, so a lost executor never forces a refit.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def create_namespace(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database at an absolute location unless it exists."""
    if not (location.startswith("/") or "://" in location or location.startswith("file:")):
        raise ValueError(f"namespace location must be absolute, got {location!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def overwrite_table(df: DataFrame, table: str, location: str, fmt: str = "parquet") -> None:
    """Create ``table`` or replace all its rows and its columns.

    The rows are written to ``location``, a folder not used before, so the
    replaced version's files are never read together with the new ones.
    """
    df.write.format(fmt).mode("overwrite").option("path", location).saveAsTable(table)


def store_table(df: DataFrame, database: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the new content of table ``database.name`` and return the table, read by its name.

    Every version has a folder of its own in the work folder, so rows may come
    from the version that they replace, and a failed write leaves it in place.
    """
    spark = df.sparkSession
    home = os.path.join(work_dir(spark), "warehouse", f"{database}.db")
    create_namespace(spark, database, home)
    location = os.path.join(home, os.path.basename(fresh_path(spark, name)))
    df.write.partitionBy(*partition_by).parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"{database}.{name}", location, "parquet")
    if partition_by:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def table_location(spark: SparkSession, table: str) -> str:
    """Absolute location of a catalog table's folder."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location")
    return rows.select("data_type").first()[0]


def table_format(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Provider")
    return rows.select("data_type").first()[0].lower()


def table_files(spark: SparkSession, table: str) -> DataFrame:
    """One row per data file the table reads now: ``file_path``, ``file_size``.

    The listing of the table's own folder, read as binary-file metadata: hidden
    files are skipped and file contents are never read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_location(spark, table))
    return listing.select(F.col("path").alias("file_path"), F.col("length").alias("file_size"))


def table_detail(spark: SparkSession, table: str) -> DataFrame:
    """One row of storage facts: name, format, location, file count and bytes."""
    spark.catalog.refreshTable(table)
    ident = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name").isin("Catalog", "Database", "Table")
    )
    parts = {r["col_name"]: r["data_type"] for r in ident.collect()}
    qualified = f"{parts.get('Database', 'default')}.{parts.get('Table', table.split('.')[-1])}"
    files = table_files(spark, table).agg(
        F.count("*").alias("num_files"), F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_in_bytes")
    )
    return files.select(
        F.lit(qualified).alias("table_name"),
        F.lit(table_format(spark, table)).alias("format"),
        F.lit(table_location(spark, table)).alias("location"),
        F.col("num_files").cast("bigint"),
        F.col("size_in_bytes").cast("bigint"),
    )


def compact_table(spark: SparkSession, table: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a table's small files into files of about ``target_bytes``.

    The rows are written to a new folder, their count is checked against the
    old files, and only then is the table pointed at the new folder, so
    readers see either the old files or the new ones, never a mix.  Small files
    are joined whole, without a shuffle: a task reads them as they are stored,
    compressed, and rows that lie together stay together.  Returns
    one row: rows and files before and after, and the bytes after.
    """
    spark.catalog.refreshTable(table)
    before = table_files(spark, table).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    ).first()
    rows_before = spark.table(table).count()
    n_out = max(1, -(-int(before["bytes"] or 0) // target_bytes))
    if before["files"] > 1:
        n_out = min(n_out, before["files"] - 1)
    fmt = table_format(spark, table)
    new_location = f"{table_location(spark, table).rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
    spark.table(table).coalesce(n_out).write.format(fmt).save(new_location)
    rows_after = spark.read.format(fmt).load(new_location).count()
    if rows_after != rows_before:
        raise RuntimeError(f"compaction of {table} wrote {rows_after} rows, expected {rows_before}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    after = table_files(spark, table).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    ).first()
    return spark.createDataFrame(
        [(rows_before, rows_after, int(before["files"]), int(after["files"]), int(after["bytes"]))],
        "rows_before bigint, rows_after bigint, files_before bigint, files_after bigint, "
        "bytes_after bigint",
    )


def csv_scan(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read headered CSV files as text: no type inference, empty fields null.

    With ``multiline``, quoted fields may hold line breaks; a file is then
    read by one task.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
    return reader.option("multiLine", multiline).csv(path)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip spaces and a leading byte-order mark from every column name.

    Raises when two names become equal once trimmed.
    """
    names = [c.lstrip("\ufeff").strip(" ") for c in df.columns]
    if len({n.lower() for n in names}) != len(names):
        raise ValueError(f"column names collide once trimmed: {df.columns}")
    return df.toDF(*names)
