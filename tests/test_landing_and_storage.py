"""Parsing rules, storage jobs, approximate reports and the incremental loader."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from harvestcast.functions import parsing
from harvestcast.operators import landing, prepare, series
from harvestcast.plans import jobs
from harvestcast.sources import tables
from harvestcast.streaming.incremental import IncrementalLoader

# Prices made up for the test, with deliberately broken rows.
DIRTY_CSV = """date, value
2024-01-03,4.5
2024-01-01,4.0
2024-01-02,
2024-01-04, 2.5
2024-01-05,abc
2024-01-08,NaN
2024-02-30,5.0
"""


def test_csv_scan_trims_header_and_reads_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "prices.csv"), "w") as fh:
        fh.write(DIRTY_CSV)
    df = tables.trim_column_names(tables.csv_scan(spark, folder))
    assert df.columns == ["date", "value"]
    rows = df.select(
        "date", "value", parsing.parse_date_text("date").alias("d"), parsing.parse_value_text("value").alias("v")
    ).collect()
    assert len(rows) == 7
    by_date = {r["date"]: r for r in rows}
    assert by_date["2024-01-04"]["v"] == 2.5
    assert by_date["2024-01-05"]["v"] is None
    assert by_date["2024-01-08"]["v"] is None
    assert by_date["2024-02-30"]["d"] is None
    assert by_date["2024-01-02"]["value"] is None


def test_trim_column_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a ` int, ` a` int")
    with pytest.raises(ValueError):
        tables.trim_column_names(df)


@pytest.mark.parametrize(
    "text,ok",
    [("2024-01-05", True), (" 2024-01-05", False), ("2024/01/05", False), ("2024-1-5", False),
     ("05/01/2024", False), ("2023-02-30", False), ("", False), (None, False)],
)
def test_date_rule(spark, text, ok):
    r = spark.createDataFrame([(text,)], "t string").select(parsing.is_valid_date_text("t")).first()[0]
    assert r is ok


@pytest.mark.parametrize(
    "text,number",
    [("4.25", 4.25), (" -3 ", -3.0), ("4,25", None), ("NaN", None), ("Infinity", None), ("n/a", None),
     ("-", None), ("", None), ("4.", None), (".5", None), ("4.250000000000001", 4.250000000000001)],
)
def test_value_rule(spark, text, number):
    r = spark.createDataFrame([(text,)], "t string").select(parsing.parse_value_text("t")).first()[0]
    assert r == number


def test_split_does_not_depend_on_partitioning(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    clean = series.clean_history(tables.read_table(spark, base, "price_history"))
    a = prepare.prepare_train_test(clean).select("feed_id", "date", "split")
    b = prepare.prepare_train_test(clean.repartition(7)).select("feed_id", "date", "split")
    assert a.exceptAll(b).count() == 0


def test_time_holdout_split_puts_test_after_train(spark, data_dir):
    df = jobs.time_holdout_split(spark, os.path.join(data_dir, "sf0.001"))
    g = df.groupBy("feed_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("date"))).alias("last_train"),
        F.min(F.when(F.col("split") == "test", F.col("date"))).alias("first_test"),
    )
    assert g.where(F.col("first_test") <= F.col("last_train")).count() == 0


def test_compaction_keeps_rows_and_reduces_files(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = jobs.compact_price_table(spark, base).first()
    n = tables.read_table(spark, base, "quote_lines").count()
    assert out["rows_before"] == out["rows_after"] == n
    assert out["files_before"] >= 64 and 1 <= out["files_after"] < out["files_before"]
    detail = jobs.describe_price_table(spark, base).first()
    assert detail["format"] == "parquet" and detail["table_name"] == "price_desk.loaded_prices"
    assert detail["num_files"] >= 1 and detail["size_in_bytes"] > 0


def test_load_price_table_copies_texts(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    loaded = jobs.load_price_table(spark, base)
    assert loaded.columns == ["feed_id", "file_id", "line_no", "date", "price", "date_load_hour"]
    raw = tables.read_table(spark, base, "quote_lines")
    assert loaded.count() == raw.count()
    assert loaded.select("feed_id", "file_id", "line_no", "date", "price").exceptAll(
        raw.select("feed_id", "file_id", "line_no", "date", F.col("value").alias("price"))
    ).count() == 0


def test_incremental_load_survives_a_stop(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    lines, files = jobs._lines(spark, base), jobs._files(spark, base)
    want = jobs.build_daily_series(spark, base)
    lo, hi = files.agg(F.min("delivered_at"), F.max("delivered_at")).first()
    loader = IncrementalLoader(spark, tables.fresh_path(spark, "incremental-test"))
    loader.run(lines, files, lo + (hi - lo) * 0.5)
    loader.run(lines, files, lo + (hi - lo) * 0.8, stop_before_commit=True)
    loader.run(lines, files, lo + (hi - lo) * 0.8)
    loader.run(lines, files, hi)
    loader.run(lines, files, hi)
    got = loader.series()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compaction_joins_small_files_whole(spark):
    location = tables.fresh_path(spark, "small-files")
    spark.range(0, 4000, numPartitions=8).select("id", F.spark_partition_id().alias("part")).write.parquet(location)
    spark.sql("DROP TABLE IF EXISTS small_files")
    spark.catalog.createTable("small_files", location, "parquet")
    size = tables.table_files(spark, "small_files").agg(F.sum("file_size")).first()[0]
    out = tables.compact_table(spark, "small_files", target_bytes=size // 3)
    row = out.first()
    assert row["rows_after"] == 4000 and 1 < row["files_after"] < row["files_before"] == 8
    placed = spark.table("small_files").groupBy("part").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count("*").alias("n"))
    assert [tuple(r) for r in placed.select("files", "n").collect()] == [(1, 500)] * 8
    spark.sql("DROP TABLE small_files")


def test_incremental_load_takes_files_missing_from_the_manifest(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    lines, files = jobs._lines(spark, base), jobs._files(spark, base).where("file_id % 3 != 0")
    want = landing.build_daily_series(lines, files)
    lo, hi = files.agg(F.min("delivered_at"), F.max("delivered_at")).first()
    loader = IncrementalLoader(spark, tables.fresh_path(spark, "incremental-test"))
    for cut in (lo + (hi - lo) * 0.5, hi):
        loader.run(lines, files, cut)
    got = loader.series()
    assert want.where("delivered_at is null").count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approximate_counts_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    valid = landing.mark_lines(jobs._lines(spark, base)).where("valid")
    exact = valid.groupBy("feed_id").agg(F.count_distinct("day").alias("exact"))
    approx = jobs.distinct_dates_approx(spark, base).join(exact, "feed_id")
    assert approx.where(F.abs(F.col("approx_dates") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    exact_days = valid.groupBy(F.col("day").alias("date")).agg(F.count_distinct("feed_id").alias("exact"))
    per_day = jobs.feeds_per_day_approx(spark, base).join(exact_days, "date")
    assert per_day.where(F.abs(F.col("approx_feeds") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_price_quartiles_rank_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    merged = jobs._merged(spark, base)
    q = jobs.price_quantiles_approx(spark, base)
    j = merged.join(q, "feed_id")
    for name, level in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        g = j.groupBy("feed_id", "n").agg(
            F.count_if(F.col("price") < F.col(name)).alias("below"),
            F.count_if(F.col("price") <= F.col(name)).alias("at_or_below"),
        )
        bad = g.where((F.col("below") > level * F.col("n") + 0.01 * F.col("n"))
                      | (F.col("at_or_below") < level * F.col("n") - 0.01 * F.col("n")))
        assert bad.count() == 0


def test_strict_parsing_fails_on_bad_text(spark):
    good = spark.createDataFrame([("2024-01-05", "4.5"), (None, None)], "d string, v string")
    rows = good.select(parsing.parse_date_strict("d"), parsing.parse_value_strict("v")).collect()
    assert sorted([r[1] for r in rows], key=lambda x: (x is None, x)) == [4.5, None]
    df = spark.createDataFrame([("2024-01-05", "4.5"), ("2024-02-30", "abc")], "d string, v string")
    with pytest.raises(Exception):
        df.select(parsing.parse_date_strict("d")).collect()
    with pytest.raises(Exception):
        df.select(parsing.parse_value_strict("v")).collect()


def test_time_key_formats(spark):
    df = spark.createDataFrame([(" 2024-01-05",), ("2024/01/06",), ("07/01/2024",), ("2024-1-8",), ("junk",)], "t string")
    got = [r[0] for r in df.select(parsing.parse_time_key("t").cast("string")).collect()]
    assert got == ["2024-01-05", "2024-01-06", "2024-01-07", "2024-01-08", None]


def test_split_methods(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    indexed = prepare.index_series(series.clean_history(tables.read_table(spark, base, "price_history")))
    for method in ("hash", "time", "random"):
        out = prepare.train_test_split(indexed, method)
        shares = out.groupBy().agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
        assert 0.1 < shares < 0.3
    with pytest.raises(ValueError):
        prepare.train_test_split(indexed, "other")


def test_trailing_line_break_is_unreadable(spark):
    df = spark.createDataFrame([("4.25\n", "2024-01-01\n"), (" 4.25 ", "2024-01-01")], "v string, d string")
    from harvestcast.functions.parsing import is_valid_date_text, is_valid_value_text

    assert [tuple(r) for r in df.select(is_valid_value_text("v"), is_valid_date_text("d")).collect()] == [(False, False), (True, True)]
