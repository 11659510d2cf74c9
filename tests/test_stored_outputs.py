"""Outputs that later jobs find by name, and price files read as they were received."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from harvestcast.operators import evaluate
from harvestcast.plans import jobs
from harvestcast.sources import csv_files, tables


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same(one, two):
    return one.columns == two.columns and one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_a_stored_table_is_replaced_with_its_columns(spark):
    first = tables.store_table(spark.range(5), "price_desk", "replaced")
    second = tables.store_table(first.select("id", F.lit("x").alias("kind"), (F.col("id") * 2).alias("twice")), "price_desk", "replaced", ("kind",))
    assert first.count() == 5 and second.columns == ["id", "twice", "kind"]
    assert sorted(r.twice for r in spark.table("price_desk.replaced").collect()) == [0, 2, 4, 6, 8]
    assert tables.store_table(spark.range(0), "price_desk", "replaced").count() == 0


@pytest.mark.parametrize("job, table", [
    ("validate_deliveries", "delivery_report"), ("build_daily_series", "daily_series"), ("merge_into_history", "current_prices"),
    ("quarantine_bad_lines", "quarantined_lines"), ("prepare_train_test", "train_test"), ("export_series_partitioned", "series_by_commodity"),
])
def test_jobs_replace_their_tables(spark, base, job, table):
    first = getattr(jobs, job)(spark, base)
    second = getattr(jobs, job)(spark, base)
    assert same(second, first) and same(spark.table(f"price_desk.{table}").select(*second.columns), second)


def test_every_landed_line_is_clean_or_quarantined(spark, base):
    bad = jobs.quarantine_bad_lines(spark, base)
    good = spark.table("price_desk.clean_lines")
    lines = spark.read.parquet(os.path.join(base, "quote_lines.parquet")).select("file_id", "line_no").distinct()
    assert same(good.select("file_id", "line_no").union(bad.select("file_id", "line_no")), lines)


def test_the_comparison_follows_from_stored_predictions(spark, base):
    board = jobs.compare_models(spark, base)
    predictions = jobs.store_model_predictions(spark, base)
    assert same(spark.table("price_desk.model_predictions"), predictions)
    key = ["feed_id", "model", "eval_set", "date"]
    assert predictions.groupBy(*key).count().where("count > 1").isEmpty() and predictions.where("actual is null or prediction is null").isEmpty()
    again = evaluate.error_metrics(predictions, key[:3], actual="actual").toPandas().set_index(key[:3]).sort_index()
    first = board.toPandas().set_index(key[:3]).sort_index()
    assert (again.index == first.index).all() and (again.n == first.n).all() and (abs(again.rmse - first.rmse) <= 1e-9 * (1 + first.rmse)).all()
    held = predictions.where("model = 'arima'").join(jobs.align_forecast_with_actuals(spark, base), ["feed_id", "date"], "full")
    assert held.where("not (forecast <=> prediction)").isEmpty()


FILES = {
    "1-11.csv": "﻿date,value\n2024-01-01,1.5\n 2024-01-02 , 2 \n,\n",
    "1-12.csv": ' Date , VALUE \n"a,b","say ""hi"""\n"two\nlines",\n2024-01-03,4,25\n',
    "2-14.csv": 'date,value,\n2024-01-04,"7",\n"",n/a',
}
"""Made-up files, each odd in its own way."""


def test_price_files_keep_their_texts(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    found = {tuple(r) for r in csv_files.read_price_files(spark, str(tmp_path)).collect()}
    assert found == {
        (1, 11, "2024-01-01", "1.5"), (1, 11, " 2024-01-02 ", " 2 "), (1, 11, None, None), (1, 12, "a,b", 'say "hi"'), (1, 12, "two\nlines", None),
        (1, 12, "2024-01-03", "4"), (2, 14, "2024-01-04", "7"), (2, 14, None, "n/a"),
    }
    table = jobs.load_csv_files(spark, str(tmp_path), datetime(2024, 5, 1, 12))
    assert table.columns == ["feed_id", "file_id", "date", "price", "date_load_hour"] and table.count() == 8
    assert {r.date_load_hour for r in table.collect()} == {datetime(2024, 5, 1, 9)}
    detail = spark.table("price_desk.loaded_prices_detail").first()
    assert detail.table_name == "price_desk.loaded_prices" and detail.num_files == 1 and detail.size_in_bytes > 0


def test_a_task_reads_many_small_price_files(spark, tmp_path):
    for k in range(200):
        (tmp_path / f"1-{k}.csv").write_text("date,value\n2024-01-01,1\n")
    before = spark.conf.get(csv_files.OPEN_COST)
    with csv_files.many_small_files(spark):
        lines = csv_files.read_price_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() <= 5 and lines.count() == 200
    assert spark.conf.get(csv_files.OPEN_COST) == before


def test_files_without_a_price_are_refused(spark, tmp_path):
    (tmp_path / "1-1.csv").write_text("day,amount\n1,2\n")
    with pytest.raises(ValueError, match="date and a value"):
        csv_files.read_price_files(spark, str(tmp_path))
