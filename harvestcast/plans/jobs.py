"""Named jobs of the price desk: each reads the landed tables under ``base``.

Every job is a function ``(spark, base) -> DataFrame``.  They compose the
operators of :mod:`harvestcast.operators`; where a job must store output
(the loaded price table, written train/test sets, leaderboards) it writes
under the session's shared work folder and returns what it reads back.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestcast.functions.parsing import clean_label, load_stamp, split_bucket, split_label
from harvestcast.operators import arima, arima_orders, evaluate, forest, landing, linear, pooled, prepare, price_curve, price_index, series, svr
from harvestcast.sources import csv_files, tables

HOLDOUT = 30
MIN_HOLDOUT_OBS = 41
BACKTEST_FOLDS = 5
PRICE_DATABASE = "price_desk"
PRICE_TABLE = "loaded_prices"


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "quote_lines")


def _files(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "feed_files")


def _feeds(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "feeds")


def _history(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "price_history")


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return landing.build_daily_series(_lines(spark, base), _files(spark, base))


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return series.clean_history(_history(spark, base))


def _merged(spark: SparkSession, base: str) -> DataFrame:
    return series.merge_into_history(_history(spark, base), _daily(spark, base))


def _prepared(spark: SparkSession, base: str) -> DataFrame:
    return prepare.prepare_train_test(_clean(spark, base))


def _stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the price desk's table ``name`` by ``df``; later jobs read it as ``price_desk.<name>``."""
    return tables.store_table(df, PRICE_DATABASE, name, partition_by)


# ---------------------------------------------------------------------------
# Landing and loading
# ---------------------------------------------------------------------------

def build_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """One current price per feed and day, latest delivery winning; stores it and the lines that can't be read."""
    _stored(landing.quarantine_bad_lines(_lines(spark, base)), "quarantined_lines")
    return _stored(_daily(spark, base), "daily_series")


def validate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Check every delivered file and store the report."""
    return _stored(landing.validate_deliveries(_files(spark, base), _lines(spark, base)), "delivery_report")


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Store valid lines in one table and the others, which are returned, in another."""
    _stored(landing.clean_lines(_lines(spark, base)), "clean_lines")
    return _stored(landing.quarantine_bad_lines(_lines(spark, base)), "quarantined_lines")


def landed_line_log(spark: SparkSession, base: str) -> DataFrame:
    """Number all landed lines in delivery order and store the log."""
    return _stored(landing.number_lines(_lines(spark, base), _files(spark, base)), "line_log")


def detect_resent_files(spark: SparkSession, base: str) -> DataFrame:
    return landing.detect_resent_files(_files(spark, base), _lines(spark, base))


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    return landing.orphan_references(_feeds(spark, base), _files(spark, base), _lines(spark, base))


def price_version_history(spark: SparkSession, base: str) -> DataFrame:
    return landing.price_versions(_lines(spark, base), _files(spark, base))


def revision_report(spark: SparkSession, base: str) -> DataFrame:
    return landing.revision_report(_lines(spark, base), _files(spark, base))


def late_lines_report(spark: SparkSession, base: str) -> DataFrame:
    return landing.late_lines_report(_lines(spark, base), _files(spark, base))


def distinct_dates_approx(spark: SparkSession, base: str) -> DataFrame:
    return landing.distinct_dates_approx(_lines(spark, base))


def feeds_per_day_approx(spark: SparkSession, base: str) -> DataFrame:
    return landing.feeds_per_day_approx(_lines(spark, base))


def _latest_delivery(spark: SparkSession, base: str):
    return _files(spark, base).agg(F.max("delivered_at")).first()[0]


def loaded_lines(lines: DataFrame, run_time) -> DataFrame:
    """Landed lines as the loaded price table: texts unchanged, value renamed price.

    Each file's header names, trimmed of spaces and a byte-order mark, name
    the two fields; the field named value (any case) becomes ``price``.
    """
    stamp = load_stamp(F.lit(run_time).cast("timestamp"))
    return tables.trim_column_names(lines.select("feed_id", "file_id", "line_no", "date", "value")).select(
        "feed_id", "file_id", "line_no", "date", F.col("value").alias("price"), stamp.alias("date_load_hour")
    )


def _price_table(spark: SparkSession) -> tuple[str, str]:
    """The price table's name and a fresh folder for its next version."""
    location = os.path.join(tables.work_dir(spark), "warehouse", f"{PRICE_DATABASE}.db")
    tables.create_namespace(spark, PRICE_DATABASE, location)
    version = os.path.basename(tables.fresh_path(spark, PRICE_TABLE))
    return f"{PRICE_DATABASE}.{PRICE_TABLE}", os.path.join(location, version)


def store_price_table(spark: SparkSession, base: str, min_files: int = 1, run_time=None) -> str:
    """Load landed lines into the named price table, replacing rows and columns."""
    table, location = _price_table(spark)
    run_time = run_time or _latest_delivery(spark, base)
    df = loaded_lines(_lines(spark, base), run_time)
    if min_files > 1:
        df = df.repartition(min_files)
    tables.overwrite_table(df, table, location)
    return table


def load_price_table(spark: SparkSession, base: str) -> DataFrame:
    """Load, compact and describe the loaded price table; return its rows.

    The run time T is the latest delivery, so a reload of the same landing
    gives the same table.
    """
    table = store_price_table(spark, base)
    tables.compact_table(spark, table)
    _stored(tables.table_detail(spark, table), "loaded_prices_detail")
    return spark.table(table)


def load_csv_files(spark: SparkSession, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Load the delivered CSV files under ``folder`` into the named price table, compact it and store its details.

    ``date_load_hour`` is ``run_time`` (now, by default) less three hours.  The
    table replaces any earlier one of its name, columns included.
    """
    table, location = _price_table(spark)
    stamp = load_stamp(F.lit(run_time or datetime.now()).cast("timestamp"))
    with csv_files.many_small_files(spark):
        tables.overwrite_table(csv_files.read_price_files(spark, folder).withColumn("date_load_hour", stamp), table, location)
    tables.compact_table(spark, table)
    _stored(tables.table_detail(spark, table), "loaded_prices_detail")
    return spark.table(table)


def compact_price_table(spark: SparkSession, base: str) -> DataFrame:
    """Store the loaded table as 64 small files, then compact it."""
    table = store_price_table(spark, base, min_files=64)
    return tables.compact_table(spark, table)


def describe_price_table(spark: SparkSession, base: str) -> DataFrame:
    table = store_price_table(spark, base)
    return tables.table_detail(spark, table)


# ---------------------------------------------------------------------------
# History and merged series
# ---------------------------------------------------------------------------

def clean_history(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base)


def history_bad_rows(spark: SparkSession, base: str) -> DataFrame:
    return series.history_bad_rows(_history(spark, base))


def history_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return series.history_duplicates(_history(spark, base))


def merge_into_history(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the delivered series into the stored price table and return it."""
    return _stored(_merged(spark, base), "current_prices")


def history_restatements(spark: SparkSession, base: str) -> DataFrame:
    return series.history_restatements(_history(spark, base), _daily(spark, base))


def daily_grid(spark: SparkSession, base: str) -> DataFrame:
    return series.daily_grid(_clean(spark, base))


def daily_differences(spark: SparkSession, base: str) -> DataFrame:
    return series.daily_differences(_clean(spark, base))


def last_30_observations(spark: SparkSession, base: str) -> DataFrame:
    return series.last_n(_clean(spark, base), HOLDOUT)


def feed_coverage(spark: SparkSession, base: str) -> DataFrame:
    marked = landing.mark_lines(landing.distinct_lines(_lines(spark, base)))
    return series.feed_coverage(_feeds(spark, base), _merged(spark, base), marked)


def feed_price_summary(spark: SparkSession, base: str) -> DataFrame:
    return series.feed_price_summary(_feeds(spark, base), _merged(spark, base))


def price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return series.price_quantiles_approx(_merged(spark, base))


def feed_cadence_check(spark: SparkSession, base: str) -> DataFrame:
    """Declared publishing cadence of each feed against the one its prices show."""
    return series.feed_cadence_check(_feeds(spark, base), _merged(spark, base))


def top_trending_feeds(spark: SparkSession, base: str) -> DataFrame:
    return series.top_trending_feeds(_feeds(spark, base), _merged(spark, base))


def commodity_index(spark: SparkSession, base: str) -> DataFrame:
    """One daily price index per commodity over all its feeds."""
    return price_index.commodity_index(_feeds(spark, base), _merged(spark, base))


def leading_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Feeds whose price moves run ahead of their commodity's index."""
    return price_index.leading_feeds(_feeds(spark, base), tables.materialize(_merged(spark, base), "merged-prices"))


def export_series_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """Write the merged series in folders by commodity and year; read them back."""
    labels = _feeds(spark, base).select("feed_id", clean_label("commodity").alias("commodity"))
    out = _merged(spark, base).join(labels, "feed_id", "left").select(
        "feed_id", "date", "price",
        F.coalesce("commodity", F.lit("unknown")).alias("commodity"),
        F.year("date").alias("year"),
    )
    spread = out.hint("rebalance", F.col("commodity"), F.col("year"))
    back = _stored(spread, "series_by_commodity", ("commodity", "year"))
    return back.select("feed_id", "date", "price", "commodity", F.col("year").cast("int"))


# ---------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------

def write_train_test(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """Store prepared rows as a table with a folder per split and read it back."""
    return _stored(prepared, "train_test", ("split",)).select("feed_id", "date", "idx", "price", "split", "features")


def prepare_train_test(spark: SparkSession, base: str) -> DataFrame:
    return write_train_test(spark, _prepared(spark, base))


def time_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return prepare.time_holdout_split(_prepared(spark, base))


def split_balance(spark: SparkSession, base: str) -> DataFrame:
    return prepare.split_balance(_prepared(spark, base))


def scaler_stats(spark: SparkSession, base: str) -> DataFrame:
    return prepare.scaler_stats(_prepared(spark, base))


def standardize_rows(spark: SparkSession, base: str) -> DataFrame:
    p = _prepared(spark, base)
    return prepare.standardize_rows(p, prepare.scaler_stats(p)).select(
        "feed_id", "date", "split", "x_std", "y_std"
    )


# ---------------------------------------------------------------------------
# Linear trend
# ---------------------------------------------------------------------------

def _test_priced(prepared: DataFrame) -> DataFrame:
    return prepared.where((F.col("split") == "test") & F.col("price").isNotNull())


def _train_priced(prepared: DataFrame) -> DataFrame:
    return prepared.where((F.col("split") == "train") & F.col("price").isNotNull())


def linear_fit(spark: SparkSession, base: str) -> DataFrame:
    return linear.linear_fit(_prepared(spark, base))


def linear_predict(spark: SparkSession, base: str) -> DataFrame:
    p = _prepared(spark, base)
    return linear.linear_predict(_test_priced(p), linear.linear_fit(p))


def linear_train_metrics(prepared: DataFrame, fits: DataFrame) -> DataFrame:
    pred = linear.linear_predict(_train_priced(prepared), fits)
    return evaluate.with_labels(evaluate.error_metrics(pred, ["feed_id"]), eval_set="train")


def linear_train_summary(spark: SparkSession, base: str) -> DataFrame:
    p = _prepared(spark, base)
    return linear_train_metrics(p, linear.linear_fit(p)).select(
        "feed_id", "eval_set", "n", "mae", "mse", "rmse"
    )


def linear_test_metrics(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.with_labels(
        evaluate.error_metrics(linear_predict(spark, base), ["feed_id"]), eval_set="test"
    ).select("feed_id", "eval_set", "n", "mae", "mse", "rmse", "r2")


def seasonal_trend_eval(spark: SparkSession, base: str) -> DataFrame:
    """Fit a trend with yearly waves per feed and score it beside the straight line."""
    p = _prepared(spark, base)
    fits = tables.materialize(linear.seasonal_trend(_train_priced(p)), "seasonal-trends")
    errors = evaluate.error_metrics(linear.seasonal_predict(_test_priced(p), fits), ["feed_id"])
    line = evaluate.error_metrics(linear.linear_predict(_test_priced(p), linear.linear_fit(p)), ["feed_id"])
    return (
        fits.join(errors.select("feed_id", F.col("n").alias("n_test"), "mae", "rmse"), "feed_id", "left")
        .join(line.select("feed_id", F.col("rmse").alias("linear_rmse")), "feed_id", "left")
        .withColumn("n_test", F.coalesce("n_test", F.lit(0)).cast("long"))
    )


def error_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and tail of scaled linear test errors over all feeds."""
    p = _prepared(spark, base)
    stats = prepare.scaler_stats(p).select("feed_id", "y_scale")
    pred = linear.linear_predict(_test_priced(p), linear.linear_fit(p)).join(stats, "feed_id")
    e = F.abs(F.col("price") - F.col("prediction")) / F.col("y_scale")
    return pred.agg(
        F.count("*").alias("n"),
        F.percentile_approx(e, [0.5, 0.9, 0.99], 100000).alias("q"),
    ).select("n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def linear_regression_eval(spark: SparkSession, base: str) -> DataFrame:
    """Read the written sets, drop missing prices, fit, predict, report training errors."""
    sets = write_train_test(spark, _prepared(spark, base))
    fits = linear.linear_fit(sets).where(F.col("slope").isNotNull())
    train = linear_train_metrics(sets, fits)
    predicted = _stored(linear.linear_predict(_test_priced(sets), fits), "linear_predictions")
    n_test = predicted.groupBy("feed_id").agg(F.count("*").alias("n_test"))
    return fits.join(train, "feed_id").join(n_test, "feed_id", "left").select(
        "feed_id", "slope", "intercept", "n_train",
        F.col("mae").alias("train_mae"), F.col("mse").alias("train_mse"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
    )


# ---------------------------------------------------------------------------
# Forest and support-vector regression
# ---------------------------------------------------------------------------

def _forests(prepared: DataFrame) -> DataFrame:
    return forest.fit_forests(_train_priced(prepared))


def forest_predict(spark: SparkSession, base: str) -> DataFrame:
    p = _prepared(spark, base)
    return forest.forest_predict(_test_priced(p), _forests(p))


def random_forest_eval_on(prepared: DataFrame) -> DataFrame:
    forests = _forests(prepared)
    pred = _stored(forest.forest_predict(_test_priced(prepared), forests), "forest_predictions")
    m = evaluate.error_metrics(pred, ["feed_id"])
    n_test = _test_priced(prepared).groupBy("feed_id").agg(F.count("*").alias("n_test"))
    return forests.join(n_test, "feed_id", "left").join(m, "feed_id", "left").select(
        "feed_id", "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "rmse", "r2", "importance",
    )


def random_forest_eval(spark: SparkSession, base: str) -> DataFrame:
    sets = write_train_test(spark, _prepared(spark, base))
    return random_forest_eval_on(sets)


def pooled_forest_eval(spark: SparkSession, base: str) -> DataFrame:
    """Score one forest, trained on the price changes of all feeds, on each feed's latest prices."""
    rows = prepare.time_holdout_split(_prepared(spark, base))
    changes = tables.materialize(pooled.scaled_changes(rows), "scaled-changes")
    return pooled.next_price_errors(changes, pooled.fit_pooled_forest(changes))


def forest_importance(spark: SparkSession, base: str) -> DataFrame:
    return _forests(_prepared(spark, base)).select("feed_id", F.lit("idx").alias("feature"), "importance")


def _svr_predictions(prepared: DataFrame) -> DataFrame:
    stats = prepare.scaler_stats(prepared)
    return svr.svr_predict(prepare.standardize_rows(prepared, stats), stats)


def svr_predict(spark: SparkSession, base: str) -> DataFrame:
    return _svr_predictions(_prepared(spark, base))


def svr_eval(spark: SparkSession, base: str) -> DataFrame:
    m = evaluate.error_metrics(svr_predict(spark, base), ["feed_id"])
    return m.select("feed_id", F.col("n").alias("n_test"), "mae", "mse", "rmse")


VALIDATE_BUCKET_FROM = 6000


def svr_parameter_search(spark: SparkSession, base: str) -> DataFrame:
    """Choose each feed's support-vector settings on a quarter of its train rows; show on test rows whether that helps."""
    part = F.when(F.col("split") == "test", "test").when(split_bucket("feed_id", "date") >= VALIDATE_BUCKET_FROM, "valid").otherwise("fit")
    return svr.search_settings(_prepared(spark, base).where("price is not null").withColumn("part", part))


def landed_price_curve(spark: SparkSession, base: str) -> DataFrame:
    """One curve per feed through every delivered price, to spot deliveries that stand apart."""
    return price_curve.delivered_curves(_lines(spark, base))


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    p = _prepared(spark, base)
    stats = prepare.scaler_stats(p)
    std = prepare.standardize_rows(p, stats)
    pred = svr.svr_predict(std, stats)
    j = pred.join(std.select("feed_id", "date", "x_std"), ["feed_id", "date"])
    return j.select(
        "feed_id", "date", F.col("x_std").alias("x"), F.col("price").alias("actual"),
        F.col("prediction").alias("predicted"),
    ).unpivot(["feed_id", "date", "x"], ["actual", "predicted"], "kind", "value")


# ---------------------------------------------------------------------------
# ARIMA
# ---------------------------------------------------------------------------

def _priced_clean(spark: SparkSession, base: str) -> DataFrame:
    return series.priced(_clean(spark, base)).select("feed_id", "date", "price")


def arima_fit_observed(spark: SparkSession, base: str) -> DataFrame:
    return arima.fit_observed(_priced_clean(spark, base)).drop("noise")


def arima_forecast_observed(spark: SparkSession, base: str) -> DataFrame:
    return arima.forecast_observed(arima_fit_observed(spark, base))


def arima_order_selection(spark: SparkSession, base: str) -> DataFrame:
    """How many lags each feed's price changes need, by Akaike's criterion."""
    return arima_orders.select_orders(_priced_clean(spark, base))


def _holdout_pairs(priced: DataFrame, keys_k: list[int] | None = None, min_obs: int = MIN_HOLDOUT_OBS,
                   horizon: int = HOLDOUT, deviations: bool = False) -> DataFrame:
    """Fit on all but the last ``horizon·k`` observations and pair forecasts.

    Returns feed_id, k, origin_date, ordinal, date, actual, forecast and, if
    ``deviations``, the forecast's standard deviation ``sd``.  ``k``
    ranges over ``keys_k`` (default [1]); each fold's fit is an independent
    series keyed by (feed_id, k).
    """
    keys_k = keys_k or [1]
    w_desc = Window.partitionBy("feed_id").orderBy(F.col("date").desc())
    r = priced.select(
        "feed_id", "date", "price",
        F.row_number().over(w_desc).alias("back"),
        F.count("*").over(Window.partitionBy("feed_id")).alias("n"),
    ).where(F.col("n") >= min_obs)
    folds = r.select("*", F.explode(F.array(*[F.lit(k) for k in keys_k])).alias("k"))
    train = folds.where(F.col("back") > F.col("k") * horizon).select("feed_id", "k", "date", "price")
    test = folds.where(
        (F.col("back") <= F.col("k") * horizon) & (F.col("back") > (F.col("k") - 1) * horizon)
    ).select(
        "feed_id", "k", "date", F.col("price").alias("actual"),
        (F.col("k") * horizon - F.col("back") + 1).cast("int").alias("ordinal"),
    )
    fits = arima.fit_observed(train, ["feed_id", "k"])
    fc = arima.forecast_observed(fits, ["feed_id", "k"], horizon)
    if deviations:
        fc = fc.join(arima.forecast_deviations(fits, ["feed_id", "k"], horizon), ["feed_id", "k", "step"])
    origin = fits.select("feed_id", "k", F.col("last_date").alias("origin_date"))
    return test.join(fc.withColumnRenamed("step", "ordinal").drop("date"), ["feed_id", "k", "ordinal"]).join(
        origin, ["feed_id", "k"]
    )


def align_forecast_with_actuals(spark: SparkSession, base: str) -> DataFrame:
    pairs = _holdout_pairs(_priced_clean(spark, base))
    return pairs.select("feed_id", "ordinal", "date", "actual", "forecast")


def arima_holdout_metrics(priced: DataFrame) -> DataFrame:
    pairs = _holdout_pairs(priced)
    m = evaluate.error_metrics(pairs, ["feed_id"], actual="actual", prediction="forecast")
    return evaluate.with_labels(m, eval_set="holdout")


def forecast_score_holdout(spark: SparkSession, base: str) -> DataFrame:
    return arima_holdout_metrics(_priced_clean(spark, base)).select(
        "feed_id", "eval_set", "n", "mae", "mse", "rmse", "r2"
    )


def forecast_score_history_tail(spark: SparkSession, base: str) -> DataFrame:
    """Next 30 forecasts set against the last 30 observed prices.

    This pairs forecasts of future prices with past ones; it is kept only to
    compare with figures scored that way, not as an honest holdout.
    """
    priced = _priced_clean(spark, base)
    fc = arima_forecast_observed(spark, base)
    tail = series.last_n(priced, HOLDOUT).withColumn("n_tail", F.count("*").over(Window.partitionBy("feed_id")))
    tail = tail.where(F.col("n_tail") == HOLDOUT).select(
        "feed_id", (HOLDOUT - F.col("rank") + 1).cast("int").alias("step"), F.col("price").alias("actual")
    )
    pairs = tail.join(fc.drop("date"), ["feed_id", "step"])
    m = evaluate.error_metrics(pairs, ["feed_id"], actual="actual", prediction="forecast")
    return evaluate.with_labels(m, eval_set="history_tail").select(
        "feed_id", "eval_set", "n", "mae", "mse", "rmse", "r2"
    )


def _backtest_pairs(spark: SparkSession, base: str, deviations: bool = False) -> DataFrame:
    """Forecasts from five successive origins beside the prices that followed."""
    return _holdout_pairs(
        _priced_clean(spark, base), list(range(1, BACKTEST_FOLDS + 1)),
        min_obs=BACKTEST_FOLDS * HOLDOUT + 11, deviations=deviations,
    )


def rolling_origin_backtest(spark: SparkSession, base: str) -> DataFrame:
    pairs = _backtest_pairs(spark, base)
    m = evaluate.error_metrics(pairs, ["feed_id", "k", "origin_date"], actual="actual", prediction="forecast")
    return m.select("feed_id", F.col("k").cast("int"), "origin_date", "n", "mae", "rmse")


def forecast_range_calibration(spark: SparkSession, base: str) -> DataFrame:
    """How often prices fall into the forecasts' 80% and 95% ranges, per step ahead."""
    return evaluate.range_coverage(_backtest_pairs(spark, base, deviations=True))


def forecast_realized_error(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts from the loaded history against prices delivered afterwards."""
    fc = arima_forecast_observed(spark, base)
    last = _clean(spark, base).groupBy("feed_id").agg(F.max("date").alias("last_date"))
    later = _daily(spark, base).join(last, "feed_id").where(F.col("date") > F.col("last_date"))
    w = Window.partitionBy("feed_id").orderBy("date")
    later = later.select("feed_id", "date", F.col("price").alias("actual"),
                         F.row_number().over(w).cast("int").alias("step")).where(F.col("step") <= HOLDOUT)
    return later.join(fc.drop("date"), ["feed_id", "step"]).select(
        "feed_id", "step", "date", "forecast", "actual",
        F.abs(F.col("actual") - F.col("forecast")).alias("abs_error"),
    )


def _grid(spark: SparkSession, base: str) -> DataFrame:
    return series.daily_grid(_clean(spark, base))


def arima_fit_calendar(spark: SparkSession, base: str) -> DataFrame:
    return arima.fit_calendar(_grid(spark, base), horizon=0).drop("forecast", "grid_end")


def arima_calendar_forecast(spark: SparkSession, base: str) -> DataFrame:
    return arima.calendar_forecasts(arima.fit_calendar(_grid(spark, base)))


def _calendar_pairs(grid: DataFrame, folds: int, min_days: int) -> DataFrame:
    """Forecasts from up to ``folds`` origins, 30 grid days apart, beside the prices of those days."""
    w = Window.partitionBy("feed_id")
    g = grid.select(
        "feed_id", "date", "price", F.row_number().over(w.orderBy(F.col("date").desc())).alias("back"),
        F.count("*").over(w).alias("n_days"),
    ).where(F.col("n_days") >= min_days)
    g = g.select("*", F.explode(F.array(*[F.lit(k) for k in range(1, folds + 1)])).alias("k"))
    after = g.where((F.col("back") <= F.col("k") * HOLDOUT) & (F.col("back") > (F.col("k") - 1) * HOLDOUT))
    held = after.where(F.col("price").isNotNull()).select("feed_id", "k", "date", F.col("price").alias("actual"))
    fits = arima.fit_calendar(g.where(F.col("back") > F.col("k") * HOLDOUT), keys=["feed_id", "k"])
    origin = fits.select("feed_id", "k", F.col("grid_end").alias("origin_date"))
    return held.join(arima.calendar_forecasts(fits, ["feed_id", "k"]), ["feed_id", "k", "date"]).join(origin, ["feed_id", "k"])


def forecast_score_calendar_holdout(spark: SparkSession, base: str) -> DataFrame:
    pairs = _calendar_pairs(_grid(spark, base), 1, 60)
    m = evaluate.error_metrics(pairs, ["feed_id"], actual="actual", prediction="forecast")
    return evaluate.with_labels(m, eval_set="calendar_holdout").select(
        "feed_id", "eval_set", "n", "mae", "mse", "rmse", "r2"
    )


def calendar_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors of 30-day calendar forecasts from five origins, each fitted on the days before it only."""
    pairs = _calendar_pairs(_grid(spark, base), BACKTEST_FOLDS, (BACKTEST_FOLDS + 1) * HOLDOUT)
    m = evaluate.error_metrics(pairs, ["feed_id", "k", "origin_date"], actual="actual", prediction="forecast")
    return m.select("feed_id", "k", "origin_date", "n", "mae", "rmse")


def feed_model_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each feed's ARIMA coefficients move once deliveries are merged into its history."""
    phis = [f"phi{i}" for i in range(1, arima.P_ORDER + 1)]
    old = arima_fit_observed(spark, base).select("feed_id", F.col("status").alias("history_status"), F.col("n_obs").alias("n_history"), *phis)
    merged = _merged(spark, base).where(F.col("price").isNotNull()).select("feed_id", "date", "price")
    new = arima.fit_observed(merged).select(
        "feed_id", F.col("status").alias("merged_status"), F.col("n_obs").alias("n_merged"), *[F.col(c).alias(f"new_{c}") for c in phis]
    )
    changes = [(F.col(f"new_{c}") - F.col(c)).alias(f"change_{c}") for c in phis]
    moved = old.join(new, "feed_id", "left").select("feed_id", "history_status", "merged_status", "n_history", "n_merged", *changes)
    return moved.withColumn("max_abs_change", F.greatest(*[F.abs(f"change_{c}") for c in phis]))


# ---------------------------------------------------------------------------
# Model comparison
# ---------------------------------------------------------------------------

def model_predictions(prepared: DataFrame, priced: DataFrame) -> DataFrame:
    """Every prediction that the comparison scores, beside its own actual price.

    All four models are fitted on one prepared frame; ARIMA is judged on the
    last observations of ``priced``.  Returns feed_id, model, eval_set, date,
    actual and prediction.
    """
    fits, test = linear.linear_fit(prepared), _test_priced(prepared)
    holdout = _holdout_pairs(priced).select("feed_id", "date", F.col("actual").alias("price"), F.col("forecast").alias("prediction"))
    parts = [
        ("linear", "train", linear.linear_predict(_train_priced(prepared), fits)),
        ("linear", "test", linear.linear_predict(test, fits)),
        ("forest", "test", forest.forest_predict(test, _forests(prepared))),
        ("svr", "test", _svr_predictions(prepared)),
        ("arima", "holdout", holdout),
    ]
    rows = [
        df.select("feed_id", F.lit(model).alias("model"), F.lit(kind).alias("eval_set"), "date", F.col("price").alias("actual"), "prediction")
        for model, kind, df in parts
    ]
    return reduce(DataFrame.unionByName, rows)


def model_leaderboard(predictions: DataFrame) -> DataFrame:
    """One metrics row per (feed, model, eval_set)."""
    return evaluate.error_metrics(predictions, ["feed_id", "model", "eval_set"], actual="actual").select(*evaluate.LEADERBOARD_COLUMNS)


def _prepared_predictions(spark: SparkSession, base: str) -> DataFrame:
    sets = write_train_test(spark, _prepared(spark, base))
    return _stored(model_predictions(sets, sets.where("price is not null").select("feed_id", "date", "price")), "model_predictions")


def store_model_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Fit all four models once and store their predictions and the leaderboard that follows from them; return the predictions."""
    predictions = _prepared_predictions(spark, base)
    _stored(model_leaderboard(predictions), "leaderboard")
    return predictions


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Prepare once, fit all four models, store their predictions and the leaderboard; return the leaderboard."""
    return _stored(model_leaderboard(_prepared_predictions(spark, base)), "leaderboard")


def error_chart_table(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.error_chart_table(compare_models(spark, base))


def best_model_per_feed(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.best_model_per_feed(compare_models(spark, base))


def model_win_counts(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.model_win_counts(best_model_per_feed(spark, base), _feeds(spark, base))


def prediction_overlay(spark: SparkSession, base: str) -> DataFrame:
    sets = write_train_test(spark, _prepared(spark, base))
    test = _test_priced(sets)
    fits = linear.linear_fit(sets)
    parts = [
        evaluate.number_series(test, "test_actual", "price"),
        evaluate.number_series(linear.linear_predict(test, fits), "linear", "prediction"),
        evaluate.number_series(forest.forest_predict(test, _forests(sets)), "forest", "prediction"),
        evaluate.number_series(_svr_predictions(sets), "svr", "prediction"),
    ]
    pairs = _holdout_pairs(sets.where(F.col("price").isNotNull()).select("feed_id", "date", "price"))
    parts.append(evaluate.number_series(pairs, "holdout_actual", "actual"))
    parts.append(evaluate.number_series(pairs, "arima", "forecast"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _last_prices_held_out(daily: DataFrame) -> DataFrame:
    """Priced rows of feeds long enough to judge, the last 30 of each as its test set."""
    indexed = prepare.index_series(daily.select("feed_id", "date", "price"))
    priced = indexed.where(F.col("price").isNotNull())
    n = F.count("*").over(Window.partitionBy("feed_id"))
    return prepare.last_k_split(priced.withColumn("n_priced", n).where(F.col("n_priced") >= MIN_HOLDOUT_OBS), HOLDOUT)


def _same_rows_board(rows: DataFrame) -> DataFrame:
    board = model_leaderboard(model_predictions(rows, rows.select("feed_id", "date", "price")))
    return board.where(F.col("eval_set") != "train").select("feed_id", "model", "n", "mae", "rmse", "r2")


def compare_models_same_rows(spark: SparkSession, base: str) -> DataFrame:
    """All four models judged on each feed's last 30 priced observations."""
    return _same_rows_board(_last_prices_held_out(_clean(spark, base)))


def naive_baseline_skill(spark: SparkSession, base: str) -> DataFrame:
    """Each model's error against that of repeating the last known price; skill is above 0 where the model is better."""
    rows = tables.materialize(_last_prices_held_out(_clean(spark, base)), "last-prices-held-out")
    last = rows.where("split = 'train'").groupBy("feed_id").agg(F.max_by("price", "date").alias("last_price"))
    error = F.col("price") - F.col("last_price")
    naive = rows.where("split = 'test'").join(last, "feed_id").groupBy("feed_id").agg(F.sqrt(F.avg(error * error)).alias("naive_rmse"))
    return _same_rows_board(rows).join(naive, "feed_id").select(
        "feed_id", "model", "rmse", "naive_rmse", F.when(F.col("naive_rmse") > 0, 1 - F.col("rmse") / F.col("naive_rmse")).alias("skill")
    )


def winner_forecasts(series: DataFrame, winners: DataFrame) -> DataFrame:
    """Fit each feed's winning model to all its prices and forecast the next 30.

    ``series`` has one price per feed and day, ``winners`` a feed's ``model``
    and its ``rmse``.  A model is fitted for the feeds that it won only.
    """

    def won(model: str) -> DataFrame:
        return indexed.join(winners.where(F.col("model") == model), "feed_id", "left_semi")

    def with_next(rows: DataFrame) -> DataFrame:
        """``rows`` as train rows, and 30 rows to predict, which repeat the last price.

        Each feed's last row is repeated in place.  A union with rows made apart
        would be taken to be spread by feed like its parts, and the joins that
        rely on it fail once tables are too large to broadcast.
        """
        is_last = F.col("idx") == F.max("idx").over(Window.partitionBy("feed_id"))
        ahead = rows.withColumn("ahead", F.when(is_last, HOLDOUT).otherwise(0))
        steps = ahead.withColumn("step", F.explode(F.sequence(F.lit(0), "ahead")))
        return steps.select(
            "feed_id", F.date_add("date", F.col("step")).alias("date"), "price", (F.col("idx") + F.col("step")).alias("idx"),
            F.when(F.col("step") > 0, "test").otherwise("train").alias("split"),
        )

    indexed = prepare.index_series(series.select("feed_id", "date", "price"))
    line, trees, vectors = (with_next(won(model)) for model in ("linear", "forest", "svr"))
    predicted = [
        linear.linear_predict(_test_priced(line), linear.linear_fit(line)),
        forest.forest_predict(_test_priced(trees), _forests(trees)),
        _svr_predictions(vectors),
    ]
    order = Window.partitionBy("feed_id").orderBy("idx")
    steps = reduce(DataFrame.unionByName, predicted).select("feed_id", F.row_number().over(order).alias("step"), F.col("prediction").alias("forecast"))
    ahead = steps.unionByName(arima.forecast_observed(arima.fit_observed(won("arima"))).drop("date"))
    return winners.join(ahead, "feed_id").select("feed_id", "step", "model", "rmse", "forecast")


def publish_price_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Merge new deliveries, let the models compete on each feed's last 30 prices, and store the winner's forecast of the next 30."""
    merged = merge_into_history(spark, base)
    board = _same_rows_board(tables.materialize(_last_prices_held_out(merged), "last-prices-held-out"))
    best = F.min_by(F.struct("model", "rmse"), F.struct("rmse", "model")).alias("best")
    winners = tables.materialize(board.where("rmse is not null").groupBy("feed_id").agg(best).select("feed_id", "best.*"), "winning-models")
    return _stored(winner_forecasts(merged, winners), "price_forecasts")


def daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Merge deliveries into the price table, then rebuild the leaderboard on it."""
    merged = merge_into_history(spark, base)
    w = Window.partitionBy("feed_id").orderBy("date")
    prepared = merged.select(
        "feed_id", "date", F.row_number().over(w).cast("bigint").alias("idx"), "price",
        split_label("feed_id", "date").alias("split"),
    )
    sets = write_train_test(spark, prepared.withColumn("features", F.array(F.col("idx").cast("double"))))
    predictions = _stored(model_predictions(sets, sets.select("feed_id", "date", "price")), "model_predictions")
    return _stored(model_leaderboard(predictions), "leaderboard")


def incremental_file_load(spark: SparkSession, base: str) -> DataFrame:
    """Run the file-by-file loader over five cutoffs spanning the deliveries."""
    from harvestcast.streaming.incremental import IncrementalLoader

    files = _files(spark, base)
    lo, hi = files.agg(F.min("delivered_at"), F.max("delivered_at")).first()
    span = hi - lo
    cutoffs = [lo + span * (i / 4) for i in range(1, 5)]
    loader = IncrementalLoader(spark, tables.fresh_path(spark, "incremental-load"))
    for cut in cutoffs:
        loader.run(_lines(spark, base), files, cut)
    return loader.series()

