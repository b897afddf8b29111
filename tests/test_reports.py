"""Deadline history, drift, error patterns and Gram matrices by time, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.least_squares import TimeGrams, chain_from_gram, fit_linear_chain, standardise_gram
from gridcast.plans import curation, deadline, diagnostics, grid_series, modeling
from tests.conftest import assert_same_rows, spark_rows


def test_deadline_follows_the_clock_changes(spark):
    days = ["2021-03-27", "2021-03-28", "2021-10-30", "2021-10-31", "2020-03-29", "2020-10-24", "2020-10-25"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")
    got = [r[0].hour for r in df.select(deadline.deadline_utc(F.col("day"))).collect()]
    assert got == [9, 8, 8, 9, 8, 8, 9]


def test_logged_history_agrees_with_the_report(spark, tables_dirs):
    report = deadline.history_known_at_deadline(spark, tables_dirs["odd"])
    log = deadline.log_deadline_features(spark, tables_dirs["odd"])
    rows = report.join(log, ["meter_id", "day"]).collect()
    assert len(rows) == report.count() == log.count() > 0
    for r in rows:
        assert (len(r.history), len(r.outcome)) == (168, 24)
        known = [x for x in r.history if x is not None]
        assert 168 - len(known) == r.n_late + r.n_empty
        assert math.isclose(sum(known), r.mwh_known, abs_tol=1e-9)


def test_groups_are_compared_with_an_empty_one_and_a_constant_column(spark):
    rows = [("a", [1.0, 5.0]), ("a", [3.0, 5.0]), ("b", [4.0, 5.0]), ("b", [2.0, 5.0]), ("b", [0.0, 6.0])]
    df = spark.createDataFrame(rows, "part string, v array<double>")
    got = diagnostics.compare_groups(df, ["x", "y"], {"ab": ("a", "b"), "bc": ("b", "c")}).collect()
    assert [tuple(r) for r in got] == [
        ("ab", "x", 2, 3, 2.0, 2.0, 1.0, 0.0, pytest.approx(2 / 3)),
        ("ab", "y", 2, 3, 5.0, pytest.approx(16 / 3), 0.0, None, pytest.approx(1 / 3)),
        ("bc", "x", 3, 0, 2.0, None, pytest.approx(math.sqrt(8 / 3)), None, None),
        ("bc", "y", 3, 0, pytest.approx(16 / 3), None, pytest.approx(math.sqrt(2 / 9)), None, None)]


def test_error_patterns_add_up_for_every_attribute(spark):
    rows = [(1.0, 2.0, "x", 3), (1.0, 1.0, None, 3), (5.0, 2.0, "x", None)]
    df = spark.createDataFrame(rows, "actual double, prediction double, kind string, level int")
    got = {(r.attribute, r.value): tuple(r)[2:] for r in diagnostics.error_patterns(df, ["kind", "level"]).collect()}
    overall = math.sqrt(10 / 3)
    assert got == {
        ("kind", "x"): (2, -1.0, 2.0, pytest.approx(math.sqrt(5)), pytest.approx(math.sqrt(5) / overall)),
        ("kind", "unknown"): (1, 0.0, 0.0, 0.0, 0.0),
        ("level", "3"): (2, 0.5, 0.5, pytest.approx(math.sqrt(.5)), pytest.approx(math.sqrt(.5) / overall)),
        ("level", "unknown"): (1, -3.0, 3.0, 3.0, pytest.approx(3 / overall))}
    exact = df.withColumn("prediction", F.col("actual"))
    assert {r.relative_rmse for r in diagnostics.error_patterns(exact, ["kind"]).collect()} == {None}


def test_gram_matrices_by_time_equal_separate_fits(spark):
    rng = np.random.default_rng(3)
    start = dt.datetime(2021, 1, 1)
    x = rng.normal([50, 0.1], [3, 5], (200, 2))
    y = x @ [[0.5, 1], [2, -1]] + rng.normal(0, 1, (200, 2))
    rows = [(start + dt.timedelta(hours=i), *map(float, (*x[i], *y[i]))) for i in range(200)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, a double, b double, y0 double, y1 double")
    cut, end = start + dt.timedelta(hours=120), start + dt.timedelta(hours=170)
    sums = TimeGrams.of(df, ["a", "b", "y0", "y1"], "t", [end, cut])

    train, val = x[:120], x[120:170]
    mean, sd = train.mean(axis=0), train.std(axis=0)
    scaled = spark.createDataFrame([(*map(float, (row - mean) / sd), *map(float, y[i])) for i, row in enumerate(train)],
                                   "a double, b double, y0 double, y1 double")
    plain = fit_linear_chain(scaled, ["a", "b"], ["y0", "y1"], 0.01)
    before = sums.between(end=cut)
    chain = chain_from_gram(standardise_gram(before, [1, 2], before), ["a", "b"], ["y0", "y1"], 0.01)
    assert np.allclose(chain.effective(), plain.effective(), atol=1e-9)
    errors = y[120:170] - np.hstack([np.ones((50, 1)), (val - mean) / sd]) @ plain.effective().T
    got = chain.rmse(standardise_gram(sums.between(cut, end), [1, 2], before))
    assert got == pytest.approx(np.sqrt((errors ** 2).mean()), rel=1e-9)
    assert sums.between()[0, 0] == 200 and chain.rmse(np.zeros((5, 5))) is None


def test_failed_trials_are_never_the_best():
    assert modeling.best_trial([math.nan, 2.0, 1.0, 1.0, math.inf]) == 2
    assert modeling.best_trial([math.nan, math.nan]) == 0


def test_grid_series_equals_one_meter_with_all_readings(spark, tables_dirs, tmp_path):
    d = tables_dirs["sf0.001"]
    curated = grid_series.curate_grid_series(spark, d, str(tmp_path))
    one = curation.kept(spark, d).withColumn("meter_id", F.lit(1).cast("long"))
    expected = curation.curate_grid(curation.grid_before_fill(spark, d, curation.resample.hourly_meter_energy(one)))
    assert_same_rows(spark_rows(curated), spark_rows(expected.drop("meter_id")))


def test_grid_forecast_has_every_complete_hour(spark, tables_dirs, tmp_path):
    forecast = grid_series.forecast_grid_series(spark, tables_dirs["odd"], out_dir=str(tmp_path))
    hours = spark.read.parquet(f"{tmp_path}/supervised").where("split = 'test'")
    assert forecast.count() == 24 * hours.count() > 0
    assert forecast.where("prediction IS NULL OR actual IS NULL").count() == 0
    naive = forecast.agg(F.stddev("actual")).first()[0]
    assert spark.read.parquet(f"{tmp_path}/metrics").first().rmse < naive / 2
