"""Retraining, value of input data, cost of errors, smoothing, and forecasts from what was known at the deadline."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.functions.timefn import ntz
from gridcast.operators import smoothing
from gridcast.operators.least_squares import LinearChain, chain_error_sums, fit_linear_chain
from gridcast.operators.preprocess import PreprocessorModel
from gridcast.plans import deadline, features, modeling, studies


def smoothed_by_hand(y, alpha, gamma, horizons):
    """Squared errors of each hour, and forecasts from each hour, by the definition."""
    level = np.mean(y[:168])
    season = {t: y[t] - level for t in range(168)}
    errors, forecasts = {}, {}
    for t in range(168, len(y)):
        forecasts[t] = [level + season[t + h - 168] for h in range(horizons)]
        e = y[t] - level - season[t - 168]
        errors[t], season[t], level = e * e, season[t - 168] + gamma * e, level + alpha * e
    return errors, forecasts


def test_smoothing_equals_its_definition(spark):
    rng, start = np.random.default_rng(4), dt.datetime(2020, 12, 10)
    y = {1: 5 + np.sin(np.arange(900) / 24) + rng.normal(size=900) / 5, 2: rng.normal(size=150), 3: np.full(700, 2.0)}
    rows = [(k, start + dt.timedelta(hours=t), float(v)) for k, s in y.items() for t, v in enumerate(s)]
    rows.append((4, start, None))
    until = dt.datetime(2020, 12, 31, 23)
    df = spark.createDataFrame(rows, "meter_id long, datetime timestamp_ntz, v double").withColumn(
        "scored", F.col("datetime") > ntz(until))

    def run(table):
        return {r.meter_id: r for r in smoothing.smoothing_metrics(
            table, "meter_id", "datetime", "v", "scored", until).collect()}
    got = run(df)
    n_known = 22 * 24
    best = min((np.mean([e for t, e in smoothed_by_hand(y[1], a, g, 24)[0].items() if t < n_known]), a, g)
               for a in smoothing.RATES for g in smoothing.RATES)
    assert (got[1].alpha, got[1].gamma) == best[1:]
    forecasts = smoothed_by_hand(y[1], *best[1:], 24)[1]
    e = np.array([y[1][t:t + 24] - forecasts[t] for t in range(n_known, 900 - 23)])
    assert got[1].n_pairs == e.size and np.isclose(got[1].rmse, np.sqrt(np.mean(e ** 2)))
    assert np.isclose(got[1].mae, np.mean(np.abs(e)))
    assert tuple(got[2]) == (2, 0.05, 0.05, 0, None, None, None, None)
    assert (got[3].alpha, got[3].gamma, got[3].rmse, got[3].r2) == (0.05, 0.05, 0.0, 1.0)
    assert 4 not in got
    later = run(df.withColumn("v", F.when(F.col("scored"), F.col("v") * 7).otherwise(F.col("v"))))
    assert (later[1].alpha, later[1].gamma) == best[1:] and later[1].rmse > got[1].rmse


def test_smoothing_is_scored_on_the_pairs_of_the_naive_forecast(spark, tables_dirs):
    d = tables_dirs["sf0.001"]
    got = {r.meter_id: r.n_pairs for r in studies.exponential_smoothing_forecast(spark, d).collect() if r.n_pairs}
    naive = modeling.seasonal_naive_metrics(spark, d).where("meter_id IS NOT NULL").collect()
    assert got == {r.meter_id: r.n_pairs for r in naive}


def test_monthly_models_equal_models_fitted_on_their_rows_alone(spark, tables_dirs, tmp_path):
    path = str(tmp_path / "supervised")
    features.supervised_table(spark, tables_dirs["sf0.001"]).write.parquet(path)
    rows = spark.read.parquet(path)
    months = sorted(dt.datetime(r.y, r.m, 1) for r in rows.where(F.col("datetime") >= ntz(features.TRAIN_START)).select(
        F.year("datetime").alias("y"), F.month("datetime").alias("m")).distinct().collect())
    first = months[-2]
    got = studies.retraining_scores(rows, str(tmp_path / "models"), 0.01, first).orderBy("month").collect()
    assert [r.month for r in got] == [m.date() for m in months[-2:]]
    assert got[0].rmse_once == got[0].rmse_retrained and got[0].n_train <= got[1].n_train

    def by_hand(until, month):
        train = rows.where((F.col("datetime") >= ntz(features.TRAIN_START))
                           & (F.col("datetime") < ntz(until - dt.timedelta(hours=23))))
        pre = features.fit_preprocessor(train)
        chain = fit_linear_chain(pre.transform(train, keep=features.LABELS), pre.output_columns, features.LABELS, 0.01)
        test = rows.where(F.date_trunc("month", "datetime") == F.lit(month))
        return train.count(), test.count(), chain_error_sums(pre.transform(test, keep=features.LABELS), [chain]).first().rmse
    assert tuple(got[1])[1:4] == pytest.approx(by_hand(months[-1], got[1].month), rel=1e-6)
    assert got[1].rmse_once == pytest.approx(by_hand(first, got[1].month)[2], rel=1e-6)

    saved = f"{tmp_path}/models/{got[1].month:%Y-%m}"
    pre, chain = PreprocessorModel.load(spark, f"{saved}/preprocessor"), LinearChain.load(spark, f"{saved}/chain")
    test = rows.where(F.date_trunc("month", "datetime") == F.lit(got[1].month))
    assert chain_error_sums(pre.transform(test, keep=features.LABELS), [chain]).first().rmse == pytest.approx(
        got[1].rmse_retrained, rel=1e-6)


def test_all_sources_score_as_in_cross_validation(spark, tables_dirs):
    d = tables_dirs["sf0.001"]
    got = {r.variant: r for r in studies.feature_group_value(spark, d).collect()}
    mean = modeling.cross_validate_chain(spark, d, ridge=0.01).where("fold IS NULL").first()
    assert got["all"].cv_rmse == pytest.approx(mean.rmse, rel=1e-6)
    n = got["all"].n_features
    assert {v: n - r.n_features for v, r in got.items() if v not in ("no_calendar", "no_holidays")} == {
        "all": 0, "no_transfer_capacity": 3, "no_renewables": 3, "no_history": 168, "with_temperature": -1}
    assert got["no_history"].rmse != got["all"].rmse


def test_errors_of_an_hour_offset_each_other(spark):
    midnight = dt.datetime(2021, 1, 1)
    rows = [("a", 1, midnight, 1.0, 6.0), ("a", 2, midnight, 5.0, 2.0), ("a", 1, midnight + dt.timedelta(hours=1), 3.0, 3.0),
            ("a", 1, midnight + dt.timedelta(days=1), 4.0, 3.0)]
    got = studies.balancing_cost(spark.createDataFrame(
        rows, "forecast string, meter_id long, target_time timestamp_ntz, actual double, prediction double"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", dt.date(2021, 1, 1), 2, 1.0, 2.0, 220.0), ("a", dt.date(2021, 1, 2), 1, 1.0, 1.0, 105.0)]


def test_next_day_is_forecast_from_known_hours_alone(spark, tmp_path):
    rng, rows = np.random.default_rng(7), []
    for i in range(260):
        day = dt.date(2020, 5, 1) + dt.timedelta(days=i)
        known = [None if rng.random() < 0.1 else float(x) for x in rng.normal(size=168)]
        outcome = [float(x) for x in rng.normal(size=24) + (known[-1] or 0)]
        rows.append((1, day, known, outcome))
    rows[5] = (1, rows[5][1], [None] * 168, rows[5][3])
    rows[-1] = (1, rows[-1][1], [None] * 168, rows[-1][3])
    rows[-2] = (1, rows[-2][1], rows[-2][2], [None, *rows[-2][3][1:]])
    schema = "meter_id long, day date, history array<double>, outcome array<double>"
    holidays = spark.createDataFrame([(dt.date(2021, 1, 1), None)], "holiday_date date, canton string")
    table = deadline.next_day_rows(spark.createDataFrame(rows, schema), holidays)

    def filled(history):
        known = [x for x in history if x is not None]
        out, last = [], known[0] if known else None
        for x in history:
            last = last if x is None else x
            out.append(last)
        return out
    by_day = {r.day: r for r in table.collect()}
    for _, day, history, _ in rows:
        r, after = by_day[day], day + dt.timedelta(days=1)
        assert [r[c] for c in deadline.HISTORY] == filled(history)
        assert (r.weekend, r.holiday) == (int(after.weekday() >= 5), int(after == dt.date(2021, 1, 1)))

    got = {(r.day, r.target_time.hour): r for r in deadline.forecast_next_day(table, 0.01, str(tmp_path)).collect()}
    later = [r for r in rows if r[1] >= dt.date(2020, 12, 31)]
    assert len(got) == 24 * len(later)
    train = [r for r in rows if r[1] < dt.date(2020, 12, 31) and any(x is not None for x in r[2])]

    def inputs(r):
        flags = by_day[r[1]]
        return [*filled(r[2]), flags.weekend, flags.holiday]
    x, y = np.array([inputs(r) for r in train]), np.array([r[3] for r in train])
    mean, sd = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / np.where(sd == 0, 1, sd)
    w = np.linalg.solve(z.T @ z / len(z) + 0.01 * np.eye(z.shape[1]), z.T @ (y[:, 0] - y[:, 0].mean()) / len(z))
    for r in later[:-1]:
        want = y[:, 0].mean() + (np.array(inputs(r)) - mean) / np.where(sd == 0, 1, sd) @ w
        assert got[r[1], 0].prediction == pytest.approx(want) and got[r[1], 0].actual == r[3][0]
    assert got[rows[-1][1], 3].prediction is None and got[rows[-1][1], 3].actual == rows[-1][3][3]
