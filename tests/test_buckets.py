"""A series without keys gives the same rows as the same series under one constant key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridcast.operators import buckets, fill, grid, lags
from tests.conftest import assert_same_rows, spark_rows

SCHEMA = "datetime timestamp_ntz, a double, b double"


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_HOURS", 7)
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 6)


def series(spark, seed, hours=150, present=0.6):
    """Hours with single gaps, gaps longer than several buckets, and runs of missing values."""
    rng = random.Random(seed)
    start, rows = dt.datetime(2021, 3, 27, 5), []
    for h in range(hours):
        if rng.random() < present and not 40 <= h < 70:
            missing = 80 <= h < 110 or h < 5 or h > hours - 6
            rows.append((start + dt.timedelta(hours=h), None if missing or rng.random() < 0.4 else rng.random(),
                         None if rng.random() < 0.9 else rng.random()))
    return spark.createDataFrame(rows, SCHEMA)


OPERATORS = {
    "lags": lambda df, keys: lags.add_lags(df, keys, "datetime", "a", 5),
    "left lags": lambda df, keys: lags.add_lags(df, keys, "datetime", "a", 9, align="left"),
    "labels": lambda df, keys: lags.add_horizon_targets(df, keys, "datetime", "a", 8),
    "index": lambda df, keys: lags.index_by_time(df, keys, "datetime"),
    "fill": lambda df, keys: fill.fill_forward_backward(df, keys, "datetime", ["a", "b"], "filled"),
    "interpolation": lambda df, keys: fill.interpolate_quadratic(df, keys, "datetime", ["a", "b"]),
    "grid": lambda df, keys: grid.complete_grid(df, keys, "datetime"),
    "missing hours": lambda df, keys: grid.missing_timestamps(df, keys, "datetime"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_series_without_keys_equals_a_keyed_one(spark, small_buckets, name):
    run = OPERATORS[name]
    for seed in range(3):
        df = series(spark, seed)
        split = run(df, [])
        keyed = run(df.select(F.lit(1).alias("k"), "*"), ["k"]).drop("k")
        assert split.columns == keyed.columns
        assert_same_rows(spark_rows(split), spark_rows(keyed))
        assert "SinglePartition" not in split._jdf.queryExecution().executedPlan().toString()


def test_empty_and_unknown_series(spark, small_buckets):
    df = series(spark, 0).withColumn("a", F.lit(None).cast("double"))
    for run in OPERATORS.values():
        assert run(df.limit(0), []).count() == 0
    assert fill.fill_forward_backward(df, [], "datetime", ["a"]).where("a is not null").count() == 0
