"""Least-squares chains, their scores and the jobs built on them."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.operators.least_squares import chain_error_sums, fit_linear_chain
from gridcast.operators.metrics import forecast_metrics
from gridcast.plans import features, modeling


def small_table(spark, actual=None):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(60):
        x, y = rng.normal(size=2)
        a = 2 * x - y + 0.1 * rng.normal() if actual is None else actual
        rows.append((float(x), float(y), float(a), float(a + x) if actual is None else actual))
    return spark.createDataFrame(rows, "x double, y double, t0 double, t1 double")


def test_ridge_minimises_mean_error_plus_penalty(spark):
    df, penalty = small_table(spark), 0.3
    chain = fit_linear_chain(df, ["x", "y"], ["t0", "t1"], penalty)
    a = np.array(df.collect())
    for h, inputs in ((0, [0, 1]), (1, [0, 1, 2])):
        z, t = a[:, inputs], a[:, 2 + h]
        zc, tc = z - z.mean(axis=0), t - t.mean()
        b = np.linalg.solve(zc.T @ zc / len(a) + penalty * np.eye(len(inputs)), zc.T @ tc / len(a))
        assert np.allclose(chain.weights[h][1:], b)
    twice = fit_linear_chain(df.unionByName(df), ["x", "y"], ["t0", "t1"], penalty)
    assert np.allclose(chain.weights[1], twice.weights[1])


@pytest.mark.parametrize("actual", [None, 0.1])
def test_error_sums_equal_forecast_metrics(spark, actual):
    df = small_table(spark, actual)
    chain = fit_linear_chain(small_table(spark), ["x", "y"], ["t0", "t1"])
    got = chain_error_sums(df, [chain]).first()
    pairs = chain.predict(df).selectExpr(
        "stack(2, t0, prediction_0, t1, prediction_1) as (actual, prediction)")
    want = forecast_metrics(pairs).first()
    assert np.allclose([got.rmse, got.mae, got.r2], [want.rmse, want.mae, want.r2])
    assert actual is None or got.r2 == 0


def test_ridge_search_and_cross_validation_agree(spark, tables_dirs):
    d = tables_dirs["sf0.001"]
    trials = modeling.tune_ridge(spark, d, n_trials=3).collect()
    assert [t.trial_id for t in trials] == [0, 1, 2]
    assert [t.best for t in trials] == [t.mean_rmse == min(x.mean_rmse for x in trials) for t in trials]
    folds = modeling.cross_validate_chain(spark, d, ridge=trials[1].penalty).collect()
    mean = next(f for f in folds if f.fold is None)
    assert np.isclose(mean.rmse, np.mean([f.rmse for f in folds if f.fold is not None]))
    assert np.isclose(mean.rmse, trials[1].mean_rmse)


def test_serving_features_equal_training_features_but_for_filled_covariates(spark, tables_dirs, monkeypatch):
    d = tables_dirs["sf0.001"]
    covariates = set(modeling.curation.COVARIATE_COLUMNS)
    skew = {r.column_name: r for r in modeling.training_serving_skew(spark, d).collect()}
    assert len(skew) == 188
    assert all(r.n_compared > 0 and (r.n_different == 0 or c in covariates) for c, r in skew.items())
    build = features.add_features

    def altered(rows, holidays, extra=()):
        out = build(rows, holidays, extra)
        return out.withColumn("weekend", 1 - out["weekend"]) if extra else out
    monkeypatch.setattr(features, "add_features", altered)
    skew = {r.column_name: r.n_different for r in modeling.training_serving_skew(spark, d).collect()}
    assert skew["weekend"] > 0 and skew["work_hour"] == 0


def test_reloaded_chain_predicts_as_before(spark, tables_dirs):
    rows = modeling.save_load_chain_model(spark, tables_dirs["sf0.001"])
    assert rows.count() > 0 and rows.where("not (before <=> after)").count() == 0


def test_rows_are_stored_without_their_lags(spark, tables_dirs, tmp_path):
    d = tables_dirs["sf0.001"]
    p = modeling.prepare(spark, d, str(tmp_path))
    assert [len(spark.read.parquet(str(f)).columns) for f in tmp_path.iterdir()] == [4]
    wide = features.add_labels(features.feature_table(spark, d))
    assert p.supervised.drop("split").columns == wide.columns
    assert 0 < p.supervised.count() == features.train_test(wide).intersectAll(p.supervised).count()
