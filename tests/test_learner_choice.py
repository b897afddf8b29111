"""Boosted chains go on after a stop, and the learner with the lower fold error is chosen."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest
from pyspark.ml.regression import GBTRegressor

from gridcast.operators.chain import BoostedChain, BoostedLearner, fit_boosted_chain
from gridcast.plans import learner_choice, modeling

LABELS = ["y0", "y1"]
SMALL = BoostedLearner(n_estimators=3, learning_rate=0.8, max_depth=3)


def model_input(spark, target, test_offset=0.0):
    """Two series of 480 hours, the last 80 as test rows, with labels from one feature."""
    rows = []
    for meter in (1, 2):
        for k in range(480):
            x = float((7 * k + meter) % 16)
            y, test = target(x), k >= 400
            rows.append((meter, dt.datetime(2020, 1, 1) + dt.timedelta(hours=k), "test" if test else "train", x,
                         y + test_offset * test, 2 * y + test_offset * test))
    return spark.createDataFrame(rows, "meter_id long, datetime timestamp_ntz, split string, x double, y0 double, "
                                       "y1 double").coalesce(1)


def predictions(chain, rows):
    return sorted(map(tuple, chain.predict(rows).select("meter_id", "datetime", "prediction_0", "prediction_1").collect()))


def test_a_stopped_chain_keeps_its_finished_links(spark, tmp_path, monkeypatch):
    rows = model_input(spark, lambda x: (x - 8) ** 2)
    whole = fit_boosted_chain(rows, ["x"], LABELS, SMALL, str(tmp_path / "whole"))
    fit, fitted = GBTRegressor.fit, []

    def stopping(self, data, params=None):
        fitted.append(self.getLabelCol())
        if len(fitted) == 2:
            raise RuntimeError("stopped")
        return fit(self, data, params)

    monkeypatch.setattr(GBTRegressor, "fit", stopping)
    path = str(tmp_path / "stopped")
    with pytest.raises(RuntimeError, match="stopped"):
        fit_boosted_chain(rows, ["x"], LABELS, SMALL, path, parallelism=1)
    with pytest.raises(ValueError, match="not a whole chain"):
        BoostedChain.load(spark, path)
    resumed = fit_boosted_chain(rows, ["x"], LABELS, SMALL, path, parallelism=1)
    assert fitted == ["y0", "y1", "y1"] and resumed.n_trees == 3
    assert predictions(resumed, rows) == predictions(whole, rows) == predictions(BoostedChain.load(spark, path), rows)
    with pytest.raises(ValueError, match="other columns or parameters"):
        fit_boosted_chain(rows, ["x"], LABELS, BoostedLearner(n_estimators=4), path)


@pytest.mark.parametrize("target, best", [(lambda x: 3 * x + 1, "least_squares"), (lambda x: float(4 <= x < 12), "boosted_trees")])
def test_the_lower_fold_error_decides_and_test_rows_do_not(spark, tmp_path, monkeypatch, target, best):
    monkeypatch.setattr(modeling, "LABELS", LABELS)
    monkeypatch.setattr(modeling, "PREDICTIONS", ["prediction_0", "prediction_1"])

    def run(offset):
        p = modeling.Prepared("", None, SimpleNamespace(output_columns=["x"]), model_input(spark, target, offset))
        out = learner_choice.compare_learners(p, SMALL, 1e-9, str(tmp_path / f"run-{offset}"))
        return {r.learner: r for r in out.collect()}

    rows, moved = run(0.0), run(100.0)
    assert [name for name, r in rows.items() if r.chosen] == [best]
    assert (rows["least_squares"].n_trees, rows["boosted_trees"].n_trees) == (None, 3)
    for name, r in rows.items():
        assert (r.cv_rmse, r.chosen) == pytest.approx((moved[name].cv_rmse, moved[name].chosen))
        assert moved[name].rmse > r.rmse + 50
    chosen = spark.read.parquet(str(tmp_path / "run-0.0" / "chosen")).first()
    assert chosen.learner == best and ("penalty" if best == "least_squares" else "n_estimators") in json.loads(chosen.parameters)
