"""Choice between least-squares and boosted-tree links for the day-ahead chain."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timefn import ntz
from gridcast.operators import metrics, splits
from gridcast.operators.chain import BoostedLearner, fit_boosted_chain
from gridcast.operators.least_squares import chain_from_gram
from gridcast.plans import features as fe
from gridcast.plans import modeling
from gridcast.session import new_work_dir

COLUMNS = ("learner string, n_trees int, cv_rmse double, rmse double, mae double, r2 double, mape double, "
           "chosen boolean")


def compare_learners(p: modeling.Prepared, learner: BoostedLearner, penalty: float, out_dir: str) -> DataFrame:
    """Score both learners on the same folds and test rows, and mark the one with the lower fold error.

    Writes both chains, ``metrics`` and ``chosen`` (learner, parameters as JSON,
    folder of its chain) under ``out_dir``. After a stop, a call with the same
    ``out_dir`` takes up the finished links of the boosted chains.
    """
    train = p.train()
    spark = train.sparkSession

    def boosted(rows: DataFrame, name: str):
        return fit_boosted_chain(rows, p.features, modeling.LABELS, learner, f"{out_dir}/boosted_trees/{name}")

    def scores(scored: DataFrame) -> tuple[float, ...]:
        r = metrics.forecast_metrics(modeling.long_predictions(scored)).first()
        return tuple(r) if r.rmse is not None else (None,) * 4

    folds, sums = modeling.linear_fold_scores(p, [penalty])
    least_squares = chain_from_gram(sums.between(), p.features, modeling.LABELS, penalty)
    least_squares.save(f"{out_dir}/least_squares")
    errors = [[f[1] for f in folds[0]], []]
    for f, first_val, first_after in splits.fold_cut_points(train, fe.TS, fe.N_SPLITS):
        chain = boosted(train.where(F.col(fe.TS) < ntz(first_val)), f"fold_{f}")
        errors[1].append(scores(chain.predict(modeling.validation_rows(train, first_val, first_after)))[0])
    trees = boosted(train, "all_rows")

    cv = [sum(e) / len(e) for e in errors]
    best = modeling.best_trial(cv)
    keep = [*fe.KEYS, fe.TS, *modeling.LABELS]
    tested = [scores(least_squares.predict(p.test(), keep=keep)), scores(trees.predict(p.test()))]
    names = ["least_squares", "boosted_trees"]
    rows = [(name, n_trees, float(cv[i]), *tested[i], i == best)
            for i, (name, n_trees) in enumerate(zip(names, (None, trees.n_trees)))]
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    chosen = [("least_squares", json.dumps({"penalty": penalty}), f"{out_dir}/least_squares"),
              ("boosted_trees", json.dumps(asdict(learner)), f"{out_dir}/boosted_trees/all_rows")][best]
    spark.createDataFrame([chosen], "learner string, parameters string, path string").coalesce(1).write.mode(
        "overwrite").parquet(f"{out_dir}/chosen")
    return spark.read.schema(COLUMNS).parquet(f"{out_dir}/metrics")


def choose_chain_learner(spark: SparkSession, tables_dir: str, learner: BoostedLearner | None = None,
                         penalty: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Errors of the least-squares and the boosted chain in cross-validation and on the test period.

    Without ``learner``, the boosted links have its defaults: 7,250 trees.
    """
    out_dir = out_dir or new_work_dir(spark, "learner-choice")
    return compare_learners(modeling.prepare(spark, tables_dir), learner or BoostedLearner(), penalty, out_dir)
