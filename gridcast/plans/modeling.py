"""Forecasting jobs: chained models, tuning, evaluation, batch scoring and backtests.

The supervised rows are written once per run to a fresh folder under the
shared checkpoint folder and read back, so the long curation lineage is
computed a single time and a lost executor recomputes from those files, not
from the raw readings. They are stored without their lags and labels, which are
spread to columns, and scaled, whenever the rows are read.

Two learners are available. The least-squares chain is solved from one Gram
matrix per training set, so all its links, folds and ridge trials cost a
few passes. A boosted-tree regressor is available for single horizons.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.grid import series_window
from gridcast.sources.tables import read_table

from gridcast.functions.timefn import hours, ntz
from gridcast.operators import metrics as mt
from gridcast.operators import splits
from gridcast.operators.chain import BoostedLearner, prediction_names
from gridcast.operators.least_squares import (LinearChain, TimeGrams, chain_error_sums, chain_from_gram,
                                              gram, standardise_gram)
from gridcast.operators.preprocess import PreprocessorModel
from gridcast.plans import curation
from gridcast.plans import features as fe
from gridcast.session import new_work_dir, use_wide_plan_settings

KEYS, TS = fe.KEYS, fe.TS
LABELS = fe.LABELS
PREDICTIONS = prediction_names(fe.N_FORECAST)
ONE_FEATURE = "numeric__target_lag_167"

# Ridge penalties drawn log-uniformly for the least-squares chain.
RIDGE_SPACE = (1e-6, 1e0)
N_TRIALS = 10
SEED = 42


@dataclass
class Prepared:
    """Supervised rows, their split, the fitted preprocessor and the model input."""
    work: str
    supervised: DataFrame
    preprocessor: PreprocessorModel
    model_input: DataFrame

    @property
    def features(self) -> list[str]:
        return self.preprocessor.output_columns

    def train(self) -> DataFrame:
        return self.model_input.where("split = 'train'")

    def test(self) -> DataFrame:
        return self.model_input.where("split = 'test'")


def prepare(spark: SparkSession, tables_dir: str, work: str | None = None,
            embargo_hours: int = 0) -> Prepared:
    """Build, write and re-read the supervised rows, and fit the preprocessor."""
    work = work or new_work_dir(spark, "forecast")
    return _prepared(fe.train_test(fe.stored_supervised_table(spark, tables_dir, work), embargo_hours), work, KEYS)


def prepare_rows(supervised: DataFrame, work: str, embargo_hours: int = 0, keys: Sequence[str] = KEYS) -> Prepared:
    """The same for any supervised table, written as it is; without ``keys`` its rows are one series."""
    spark = supervised.sparkSession
    fe.train_test(supervised, embargo_hours).write.mode("overwrite").parquet(f"{work}/supervised")
    return _prepared(spark.read.parquet(f"{work}/supervised"), work, keys)


def _prepared(sup: DataFrame, work: str, keys: Sequence[str]) -> Prepared:
    pre = fe.fit_preprocessor(sup.where("split = 'train'"))
    return Prepared(work, sup, pre, pre.transform(sup, keep=[*keys, TS, "split", *LABELS]))


def long_predictions(scored: DataFrame, target_time: bool = False, keys: Sequence[str] = KEYS) -> DataFrame:
    return mt.flatten_horizons(scored, keys, TS, LABELS, PREDICTIONS, target_time)


def test_forecasts(p: Prepared, chain: LinearChain, target_time: bool = False,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per test row and horizon with the actual value and the chain's forecast."""
    return long_predictions(chain.predict(p.test(), keep=[*keys, TS, *LABELS]), target_time, keys)


# ---------------------------------------------------------------- single models and chains

def fit_boosted_regressor(spark: SparkSession, tables_dir: str, learner: BoostedLearner | None = None,
                          label: str = "target_forward_0") -> DataFrame:
    """One boosted-tree regressor for one horizon, fitted on train rows, scoring test rows.

    Without ``learner``, the learner's own defaults hold: 7,250 trees.
    """
    from gridcast.operators.chain import assemble

    learner = learner or BoostedLearner()
    p = prepare(spark, tables_dir)
    model = learner.estimator("_x", label, "prediction").fit(
        assemble(p.train(), p.features, "_x"))
    # The model reads the assembled features alone, so the label can stay on the row.
    return model.transform(assemble(p.test(), p.features, "_x")).select(
        *KEYS, TS, F.col(label).alias("actual"), "prediction")


def _fitted_chain(spark: SparkSession, tables_dir: str, ridge: float) -> tuple[Prepared, LinearChain]:
    p = prepare(spark, tables_dir)
    chain = fit_linear_chain_pooled(p.train(), p.features, ridge)
    chain.save(f"{p.work}/chain")
    return p, chain


def fit_regressor_chain(spark: SparkSession, tables_dir: str, ridge: float = 0.0) -> DataFrame:
    """A 24-link least-squares chain fitted on train rows; one summary row per link (links saved)."""
    p, chain = _fitted_chain(spark, tables_dir, ridge)
    n, f = p.train().count(), len(chain.features)
    return spark.createDataFrame([(h, n, f + h, label) for h, label in enumerate(chain.labels)],
                                 "horizon int, n_train_rows long, n_inputs int, label string")


def predict_regressor_chain(spark: SparkSession, tables_dir: str, ridge: float = 0.0) -> DataFrame:
    """Test-row forecasts of a fitted chain, each link fed the earlier predictions."""
    p, chain = _fitted_chain(spark, tables_dir, ridge)
    return test_forecasts(p, chain)


def save_load_chain_model(spark: SparkSession, tables_dir: str, ridge: float = 0.0) -> DataFrame:
    """Predictions before saving and after reloading preprocessor and chain in a new session."""
    p, chain = _fitted_chain(spark, tables_dir, ridge)
    p.preprocessor.save(f"{p.work}/preprocessor")
    raw_test = p.supervised.where("split = 'test'")
    before = chain.predict(p.preprocessor.transform(raw_test, keep=[*KEYS, TS]))
    fresh = spark.newSession()
    pre2 = PreprocessorModel.load(fresh, f"{p.work}/preprocessor")
    chain2 = LinearChain.load(fresh, f"{p.work}/chain")
    raw_again = fe.train_test(fe.read_supervised(fresh, p.work)).where("split = 'test'")
    after = chain2.predict(pre2.transform(raw_again, keep=[*KEYS, TS]))
    # Rows are matched before their horizons are spread, so that a 24th of the rows is shuffled.
    reloaded = [f"reloaded_{p}" for p in PREDICTIONS]
    both = before.select(*KEYS, TS, *PREDICTIONS).join(
        after.select(*KEYS, TS, *[F.col(p).alias(r) for p, r in zip(PREDICTIONS, reloaded)]), [*KEYS, TS], "full")
    return mt.flatten_horizons(both, KEYS, TS, PREDICTIONS, reloaded, False).select(
        *KEYS, TS, "horizon", F.col("actual").alias("before"), F.col("prediction").alias("after"))


# ---------------------------------------------------------------- one-feature linear chain

def linear_chain_one_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares chain on the scaled previous-hour value; test-row forecasts."""
    p = prepare(spark, tables_dir)
    chain = fit_linear_chain_pooled(p.train(), [ONE_FEATURE])
    return test_forecasts(p, chain)


def fit_linear_chain_pooled(train: DataFrame, feats: list[str], ridge: float = 0.0) -> LinearChain:
    g, _ = gram(train, [*feats, *LABELS])
    return chain_from_gram(g, feats, LABELS, ridge)


def flatten_horizon_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long (row, horizon) pairs of actual and predicted values with the target time."""
    pairs = linear_chain_one_feature(spark, tables_dir)
    return pairs.withColumn("target_time", F.col(TS) + F.make_dt_interval(
        hours=F.col("horizon"))).select(*KEYS, TS, "horizon", "target_time", "actual",
                                        "prediction")


def forecast_error_metrics(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Pooled RMSE, MAE, R² and MAPE of the one-feature chain; the table is written."""
    out_dir = out_dir or new_work_dir(spark, "metrics")
    mt.forecast_metrics(flatten_horizon_pairs(spark, tables_dir)).write.mode("overwrite") \
        .parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def per_horizon_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast metrics per horizon."""
    return mt.forecast_metrics(flatten_horizon_pairs(spark, tables_dir), ["horizon"], True)


def per_meter_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast metrics per meter over all its test rows and horizons."""
    return mt.forecast_metrics(flatten_horizon_pairs(spark, tables_dir), KEYS, True)


def accuracy_alarm(spark: SparkSession, tables_dir: str, threshold: float = 0.25) -> DataFrame:
    """Daily MAPE per meter and target day, flagged when above ``threshold``."""
    pairs = flatten_horizon_pairs(spark, tables_dir).withColumn("day", F.to_date("target_time"))
    m = mt.forecast_metrics(pairs, [*KEYS, "day"], True)
    return m.select(*KEYS, "day", "n_pairs", "mape", (F.col("mape") > threshold).alias("alarm"))


def seasonal_naive_pairs(test: DataFrame) -> DataFrame:
    """Day-ago forecast of each horizon: the lag 24 hours before the target hour."""
    preds = [f"target_lag_{144 + h}" for h in range(fe.N_FORECAST)]
    return mt.flatten_horizons(test, KEYS, TS, LABELS, preds, False)


def seasonal_naive_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-naive forecast metrics per meter and pooled (meter_id null)."""
    sup = fe.train_test(fe.stored_supervised_table(spark, tables_dir)).where("split = 'test'")
    pairs = seasonal_naive_pairs(sup)
    per_meter = mt.forecast_metrics(pairs, KEYS, True)
    pooled = mt.forecast_metrics(pairs, (), True).select(F.lit(None).cast("long").alias("meter_id"),
                                                         "*")
    return per_meter.unionByName(pooled)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter RMSE of the chained model against the seasonal-naive baseline."""
    model = per_meter_forecast_metrics(spark, tables_dir).select(
        *KEYS, F.col("rmse").alias("rmse_model"))
    naive = seasonal_naive_metrics(spark, tables_dir).where(F.col("meter_id").isNotNull()) \
        .select(*KEYS, F.col("rmse").alias("rmse_naive"))
    j = model.join(naive, KEYS)
    skill = F.when(F.col("rmse_naive") != 0, 1 - F.col("rmse_model") / F.col("rmse_naive"))
    return j.select(*KEYS, "rmse_model", "rmse_naive", skill.alias("skill"),
                    (F.col("rmse_model") < F.col("rmse_naive")).alias("better"))


# ---------------------------------------------------------------- cross-validation and tuning

def fold_edges(cuts: list[tuple]) -> list:
    return [t for _, *stamps in cuts for t in stamps if t is not None]


def validation_rows(train: DataFrame, first_val: dt.datetime, first_after: dt.datetime | None) -> DataFrame:
    """The rows that a fold validates on; without ``first_after``, up to the last one."""
    val = train.where(F.col(TS) >= ntz(first_val))
    return val if first_after is None else val.where(F.col(TS) < ntz(first_after))


def linear_fold_scores(p: Prepared, ridges: list[float]) -> tuple[list[list[tuple]], TimeGrams]:
    """Per ridge penalty, per fold ``(fold, rmse, mae, r2, mape)`` of a least-squares chain, and the Gram matrices.

    One pass over the training rows fits all folds and penalties, since each fold's
    matrix is the sum of those before it. Each validation row is scored once for all
    penalties.
    """
    train, scores = p.train(), [[] for _ in ridges]
    cuts = splits.fold_cut_points(train, TS, fe.N_SPLITS)
    sums = TimeGrams.of(train, [*p.features, *LABELS], TS, fold_edges(cuts))
    for f, first_val, first_after in cuts:
        g = sums.between(end=first_val)
        chains = [chain_from_gram(g, p.features, LABELS, r) for r in ridges]
        by_chain = {r["chain"]: (r["rmse"], r["mae"], r["r2"], r["mape"])
                    for r in chain_error_sums(validation_rows(train, first_val, first_after), chains).collect()}
        for i in range(len(ridges)):
            scores[i].append((f, *by_chain[i]))
    return scores, sums


def best_trial(mean_errors: Sequence[float]) -> int:
    """Place of the lowest error; failed trials, which have none, come last, and ties go to the first."""
    return min(range(len(mean_errors)), key=lambda i: (not np.isfinite(mean_errors[i]),
                                                       mean_errors[i] if np.isfinite(mean_errors[i]) else 0.0))


def cv_frame(spark: SparkSession, fold_scores: list[tuple]) -> DataFrame:
    means = tuple(float(np.mean([s[k] for s in fold_scores])) for k in range(1, 5))
    rows = [(int(s[0]), *map(float, s[1:])) for s in fold_scores] + [(None, *means)]
    return spark.createDataFrame(rows, "fold int, rmse double, mae double, r2 double, mape double")


def cross_validate_chain(spark: SparkSession, tables_dir: str, ridge: float = 0.0) -> DataFrame:
    """Fold metrics of one least-squares chain setting and their plain mean (fold null)."""
    p = prepare(spark, tables_dir)
    return cv_frame(spark, linear_fold_scores(p, [ridge])[0][0])


def leak_free_validation(spark: SparkSession, tables_dir: str, penalty: float = 0.01) -> DataFrame:
    """Fold errors of the chain in the usual way and without what leaks from validation into training.

    The leak-free fit leaves out the rows whose labels reach into the validation
    period, and standardises with the remaining rows alone. Both fits and both
    scores follow from the Gram matrices of a single pass. A category that the
    remaining rows lack has an indicator of zeros there, so its weight is 0.
    """
    p = prepare(spark, tables_dir)
    cuts = splits.fold_cut_points(p.train(), TS, fe.N_SPLITS)
    reach = dt.timedelta(hours=fe.N_FORECAST - 1)
    sums = TimeGrams.of(p.train(), [*p.features, *LABELS], TS,
                        [*fold_edges(cuts), *(first_val - reach for _, first_val, _ in cuts)])
    numeric = [i for i, f in enumerate(p.features, 1) if f.startswith("numeric__")]
    rows = []
    for f, first_val, first_after in cuts:
        usual, clean = sums.between(end=first_val), sums.between(end=first_val - reach)
        val = sums.between(first_val, first_after)
        rmse = chain_from_gram(usual, p.features, LABELS, penalty).rmse(val)
        rmse_clean = None
        if clean[0, 0]:
            chain = chain_from_gram(standardise_gram(clean, numeric, clean), p.features, LABELS, penalty)
            rmse_clean = chain.rmse(standardise_gram(val, numeric, clean))
        rows.append((f, *(int(round(g[0, 0])) for g in (usual, clean, val)), rmse, rmse_clean))
    return spark.createDataFrame(rows, "fold int, n_train long, n_train_clean long, n_validate long, "
                                       "rmse double, rmse_clean double")


def tune_ridge(spark: SparkSession, tables_dir: str, n_trials: int = N_TRIALS, seed: int = SEED,
               space: tuple[float, float] = RIDGE_SPACE) -> DataFrame:
    """Seeded random search over the ridge penalty, scored by cross-validation, best trial marked.

    All trials share one pass over each fold. A trial whose scores are not
    finite keeps its penalty with null scores.
    """
    penalties = draw_ridges(n_trials, seed, space)
    rows = []
    for i, (penalty, folds) in enumerate(zip(penalties, linear_fold_scores(prepare(spark, tables_dir), penalties)[0])):
        means = [float(np.mean([s[k] for s in folds])) for k in range(1, 5)]
        rows.append((i, penalty, *(means if np.isfinite(means).all() else [None] * 4)))
    best = best_trial([np.nan if r[2] is None else r[2] for r in rows]) if rows else None
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "trial_id int, penalty double, mean_rmse double, mean_mae double, "
                                 "mean_r2 double, mean_mape double, best boolean")


# ---------------------------------------------------------------- training job

def draw_ridges(n_trials: int = N_TRIALS, seed: int = SEED,
                space: tuple[float, float] = RIDGE_SPACE) -> list[float]:
    rng = np.random.RandomState(seed)
    lo, hi = math.log10(space[0]), math.log10(space[1])
    return [float(10 ** rng.uniform(lo, hi)) for _ in range(n_trials)]


@dataclass
class Trained:
    prepared: Prepared
    chain: LinearChain
    model_dir: str
    metrics: DataFrame
    trials: DataFrame


def train_forecaster(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                     n_trials: int = N_TRIALS, seed: int = SEED) -> Trained:
    """Tune, refit and evaluate a least-squares chain; save preprocessor, chain, trials, metrics."""
    p = prepare(spark, tables_dir)
    model_dir = model_dir or f"{p.work}/model"
    ridges = draw_ridges(n_trials, seed)
    fold_scores, sums = linear_fold_scores(p, ridges)
    trial_rows = []
    for i, (r, folds) in enumerate(zip(ridges, fold_scores)):
        for f, *m in folds:
            trial_rows.append((i, r, int(f), *map(float, m)))
    trials = spark.createDataFrame(trial_rows, "trial_id int, ridge double, fold int, rmse double, "
                                               "mae double, r2 double, mape double")
    trials.write.mode("overwrite").parquet(f"{model_dir}/trials")
    best = best_trial([float(np.mean([s[1] for s in folds])) for folds in fold_scores])
    chain = chain_from_gram(sums.between(), p.features, LABELS, ridges[best])
    p.preprocessor.save(f"{model_dir}/preprocessor")
    chain.save(f"{model_dir}/chain")
    mt.forecast_metrics(test_forecasts(p, chain)).write.mode("overwrite").parquet(
        f"{model_dir}/metrics")
    return Trained(p, chain, model_dir, spark.read.parquet(f"{model_dir}/metrics"),
                   spark.read.parquet(f"{model_dir}/trials"))


def train_chain_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled test metrics of the tuned, refitted chained forecaster."""
    return train_forecaster(spark, tables_dir).metrics


# ---------------------------------------------------------------- scoring and backtests

def origin_feature_rows(spark: SparkSession, tables_dir: str, history: DataFrame,
                        origins: DataFrame) -> DataFrame:
    """Feature rows at forecast origins, built with the training definitions.

    ``history`` is a curated table (meter, hour, target and covariates);
    ``origins`` holds ``(meter_id, origin)``. An origin may follow the history
    or lie inside it: lags and calendar never read the origin's own target.
    Its covariates are those of the covariate tables at that hour (keep-first
    and suffix rules).
    """
    use_wide_plan_settings(spark)
    covs = curation.joined_with_covariates(
        spark, tables_dir, origins.select(*KEYS, F.col("origin").alias(TS),
                                          F.lit(None).cast("double").alias(fe.TARGET)))
    rows = history.select(*KEYS, TS, fe.TARGET).join(
        covs.drop(fe.TARGET).withColumn("_origin", F.lit(True)), [*KEYS, TS], "full")
    return fe.add_features(rows, read_table(spark, tables_dir, "holidays"),
                           ["_origin"]).where("_origin").drop("_origin")


def score_origins(feature_rows: DataFrame, pre: PreprocessorModel, chain: LinearChain) -> DataFrame:
    """Long forecast table for complete origin rows: one row per horizon."""
    feature_cols = [c for c in feature_rows.columns if c not in (*KEYS, TS, fe.TARGET)]
    complete = feature_rows.na.drop("any", subset=feature_cols)
    scored = chain.predict(pre.transform(complete, keep=[*KEYS, TS]))
    pairs = F.array(*[F.struct(F.lit(h).cast("int").alias("horizon"),
                               F.col(f"prediction_{h}").alias("prediction"))
                      for h in range(len(chain.labels))])
    long = scored.select(*KEYS, F.col(TS).alias("origin"), F.inline(pairs))
    return long.select(*KEYS, "origin", "horizon",
                       (F.col("origin") + F.make_dt_interval(hours=F.col("horizon")))
                       .alias("target_time"), "prediction")


def score_day_ahead_batch(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Next-24-hour forecasts per meter from its latest curated hour, with the saved model.

    Without ``model_dir`` the forecaster is trained first and its saved
    artifacts are loaded back, so scoring always runs from saved files.
    """
    if model_dir is None:
        model_dir = train_forecaster(spark, tables_dir).model_dir
    pre = PreprocessorModel.load(spark, f"{model_dir}/preprocessor")
    chain = LinearChain.load(spark, f"{model_dir}/chain")
    curated = curation.curated_series(spark, tables_dir)
    origins = curated.groupBy(*KEYS).agg((F.max(TS) + hours(1)).alias("origin"))
    rows = origin_feature_rows(spark, tables_dir, curated, origins)
    out_dir = out_dir or new_work_dir(spark, "forecast-batch")
    score_origins(rows, pre, chain).write.mode("overwrite").parquet(f"{out_dir}/forecast")
    return spark.read.parquet(f"{out_dir}/forecast")


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature differences between the training path and the scoring path at every curated hour.

    The scoring path takes each hour as a forecast origin. Covariates can
    differ, where curation filled a cell that its table lacks; nothing else may.
    """
    path = f"{new_work_dir(spark, 'skew')}/curated"
    curation.curated_series(spark, tables_dir).write.mode("overwrite").parquet(path)
    curated = spark.read.parquet(path)
    use_wide_plan_settings(spark)
    train_rows = fe.add_features(curated, read_table(spark, tables_dir, "holidays"))
    serve_rows = origin_feature_rows(spark, tables_dir, curated,
                                     curated.select(*KEYS, F.col(TS).alias("origin")))
    feature_cols = [c for c in train_rows.columns if c not in (*KEYS, TS, fe.TARGET)]
    j = train_rows.alias("t").join(serve_rows.alias("s"), [*KEYS, TS])
    diffs = []
    for c in feature_cols:
        a, b = F.col(f"t.{c}").cast("double"), F.col(f"s.{c}").cast("double")
        differ = (a.isNull() != b.isNull()) | (
            (F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))))
        diffs.append(F.sum(F.coalesce(differ, F.lit(False)).cast("long")).alias(c))
    agg = j.agg(F.count(F.lit(1)).alias("_n"), *diffs)
    stacked = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("n_compared"),
                 F.col(c).alias("n_different")) for c in feature_cols])))
    return stacked


def rolling_origin_backtest(spark: SparkSession, tables_dir: str, year: int = 2021,
                            model_dir: str | None = None) -> DataFrame:
    """Day-ahead forecasts at every midnight of ``year`` from data available then.

    The history is curated causally: hourly totals, a completed grid and a
    forward-only fill, with no interpolation or backward fill, so a value at
    hour t depends only on readings up to t. Lags look strictly backwards, so
    the causal feature row at an origin uses only hours before it; its
    covariates are replaced by the covariate tables' values at the origin.
    Actuals are the curated values at the target times.
    """
    if model_dir is None:
        model_dir = train_forecaster(spark, tables_dir).model_dir
    pre = PreprocessorModel.load(spark, f"{model_dir}/preprocessor")
    chain = LinearChain.load(spark, f"{model_dir}/chain")
    path = f"{new_work_dir(spark, 'backtest')}/completed"
    curation.grid_before_fill(spark, tables_dir).write.mode("overwrite").parquet(path)
    completed = spark.read.parquet(path)
    causal = _forward_fill(completed)
    feats = fe.add_features(causal, read_table(spark, tables_dir, "holidays"))
    read_days = completed.where(~F.col("_added")).select(*KEYS, F.date_trunc("day", TS).cast("timestamp_ntz").alias(
        TS)).distinct()
    at_midnight = feats.where((F.year(TS) == year) & (F.hour(TS) == 0)).join(read_days, [*KEYS, TS], "left_semi")
    covs = curation.joined_with_covariates(
        spark, tables_dir, at_midnight.select(*KEYS, TS, F.lit(None).cast("double").alias(
            fe.TARGET)))
    # Where a covariate table has no value, the last one known before the origin stands in.
    known = covs.select(*KEYS, TS, *[F.col(c).alias(f"_{c}") for c in curation.COVARIATE_COLUMNS])
    rows = at_midnight.join(known, [*KEYS, TS]).withColumns(
        {c: F.coalesce(F.col(f"_{c}"), F.col(c)) for c in curation.COVARIATE_COLUMNS})
    forecasts = score_origins(rows.select(*curation.CURATED_COLUMNS, *[
        c for c in feats.columns if c not in curation.CURATED_COLUMNS]), pre, chain)
    actual = curation.curate_grid(completed).select(
        *KEYS, F.col(TS).alias("target_time"), F.col(fe.TARGET).alias("actual"))
    return forecasts.join(actual, [*KEYS, "target_time"], "left").select(
        *KEYS, "origin", "horizon", "target_time", "prediction", "actual")


def _forward_fill(completed: DataFrame) -> DataFrame:
    """Carry each value forward only; leading gaps stay null."""
    values = ["active_losses", *curation.COVARIATE_COLUMNS]
    w = series_window(KEYS, TS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return completed.select(*KEYS, TS, *[F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(w))
                                         .alias(c) for c in values])
