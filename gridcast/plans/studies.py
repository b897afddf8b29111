"""Studies that decide how to forecast: retraining, sources of input data, cost of errors, a simpler model.

The first two fit dozens of chains. All of them follow from the Gram matrices of
stretches of time, which one pass over the rows adds up.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import CATEGORICAL_FLAGS
from gridcast.functions.timefn import ntz
from gridcast.operators import fill, smoothing, splits
from gridcast.operators.least_squares import (LinearChain, TimeGrams, chain_from_gram, mean_and_deviation,
                                              standardise_gram)
from gridcast.operators.preprocess import PreprocessorModel
from gridcast.plans import curation, modeling
from gridcast.plans import features as fe
from gridcast.session import new_work_dir, use_wide_plan_settings
from gridcast.sources.tables import read_table

KEYS, TS, LABELS = fe.KEYS, fe.TS, fe.LABELS
PENALTY = 0.01
FIRST_TEST_MONTH = dt.datetime(2021, 1, 1)
PRICE, SLOPE = 100.0, 10.0


# ---------------------------------------------------------------- retraining

@dataclass
class PeriodModel:
    """Preprocessing and chain of the rows behind a Gram matrix of ``[1, features, labels]``."""
    preprocessor: PreprocessorModel
    chain: LinearChain
    train: np.ndarray
    used: list[int]
    numeric: list[int]

    @staticmethod
    def fit(train: np.ndarray, base: PreprocessorModel, penalty: float) -> "PeriodModel | None":
        """The model of rows that ``base`` has transformed, fitted as if only these rows existed; None without rows."""
        n = train[0, 0]
        if not n:
            return None
        stats, used, numeric, at = [], [0], [], 1
        for name, role, mean, sd, scale, mode, categories in base.stats:
            if role == "numeric":
                own_mean, own_sd = mean_and_deviation(train, at)
                mean, sd = mean + scale * own_mean, scale * own_sd
                stats.append((name, role, mean, sd, sd or 1.0, None, None))
                numeric.append(at)
                used.append(at)
                at += 1
            elif role == "categorical":
                counts = train[0, at:at + len(categories)]
                met = [i for i, c in enumerate(counts) if c > 0.5]
                stats.append((name, role, None, None, None, int(categories[int(np.argmax(counts))]),
                              [categories[i] for i in met]))
                used += [at + i for i in met]
                at += len(categories)
            else:
                stats.append((name, role, mean, sd, scale, mode, categories))
                used.append(at)
                at += 1
        used += range(at, len(train))
        own = PreprocessorModel(stats)
        g = standardise_gram(train, numeric, train)[np.ix_(used, used)]
        return PeriodModel(own, chain_from_gram(g, own.output_columns, LABELS, penalty), train, used, numeric)

    def rmse(self, rows: np.ndarray) -> float | None:
        return self.chain.rmse(standardise_gram(rows, self.numeric, self.train)[np.ix_(self.used, self.used)])


def _month_after(month: dt.datetime) -> dt.datetime:
    return (month + dt.timedelta(days=32)).replace(day=1)


def retraining_scores(supervised: DataFrame, model_dir: str, penalty: float = PENALTY,
                      first_month: dt.datetime = FIRST_TEST_MONTH) -> DataFrame:
    """Errors of each month from ``first_month`` on, by a model refitted for it and by that of the first month.

    A model sees only rows whose labels end before its month. Its preprocessing and
    chain are saved under ``model_dir``, in a folder named for the month.
    """
    spark, reach = supervised.sparkSession, dt.timedelta(hours=fe.N_FORECAST - 1)
    rows = supervised.where(F.col(TS) >= ntz(fe.TRAIN_START))
    months = [dt.datetime(r.y, r.m, 1) for r in rows.where(F.col(TS) >= ntz(first_month)).select(
        F.year(TS).alias("y"), F.month(TS).alias("m")).distinct().orderBy("y", "m").collect()]
    # Numbers are scaled by the rows that every model sees, so that later ones don't even change the rounding.
    everything, early = (fe.fit_preprocessor(r) for r in (rows, rows.where(F.col(TS) < ntz(first_month - reach))))
    base = PreprocessorModel([e if e[1] == "numeric" and e[2] is not None else a
                              for a, e in zip(everything.stats, early.stats)])
    starts = [first_month, *months]
    sums = TimeGrams.of(base.transform(rows, keep=[TS, *LABELS]), [*base.output_columns, *LABELS], TS,
                        [edge for m in starts for edge in (m - reach, m, _month_after(m))])
    once = PeriodModel.fit(sums.between(end=first_month - reach), base, penalty)
    out = []
    for month in months:
        train, test = sums.between(end=month - reach), sums.between(month, _month_after(month))
        model = PeriodModel.fit(train, base, penalty)
        if model:
            model.preprocessor.save(f"{model_dir}/{month:%Y-%m}/preprocessor")
            model.chain.save(f"{model_dir}/{month:%Y-%m}/chain")
        out.append((month.date(), int(round(train[0, 0])), int(round(test[0, 0])),
                    model.rmse(test) if model else None, once.rmse(test) if once else None))
    return spark.createDataFrame(out, "month date, n_train long, n_test long, rmse_retrained double, rmse_once double")


def retraining_backtest(spark: SparkSession, tables_dir: str, penalty: float = PENALTY,
                        model_dir: str | None = None) -> DataFrame:
    """Monthly retraining over the test year against a model trained once before it."""
    work = new_work_dir(spark, "retraining")
    return retraining_scores(fe.stored_supervised_table(spark, tables_dir, work), model_dir or f"{work}/models", penalty)


# ---------------------------------------------------------------- sources of input data

LEFT_OUT = {
    "all": [],
    "no_transfer_capacity": ["ntc_a", "ntc_b", "ntc_c"],
    "no_renewables": ["solar", "wind", "hydro"],
    "no_calendar": [*(c for c in CATEGORICAL_FLAGS if c != "holiday_name"), *fe.CYCLICAL],
    "no_holidays": ["holiday_name"],
    "no_history": fe.LAGS,
}


def _with_temperature(spark: SparkSession, tables_dir: str, curated: DataFrame) -> DataFrame:
    """``curated`` with ``temperature``, a struct so that a meter without any value keeps its rows."""
    known = curation.join_site_temperature(spark, tables_dir).select(*KEYS, TS, "temp_c")
    filled = fill.fill_forward_backward(curated.join(known, [*KEYS, TS], "left"), KEYS, TS, ["temp_c"])
    return filled.select(*curated.columns, F.struct("temp_c").alias("temperature"))


def feature_group_value(spark: SparkSession, tables_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Errors of the chain without each source of input data, and with the temperature added.

    All variants are parts of the same Gram matrices, so the rows are read once for all of them.
    """
    use_wide_plan_settings(spark)
    work = new_work_dir(spark, "feature-groups")
    curation.curated_series(spark, tables_dir).write.parquet(f"{work}/curated")
    curated = _with_temperature(spark, tables_dir, spark.read.parquet(f"{work}/curated"))
    holidays = read_table(spark, tables_dir, "holidays")
    rows = fe.train_test(fe.store_supervised(fe.pack_supervised(curated, holidays, ["temperature"]), work))
    train = rows.where("split = 'train'")
    pre = fe.fit_preprocessor(train)
    usual = train.agg(F.avg("temperature.temp_c")).first()[0] or 0.0
    cuts = splits.fold_cut_points(train, TS, fe.N_SPLITS)
    test_start = fe.TRAIN_END + dt.timedelta(hours=1)
    features = [*pre.output_columns, "temp_c"]
    temperature = F.coalesce("temperature.temp_c", F.lit(usual)).alias("temp_c")
    sums = TimeGrams.of(pre.transform(rows, keep=[TS, *LABELS, temperature]), [*features, *LABELS], TS,
                        [*modeling.fold_edges(cuts), test_start])
    whole = sums.between(end=test_start)

    def part(columns: list[int], start=None, end=None) -> np.ndarray:
        return standardise_gram(sums.between(start, end), [len(features)] if whole[0, 0] else [], whole)[
            np.ix_(columns, columns)]

    sources = {f: s[0] for s in pre.stats for f in PreprocessorModel([s]).output_columns} | {"temp_c": "temp_c"}
    out = []
    for variant, without in [*((v, [*w, "temp_c"]) for v, w in LEFT_OUT.items()), ("with_temperature", [])]:
        names = [f for f in features if sources[f] not in without]
        columns = [0, *(1 + features.index(f) for f in names), *range(len(features) + 1, len(whole))]
        folds = [chain_from_gram(part(columns, end=a), names, LABELS, penalty).rmse(part(columns, a, b or test_start))
                 for _, a, b in cuts]
        final = chain_from_gram(part(columns, end=test_start), names, LABELS, penalty)
        out.append((variant, len(names), float(np.mean(folds)) if folds and None not in folds else None,
                    final.rmse(part(columns, test_start))))
    return spark.createDataFrame(out, "variant string, n_features int, cv_rmse double, rmse double")


# ---------------------------------------------------------------- cost of errors

def balancing_cost(pairs: DataFrame, price: float = PRICE, slope: float = SLOPE) -> DataFrame:
    """Daily cost of ``pairs(forecast, meter_id, target_time, actual, prediction)``, in MWh.

    The errors of all meters in an hour add up to one position, and each further unit of it costs more.
    """
    hourly = pairs.groupBy("forecast", "target_time").agg(
        F.abs(F.sum(F.col("actual") - F.col("prediction"))).alias("position"))
    day = F.to_date("target_time").alias("day")
    cost = price * F.col("position") + slope * F.col("position") ** 2 / 2
    meters = pairs.groupBy("forecast", day).agg(F.countDistinct("meter_id").alias("n_meters"))
    return meters.join(hourly.groupBy("forecast", day).agg(
        F.avg("position").alias("mean_position"), F.max("position").alias("max_position"), F.sum(cost).alias("cost")),
        ["forecast", "day"])


def forecast_error_cost(spark: SparkSession, tables_dir: str, price: float = PRICE, slope: float = SLOPE) -> DataFrame:
    """What balancing the grid costs by day under the one-feature chain and under yesterday's values.

    Only forecasts made at midnight count, so each meter and hour has one.
    """
    p = modeling.prepare(spark, tables_dir)
    chain = modeling.fit_linear_chain_pooled(p.train(), [modeling.ONE_FEATURE])
    midnight = F.hour(TS) == 0
    model = modeling.long_predictions(chain.predict(p.test().where(midnight), keep=[*KEYS, TS, *LABELS]), True)
    naive = modeling.seasonal_naive_pairs(p.supervised.where("split = 'test'").where(midnight)).withColumn(
        "target_time", F.col(TS) + F.make_dt_interval(hours=F.col("horizon")))
    path = f"{p.work}/midnight-pairs"
    columns = [*KEYS, "target_time", "actual", "prediction"]
    model.select(F.lit("chain").alias("forecast"), *columns).unionByName(
        naive.select(F.lit("seasonal_naive").alias("forecast"), *columns)).write.parquet(path)
    return balancing_cost(spark.read.parquet(path), price, slope)


# ---------------------------------------------------------------- a simpler model

def exponential_smoothing_forecast(spark: SparkSession, tables_dir: str,
                                   rates: tuple[float, ...] = smoothing.RATES) -> DataFrame:
    """Errors of seasonal exponential smoothing per meter, over the hours that the other forecasts are scored on."""
    scored = F.col(TS) > ntz(fe.TRAIN_END)
    for c in curation.COVARIATE_COLUMNS:  # rows that lack one are no test rows
        scored = scored & F.col(c).isNotNull()
    curated = curation.curated_series(spark, tables_dir).withColumn("scored", scored)
    return smoothing.smoothing_metrics(curated, "meter_id", TS, fe.TARGET, "scored", fe.TRAIN_END,
                                       fe.N_FORECAST, rates)
