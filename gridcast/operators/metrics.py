"""Forecast pairs and error metrics.

With ``e = actual − prediction`` pooled over the rows of a group:
``rmse = sqrt(mean(e²))``, ``mae = mean(|e|)``,
``r2 = 1 − mean(e²) / var_pop(actual)`` (1 for a perfect fit of constant
actuals, else 0 when the actuals are constant), and
``mape = mean(|e| / max(|actual|, ε))`` with ε the double machine epsilon,
a fraction that stays finite for zero actuals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timefn import hours

EPSILON = 2.220446049250313e-16


def flatten_horizons(df: DataFrame, keys: Sequence[str], ts: str, actuals: Sequence[str],
                     predictions: Sequence[str], with_target_time: bool = True) -> DataFrame:
    """One row per (row, horizon) with actual and prediction, from aligned wide columns."""
    pairs = F.array(*[F.struct(F.lit(h).cast("int").alias("horizon"),
                               F.col(a).cast("double").alias("actual"),
                               F.col(p).cast("double").alias("prediction"))
                      for h, (a, p) in enumerate(zip(actuals, predictions))])
    long = df.select(*keys, ts, F.inline(pairs))
    cols = [*keys, ts, "horizon"]
    if with_target_time:
        long = long.withColumn("target_time", F.col(ts) + F.make_dt_interval(
            hours=F.col("horizon")))
        cols.append("target_time")
    return long.select(*cols, "actual", "prediction")


def metric_aggs(actual: str = "actual", prediction: str = "prediction") -> list[Column]:
    e = F.col(actual) - F.col(prediction)
    return [F.count(F.lit(1)).alias("n_pairs"), F.avg(e * e).alias("_mse"),
            F.avg(F.abs(e)).alias("mae"), F.var_pop(actual).alias("_var"),
            F.avg(F.abs(e) / F.greatest(F.abs(F.col(actual)), F.lit(EPSILON))).alias("mape")]


def finish_metrics(agg: DataFrame, by: Sequence[str] = (), with_count: bool = True) -> DataFrame:
    r2 = (F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
          .when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    cols = [*by, *(["n_pairs"] if with_count else []), F.sqrt("_mse").alias("rmse"), "mae",
            r2.alias("r2"), "mape"]
    return agg.select(*cols)


def forecast_metrics(pairs: DataFrame, by: Sequence[str] = (), with_count: bool = False,
                     actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE, R² and MAPE pooled over all pairs of each group in ``by``."""
    grouped = pairs.groupBy(*by) if by else pairs.groupBy()
    return finish_metrics(grouped.agg(*metric_aggs(actual, prediction)), by, with_count)


def shift(ts: str, h: int) -> Column:
    return F.col(ts) + hours(h)
