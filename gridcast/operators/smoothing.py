"""Seasonal exponential smoothing of hourly series, one series to a task at a time.

A series has a level and a season of 168 hours. Each new hour moves both by a
share of its error, and the shares are chosen for each series by its errors up
to a given time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timefn import ntz
from gridcast.operators.metrics import EPSILON

SEASON = 168
RATES = (0.05, 0.2, 0.5)


def smooth(values: Sequence[float], alpha: float, gamma: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Errors, levels before each hour and seasons, all but the first from hour 168 on.

    ``seasons[t]`` is the season of hour ``t`` after it was seen, from the first
    hour on. ``levels[i]`` and ``errors[i]`` belong to hour ``168 + i``.
    """
    level = sum(values[:SEASON]) / SEASON
    seasons = [v - level for v in values[:SEASON]]
    errors, levels = [], []
    for t in range(SEASON, len(values)):
        season = seasons[t - SEASON]
        error = values[t] - level - season
        errors.append(error)
        levels.append(level)
        seasons.append(season + gamma * error)
        level += alpha * error
    return np.array(errors), np.array(levels), np.array(seasons)


def choose_rates(values: Sequence[float], n_known: int, rates: Sequence[float] = RATES) -> tuple[float, float]:
    """``alpha, gamma`` with the least mean squared error over the first ``n_known`` hours.

    Ties, and series too short for any error, go to the smaller alpha, then gamma.
    """
    pairs = [(a, g) for a in sorted(rates) for g in sorted(rates)]
    known = list(values[:n_known])
    if len(known) <= SEASON:
        return pairs[0]
    return min(pairs, key=lambda pair: float(np.mean(smooth(known, *pair)[0] ** 2)))


def smoothing_metrics(series: DataFrame, key: str, ts: str, value: str, scored: str, known_until: dt.datetime,
                      horizons: int = 24, rates: Sequence[float] = RATES) -> DataFrame:
    """One row per series: ``key, alpha, gamma, n_pairs, rmse, mae, r2, mape``.

    Every hour flagged by ``scored`` with a full season before it and ``horizons`` known hours from it on is an
    origin, and each of those hours is forecast there. Rates are chosen on hours up to
    ``known_until``. Null values are left out. A series without origins has no pairs
    and null metrics. ``series`` has one row per hour without gaps, so a task holds the
    hours of one series, whose number time alone bounds.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        y, n = rows["y"].tolist(), len(rows)
        alpha, gamma = choose_rates(y, int(rows["known"].sum()), rates)
        at = np.flatnonzero(rows["scored"].to_numpy())
        at = at[(at >= SEASON) & (at + horizons <= n)]
        found = [None] * 4
        if len(at):
            _, levels, seasons = smooth(y, alpha, gamma)
            hours = at[:, None] + np.arange(horizons)
            actual = np.array(y)[hours]
            e = actual - levels[at - SEASON][:, None] - seasons[hours - SEASON]
            mse, var = np.mean(e ** 2), np.var(actual) if actual.min() < actual.max() else 0.0
            r2 = 1 - mse / var if var > 0 else float(mse == 0)
            found = [np.sqrt(mse), np.mean(np.abs(e)), r2, np.mean(np.abs(e) / np.maximum(np.abs(actual), EPSILON))]
        return pd.DataFrame([[rows["key"].iloc[0], alpha, gamma, len(at) * horizons, *found]], columns=names)

    names = [key, "alpha", "gamma", "n_pairs", "rmse", "mae", "r2", "mape"]
    rows = series.where(F.col(value).isNotNull()).select(
        F.col(key).alias("key"), F.col(ts).alias("ts"), F.col(value).alias("y"),
        (F.col(ts) <= ntz(known_until)).alias("known"), F.col(scored).alias("scored"))
    return rows.groupBy("key").applyInPandas(
        run, f"{key} {series.schema[key].dataType.simpleString()}, alpha double, gamma double, n_pairs long, "
             "rmse double, mae double, r2 double, mape double")
