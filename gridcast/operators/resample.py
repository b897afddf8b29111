"""Resampling of interval readings into hourly totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timefn import interval_hour


def resample_hourly(readings: DataFrame, keys: Sequence[str], stamp: str = "zeitstempel",
                    value: str = "mwh", shift_minutes: int = 15, out_ts: str = "datetime",
                    out_value: str = "active_losses", count_col: str | None = "n_readings",
                    extra_aggs: Sequence = ()) -> DataFrame:
    """Sum interval values per key and hour of ``stamp − shift`` (wall clock).

    Hours with no rows are absent. A missing value adds 0, so an hour whose
    values are all missing sums to 0, not null. Null stamps are dropped. The
    aggregation is partial on the map side, so a hot key is pre-aggregated
    before the shuffle.
    """
    hour = interval_hour(F.col(stamp), shift_minutes).alias(out_ts)
    aggs = [F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias(out_value)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs.extend(extra_aggs)
    return (readings.where(F.col(stamp).isNotNull())
            .groupBy(*keys, hour).agg(*aggs))


def hourly_meter_energy(kept: DataFrame) -> DataFrame:
    """Hourly MWh per meter from kept readings, with the number of lines per hour."""
    return resample_hourly(kept, ["meter_id"]).select(
        "meter_id", "datetime", "active_losses", "n_readings")


def hourly_site_energy(kept: DataFrame) -> DataFrame:
    """Hourly MWh per site (site of the reading), with distinct meters and lines."""
    return resample_hourly(kept, ["site_id"], out_value="energy_mwh",
                           extra_aggs=[F.count_distinct("meter_id").alias("n_meters")]).select(
        "site_id", "datetime", "energy_mwh", "n_meters", "n_readings")
