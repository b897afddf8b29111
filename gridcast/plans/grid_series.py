"""The whole grid as one hourly series without a key, from raw readings to day-ahead forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import holiday_calendar
from gridcast.operators import metrics
from gridcast.operators.resample import resample_hourly
from gridcast.plans import curation, modeling
from gridcast.plans import features as fe
from gridcast.session import new_work_dir, use_wide_plan_settings


def curate_grid_series(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write and return the curated series of all readings together, one row per hour."""
    resample_hourly(curation.kept(spark, tables_dir), []).write.mode("overwrite").parquet(f"{out_dir}/_hourly")
    hourly = spark.read.parquet(f"{out_dir}/_hourly")
    curation.grid_before_fill(spark, tables_dir, hourly, keys=[]).write.mode("overwrite").parquet(f"{out_dir}/_completed")
    completed = spark.read.parquet(f"{out_dir}/_completed")
    curation.curate_grid(completed, keys=[]).write.mode("overwrite").parquet(f"{out_dir}/curated")
    return spark.read.parquet(f"{out_dir}/curated")


def forecast_grid_series(spark: SparkSession, tables_dir: str, penalty: float = 0.01,
                         out_dir: str | None = None) -> DataFrame:
    """Forecasts of the grid's energy for 24 hours from every complete hour after the training period.

    Writes ``curated``, ``preprocessor``, ``chain``, ``forecast`` and ``metrics`` under
    ``out_dir`` (default: a fresh folder in the shared checkpoint folder). Holidays come
    from the calendar rules. No step puts the series into a single task.
    """
    use_wide_plan_settings(spark)
    out_dir = out_dir or new_work_dir(spark, "grid-series")
    curated = curate_grid_series(spark, tables_dir, out_dir)
    holidays = holiday_calendar(curated.select(F.year(fe.TS).alias("year")).distinct())
    supervised = fe.add_labels(fe.add_features(curated, holidays, keys=[]), keys=[])
    prepared = modeling.prepare_rows(supervised, out_dir, keys=[])
    chain = modeling.fit_linear_chain_pooled(prepared.train(), prepared.features, penalty)
    prepared.preprocessor.save(f"{out_dir}/preprocessor")
    chain.save(f"{out_dir}/chain")
    modeling.test_forecasts(prepared, chain, True, []).write.mode("overwrite").parquet(f"{out_dir}/forecast")
    forecast = spark.read.parquet(f"{out_dir}/forecast")
    metrics.forecast_metrics(forecast).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return forecast
