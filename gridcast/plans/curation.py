"""Curation jobs: hourly energy, grid repair, covariate joins and fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timefn import hours
from gridcast.operators import fill, grid, joins, resample
from gridcast.sources import readings as rd
from gridcast.sources.tables import read_table

COVARIATE_COLUMNS = ["ntc_a", "ntc_b", "ntc_c", "solar", "wind", "hydro"]
VALUE_COLUMNS = ["active_losses", *COVARIATE_COLUMNS]
KEYS = ["meter_id"]
CURATED_COLUMNS = [*KEYS, "datetime", *VALUE_COLUMNS]
RENEWABLE_SUFFIX = "_mw"


# ---------------------------------------------------------------- inputs

def kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings: each file line once, valid stamp and kWh, ``mwh`` parsed."""
    return rd.kept_readings(read_table(spark, tables_dir, "meter_readings"))


def meter_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.hourly_meter_energy(kept(spark, tables_dir))


def site_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.hourly_site_energy(kept(spark, tables_dir))


def transfer_capacity_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer capacity unique per hour, keeping the first row in file order."""
    tc = read_table(spark, tables_dir, "transfer_capacity", with_file_order=True)
    return joins.keep_first_in_file(tc, ["datetime"]).select("datetime", "ntc_a", "ntc_b", "ntc_c")


def renewables_normalized(spark: SparkSession, tables_dir: str,
                          with_file_order: bool = False) -> DataFrame:
    """Renewables with the literal ``_mw`` suffix stripped from the value columns."""
    rn = read_table(spark, tables_dir, "renewables", with_file_order=with_file_order)
    return joins.strip_suffix(rn, RENEWABLE_SUFFIX, keep=["datetime"])


def renewables_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    rn = renewables_normalized(spark, tables_dir, with_file_order=True)
    return joins.keep_first_in_file(rn, ["datetime"]).select("datetime", "solar", "wind", "hydro")


def temperature_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature unique per station and stamp, keeping the first row in file order."""
    t = read_table(spark, tables_dir, "temperature", with_file_order=True)
    return joins.keep_first_in_file(t, ["station_id", "datetime"])


# ---------------------------------------------------------------- operators on hourly data

def complete_meter_grid(hourly: DataFrame) -> DataFrame:
    return grid.complete_grid(hourly, ["meter_id"], "datetime", "is_added").select(
        "meter_id", "datetime", "active_losses", "n_readings", "is_added")


def filled_meter_grid(hourly: DataFrame) -> DataFrame:
    g = grid.complete_grid(hourly.select("meter_id", "datetime", "active_losses"),
                           ["meter_id"], "datetime", None)
    return fill.fill_forward_backward(g, ["meter_id"], "datetime", ["active_losses"], "filled")


def energy_with_week_lags(hourly: DataFrame) -> DataFrame:
    """Filled hourly totals with their values 1, 24 and 168 hours earlier."""
    f = filled_meter_grid(hourly).select("meter_id", "datetime",
                                         F.col("active_losses").alias("total"))
    w = grid.series_window(["meter_id"], "datetime")
    return f.select("meter_id", "datetime", "total",
                    *[F.lag("total", k).over(w).alias(f"lag_{k}h") for k in (1, 24, 168)])


def joined_with_covariates(spark: SparkSession, tables_dir: str, hourly: DataFrame,
                           dedupe: bool = True, keys: Sequence[str] = KEYS) -> DataFrame:
    """Hourly energy left-joined with transfer capacity and renewables on the hour."""
    if dedupe:
        covs = [transfer_capacity_first(spark, tables_dir), renewables_first(spark, tables_dir)]
    else:
        covs = [read_table(spark, tables_dir, "transfer_capacity"),
                renewables_normalized(spark, tables_dir)]
    return joins.align_series(hourly.select(*keys, "datetime", "active_losses"), covs,
                              ["datetime"]).select(*keys, "datetime", *VALUE_COLUMNS)


def grid_before_fill(spark: SparkSession, tables_dir: str,
                     hourly: DataFrame | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """Joined, de-duplicated table on a complete grid; added hours all null.

    Without ``keys``, ``hourly`` is one series.
    """
    hourly = meter_hours(spark, tables_dir) if hourly is None else hourly
    joined = joined_with_covariates(spark, tables_dir, hourly, keys=keys)
    return grid.complete_grid(joined, keys, "datetime", "_added")


def curate_grid(completed: DataFrame, interpolate: bool = True, keys: Sequence[str] = KEYS) -> DataFrame:
    """Interpolate (series with an added hour only) and carry-fill a completed grid."""
    out = _interpolate_where_added(completed, VALUE_COLUMNS, keys) if interpolate else completed
    filled = fill.fill_forward_backward(out, keys, "datetime", VALUE_COLUMNS)
    return filled.select(*keys, "datetime", *VALUE_COLUMNS)


def _interpolate_where_added(completed: DataFrame, values: list[str], keys: Sequence[str]) -> DataFrame:
    if not keys:
        added = completed.where("_added").head(1)
        return fill.interpolate_quadratic(completed, keys, "datetime", values) if added else completed
    any_added = F.max(F.col("_added").cast("int")).over(Window.partitionBy(*keys)) == 1
    staged = completed.select("*", any_added.alias("_any_added"),
                              *[F.col(c).alias(f"_orig_{c}") for c in values])
    interp = fill.interpolate_quadratic(staged, keys, "datetime", values)
    return interp.select(*keys, "datetime", *[
        F.when(F.col("_any_added"), F.col(c)).otherwise(F.col(f"_orig_{c}")).alias(c)
        for c in values])


def missing_cells(completed: DataFrame) -> DataFrame:
    """Every null value cell of the completed grid, as (meter_id, datetime, column_name)."""
    values = ["active_losses", *COVARIATE_COLUMNS]
    long = completed.unpivot(["meter_id", "datetime"], values, "column_name", "value")
    return long.where(F.col("value").isNull()).select("meter_id", "datetime", "column_name")


def site_curated(site_hourly: DataFrame) -> DataFrame:
    """Complete hourly series per site: carry-filled energy, 0 meters on added hours."""
    g = grid.complete_grid(site_hourly.select("site_id", "datetime", "energy_mwh", "n_meters"),
                           ["site_id"], "datetime", "filled")
    f = fill.fill_forward_backward(g, ["site_id"], "datetime", ["energy_mwh"])
    return f.select("site_id", "datetime", "energy_mwh",
                    F.coalesce(F.col("n_meters"), F.lit(0)).cast("long").alias("n_meters"),
                    "filled")


def shift_hours(df: DataFrame, ts: str, n: int) -> DataFrame:
    return df.withColumn(ts, F.col(ts) + hours(n))


# ---------------------------------------------------------------- jobs (spark, tables_dir)

def hourly_meter_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly MWh per meter with the number of kept lines in the hour."""
    return meter_hours(spark, tables_dir)


def hourly_site_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly MWh per site, summed over its meters (the skewed-key aggregation)."""
    return site_hours(spark, tables_dir)


def hourly_energy_with_week_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled hourly totals per meter with their values 1 h, 24 h and 168 h earlier."""
    return energy_with_week_lags(meter_hours(spark, tables_dir))


def complete_hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's hourly series on a complete grid, added hours all null."""
    return complete_meter_grid(meter_hours(spark, tables_dir))


def fill_forward_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly energy on a complete grid, forward- then backward-filled per meter."""
    return filled_meter_grid(meter_hours(spark, tables_dir))


def interpolate_gaps_quadratic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly energy on a complete grid with gaps filled by local quadratic interpolation."""
    g = grid.complete_grid(meter_hours(spark, tables_dir).select(
        "meter_id", "datetime", "active_losses"), ["meter_id"], "datetime", None)
    return fill.interpolate_quadratic(g, ["meter_id"], "datetime", ["active_losses"])


def missing_meter_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between each meter's first and last hour that have no reading."""
    return grid.missing_timestamps(meter_hours(spark, tables_dir), ["meter_id"], "datetime")


def series_time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last hour per meter with observed and expected hour counts."""
    b = grid.time_bounds(meter_hours(spark, tables_dir), ["meter_id"], "datetime")
    return b.select("meter_id", F.col("first").alias("first_hour"),
                    F.col("last").alias("last_hour"), F.col("n_rows").alias("n_hours"),
                    F.col("expected").alias("expected_hours"))


def dedupe_covariate_hours_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer capacity unique per hour, first row in file order kept."""
    return transfer_capacity_first(spark, tables_dir)


def normalize_renewable_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewables with the ``_mw`` unit suffix stripped from the column names."""
    return renewables_normalized(spark, tables_dir).select("datetime", "solar", "wind", "hydro")


def join_hourly_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly energy left-joined with raw covariates on the hour (repeats multiply rows)."""
    return joined_with_covariates(spark, tables_dir, meter_hours(spark, tables_dir),
                                  dedupe=False)


def join_site_temperature(spark: SparkSession, tables_dir: str,
                          shift: int = 1) -> DataFrame:
    """Hourly energy with the temperature of the meter's site station, stamped one hour later."""
    hourly = meter_hours(spark, tables_dir).select("meter_id", "datetime", "active_losses")
    meters = read_table(spark, tables_dir, "meters").select("meter_id", "site_id")
    sites = read_table(spark, tables_dir, "sites").select("site_id", "station_id")
    stations = joins.checked_broadcast(meters.join(sites, "site_id", "left")
                                       .select("meter_id", "station_id"),
                                       joins.MAX_BROADCAST_ROWS)
    temp = shift_hours(temperature_first(spark, tables_dir).select(
        "station_id", "datetime", "temp_c"), "datetime", -shift)
    with_station = hourly.join(stations, "meter_id", "left")
    return with_station.join(temp, ["station_id", "datetime"], "left").select(
        "meter_id", "datetime", "active_losses", "station_id", "temp_c")


def missing_cells_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every null cell of the joined hourly grid before interpolation or fill."""
    return missing_cells(grid_before_fill(spark, tables_dir))


def site_hourly_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, carry-filled hourly energy series per site."""
    return site_curated(site_hours(spark, tables_dir))


def curated_series(spark: SparkSession, tables_dir: str, interpolate: bool = True) -> DataFrame:
    """The curated table, lazily: one complete, filled hourly row per meter."""
    return curate_grid(grid_before_fill(spark, tables_dir), interpolate)


def curate_meter_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        interpolate: bool = True) -> DataFrame:
    """Curate and write the hourly series with its data-quality reports.

    Writes under ``out_dir`` (default: a fresh folder in the shared checkpoint
    folder) ``duplicate_hours`` (covariate hours before keep-first),
    ``missing_hours``, ``missing_cells`` (before filling) and ``curated``,
    and returns the curated table read back.
    """
    from gridcast.session import new_work_dir
    from gridcast.plans import quality

    out_dir = out_dir or new_work_dir(spark, "curated")
    hourly_path = f"{out_dir}/_hourly"
    meter_hours(spark, tables_dir).write.mode("overwrite").parquet(hourly_path)
    hourly = spark.read.parquet(hourly_path)
    quality.duplicate_covariate_hours(spark, tables_dir).write.mode("overwrite").parquet(
        f"{out_dir}/duplicate_hours")
    grid.missing_timestamps(hourly, ["meter_id"], "datetime").write.mode("overwrite").parquet(
        f"{out_dir}/missing_hours")
    completed_path = f"{out_dir}/_completed"
    grid_before_fill(spark, tables_dir, hourly).write.mode("overwrite").parquet(completed_path)
    completed = spark.read.parquet(completed_path)
    missing_cells(completed).write.mode("overwrite").parquet(f"{out_dir}/missing_cells")
    curate_grid(completed, interpolate).write.mode("overwrite").parquet(f"{out_dir}/curated")
    return spark.read.parquet(f"{out_dir}/curated")


def index_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row index from 0 in time order per meter over the curated series."""
    from gridcast.operators.lags import index_by_time as index

    return index(curated_series(spark, tables_dir).select("meter_id", "datetime"),
                 ["meter_id"], "datetime")
