"""Data-quality reports over raw readings, the meter registry and covariates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.kwh import STATUS_BAD, STATUS_MISSING, kwh_status, trimmed
from gridcast.functions.timefn import hour_position, interval_hour, ntz, quarter_position
from gridcast.operators import grid, joins
from gridcast.plans.curation import renewables_normalized
from gridcast.session import checked_broadcast
from gridcast.sources import readings as rd
from gridcast.sources.tables import read_table

# Hourly span the covariate tables are expected to cover (wall clock, both ends included).
COVARIATE_SPAN = (_dt.datetime(2019, 1, 1, 0, 0), _dt.datetime(2021, 12, 31, 23, 0))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw file line once (earliest arrival), null stamps dropped."""
    first = rd.first_arrivals(read_table(spark, tables_dir, "meter_readings"))
    return first.where(F.col("zeitstempel").isNotNull())


def irregular_reading_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter hours whose number of file lines is not exactly four."""
    return (lines(spark, tables_dir)
            .groupBy("meter_id", interval_hour(F.col("zeitstempel")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("zeitstempel").alias("n_stamps"))
            .where(F.col("n_lines") != 4))


def meter_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter expected versus present quarter-hours, missing and bad cells."""
    status = kwh_status(F.col("kwh"))
    agg = (lines(spark, tables_dir).groupBy("meter_id")
           .agg(F.min("zeitstempel").alias("first_stamp"), F.max("zeitstempel").alias("last_stamp"),
                F.count_distinct("zeitstempel").alias("n_stamps"),
                F.sum((status == STATUS_MISSING).cast("long")).alias("n_missing"),
                F.sum((status == STATUS_BAD).cast("long")).alias("n_bad")))
    expected = (quarter_position("last_stamp") - quarter_position("first_stamp") + 1).cast("long")
    return agg.select("meter_id", "first_stamp", "last_stamp", expected.alias("expected"),
                      "n_stamps", "n_missing", "n_bad",
                      (F.col("n_stamps") / expected).alias("coverage"))


def duplicate_reading_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter stamps carried by two or more distinct file lines."""
    t = trimmed(F.col("kwh"))
    return (lines(spark, tables_dir).groupBy("meter_id", "zeitstempel")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 (F.count_distinct(t) + F.max(t.isNull().cast("long"))).alias("n_values"))
            .where("n_lines >= 2"))


def _covariate_tables(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, bool]]:
    tc = read_table(spark, tables_dir, "transfer_capacity")
    rn = renewables_normalized(spark, tables_dir)
    temp = read_table(spark, tables_dir, "temperature")
    return [("transfer_capacity", tc, False), ("renewables", rn, False), ("temperature", temp, True)]


def duplicate_covariate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours occurring more than once per covariate table (and station)."""
    parts = []
    for name, df, by_station in _covariate_tables(spark, tables_dir):
        keys = ["station_id"] if by_station else []
        d = grid.duplicate_timestamps(df, keys, "datetime")
        station = F.col("station_id") if by_station else F.lit(None).cast("long")
        parts.append(d.select(F.lit(name).alias("table_name"), station.alias("station_id"),
                              "datetime", "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def covariate_gap_report(spark: SparkSession, tables_dir: str,
                         span: tuple[_dt.datetime, _dt.datetime] = COVARIATE_SPAN) -> DataFrame:
    """Per covariate column: span hours missing, hours whose rows are all null, longest gap."""
    start, end = (ntz(t) for t in span)
    longs = []
    for name, df, by_station in _covariate_tables(spark, tables_dir):
        values = [c for c in df.columns if c not in ("datetime", "station_id")]
        station = F.col("station_id") if by_station else F.lit(None).cast("long")
        base = df.select(F.lit(name).alias("table_name"), station.alias("station_id"),
                         "datetime", *values).where(F.col("datetime").between(start, end))
        longs.append(base.unpivot(["table_name", "station_id", "datetime"], values,
                                  "column_name", "value"))
    cells = longs[0]
    for part in longs[1:]:
        cells = cells.unionByName(part)
    series = ["table_name", "station_id", "column_name"]
    per_hour = (cells.groupBy(*series, "datetime")
                .agg(F.max(F.col("value").isNotNull().cast("int")).alias("_known")))
    bounds = per_hour.select(*series).distinct().select(*series, start.alias("first"),
                                                        end.alias("last"))
    # The station key may be null; a surrogate keeps the spine join an equi-join.
    sk = F.coalesce(F.col("station_id"), F.lit(-1)).alias("_sk")
    spine = grid.time_spine(bounds, series, "first", "last", "datetime").select("*", sk)
    hours_ = per_hour.select("table_name", "column_name", "datetime", "_known", sk)
    full = spine.join(hours_, ["table_name", "_sk", "column_name", "datetime"], "left")
    bad = F.coalesce(F.col("_known"), F.lit(0)) == 0
    keys = ["table_name", "_sk", "column_name"]
    flagged = full.select(*keys, "station_id", "datetime",
                          F.col("_known").isNull().alias("_missing"),
                          (F.col("_known") == 0).alias("_null"), bad.alias("_bad"))
    runs = (flagged.where("_bad")
            .withColumn("_grp", hour_position("datetime") - F.row_number().over(
                Window.partitionBy(*keys).orderBy("datetime")))
            .groupBy(*keys, "_grp").count()
            .groupBy(*keys).agg(F.max("count").alias("longest_gap")))
    summary = flagged.groupBy(*keys).agg(
        F.first("station_id", ignorenulls=True).alias("station_id"),
        F.sum(F.col("_missing").cast("long")).alias("missing_hours"),
        F.sum(F.coalesce(F.col("_null"), F.lit(False)).cast("long")).alias("null_cells"))
    return summary.join(runs, keys, "left").select(
        *series, "missing_hours", "null_cells",
        F.coalesce(F.col("longest_gap"), F.lit(0)).cast("long").alias("longest_gap"))


def meter_registry_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of unknown meters, wrong sites, or stamps outside the installed period."""
    meters = read_table(spark, tables_dir, "meters").select(
        "meter_id", F.col("site_id").alias("_msite"), "installed_on", "removed_on",
        F.lit(True).alias("_known"))
    ln = lines(spark, tables_dir).select("meter_id", "site_id", "zeitstempel")
    j = ln.join(checked_broadcast(meters, joins.MAX_BROADCAST_ROWS), "meter_id", "left")
    day = F.to_date("zeitstempel")
    issues = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_meter")),
        F.when(F.col("_known") & ~F.col("site_id").eqNullSafe(F.col("_msite")),
               F.lit("site_mismatch")),
        F.when(day < F.col("installed_on"), F.lit("before_install")),
        F.when(F.col("removed_on").isNotNull() & (day > F.col("removed_on")),
               F.lit("after_removal"))))
    return (j.select("meter_id", "zeitstempel", F.explode(issues).alias("issue"))
            .groupBy("meter_id", "issue")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("zeitstempel").alias("first_stamp"),
                 F.max("zeitstempel").alias("last_stamp")))
