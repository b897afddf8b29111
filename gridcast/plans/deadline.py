"""What was known at the day-ahead deadline: readings counted by their hour and by their arrival.

Day-ahead forecasts are due at 10:40 local time. The last week before the
deadline holds 168 wall-clock hours, and each hour lies in the weeks of seven
days. A line is known from the first day on whose deadline it arrived before, so
one aggregation by hour, with a sum for each of the seven days, gives every
week's state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timefn import hour_position, interval_hour
from gridcast.operators import joins, metrics
from gridcast.operators.least_squares import fit_linear_chain
from gridcast.operators.preprocess import Preprocessor
from gridcast.plans import curation
from gridcast.plans.features import TRAIN_END, TRAIN_START
from gridcast.session import new_work_dir, use_wide_plan_settings
from gridcast.sources.tables import read_table

WEEK = 168
LAST_HOUR = 9  # the window ends with the hour from 09:00
DAYS = 7


def _last_sunday(year: Column, month: int) -> Column:
    end = F.make_date(year, F.lit(month), F.lit(31))
    return F.date_sub(end, (F.weekday(end) + 1) % 7)


def deadline_utc(day: Column) -> Column:
    """10:40 local time of ``day`` in UTC: 08:40 in summer time, else 09:40."""
    summer = (day >= _last_sunday(F.year(day), 3)) & (day < _last_sunday(F.year(day), 10))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.when(summer, 8).otherwise(9),
                                F.lit(40), F.lit(0))


def week_hours(kept: DataFrame) -> DataFrame:
    """``meter_id, datetime, n, mwh`` of each hour with lines, and its state at seven deadlines.

    ``states`` has a row for each day whose week holds the hour: ``day``, and
    ``n_known`` and ``mwh_known`` of the lines that had arrived.
    """
    hour, arrival = interval_hour("zeitstempel"), F.to_date("received_at")
    first_day = F.date_add(F.to_date("datetime"), F.when(F.hour("datetime") > LAST_HOUR, 1).otherwise(0))
    known_from = F.date_add(arrival, F.when(F.col("received_at") < deadline_utc(arrival), 0).otherwise(1))
    mwh = F.coalesce("mwh", F.lit(0.0))
    lines = kept.select("meter_id", hour.alias("datetime"), mwh.alias("mwh"), known_from.alias("known_from")).select(
        "meter_id", "datetime", "mwh", F.datediff("known_from", first_day).alias("unknown_days"))
    known = [F.col("unknown_days") <= i for i in range(DAYS)]
    hours = lines.groupBy("meter_id", "datetime").agg(
        F.count("*").alias("n"), F.sum("mwh").alias("mwh"),
        *[F.count_if(k).alias(f"n_{i}") for i, k in enumerate(known)],
        *[F.sum(F.when(k, F.col("mwh")).otherwise(0.0)).alias(f"mwh_{i}") for i, k in enumerate(known)])
    states = F.array(*[F.struct(F.date_add(first_day, i).alias("day"), F.col(f"n_{i}").alias("n_known"),
                                F.col(f"mwh_{i}").alias("mwh_known")) for i in range(DAYS)])
    return hours.select("meter_id", "datetime", "n", "mwh", states.alias("states"))


def meter_days(hours: DataFrame) -> DataFrame:
    """Every day from the date of a meter's first hour to that of its last."""
    bounds = hours.groupBy("meter_id").agg(F.to_date(F.min("datetime")).alias("a"), F.to_date(F.max("datetime")).alias("b"))
    return bounds.select("meter_id", F.explode(F.sequence("a", "b")).alias("day"))


def _stored_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'deadline')}/hours"
    week_hours(curation.kept(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def history_known_at_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day, how complete the past week was at the deadline and what came later."""
    hours = _stored_hours(spark, tables_dir)
    n, known = F.col("n"), F.col("n_known")
    weeks = hours.select("meter_id", "datetime", "n", "mwh", F.inline("states")).groupBy("meter_id", "day").agg(
        F.count_if(known == n).alias("n_final"), F.count_if((known > 0) & (known < n)).alias("n_partial"),
        F.count_if(known == 0).alias("n_late"), F.sum("mwh_known").alias("mwh_known"), F.sum("mwh").alias("mwh_final"),
        F.max(F.when(known > 0, F.col("datetime"))).alias("last_known_hour"))
    counts = ["n_final", "n_partial", "n_late"]
    rows = meter_days(hours).join(weeks, ["meter_id", "day"], "left").na.fill(0, [*counts, "mwh_known", "mwh_final"])
    return rows.select("meter_id", "day", *counts, (WEEK - sum(map(F.col, counts))).alias("n_empty"),
                       "mwh_known", "mwh_final", "last_known_hour")


def _by_place(place: Column, value: Column, n: int) -> Column:
    """Array of ``n`` values by their places in a group, null where there is none."""
    found = F.map_from_entries(F.collect_list(F.when(value.isNotNull(), F.struct(place.alias("k"), value.alias("v")))))
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.try_element_at(found, i))


def log_deadline_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per meter and day, the hourly history as known at the deadline and the hours of the next day; written.

    ``history`` has 168 values up to 09:00, ``outcome`` has 24 with all that arrived since.
    """
    hours = _stored_hours(spark, tables_dir)
    start = hour_position(F.col("day").cast("timestamp_ntz")) + LAST_HOUR - WEEK + 1
    history = hours.select("meter_id", "datetime", F.inline("states")).groupBy("meter_id", "day").agg(
        _by_place((hour_position("datetime") - start).cast("int"),
                  F.when(F.col("n_known") > 0, F.col("mwh_known")), WEEK).alias("history"))
    outcome = hours.groupBy("meter_id", F.date_sub(F.to_date("datetime"), 1).alias("day")).agg(
        _by_place(F.hour("datetime"), F.col("mwh"), 24).alias("outcome"))
    nothing = {"history": WEEK, "outcome": 24}
    out_dir = out_dir or new_work_dir(spark, "deadline-log")
    (meter_days(hours).join(history, ["meter_id", "day"], "left").join(outcome, ["meter_id", "day"], "left")
     .select("meter_id", "day", *[F.coalesce(c, F.array_repeat(F.lit(None).cast("double"), k)).alias(c)
                                  for c, k in nothing.items()])
     .write.mode("overwrite").parquet(f"{out_dir}/log"))
    return spark.read.parquet(f"{out_dir}/log")


# ---------------------------------------------------------------- forecasts from what was known

HISTORY = [f"known_{i}" for i in range(WEEK)]
OUTCOME = [f"outcome_{h}" for h in range(24)]


def next_day_rows(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """``meter_id, day, next_day``, the filled history, flags of the next day and its outcome, a column for each value.

    A gap in the history takes the last earlier value, else the first later one. Where nothing was
    known, all of it stays null.
    """
    def run(batches):
        for pdf in batches:
            known = np.array([np.asarray(h, np.float64) for h in pdf["history"]]).reshape(len(pdf), WEEK)
            place = np.where(np.isnan(known), -1, np.arange(WEEK))
            first = np.argmax(place >= 0, axis=1)
            last = np.maximum.accumulate(place, axis=1)
            filled = np.take_along_axis(known, np.where(last >= 0, last, first[:, None]), axis=1)
            later = np.array([np.asarray(o, np.float64) for o in pdf["outcome"]]).reshape(len(pdf), 24)
            yield pd.concat([pdf[["meter_id", "day"]], pd.DataFrame(filled, pdf.index, HISTORY),
                             pd.DataFrame(later, pdf.index, OUTCOME)], axis=1)

    values = ", ".join(f"{c} double" for c in (*HISTORY, *OUTCOME))
    rows = log.select("meter_id", "day", "history", "outcome").mapInPandas(run, f"meter_id long, day date, {values}")
    rows = rows.withColumn("next_day", F.date_add("day", 1))
    rows = joins.flag_holidays(rows, joins.national_holiday_dates(holidays), "next_day", out="holiday")
    return rows.withColumn("weekend", (F.weekday("next_day") >= 5).cast("int"))


def forecast_next_day(rows: DataFrame, penalty: float, out_dir: str) -> DataFrame:
    """Fit a chain on the training days of ``next_day_rows``, forecast all later days, and write everything.

    ``out_dir`` gets ``preprocessor``, ``chain``, ``forecast`` and ``metrics``.
    """
    known = F.col(HISTORY[0]).isNotNull()
    train = rows.where(known & F.col("next_day").between(F.lit(TRAIN_START.date()), F.lit(TRAIN_END.date()))).na.drop(
        "any", subset=OUTCOME)
    pre = Preprocessor([*HISTORY, "weekend", "holiday"], []).fit(train)
    pre.save(f"{out_dir}/preprocessor")
    chain = fit_linear_chain(pre.transform(train, keep=OUTCOME), pre.output_columns, OUTCOME, penalty)
    chain.save(f"{out_dir}/chain")
    later = rows.where(F.col("next_day") > F.lit(TRAIN_END.date()))
    scored = chain.predict(pre.transform(later, keep=["meter_id", "day", *OUTCOME]), keep=["meter_id", "day", *OUTCOME])
    pairs = metrics.flatten_horizons(scored, ["meter_id"], "day", OUTCOME, [f"prediction_{h}" for h in range(24)], False)
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    pairs.select("meter_id", "day", (midnight + F.make_dt_interval(hours=F.col("horizon"))).alias("target_time"),
                 *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("prediction", "actual")]) \
        .write.mode("overwrite").parquet(f"{out_dir}/forecast")
    forecast = rows.sparkSession.read.parquet(f"{out_dir}/forecast")
    metrics.forecast_metrics(forecast.na.drop("any", subset=["prediction", "actual"])).write.mode("overwrite") \
        .parquet(f"{out_dir}/metrics")
    return forecast


def forecast_next_day_at_deadline(spark: SparkSession, tables_dir: str, penalty: float = 0.01,
                                  out_dir: str | None = None) -> DataFrame:
    """Forecasts of every hour of the next day per meter, from only what had arrived at the deadline."""
    use_wide_plan_settings(spark)
    out_dir = out_dir or new_work_dir(spark, "deadline-forecast")
    rows = next_day_rows(log_deadline_features(spark, tables_dir), read_table(spark, tables_dir, "holidays"))
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    return forecast_next_day(spark.read.parquet(f"{out_dir}/rows"), penalty, out_dir)
