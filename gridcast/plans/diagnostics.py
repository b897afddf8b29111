"""Reports on the model's surroundings: drift of its features, and errors by what it does not use."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timefn import ntz
from gridcast.operators import joins
from gridcast.plans import analytics, curation, modeling
from gridcast.plans import features as fe
from gridcast.session import checked_broadcast, new_work_dir
from gridcast.sources.tables import read_table

COMPARISONS = {"training_holdout": ("training", "holdout"), "holdout_next_day": ("holdout", "next_day")}
BAND = 5  # °C


def _summaries(values: DataFrame) -> dict:
    """Count, means, population deviations, minima and maxima of ``values(part, v)`` in one pass."""
    rows = values.groupBy("part").agg(Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        array_to_vector("v")).alias("s")).collect()
    out = {}
    for r in rows:
        n, low, high = r.s["count"], r.s["min"].toArray(), r.s["max"].toArray()
        sd = [0.0 if a == b else math.sqrt(v * (n - 1) / n) for a, b, v in zip(low, high, r.s["variance"].toArray())]
        out[r.part] = (n, r.s["mean"].toArray().tolist(), sd, low.tolist(), high.tolist())
    return out


def compare_groups(values: DataFrame, names: list[str], comparisons: dict[str, tuple[str, str]]) -> DataFrame:
    """How columns differ between groups of rows, for ``values(part, v)`` with an array of all columns in ``v``.

    One row per comparison and column. The first pass summarises every group, and the
    second counts the rows outside the range of the group they are compared with.
    """
    found = _summaries(values)
    outside = {}
    for base, other in comparisons.values():
        if base in found and other in found:
            low, high = (F.array(*map(F.lit, found[base][i])) for i in (3, 4))
            beyond = F.zip_with(F.arrays_zip(low.alias("low"), high.alias("high")), "v", lambda r, x: (
                (x < r["low"]) | (x > r["high"])).cast("double"))
            share = values.where(F.col("part") == other).select(array_to_vector(beyond).alias("v"))
            outside[base, other] = share.agg(Summarizer.mean(F.col("v")).alias("v")).first().v.toArray().tolist()
    rows = []
    for comparison, (base, other) in comparisons.items():
        n_base, mean_base, sd, low, high = found.get(base, (0, *[[None] * len(names)] * 4))
        n_other, mean_other, *_ = found.get(other, (0, [None] * len(names)))
        for i, name in enumerate(names):
            shift = (mean_other[i] - mean_base[i]) / sd[i] if n_base and n_other and low[i] != high[i] else None
            rows.append((comparison, name, n_base, n_other, mean_base[i], mean_other[i], sd[i], shift,
                         outside[base, other][i] if (base, other) in outside else None))
    return values.sparkSession.createDataFrame(
        rows, "comparison string, column_name string, n_base long, n_other long, mean_base double, "
              "mean_other double, sd_base double, shift double, outside double")


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's distribution in training against holdout rows, and in holdout against the latest day."""
    supervised = fe.supervised_table(spark, tables_dir)
    names = [c for c in supervised.columns if c not in (*fe.KEYS, fe.TS, fe.TARGET, *fe.LABELS)]
    path = f"{new_work_dir(spark, 'drift')}/features"
    supervised.select(fe.TS, F.array(*[F.col(c).cast("double") for c in names]).alias("v")).write.parquet(path)
    rows = spark.read.parquet(path)
    later = F.col(fe.TS) > ntz(fe.TRAIN_END)
    last_day = rows.where(later).agg(F.max(F.to_date(fe.TS))).first()[0]
    part = (F.when(~later, "training").when(F.to_date(fe.TS) == F.lit(last_day), "next_day").otherwise("holdout"))
    return compare_groups(rows.select(part.alias("part"), "v"), names, COMPARISONS)


def error_patterns(pairs: DataFrame, attributes: list[str]) -> DataFrame:
    """Errors of ``pairs(actual, prediction, attributes)`` by the values of each attribute.

    The pairs are summed once by all attributes together, and each attribute adds up those sums.
    """
    e = F.col("prediction") - F.col("actual")
    sums = {"n_pairs": F.count("*"), "e": F.sum(e), "ae": F.sum(F.abs(e)), "se": F.sum(e * e)}
    path = f"{new_work_dir(pairs.sparkSession, 'error-patterns')}/sums"
    pairs.groupBy(*attributes).agg(*[s.alias(c) for c, s in sums.items()]).write.parquet(path)
    joint = pairs.sparkSession.read.parquet(path)
    overall = joint.agg(F.sqrt(F.sum("se") / F.sum("n_pairs"))).first()[0]
    every = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a).cast("string"), F.lit("unknown")).alias("value"))
        for a in attributes])
    by_value = joint.select(F.inline(every), *sums).groupBy("attribute", "value").agg(*[F.sum(c).alias(c) for c in sums])
    rmse = F.sqrt(F.col("se") / F.col("n_pairs"))
    return by_value.select(
        "attribute", "value", "n_pairs", (F.col("e") / F.col("n_pairs")).alias("bias"),
        (F.col("ae") / F.col("n_pairs")).alias("mae"), rmse.alias("rmse"),
        (rmse / F.lit(overall or None).cast("double")).alias("relative_rmse"))


def forecast_error_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the one-feature chain by meter kind, grid level, canton, regional holiday and temperature."""
    pairs = modeling.flatten_horizon_pairs(spark, tables_dir)
    meters = read_table(spark, tables_dir, "meters").select(
        "meter_id", "site_id", F.lower(F.trim(F.col("kind"), F.lit(analytics.BLANKS))).alias("kind"))
    sites = read_table(spark, tables_dir, "sites").select("site_id", "grid_level", "canton", "station_id")
    holidays = read_table(spark, tables_dir, "holidays").where("canton IS NOT NULL").select(
        "canton", F.col("holiday_date").alias("_day"), F.lit("yes").alias("_holiday")).distinct()
    temperature = curation.temperature_first(spark, tables_dir).select(
        "station_id", (F.col("datetime") - F.expr("INTERVAL 1 HOUR")).alias("target_time"),
        (F.floor(F.col("temp_c") / BAND) * BAND).alias("temperature"))

    def small(df: DataFrame) -> DataFrame:
        return checked_broadcast(df, joins.MAX_BROADCAST_ROWS)

    described = (pairs.join(small(meters.join(sites, "site_id", "left")), "meter_id", "left")
                 .withColumn("_day", F.to_date("target_time")).join(small(holidays), ["canton", "_day"], "left")
                 .join(small(temperature), ["station_id", "target_time"], "left")
                 .withColumn("regional_holiday", F.coalesce("_holiday", F.lit("no"))))
    return error_patterns(described, ["kind", "grid_level", "canton", "regional_holiday", "temperature"])
