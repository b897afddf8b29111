"""Ingestion of raw meter readings: file-line de-duplication, validation, quarantine.

A file line is ``(source_file, line_no)``. Exports are loaded more than once,
so the same line can arrive again with a later ``received_at``; each line
counts once, as its earliest arrival. Lines with a null stamp or a malformed
kWh cell go to a quarantine table with a reason, all others to the clean
table with ``mwh = kWh / 1000``. Every distinct line lands in exactly one of
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.kwh import STATUS_BAD, kwh_status, kwh_to_mwh, trimmed

LINE_KEY = ["source_file", "line_no"]
STRETCH_BITS = 12  # 4,096 lines of a file are shuffled together
RAW_COLUMNS = ["meter_id", "site_id", "zeitstempel", "kwh", "source_file", "line_no",
               "received_at"]
CLEAN_COLUMNS = ["meter_id", "site_id", "zeitstempel", "mwh", "source_file", "line_no",
                 "received_at"]
QUARANTINE_COLUMNS = RAW_COLUMNS + ["reason"]

REASON_NULL_TS = "null_timestamp"
REASON_BAD_NUMBER = "bad_number"


def parse_kwh_to_mwh(readings: DataFrame) -> DataFrame:
    """Every input row with its parsed MWh and a status: ok, missing or bad_number."""
    return readings.select("meter_id", "source_file", "line_no", "kwh",
                           kwh_to_mwh(F.col("kwh")).alias("mwh"),
                           kwh_status(F.col("kwh")).alias("status"))


def first_arrivals(readings: DataFrame) -> DataFrame:
    """One row per file line: the copy with the earliest ``received_at``.

    Stretches of lines of a file stay together in the shuffle. Neighbouring lines
    compress well, and a later sum by hour finds most readings of an hour in the
    same task. Copies with the same ``received_at`` are identical, so the minimum
    is well defined.
    """
    payload = F.struct("received_at", "meter_id", "site_id", "zeitstempel", "kwh")
    stretch = F.shiftright("line_no", STRETCH_BITS)
    first = (readings.withColumn("_stretch", stretch).repartition("source_file", "_stretch")
             .groupBy("source_file", "_stretch", "line_no").agg(F.min(payload).alias("_first")))
    return first.select(*[F.col(f"_first.{c}").alias(c) if c not in LINE_KEY else F.col(c)
                          for c in RAW_COLUMNS])


def classify(lines: DataFrame) -> DataFrame:
    """Attach ``reason`` (null for clean lines) and ``mwh`` to de-duplicated lines."""
    reason = (F.when(F.col("zeitstempel").isNull(), F.lit(REASON_NULL_TS))
              .when(kwh_status(F.col("kwh")) == STATUS_BAD, F.lit(REASON_BAD_NUMBER)))
    return lines.select(*RAW_COLUMNS, kwh_to_mwh(F.col("kwh")).alias("mwh"),
                        reason.alias("reason"))


def split_clean(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    clean = classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return clean, quarantine


def ingest(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean and quarantine tables of raw readings (lazy; see ``write_ingest``)."""
    return split_clean(classify(first_arrivals(readings)))


def kept_readings(readings: DataFrame) -> DataFrame:
    """The clean readings: each file line once, valid stamp, ``mwh`` parsed."""
    return ingest(readings)[0]


def write_ingest(readings: DataFrame, out_dir: str) -> tuple[str, str]:
    """Ingest and write the clean and quarantine tables under ``out_dir/lines``.

    One write partitioned by outcome produces both tables, so the
    de-duplicating shuffle and the classification run once. Returns the
    folders of the clean and the quarantine table.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (classify(first_arrivals(readings)).withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/lines"))
    return f"{out_dir}/lines/outcome=clean", f"{out_dir}/lines/outcome=quarantine"


def read_clean(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def read_quarantine(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines per source file and reason, with the first line's cell as example."""
    first = F.min(F.struct("line_no", trimmed(F.col("kwh")).alias("t")))
    return (quarantine.groupBy("source_file", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line"),
                 F.max("line_no").alias("last_line"), first.alias("_f"))
            .select("source_file", "reason", "n_lines", "first_line", "last_line",
                    F.col("_f.t").alias("example")))
