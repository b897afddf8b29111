"""Structured Streaming over landed reading files.

Readings land as Parquet files in a folder, in arrival order. The stream
reads them with the fixed schema, one file per micro-batch, and hands each
micro-batch to ``IncrementalIngest.apply`` through ``foreachBatch``. The
stream's checkpoint records consumed files; the ingest's own commit markers
make a re-delivered micro-batch a no-op, so a restart neither loses nor
doubles lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timefn import hours_between
from gridcast.sources.tables import SCHEMAS
from gridcast.streaming.incremental import IncrementalIngest

# Delay after which a reading counts as late.
LATE_AFTER_HOURS = 24.0


def readings_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["meter_readings"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))


def run_ingest_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                      checkpoint_dir: str, files_per_trigger: int = 1) -> IncrementalIngest:
    """Consume every landed file so far into ``state_dir`` and stop (restartable)."""
    ingest = IncrementalIngest(spark, state_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest.apply(batch, batch_id)

    query = (readings_stream(spark, landing_dir, files_per_trigger).writeStream
             .foreachBatch(each).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ingest


def deduplicated_lines(ingest: IncrementalIngest) -> DataFrame:
    """Each file line once, at its first arrival, with all raw columns."""
    return ingest.lines().select("meter_id", "site_id", "zeitstempel", "kwh", "source_file",
                                 "line_no", "received_at")


def hourly_energy(ingest: IncrementalIngest) -> DataFrame:
    return ingest.hourly().select("meter_id", "datetime", "active_losses", "n_readings",
                                  "last_received")


def late_arrivals(ingest: IncrementalIngest, late_after: float = LATE_AFTER_HOURS) -> DataFrame:
    """Lines delivered more than ``late_after`` hours after their stamp, per meter and arrival day."""
    delay = hours_between("zeitstempel", "received_at")
    lines = ingest.lines().where(F.col("zeitstempel").isNotNull()).withColumn("_delay", delay)
    return (lines.where(F.col("_delay") > late_after)
            .groupBy("meter_id", F.to_date("received_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("n_late"), F.max("_delay").alias("max_delay_hours")))
