"""Batch-by-batch ingestion jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import new_work_dir
from gridcast.sources.tables import read_table
from gridcast.streaming.incremental import ingest_in_batches


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, stop_after: int = 2,
                             months_per_batch: int = 3) -> DataFrame:
    """Ingest in arrival batches with a stop inside a batch, resume, return the clean table.

    The first run stops after ``stop_after`` batches with the last one
    uncommitted; the second run redoes it and finishes. The result equals a
    single full ingest.
    """
    readings = read_table(spark, tables_dir, "meter_readings")
    state = new_work_dir(spark, "ingest-state")
    ingest_in_batches(spark, readings, state, months_per_batch, stop_after, stop_inside=True)
    ingest = ingest_in_batches(spark, readings, state, months_per_batch)
    return ingest.clean()


def upsert_late_readings(spark: SparkSession, tables_dir: str,
                         months_per_batch: int = 3) -> DataFrame:
    """Hourly energy merged batch by batch of arrival, with a second run over the same input.

    The second run meets only known lines and changes nothing, so the result
    equals the hourly sums over the whole input.
    """
    readings = read_table(spark, tables_dir, "meter_readings")
    state = new_work_dir(spark, "upsert-state")
    ingest_in_batches(spark, readings, state, months_per_batch)
    ingest = ingest_in_batches(spark, readings, state, months_per_batch)
    return ingest.hourly().select("meter_id", "datetime", "active_losses", "n_readings")
