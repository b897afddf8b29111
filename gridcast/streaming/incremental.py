"""Exactly-once, restartable merging of reading batches into line and hourly tables.

State lives in a folder on shared storage with three parts:

``lines/_batch=N/_part=K``
    the file lines that batch N brought, each with its parsed MWh and quarantine
    reason (null for clean lines), by a hash of the source file;
``hourly/v=N/_month=M``
    the hourly energy of the months that batch N changed;
``commits``
    a table with a row for each complete batch, added last: the months it
    changed and the latest arrival time that it covered.

A batch is applied at most once: an already committed batch is skipped, and
an uncommitted one (a stop inside it) is redone from scratch, overwriting
its own partial outputs. Of a line that arrives more than once, the copy with the
earliest arrival counts, in whatever order the copies come. A later copy changes
nothing; an earlier one replaces the line, and its hours are summed anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.timefn import interval_hour, ntz
from gridcast.operators.joins import MAX_BROADCAST_ROWS
from gridcast.session import checked_broadcast
from gridcast.sources import readings as rd
from gridcast.sources.tables import SCHEMAS

COMMITS = "batch_id long, upto timestamp_ntz, months array<int>"
HOURLY_KEY = ["meter_id", "datetime"]
N_PARTS = 64
HOURLY = ("meter_id long, datetime timestamp_ntz, active_losses double, n_readings long, last_received timestamp_ntz, "
          "v long, _month int")
LINES = T.StructType([SCHEMAS["meter_readings"][c] for c in rd.RAW_COLUMNS] + [
    T.StructField("mwh", T.DoubleType()), T.StructField("reason", T.StringType()),
    T.StructField("replaces", T.TimestampNTZType()), T.StructField("_batch", T.LongType()),
    T.StructField("_part", T.IntegerType())])


def arrival_batches(readings: DataFrame, months_per_batch: int = 3) -> DataFrame:
    """Number batches of readings by arrival: ``months_per_batch`` months of ``received_at`` each."""
    months = F.year("received_at") * 12 + F.month("received_at") - 1
    return readings.withColumn("_arrival_batch", F.floor(months / months_per_batch).cast("long"))


def _month() -> Column:
    return (F.year("datetime") * 12 + F.month("datetime") - 1).cast("int")


def _part(file: Column) -> Column:
    return F.pmod(file, F.lit(N_PARTS)).cast("int")


def _hourly_sums(lines: DataFrame) -> DataFrame:
    return (lines.where("reason IS NULL").groupBy("meter_id", interval_hour(F.col("zeitstempel")).alias("datetime"))
            .agg(F.sum(F.coalesce(F.col("mwh"), F.lit(0.0))).alias("active_losses"),
                 F.count(F.lit(1)).alias("n_readings"), F.max("received_at").alias("last_received")))


class IncrementalIngest:
    """Apply reading batches to the state folder ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state = state_dir
        # Appending nothing creates the tables on the first run and leaves them alone later.
        spark.createDataFrame([], COMMITS).write.mode("append").parquet(f"{state_dir}/commits")
        spark.createDataFrame([], LINES).write.mode("append").partitionBy("_batch", "_part").parquet(f"{state_dir}/lines")
        spark.createDataFrame([], HOURLY).write.mode("append").partitionBy("v", "_month").parquet(f"{state_dir}/hourly")

    # ---------------------------------------------------------------- commits

    def _commits(self) -> list:
        rows = self.spark.read.schema(COMMITS).parquet(f"{self.state}/commits").collect()
        return sorted(rows, key=lambda r: r.batch_id)

    def committed(self) -> list[int]:
        return sorted({r.batch_id for r in self._commits()})

    def upto(self) -> dt.datetime | None:
        """The latest arrival time that committed batches cover."""
        return max((r.upto for r in self._commits() if r.upto), default=None)

    def _commit(self, batch_id: int, upto: dt.datetime | None, months: Sequence[int]) -> None:
        (self.spark.createDataFrame([(batch_id, upto, list(months))], COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.state}/commits"))

    # ---------------------------------------------------------------- readers

    def _lines(self, batches: Sequence[int], parts: Sequence[int] | None = None,
               files: DataFrame | None = None) -> DataFrame:
        """The copy that counts of each line in ``batches``, from some ``parts`` and source ``files`` only if given.

        Few lines are ever replaced, and a batch repeats lines of few files. Such short
        lists are broadcast, so that the many other lines are not shuffled.
        """
        rows = self.spark.read.schema(LINES).parquet(f"{self.state}/lines").where(F.col("_batch").isin(list(batches)))
        if parts is not None:
            rows = rows.where(F.col("_part").isin(list(parts)))
        if files is not None:
            rows = rows.join(files, F.xxhash64("source_file") == F.col("_file"), "left_semi")
        replaced = rows.where("replaces IS NOT NULL").select(*rd.LINE_KEY, F.col("replaces").alias("received_at"))
        return rows.drop("_batch", "_part", "replaces").join(
            checked_broadcast(replaced, MAX_BROADCAST_ROWS), [*rd.LINE_KEY, "received_at"], "left_anti").select(
            *rd.RAW_COLUMNS, "mwh", "reason")

    def lines(self) -> DataFrame:
        """First arrivals of all lines of committed batches (clean and quarantined)."""
        return self._lines(self.committed())

    def clean(self) -> DataFrame:
        return rd.split_clean(self.lines())[0]

    def quarantine(self) -> DataFrame:
        return rd.split_clean(self.lines())[1]

    def hourly(self, months: Sequence[int] | None = None) -> DataFrame:
        """The hourly table after the last committed batch, of some ``months`` only if given."""
        latest = {month: r.batch_id for r in self._commits() for month in r.months}
        current = F.lit(False)
        for batch in sorted(set(latest.values())):
            own = [m for m, b in latest.items() if b == batch and (months is None or m in months)]
            current = current | ((F.col("v") == batch) & F.col("_month").isin(own))
        return self.spark.read.schema(HOURLY).parquet(f"{self.state}/hourly").where(current).drop("v", "_month")

    # ---------------------------------------------------------------- apply

    def apply(self, batch: DataFrame, batch_id: int, stop_before_commit: bool = False,
              upto: dt.datetime | None = None) -> bool:
        """Merge one batch; returns False when it was already committed.

        ``upto`` is recorded as the latest arrival time that the batch covers.
        ``stop_before_commit`` writes the outputs but not the marker, the
        state a stop inside the batch leaves behind. Only lines of the same parts
        and hours of the same months are read.
        """
        done = self.committed()
        if batch_id in done:
            return False
        if done and batch_id < done[-1]:
            raise ValueError(f"batch {batch_id} arrives after committed batch {done[-1]}")
        file = F.xxhash64("source_file")
        first = rd.classify(rd.first_arrivals(batch.select(*rd.RAW_COLUMNS))).withColumn("_part", _part(file))
        files = batch.select(file.alias("_file")).distinct().persist()
        parts = [r[0] for r in files.select(_part(F.col("_file"))).distinct().collect()]
        seen = self._lines(done, parts, checked_broadcast(files, MAX_BROADCAST_ROWS)).select(*rd.LINE_KEY, F.col("received_at").alias("replaces"))
        path = f"{self.state}/lines/_batch={batch_id}"
        (first.join(seen, rd.LINE_KEY, "left").where("replaces IS NULL OR received_at < replaces")
         .repartition("_part").write.mode("overwrite").partitionBy("_part").parquet(path))
        files.unpersist()
        months = self._merge_hourly(self.spark.read.schema(LINES).parquet(path), batch_id, done, parts)
        if not stop_before_commit:
            self._commit(batch_id, upto, months)
        return True

    def _merge_hourly(self, brought: DataFrame, batch_id: int, done: list[int], parts: list[int]) -> list[int]:
        """Write the months that a batch changes, and return them."""
        tables = [_hourly_sums(brought.where("replaces IS NULL"))]
        summed_anew = None
        if brought.where("replaces IS NOT NULL").head(1):
            hour = interval_hour(F.col("zeitstempel")).alias("datetime")
            replacing = brought.where("replaces IS NOT NULL")
            before = self._lines(done, parts).join(replacing.select(*rd.LINE_KEY), rd.LINE_KEY, "left_semi")
            summed_anew = (before.select("meter_id", hour).union(replacing.select("meter_id", hour))
                           .where("datetime IS NOT NULL").distinct())
            lines = self._lines([*done, batch_id]).withColumn("datetime", hour)
            again = _hourly_sums(lines.join(summed_anew, HOURLY_KEY, "left_semi").drop("datetime"))
            tables = [tables[0].join(summed_anew, HOURLY_KEY, "left_anti"), again]
        touched = tables[0].select("datetime") if summed_anew is None else tables[0].select("datetime").union(
            summed_anew.select("datetime"))
        months = [r[0] for r in touched.select(_month()).distinct().collect()]
        old = self.hourly(months)
        tables.append(old if summed_anew is None else old.join(summed_anew, HOURLY_KEY, "left_anti"))
        merged = reduce(DataFrame.unionByName, tables).groupBy(*HOURLY_KEY).agg(
            F.sum("active_losses").alias("active_losses"), F.sum("n_readings").alias("n_readings"),
            F.max("last_received").alias("last_received"))
        (merged.withColumn("_month", _month()).repartition("_month", F.pmod("meter_id", F.lit(8)))
         .write.mode("overwrite").partitionBy("_month").parquet(f"{self.state}/hourly/v={batch_id}"))
        return months


def ingest_in_batches(spark: SparkSession, readings: DataFrame, state_dir: str,
                      months_per_batch: int = 3, stop_after: int | None = None,
                      stop_inside: bool = False) -> IncrementalIngest:
    """Apply what has arrived since the last committed batch, in order of arrival.

    Each batch covers up to ``months_per_batch`` months. The next run starts at
    the arrival time where the last one ended, included, so readings that were
    added in the meantime are never skipped; lines met twice count once.

    ``stop_after`` ends the run after that many batches have been applied in
    this call (``stop_inside`` leaves the last of them uncommitted), to
    rehearse a stop; calling again resumes.
    """
    ingest = IncrementalIngest(spark, state_dir)
    done, since = ingest.committed(), ingest.upto()
    pending = readings if since is None else readings.where(F.col("received_at") >= ntz(since))
    spans = (arrival_batches(pending, months_per_batch).groupBy("_arrival_batch")
             .agg(F.min("received_at").alias("start"), F.max("received_at").alias("end"))
             .orderBy("_arrival_batch").collect())
    first_id = done[-1] + 1 if done else 0
    for k, span in enumerate(spans):
        last = stop_after is not None and k + 1 == stop_after
        # A plain range, so that the scan can skip files and row groups.
        batch = readings.where(F.col("received_at").between(ntz(span.start), ntz(span.end)))
        ingest.apply(batch, first_id + k, stop_before_commit=last and stop_inside, upto=span.end)
        if last:
            break
    return ingest
