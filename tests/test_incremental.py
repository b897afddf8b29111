"""Batches give the same state in any order of arrival, and for no readings at all."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.sources import readings as rd
from gridcast.sources.tables import read_table
from gridcast.operators.resample import hourly_meter_energy
from gridcast.streaming import streams
from gridcast.streaming.incremental import IncrementalIngest, ingest_in_batches
from tests.conftest import assert_same_rows, spark_rows


def test_earliest_copy_counts_in_any_order_of_batches(spark, tables_dirs, tmp_path):
    readings = read_table(spark, tables_dirs["odd"], "meter_readings")
    ingest = IncrementalIngest(spark, str(tmp_path / "state"))
    for i in range(4):
        # Latest arrivals first, and one stop inside a batch.
        batch = readings.where(F.pmod(F.xxhash64("line_no", "received_at"), F.lit(4)) == 3 - i)
        if i == 2:
            ingest.apply(batch, i, stop_before_commit=True)
        assert ingest.apply(batch, i)
    assert_same_rows(spark_rows(ingest.lines().select(*rd.RAW_COLUMNS)), spark_rows(rd.first_arrivals(readings)))
    kept = rd.kept_readings(readings)
    assert_same_rows(spark_rows(ingest.hourly().select("meter_id", "datetime", "active_losses", "n_readings")),
                     spark_rows(hourly_meter_energy(kept)))
    assert ingest.hourly().agg(F.max("last_received")).first() == kept.agg(F.max("received_at")).first()


def test_a_bad_first_arrival_takes_its_reading_back(spark, tmp_path):
    columns = "meter_id long, site_id long, zeitstempel string, kwh string, source_file string, line_no long, received_at string"

    def batch(*rows):
        return spark.createDataFrame(rows, columns).withColumns(
            {c: F.col(c).cast("timestamp_ntz") for c in ("zeitstempel", "received_at")})

    ingest = IncrementalIngest(spark, str(tmp_path / "state"))
    ingest.apply(batch((1, 1, "2021-01-01 01:00:00", "1000", "a", 3, "2021-01-03"),
                       (1, 1, "2021-01-01 02:00:00", "2000", "a", 4, "2021-01-03")), 0)
    assert ingest.hourly().count() == 2
    ingest.apply(batch((1, 1, None, "1000", "a", 3, "2021-01-02"), (1, 1, "2021-01-01 02:00:00", "9", "a", 4, "2021-01-04")), 1)
    assert [(r.active_losses, r.n_readings) for r in ingest.hourly().collect()] == [(2.0, 1)]
    assert ingest.quarantine().count() == ingest.clean().count() == 1


def test_no_readings_give_empty_tables(spark, tables_dirs, tmp_path):
    readings = read_table(spark, tables_dirs["odd"], "meter_readings").limit(0)
    ingest = ingest_in_batches(spark, readings, str(tmp_path / "batches"))
    assert ingest.clean().count() == ingest.hourly().count() == 0
    readings.write.parquet(str(tmp_path / "landing"))
    streamed = streams.run_ingest_stream(spark, *(str(tmp_path / p) for p in ("landing", "stream", "checkpoint")))
    assert streams.deduplicated_lines(streamed).count() == streams.late_arrivals(streamed).count() == 0


def test_known_lines_are_not_shuffled(spark, tables_dirs, tmp_path, capsys):
    ingest = ingest_in_batches(spark, read_table(spark, tables_dirs["odd"], "meter_readings"), str(tmp_path / "state"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        ingest.lines().explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in capsys.readouterr().out
