"""Small exact cases for the operators, on rows built by each test."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.functions.calendar import easter_sunday, holiday_calendar
from gridcast.functions.kwh import kwh_status, kwh_to_mwh
from gridcast.operators import fill, grid, joins, lags, metrics, resample, splits
from gridcast.operators.least_squares import LinearChain, fit_linear_chain
from gridcast.operators.preprocess import Preprocessor, PreprocessorModel, column_statistics
from gridcast.plans import features as fe
from gridcast.sources import readings
from gridcast.sources.tables import SCHEMAS, read_meter_csv, read_series_csv

T0 = dt.datetime(2019, 1, 1)


def h(n: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_meter_csv_is_ingested_and_bad_lines_are_quarantined(spark, tmp_path):
    # Made-up export: a title line, the real header on line 2, then readings.
    (tmp_path / "export.csv").write_text(
        "title,unit\nZeitstempel,kWh\n2019-01-01 00:15:00,1000\n2019-01-01 00:30:00, 2000\n"
        "2019-01-01 00:45:00,3000\n2019-01-01 01:00:00,4000\n2019-01-01 01:15:00,500\n"
        "2019-13-45 01:30:00,7\n2019-01-01 01:45:00,n/a\n2019-01-01 02:15:00,\n")
    raw = read_meter_csv(spark, str(tmp_path / "export.csv"), meter_id=5)
    assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in SCHEMAS["meter_readings"]]
    clean, quarantine = readings.ingest(raw)
    out = resample.hourly_meter_energy(clean).orderBy("datetime").collect()
    assert [(r.meter_id, r.datetime, r.active_losses) for r in out] == [(5, h(0), 10.0), (5, h(1), 0.5), (5, h(2), 0.0)]
    assert sorted((r.kwh, r.reason) for r in quarantine.collect()) == [
        ("7", readings.REASON_NULL_TS), ("n/a", readings.REASON_BAD_NUMBER)]


def test_csv_rows_keep_their_order_when_a_file_is_read_in_parts(spark, tmp_path):
    lines = [f"2019-01-01 {i // 60 % 24:02}:{i % 60:02}:00,{i}" for i in range(3000)]
    (tmp_path / "export.csv").write_text("\n".join(["title,unit", "Zeitstempel,kWh", *lines]))
    (tmp_path / "series.csv").write_text("\n".join(["datetime,ntc_a,ntc_b,ntc_c", *(f"{x},," for x in lines), "bad,1,,"]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        raw = read_meter_csv(spark, str(tmp_path / "export.csv"))
        assert raw.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, int(r.kwh)) for r in raw.collect())
        series = read_series_csv(spark, str(tmp_path / "series.csv"), SCHEMAS["transfer_capacity"])
        first = joins.keep_first_in_file(series.where("datetime is not null"), ["datetime"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [v for _, v in got] == list(range(3000)) and len({n for n, _ in got}) == 3000
    assert sorted(r.ntc_a for r in first) == list(range(1440))


def test_kwh_status_classifies_odd_cells(spark):
    cells = ["4.845", " 12 ", "\t.5", "1e3", "12.", None, "", "  ", "12,5", "-", "n/a",
             "#VALUE!", "1.2.3", "+3"]
    df = spark.createDataFrame([(c,) for c in cells], "kwh string")
    got = [(r[0], r[1]) for r in df.select(kwh_status(F.col("kwh")),
                                           kwh_to_mwh(F.col("kwh"))).collect()]
    assert [g[0] for g in got] == ["ok", "ok", "ok", "ok", "ok", "missing", "missing", "missing",
                                   "bad_number", "bad_number", "bad_number", "bad_number",
                                   "bad_number", "ok"]
    assert got[0][1] == pytest.approx(0.004845) and got[3][1] == 1.0 and got[8][1] is None


def test_clock_change_join_duplicates_and_keep_first(spark):
    t = dt.datetime(2019, 10, 27, 2)
    base = spark.createDataFrame([(t, 5.0)], "datetime timestamp_ntz, active_losses double")
    ntc = spark.createDataFrame([(t, 100.0, "f", 0), (t, 200.0, "f", 1)],
                                "datetime timestamp_ntz, ntc_a double, _file string, _row long")
    solar = spark.createDataFrame([(t, 1.0, "g", 0), (t, 2.0, "g", 1)],
                                  "datetime timestamp_ntz, solar double, _file string, _row long")
    joined = joins.align_series(base, [ntc.drop("_file", "_row"), solar.drop("_file", "_row")],
                                ["datetime"])
    assert joined.count() == 4
    assert grid.duplicate_timestamps(ntc.drop("_file", "_row"), [], "datetime").count() == 1
    first = joins.align_series(base, [joins.keep_first_in_file(ntc, ["datetime"]),
                                      joins.keep_first_in_file(solar, ["datetime"])], ["datetime"])
    assert [(r.ntc_a, r.solar) for r in first.collect()] == [(100.0, 1.0)]


def test_spring_hour_survives_resampling_and_grid(spark):
    stamps = [dt.datetime(2019, 3, 31, 1, 15), dt.datetime(2019, 3, 31, 3, 0),
              dt.datetime(2019, 3, 31, 3, 15), dt.datetime(2019, 3, 31, 4, 15)]
    df = spark.createDataFrame([(1, s, 1.0) for s in stamps],
                               "k int, zeitstempel timestamp_ntz, mwh double")
    hourly = resample.resample_hourly(df, ["k"])
    hours = sorted(r.datetime.hour for r in hourly.collect())
    assert hours == [1, 2, 3, 4]
    g = grid.complete_grid(hourly.drop("n_readings"), ["k"], "datetime")
    assert g.count() == 4 and g.where("is_added").count() == 0


def test_gaps_are_reported_and_interpolated_exactly_on_quadratic_data(spark):
    rows = [(1, h(i), float(i * i)) for i in range(10) if i not in (3, 4, 7)]
    df = spark.createDataFrame(rows, "k int, datetime timestamp_ntz, y double")
    missing = grid.missing_timestamps(df, ["k"], "datetime")
    assert sorted(r.datetime for r in missing.collect()) == [h(3), h(4), h(7)]
    g = grid.complete_grid(df, ["k"], "datetime", None)
    out = fill.interpolate_quadratic(g, ["k"], "datetime", ["y"])
    got = {r.datetime: r.y for r in out.collect()}
    assert [got[h(3)], got[h(4)], got[h(7)]] == pytest.approx([9.0, 16.0, 49.0])
    assert grid.complete_grid(g.drop("is_added"), ["k"], "datetime").where("is_added").count() == 0


def test_fill_forward_backward_and_missing_cells(spark):
    ys = [None, None, 3.0, None, 5.0, None]
    df = spark.createDataFrame([(1, h(i), y) for i, y in enumerate(ys)],
                               "k int, datetime timestamp_ntz, y double")
    out = fill.fill_forward_backward(df, ["k"], "datetime", ["y"], "filled").orderBy("datetime")
    assert [r.y for r in out.collect()] == [3.0, 3.0, 3.0, 3.0, 5.0, 5.0]
    assert [r.filled for r in out.collect()] == [True, True, False, True, False, True]
    long = df.unpivot(["k", "datetime"], ["y"], "column_name", "value")
    assert long.where(F.col("value").isNull()).count() == 4


CALENDAR = [
    (dt.datetime(2019, 1, 1, 0), 1, 2, 25, 1, 1, 0, 0, 1),
    (dt.datetime(2019, 1, 5, 17), 18, 6, 138, 1, 1, 1, 1, 0),
    (dt.datetime(2019, 1, 5, 18), 19, 6, 139, 1, 1, 1, 0, 0),
    (dt.datetime(2019, 1, 7, 6), 7, 1, 7, 1, 1, 0, 0, 0),
    (dt.datetime(2019, 1, 7, 7), 8, 1, 8, 1, 1, 0, 1, 0),
    (dt.datetime(2019, 5, 30, 12), 13, 4, 85, 5, 2, 0, 1, 1),
    (dt.datetime(2019, 12, 29, 23), 24, 7, 168, 12, 4, 1, 0, 0),
]


def test_calendar_features_and_holiday_flag(spark):
    from gridcast.functions.calendar import calendar_parts

    df = spark.createDataFrame([(r[0],) for r in CALENDAR], "datetime timestamp_ntz")
    years = spark.createDataFrame([(2019,)], "year int")
    dates = holiday_calendar(years, "year").select("holiday_date")
    p = calendar_parts("datetime")
    flagged = joins.flag_holidays(df, dates)
    got = flagged.select("datetime", p["hour"], p["wday"], p["week_hour"], p["month"], p["quarter"],
                         p["weekend"], p["work_hour"], "holiday_name").orderBy("datetime").collect()
    assert [tuple(r) for r in got] == CALENDAR
    last = fe.add_features(
        spark.createDataFrame([(1, CALENDAR[-1][0], 1.0, *[0.0] * 6)],
                              "meter_id long, datetime timestamp_ntz, active_losses double, "
                              "ntc_a double, ntc_b double, ntc_c double, solar double, wind double, "
                              "hydro double"),
        spark.createDataFrame([], "holiday_date date, holiday_name string, canton string")).first()
    for name in ("hour", "week_hour", "month", "quarter", "wday"):
        assert round(last[f"{name}_sin"], 6) + 0.0 == 0.0 and round(last[f"{name}_cos"], 6) == 1.0


def test_easter_dates(spark):
    df = spark.createDataFrame([(y,) for y in (2019, 2020, 2021, 2024)], "y int")
    got = [r[0] for r in df.select(easter_sunday(F.col("y"))).collect()]
    assert got == [dt.date(2019, 4, 21), dt.date(2020, 4, 12), dt.date(2021, 4, 4),
                   dt.date(2024, 3, 31)]


def test_lags_labels_and_complete_rows(spark):
    df = spark.createDataFrame([(1, h(i), 10.0 * (i + 1)) for i in range(5)],
                               "k int, datetime timestamp_ntz, y double")
    out = lags.add_horizon_targets(lags.add_lags(df, ["k"], "datetime", "y", 3), ["k"],
                                   "datetime", "y", 2)
    complete = lags.drop_incomplete(out).collect()
    assert [r.datetime for r in complete] == [h(3)]
    r = complete[0]
    assert (r.target_lag_0, r.target_lag_1, r.target_lag_2) == (10.0, 20.0, 30.0)
    assert (r.target_forward_0, r.target_forward_1) == (40.0, 50.0)


def test_expanding_folds(spark):
    df = spark.createDataFrame([(1, h(i)) for i in range(10)], "k int, datetime timestamp_ntz")
    folds = splits.expanding_folds(df, "datetime", splits.fold_cut_points(df, "datetime", 3))
    got = {}
    for r in folds.collect():
        got.setdefault((r.fold, r.role), []).append(r.datetime.hour)
    assert sorted(got[(0, "train")]) == [0, 1, 2, 3] and sorted(got[(0, "validate")]) == [4, 5]
    assert sorted(got[(1, "train")]) == list(range(6)) and sorted(got[(1, "validate")]) == [6, 7]
    assert sorted(got[(2, "train")]) == list(range(8)) and sorted(got[(2, "validate")]) == [8, 9]
    apart = splits.expanding_folds(df, "datetime", splits.fold_cut_points(df, "datetime", 3), gap_hours=2)
    sizes = {(r.fold, r.role): r["count"] for r in apart.groupBy("fold", "role").count().collect()}
    assert sizes == {(f, role): n for f in range(3) for role, n in (("train", 2 + 2 * f), ("validate", 2))}


def test_holiday_flag_from_rules(spark):
    calendar = holiday_calendar(spark.createDataFrame([(2019,)], "year int"))
    stamps = spark.createDataFrame([(h(5),), (h(29),)], "datetime timestamp_ntz")
    flagged = joins.flag_holidays(stamps, joins.national_holiday_dates(calendar))
    assert {r.datetime: r.holiday_name for r in flagged.collect()} == {h(5): 1, h(29): 0}


def test_preprocessing_scales_imputes_and_encodes(spark):
    train = spark.createDataFrame([(1.0, 5.0, 2020), (2.0, 5.0, 2019), (3.0, 5.0, None)],
                                  "a double, b double, year int")
    model = Preprocessor(["a", "b"], ["year"]).fit(train)
    out = model.transform(train).collect()
    assert [round(r["numeric__a"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["numeric__b"] for r in out] == [0.0, 0.0, 0.0]
    enc = [(r["categorical__year_2019"], r["categorical__year_2020"]) for r in out]
    assert enc == [(0.0, 1.0), (1.0, 0.0), (1.0, 0.0)]
    unseen = model.transform(spark.createDataFrame([(1.0, 5.0, 2021)], train.schema)).first()
    assert (unseen["categorical__year_2019"], unseen["categorical__year_2020"]) == (0.0, 0.0)


def test_column_statistics_have_a_row_for_each_column(spark):
    rows = [(0.1, float(i) if i % 3 else None, i % 2) for i in range(7)]
    df = spark.createDataFrame(rows, "a double, b double, c int").withColumn("d", F.lit(None).cast("double"))
    found = {(r.column_name, r.value): r for r in column_statistics(df.repartition(3), ["a", "b", "d"], ["c"]).collect()}
    assert set(found) == {("a", None), ("b", None), ("c", 0), ("c", 1)}
    assert (found["a", None].mean, found["a", None].sd) == (0.1, 0.0)
    assert found["b", None].n == 4 and found["b", None].mean == 3.0 and round(found["b", None].sd, 9) == 1.58113883
    assert (found["c", 0].n, found["c", 1].n) == (4, 3)


def test_preprocessor_round_trip(spark, tmp_path):
    train = spark.createDataFrame([(1.0, 2020), (4.0, 2019)], "a double, year int")
    model = Preprocessor(["a"], ["year"], []).fit(train)
    model.save(str(tmp_path / "pre"))
    again = PreprocessorModel.load(spark, str(tmp_path / "pre"))
    assert again.stats == model.stats


def test_pooled_metrics(spark):
    rows = [(0, 0, 1.0, 1.0), (0, 1, 2.0, 3.0), (1, 0, 3.0, 2.0), (1, 1, 4.0, 6.0)]
    pairs = spark.createDataFrame(rows, "row int, horizon int, actual double, prediction double")
    m = metrics.forecast_metrics(pairs).first()
    assert round(m.rmse, 6) == 1.224745 and m.mae == 1.0
    assert round(m.r2, 6) == -0.2 and round(m.mape, 6) == 0.333333
    const = spark.createDataFrame([(0, 0, 2.0, 2.0)], pairs.schema)
    assert metrics.forecast_metrics(const).first().r2 == 1.0


def _chain_data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    ys = [2.0 + 3.0 * x + rng.normal(size=n) * 0.1 * (k + 1) for k in range(4)]
    rows = [(i, float(x[i]), *[float(y[i]) for y in ys]) for i in range(n)]
    return spark.createDataFrame(rows, "i int, x double, y0 double, y1 double, y2 double, y3 double")


def test_linear_chain_equals_direct_regressions(spark):
    df = _chain_data(spark)
    chain = fit_linear_chain(df, ["x"], ["y0", "y1", "y2", "y3"])
    out = chain.predict(df).toPandas()
    x = np.column_stack([np.ones(len(out)), out["x"]])
    for k in range(4):
        coef = np.linalg.lstsq(x, out[f"y{k}"], rcond=None)[0]
        assert np.allclose(out[f"prediction_{k}"], x @ coef, atol=1e-10)


def test_chain_ignores_labels_when_scoring_and_reloads(spark, tmp_path):
    df = _chain_data(spark)
    labels = ["y0", "y1", "y2", "y3"]
    chain = fit_linear_chain(df, ["x"], labels)
    before = chain.predict(df).select("i", *[f"prediction_{k}" for k in range(4)])
    erased = df.withColumns({c: F.lit(None).cast("double") for c in labels})
    chain.save(str(tmp_path / "chain"))
    after = LinearChain.load(spark, str(tmp_path / "chain")).predict(erased).select(
        "i", *[f"prediction_{k}" for k in range(4)])
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_boosted_learner_rejects_l1_penalty():
    from gridcast.operators.chain import BoostedLearner

    with pytest.raises(ValueError):
        BoostedLearner(n_estimators=10, reg_alpha=0.95)
    assert BoostedLearner(n_estimators=10, num_leaves=48).depth == 6


def test_incremental_ingest_is_idempotent_and_resumes(spark, tables_dirs, tmp_path):
    from gridcast.sources import readings as rd
    from gridcast.sources.tables import read_table
    from gridcast.streaming.incremental import ingest_in_batches

    readings = read_table(spark, tables_dirs["odd"], "meter_readings")
    state = str(tmp_path / "state")
    ingest_in_batches(spark, readings, state, 6, stop_after=2, stop_inside=True)
    ingest = ingest_in_batches(spark, readings, state, 6)
    full_clean, full_quarantine = rd.ingest(readings)
    key = ["source_file", "line_no", "received_at"]
    assert sorted(map(tuple, ingest.clean().select(*key).collect())) == \
        sorted(map(tuple, full_clean.select(*key).collect()))
    assert ingest.quarantine().count() == full_quarantine.count()
    first = ingest.committed()[0]
    hourly_before = sorted(map(tuple, ingest.hourly().collect()))
    assert not ingest.apply(readings, first)
    assert sorted(map(tuple, ingest.hourly().collect())) == hourly_before


def test_incremental_ingest_takes_readings_added_within_a_batch_period(spark, tables_dirs, tmp_path):
    from gridcast.sources import readings as rd
    from gridcast.sources.tables import read_table
    from gridcast.streaming.incremental import ingest_in_batches

    readings = read_table(spark, tables_dirs["odd"], "meter_readings")
    state = str(tmp_path / "state")
    early = readings.where("received_at < timestamp_ntz'2020-05-10 12:00:00'")
    ingest_in_batches(spark, early, state, 12)
    ingest = ingest_in_batches(spark, readings, state, 12)
    assert 0 < early.count() < readings.count()
    assert ingest.clean().count() == rd.ingest(readings)[0].count()


def test_written_ingest_splits_every_line_once(spark, tables_dirs, tmp_path):
    from gridcast.sources import readings as rd
    from gridcast.sources.tables import read_table

    readings = read_table(spark, tables_dirs["odd"], "meter_readings")
    clean_path, quarantine_path = rd.write_ingest(readings, str(tmp_path / "ingest"))
    clean, quarantine = rd.read_clean(spark, clean_path), rd.read_quarantine(spark, quarantine_path)
    assert clean.columns == rd.CLEAN_COLUMNS and quarantine.columns == rd.QUARANTINE_COLUMNS
    lines = readings.select("source_file", "line_no").distinct().count()
    assert clean.count() + quarantine.count() == lines
    assert clean.join(quarantine, ["source_file", "line_no"]).count() == 0
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {
        "null_timestamp", "bad_number"}


def test_curation_ignores_session_zone_and_partitioning(spark, tables_dirs):
    from gridcast.plans import curation
    from tests.conftest import spark_rows

    d = tables_dirs["odd"]
    zone, parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get(
        "spark.sql.shuffle.partitions")
    try:
        base = spark_rows(curation.curated_series(spark, d))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = spark_rows(curation.curated_series(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert base == other


def test_neighbouring_lines_of_a_file_are_deduplicated_in_one_task(spark):
    rows = spark.range(0, 4000, 1, 5).selectExpr(
        "1L AS meter_id", "1L AS site_id", "timestamp_ntz'2021-01-01' AS zeitstempel", "'1' AS kwh",
        "string(id div 4000) AS source_file", "id % 2000 AS line_no", "timestamp_ntz'2021-01-02' AS received_at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = readings.first_arrivals(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r["count"] for r in tasks] == [2000]
