"""Feature, supervised-table, split, fold and preprocessing jobs.

The feature table holds the curated series plus calendar flags, the holiday
flag, sin/cos encodings of five calendar parts and 168 hourly lags of the
target. The supervised table adds 24 horizon labels and keeps only complete
rows. The preprocessor standardises numeric features, imputes and one-hot
encodes the categorical flags and passes the cyclical encodings through.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import (CATEGORICAL_FLAGS, CYCLE_PERIODS, calendar_parts,
                                         cyclical)
from gridcast.operators import joins, lags, splits
from gridcast.operators.preprocess import Preprocessor, PreprocessorModel
from gridcast.plans import curation
from gridcast.session import new_work_dir, use_wide_plan_settings
from gridcast.sources.tables import read_table

KEYS = ["meter_id"]
TS = "datetime"
TARGET = "active_losses"
N_LAG = 168
N_FORECAST = 24
# Training period of the forecaster (wall clock, both ends included); later rows are test rows.
TRAIN_START = _dt.datetime(2019, 1, 1, 0, 0)
TRAIN_END = _dt.datetime(2020, 12, 31, 23, 0)
N_SPLITS = 3

CYCLICAL = [f"{p}_{f}" for p in CYCLE_PERIODS for f in ("sin", "cos")]
LAGS = lags.lag_names(N_LAG)
LABELS = lags.label_names(N_FORECAST)
NUMERIC = [*curation.COVARIATE_COLUMNS, *LAGS]


def add_calendar(curated: DataFrame, holidays: DataFrame, extra: Sequence[str] = (),
                 keys: Sequence[str] = KEYS) -> DataFrame:
    """Calendar flags, holiday flag and cyclical encodings on a curated table."""
    dates = joins.national_holiday_dates(holidays)
    columns = [*keys, TS, *curation.VALUE_COLUMNS]
    flagged = joins.flag_holidays(curated.select(*columns, *extra), dates)
    parts = calendar_parts(TS)
    cyc = []
    for name, period in CYCLE_PERIODS.items():
        s, c = cyclical(parts[name], period)
        cyc += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return flagged.select(*columns, parts["weekend"].alias("weekend"),
                          parts["work_hour"].alias("work_hour"), parts["year"].alias("year"),
                          "holiday_name", *cyc, *extra)


def add_features(curated: DataFrame, holidays: DataFrame, extra: Sequence[str] = (),
                 keys: Sequence[str] = KEYS) -> DataFrame:
    """Calendar flags, holiday flag, cyclical encodings and lags on a curated table.

    Training and scoring both build their features here. ``extra`` columns pass through.
    Without ``keys``, ``curated`` is one series.
    """
    return lags.add_lags(add_calendar(curated, holidays, extra, keys), keys, TS, TARGET, N_LAG)


def add_labels(features: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Horizon labels 0…23 and only complete rows."""
    return lags.drop_incomplete(lags.add_horizon_targets(features, keys, TS, TARGET, N_FORECAST))


def feature_table(spark: SparkSession, tables_dir: str, curated: DataFrame | None = None) -> DataFrame:
    use_wide_plan_settings(spark)
    curated = curation.curated_series(spark, tables_dir) if curated is None else curated
    return add_features(curated, read_table(spark, tables_dir, "holidays"))


def pack_supervised(curated: DataFrame, holidays: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The supervised rows of a curated table in blocks, before their lags and labels are spread to columns."""
    rows = lags.mark_complete(add_calendar(curated, holidays, extra), KEYS, TS, TARGET, N_LAG, N_FORECAST)
    return lags.pack_series(rows, KEYS, TS, TARGET, N_LAG, N_FORECAST)


def unpack_supervised(packed: DataFrame) -> DataFrame:
    """Features and labels of packed rows, complete rows only: the same as ``add_labels`` of ``add_features``."""
    columns = [*KEYS, *(c for c in packed.schema["_rows"].dataType.elementType.names if c != "_number")]
    rows = lags.unpack_series(packed, columns, N_LAG, N_FORECAST).where("_complete").drop("_complete")
    # Lags and labels are known to be there, and hundreds of checks a row would take most of the time.
    return lags.drop_incomplete(rows, [c for c in columns if c != "_complete"])


def supervised_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_wide_plan_settings(spark)
    return unpack_supervised(pack_supervised(curation.curated_series(spark, tables_dir),
                                             read_table(spark, tables_dir, "holidays")))


def read_supervised(spark: SparkSession, work: str) -> DataFrame:
    """The supervised table that ``store_supervised`` left under ``work``."""
    use_wide_plan_settings(spark)
    return unpack_supervised(spark.read.parquet(f"{work}/packed"))


def store_supervised(packed: DataFrame, work: str) -> DataFrame:
    """Write packed supervised rows under ``work`` and return their table.

    Jobs that read the rows more than once start from these files, a hundredth of
    the size of the table, and spread the lags anew each time.
    """
    packed.write.mode("overwrite").parquet(f"{work}/packed")
    return read_supervised(packed.sparkSession, work)


def stored_supervised_table(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    use_wide_plan_settings(spark)
    packed = pack_supervised(curation.curated_series(spark, tables_dir), read_table(spark, tables_dir, "holidays"))
    return store_supervised(packed, work or new_work_dir(spark, "supervised"))


def train_test(supervised: DataFrame, embargo_hours: int = 0) -> DataFrame:
    return splits.split_by_time(supervised, TS, TRAIN_START, TRAIN_END, embargo_hours)


def preprocessor() -> Preprocessor:
    return Preprocessor(NUMERIC, CATEGORICAL_FLAGS, CYCLICAL)


def fit_preprocessor(train: DataFrame) -> PreprocessorModel:
    return preprocessor().fit(train)


# ---------------------------------------------------------------- jobs (spark, tables_dir)

def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated series with calendar, holiday, cyclical and 168 lag features."""
    return feature_table(spark, tables_dir)


def build_supervised_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table with 24 horizon labels, complete rows only."""
    return supervised_table(spark, tables_dir)


def select_feature_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role and position of every column of the supervised table."""
    cols = supervised_table(spark, tables_dir).columns
    return splits.roles_frame(spark, splits.feature_roles(cols, KEYS, TS, TARGET,
                                                          CATEGORICAL_FLAGS))


def split_train_test_by_time(spark: SparkSession, tables_dir: str,
                             embargo_hours: int = 0) -> DataFrame:
    """Train/test label of every supervised row by the configured period boundaries."""
    return train_test(supervised_table(spark, tables_dir), embargo_hours).select(
        *KEYS, TS, "split")


def expanding_time_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three expanding folds over the distinct training stamps, shared by all meters."""
    train = train_test(stored_supervised_table(spark, tables_dir)).where("split = 'train'").select(
        *KEYS, TS)
    cuts = splits.fold_cut_points(train, TS, N_SPLITS)
    return splits.expanding_folds(train, TS, cuts).select(
        F.col("fold").cast("int"), *KEYS, TS, "role")


def preprocessor_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sd and scale of numeric features; mode and categories of categorical ones.

    The statistics are saved with their column roles, and the saved table is returned.
    """
    train = train_test(supervised_table(spark, tables_dir)).where("split = 'train'")
    path = f"{new_work_dir(spark, 'preprocessor')}/preprocessor"
    fit_preprocessor(train).save(path)
    return PreprocessorModel.load(spark, path).statistics(spark)


def fit_transform_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of every supervised row: keys, time and the preprocessed features."""
    split = train_test(stored_supervised_table(spark, tables_dir))
    model = fit_preprocessor(split.where("split = 'train'"))
    return model.transform(split, keep=[*KEYS, TS])


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, feature and label counts of the train/test split and of each fold."""
    work = new_work_dir(spark, "split-summary")
    split = train_test(stored_supervised_table(spark, tables_dir, work))
    model = fit_preprocessor(split.where("split = 'train'"))
    n_features = len(model.output_columns)
    # The counts below need no features, so these are spread once more only.
    split.select(*KEYS, TS, "split").write.parquet(f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    train = split.where("split = 'train'").select(*KEYS, TS)
    cuts = splits.fold_cut_points(train, TS, N_SPLITS)
    folds = splits.expanding_folds(train, TS, cuts)
    parts = split.groupBy(F.lit("split").alias("part_name"), F.col("split").alias("role")).count()
    fold_parts = folds.groupBy(F.concat(F.lit("fold_"), F.col("fold").cast("string"))
                               .alias("part_name"), "role").count()
    return parts.unionByName(fold_parts).select(
        "part_name", "role", F.col("count").alias("n_rows"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.lit(N_FORECAST).cast("int").alias("n_labels"))
