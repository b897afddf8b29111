"""Column roles, time splits and expanding time-ordered folds."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.timefn import hours, ntz
from gridcast.operators.lags import LABEL_PREFIX

CYCLICAL_SUFFIXES = ("_sin", "_cos")


def feature_roles(columns: Sequence[str], keys: Sequence[str], ts: str, target: str,
                  categorical: Sequence[str], label_prefix: str = LABEL_PREFIX) -> list[tuple]:
    """(column_name, role, position) for every column of a supervised table."""
    out = []
    for i, c in enumerate(columns):
        if c in keys:
            role = "key"
        elif c == ts:
            role = "time"
        elif c == target:
            role = "target"
        elif c.startswith(label_prefix):
            role = "label"
        elif c in categorical:
            role = "categorical"
        elif c.endswith(CYCLICAL_SUFFIXES):
            role = "cyclical"
        else:
            role = "numeric"
        out.append((c, role, i))
    return out


def roles_frame(spark: SparkSession, roles: list[tuple]) -> DataFrame:
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("role", T.StringType()),
                           T.StructField("position", T.IntegerType())])
    return spark.createDataFrame(roles, schema)


def split_by_time(df: DataFrame, ts: str, start: _dt.datetime, end: _dt.datetime,
                  embargo_hours: int = 0, out: str = "split") -> DataFrame:
    """Label rows 'train' (start ≤ ts ≤ end) or 'test' (ts > end + embargo); drop the rest."""
    t = F.col(ts)
    split = (F.when(t.between(ntz(start), ntz(end)), F.lit("train"))
             .when(t > ntz(end) + hours(embargo_hours), F.lit("test")))
    return df.withColumn(out, split).where(F.col(out).isNotNull())


def fold_cut_points(train: DataFrame, ts: str, n_splits: int = 3) -> list[tuple]:
    """``(fold, first_validate, first_after)`` stamps for expanding folds.

    The distinct training stamps are numbered 0…n−1 in time order and
    ``m = n div (n_splits + 1)``; fold f validates on indices ``c … c+m−1``
    with ``c = n − (n_splits − f)·m`` and trains on everything before. The
    numbering runs over distinct stamps (bounded by the length of the time
    span, not by the data volume), so all series share the cut points.
    """
    stamps = train.select(ts).distinct().persist()
    indexed = stamps.withColumn("_i", F.row_number().over(Window.orderBy(ts)) - 1)
    n = stamps.count()
    m = n // (n_splits + 1)
    if m == 0:
        raise ValueError(f"{n} distinct stamps cannot make {n_splits} folds")
    cuts = {f: n - (n_splits - f) * m for f in range(n_splits)}
    wanted = sorted({c for c in cuts.values()} | {c + m for c in cuts.values() if c + m < n})
    at = dict(indexed.where(F.col("_i").isin(wanted)).select("_i", ts).collect())
    stamps.unpersist()
    return [(f, at[c], at.get(c + m)) for f, c in cuts.items()]


def expanding_folds(train: DataFrame, ts: str, cuts: list[tuple], gap_hours: int = 0) -> DataFrame:
    """One row per (fold, row) in a fold with role 'train' or 'validate'.

    The last ``gap_hours`` before a fold's validation rows are left out of its
    training rows. A gap as long as the horizon keeps labels from reaching
    into the validation period.
    """
    t = F.col(ts)
    roles = []
    for f, first_val, first_after in cuts:
        after_ok = t < ntz(first_after) if first_after is not None else F.lit(True)
        role = (F.when(t < ntz(first_val) - hours(gap_hours), F.lit("train"))
                .when((t >= ntz(first_val)) & after_ok, F.lit("validate")))
        roles.append(F.struct(F.lit(f).alias("fold"), role.alias("role")))
    return (train.select("*", F.explode(F.array(*roles)).alias("_fr"))
            .where(F.col("_fr.role").isNotNull())
            .select(F.col("_fr.fold").alias("fold"), "*", F.col("_fr.role").alias("role"))
            .drop("_fr"))
