"""Fitted preprocessing: standardisation, mode imputation and one-hot encoding.

``Preprocessor.fit`` aggregates the training rows once into a small
statistics table (one row per feature column); ``PreprocessorModel.transform``
projects any table with it in a single ``select``. Output columns follow the
order numeric, categorical, remainder, named ``numeric__<c>``,
``categorical__<c>_<value>`` and ``remainder__<c>``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A categorical column with more training categories than this is rejected
# rather than expanded into that many indicator columns.
MAX_CATEGORIES = 1000

STATS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("mean", T.DoubleType()), T.StructField("sd", T.DoubleType()),
    T.StructField("scale", T.DoubleType()), T.StructField("mode", T.LongType()),
    T.StructField("categories", T.ArrayType(T.StringType()))])


def column_statistics(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()) -> DataFrame:
    """``column_name, value, n, mean, sd``: a row for each numeric column and one for each value of a categorical one.

    Nulls are left out, and a column without any value has no row. Each task sums
    its columns with NumPy, since aggregates of hundreds of columns are slow in
    SQL. Deviations are taken from values of the column itself, so a constant
    column has exactly none.
    """
    names = [*numeric, *categorical]

    def run(batches):
        sums, counts = np.zeros((3, len(numeric))), [{} for _ in categorical]
        for batch in batches:
            for i, column in enumerate(batch.columns):
                known = column.drop_null()
                if not len(known):
                    continue
                if i >= len(numeric):
                    found = counts[i - len(numeric)]
                    for value, n in zip(*(x.tolist() for x in np.unique(known.to_numpy(), return_counts=True))):
                        found[value] = found.get(value, 0) + n
                    continue
                known = known.to_numpy()
                off = known - known[0]
                n, mean = len(known), off.mean()
                squares = np.square(off - mean).sum()
                before, at, old = sums[:, i]
                apart = known[0] + mean - at if before else 0.0
                at = at + apart * n / (before + n) if before else known[0] + mean
                sums[:, i] = before + n, at, old + squares + apart ** 2 * before * n / (before + n)
        rows = [(i, None, int(n), mean, squares) for i, (n, mean, squares) in enumerate(sums.T.tolist()) if n]
        rows += [(i, value, n, 0.0, 0.0) for i, found in enumerate(counts, len(numeric)) for value, n in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
            (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=["i", "value", "n", "m", "squares"])

    kinds = ["double"] * len(numeric) + ["long"] * len(categorical)
    parts = df.select(*[F.expr(f"cast(`{c}` AS {kind}) AS c{i}") for i, (c, kind) in enumerate(zip(names, kinds))]) \
        .mapInArrow(run, "i long, value long, n long, m double, squares double")
    # Means are added up as distances from the least one, which keeps those of a constant column apart from rounding.
    same = Window.partitionBy("i", "value")
    least = F.min("m").over(same)
    mean = least + F.sum(F.col("n") * (F.col("m") - F.col("least"))).over(same) / F.sum("n").over(same)
    sums = parts.withColumn("least", least).withColumn("mean", mean).groupBy("i", "value").agg(
        F.sum("n").alias("n"), F.first("mean").alias("mean"),
        F.sum(F.col("squares") + F.col("n") * F.pow(F.col("m") - F.col("mean"), F.lit(2))).alias("squares"))
    return sums.select(F.get(F.array(*map(F.lit, names)), F.col("i").cast("int")).alias("column_name"), "value", "n",
                       "mean", F.sqrt(F.col("squares") / F.col("n")).alias("sd"))


@dataclass
class Preprocessor:
    """Column roles of the model input; fit on training rows only."""
    numeric: Sequence[str]
    categorical: Sequence[str]
    remainder: Sequence[str] = field(default_factory=list)

    def fit(self, train: DataFrame) -> "PreprocessorModel":
        moments, counts = {}, {c: {} for c in self.categorical}
        for r in column_statistics(train, self.numeric, self.categorical).collect():
            if r.value is None:
                moments[r.column_name] = r.mean, r.sd
            else:
                counts[r.column_name][r.value] = r.n
        rows = []
        for c in self.numeric:
            mean, sd = moments.get(c, (None, None))
            rows.append((c, "numeric", mean, sd, sd or 1.0, None, None))
        for c, found in counts.items():
            if len(found) > MAX_CATEGORIES:
                raise ValueError(f"{c} has {len(found)} categories, more than {MAX_CATEGORIES}")
            mode = min(found, key=lambda v: (-found[v], v), default=None)
            rows.append((c, "categorical", None, None, None, mode, [str(v) for v in sorted(found)]))
        for c in self.remainder:
            rows.append((c, "cyclical", None, None, None, None, None))
        return PreprocessorModel(rows)


@dataclass
class PreprocessorModel:
    """Fitted statistics: ``(column_name, role, mean, sd, scale, mode, categories)`` rows."""
    stats: list[tuple]

    def statistics(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stats, STATS_SCHEMA)

    @property
    def output_columns(self) -> list[str]:
        out = [f"numeric__{r[0]}" for r in self.stats if r[1] == "numeric"]
        for r in self.stats:
            if r[1] == "categorical":
                out += [f"categorical__{r[0]}_{v}" for v in r[6]]
        out += [f"remainder__{r[0]}" for r in self.stats if r[1] == "cyclical"]
        return out

    def feature_exprs(self) -> list:
        exprs = []
        for c, role, mean, _sd, scale, _mode, _cats in self.stats:
            if role == "numeric":
                known = "NULL" if mean is None else f"'{mean!r}'"
                exprs.append(F.expr(f"(`{c}` - double({known})) / double('{scale!r}') AS `numeric__{c}`"))
        for c, role, _m, _s, _sc, mode, cats in self.stats:
            if role == "categorical":
                filled = F.coalesce(F.col(c).cast("long"), F.lit(mode).cast("long"))
                exprs += [(filled == F.lit(int(v))).cast("double").alias(f"categorical__{c}_{v}")
                          for v in cats]
        for c, role, *_ in self.stats:
            if role == "cyclical":
                exprs.append(F.col(c).cast("double").alias(f"remainder__{c}"))
        return exprs

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project ``df`` to ``keep`` columns followed by the model input columns."""
        return df.select(*keep, *self.feature_exprs())

    def save(self, path: str) -> None:
        """Write the statistics with their column roles as a Parquet table plus a manifest."""
        spark = SparkSession.getActiveSession()
        self.statistics(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/statistics")
        manifest = {"kind": "preprocessor", "columns": [r[0] for r in self.stats]}
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/manifest")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PreprocessorModel":
        manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
        by_name = {r["column_name"]: tuple(r) for r in
                   spark.read.parquet(f"{path}/statistics").collect()}
        rows = [by_name[c] for c in manifest["columns"]]
        return PreprocessorModel([(r[0], r[1], r[2], r[3], r[4], r[5],
                                   list(r[6]) if r[6] is not None else None) for r in rows])


def local_path(path: str) -> str:
    return path.removeprefix("file:") if "://" not in path.removeprefix("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
