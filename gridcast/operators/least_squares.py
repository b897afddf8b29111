"""Least-squares chains from one distributed pass over the training rows.

Every link of a linear chain regresses horizon h on ``[1, features,
labels 0…h−1]``, so all links (and any ridge penalty) are solved from the
same Gram matrix ``Zᵀ Z`` of ``Z = [1, features, labels]``. The matrix is
accumulated per partition with NumPy inside the tasks, summed through a
two-level aggregation (so no single task merges every partition), and only
the (k+1)² sums reach the driver, where the small normal equations are
solved.

Scoring feeds each link the predictions of the earlier links. Because every
link is linear, that feedback is folded into one coefficient vector per
horizon on the driver, and a single projection scores all horizons.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.timefn import ntz

# Groups of the first aggregation level of the Gram matrix sum.
GRAM_FAN_IN = 64


def _inputs(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """A line of ones and one for each of the columns ``names``; a null is NaN."""
    x = np.ones((len(names) + 1, batch.num_rows))
    for line, name in zip(x[1:], names):
        line[:] = batch.column(name).to_numpy(zero_copy_only=False)
    return x


def grams(df: DataFrame, cols: Sequence[str], part: Column) -> dict[int, np.ndarray]:
    """``Zᵀ Z`` for ``Z = [1, cols]`` over the rows of each ``part``, an integer with few values."""
    names = list(cols)
    k = len(names) + 1

    def partial(batches):
        sums = {}
        for batch in batches:
            z = _inputs(batch, names)
            if np.isnan(z).any():
                raise ValueError("least squares needs complete rows; drop or fill nulls first")
            parts = batch.column("_part").to_numpy()
            found = np.unique(parts).tolist()
            for p in found:
                rows = z[:, parts == p] if len(found) > 1 else z
                sums[p] = sums.get(p, 0) + rows @ rows.T
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(
                [g.ravel() for g in sums.values()], pa.list_(pa.float64()))], names=["part", "g"])

    sums = df.select(*names, part.cast("long").alias("_part")).mapInArrow(partial, "part long, g array<double>")
    level1 = (sums.select("part", array_to_vector("g").alias("v"),
                          (F.abs(F.hash(F.monotonically_increasing_id())) % GRAM_FAN_IN).alias("_g"))
              .groupBy("part", "_g").agg(Summarizer.sum(F.col("v")).alias("v")))
    return {r["part"]: np.asarray(r["v"].toArray()).reshape(k, k)
            for r in level1.groupBy("part").agg(Summarizer.sum(F.col("v")).alias("v")).collect()}


def gram(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """``Zᵀ Z`` for ``Z = [1, cols]`` over all rows of ``df``, and the row count."""
    g = grams(df, cols, F.lit(0)).get(0, np.zeros((len(cols) + 1, len(cols) + 1)))
    return g, int(round(g[0, 0]))


@dataclass
class TimeGrams:
    """Gram matrices of the stretches of time between ``edges``, which add up to those of longer periods."""
    edges: list[_dt.datetime]
    parts: list[np.ndarray]

    @staticmethod
    def of(df: DataFrame, cols: Sequence[str], ts: str, edges: Iterable[_dt.datetime]) -> "TimeGrams":
        """One pass over ``df``, whatever the number of periods asked for later."""
        edges = sorted(set(edges))
        number = F.lit(0)
        for edge in edges:
            number = number + (F.col(ts) >= ntz(edge)).cast("int")
        found = grams(df, cols, number)
        return TimeGrams(edges, [found.get(i, np.zeros((len(cols) + 1,) * 2)) for i in range(len(edges) + 1)])

    def between(self, start: _dt.datetime | None = None, end: _dt.datetime | None = None) -> np.ndarray:
        """The matrix of ``start <= ts < end``; both are edges, or None for no limit."""
        first = 0 if start is None else self.edges.index(start) + 1
        last = len(self.edges) + 1 if end is None else self.edges.index(end) + 1
        return sum(self.parts[first:last], np.zeros_like(self.parts[0]))


def mean_and_deviation(g: np.ndarray, column: int) -> tuple[float, float]:
    """Mean and population deviation of a column over the rows of a Gram matrix; rounding gives no deviation."""
    mean = g[0, column] / g[0, 0]
    variance = g[column, column] / g[0, 0] - mean ** 2
    return float(mean), float(np.sqrt(variance)) if variance > 1e-12 * max(1.0, mean ** 2) else 0.0


def standardise_gram(g: np.ndarray, columns: Sequence[int], by: np.ndarray) -> np.ndarray:
    """The matrix of rows whose ``columns`` are standardised with the mean and deviation in matrix ``by``.

    A deviation of 0 counts as 1.
    """
    change = np.eye(len(g))
    for c in columns:
        mean, deviation = mean_and_deviation(by, c)
        scale = deviation or 1.0
        change[c, c], change[0, c] = 1 / scale, -mean / scale
    return change.T @ g @ change


def solve_link(g: np.ndarray, inputs: Sequence[int], target: int, ridge: float = 0.0) -> np.ndarray:
    """Least-squares weights over ``[1, inputs]`` for column ``target`` of a Gram matrix.

    ``ridge`` weighs the sum of squared weights against the mean squared error,
    so its effect does not fade as rows are added. The intercept is not penalised. A singular system (collinear indicator
    columns) gets the minimum-norm solution, which gives the same fitted values.
    """
    idx = [0, *inputs]
    a = g[np.ix_(idx, idx)].copy()
    if ridge:
        a[1:, 1:] += ridge * g[0, 0] * np.eye(len(idx) - 1)
    b = g[idx, target]
    if ridge and g[0, 0]:
        return np.linalg.solve(a, b)  # the penalty makes the system regular
    return np.linalg.lstsq(a, b, rcond=None)[0]


@dataclass
class LinearChain:
    """Per-link weights over ``[1, features, earlier horizons]``."""
    features: list[str]
    labels: list[str]
    weights: list[list[float]]
    ridge: float = 0.0

    def effective(self) -> np.ndarray:
        """Per-horizon weights over ``[1, features]`` with the prediction feedback folded in."""
        f = len(self.features) + 1
        eff = []
        for w in self.weights:
            w = np.asarray(w)
            e = w[:f].copy()
            for j, c in enumerate(w[f:]):
                e = e + c * eff[j]
            eff.append(e)
        return np.vstack(eff)

    def predict(self, df: DataFrame, prefix: str = "prediction_", keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``prediction_h`` columns, scored in Arrow batches inside the tasks.

        With ``keep``, only those columns of ``df`` and the features are read, and only those returned.
        """
        return score_chains(df, [self], [prefix], keep)

    def rmse(self, g: np.ndarray) -> float | None:
        """Error over the rows and horizons of a Gram matrix of ``[1, features, labels]``; None without rows."""
        if not g[0, 0]:
            return None
        errors = np.hstack([-self.effective(), np.eye(len(self.labels))])
        return float(np.sqrt(max(0.0, np.einsum("hi,ij,hj->", errors, g, errors)) / g[0, 0] / len(self.labels)))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        manifest = {"kind": "least_squares_chain", "features": self.features,
                    "labels": self.labels, "ridge": self.ridge, "weights": self.weights}
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/manifest")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearChain":
        m = json.loads(spark.read.text(f"{path}/manifest").first()[0])
        return LinearChain(m["features"], m["labels"], m["weights"], m["ridge"])


def _prediction_fields(n: int, prefix: str) -> list[T.StructField]:
    return [T.StructField(f"{prefix}{h}", T.DoubleType()) for h in range(n)]


def score_chains(df: DataFrame, chains: Sequence["LinearChain"],
                 prefixes: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Append the predictions of several chains over the same features to every row, or to its ``keep`` columns."""
    feats = chains[0].features
    keep = list(df.columns if keep is None else keep)
    df = df.select(*keep, *[f for f in feats if f not in keep])
    eff = [c.effective() for c in chains]
    out_schema = T.StructType(df.schema.fields[:len(keep)] + [
        f for c, p in zip(chains, prefixes) for f in _prediction_fields(len(c.labels), p)])

    def score(batches):
        for batch in batches:
            x = _inputs(batch, feats)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(p, from_pandas=True) for e in eff for p in e @ x)], names=names)

    names = out_schema.names
    return df.mapInArrow(score, out_schema)


def chain_error_sums(df: DataFrame, chains: Sequence["LinearChain"]) -> DataFrame:
    """Per chain, the sums behind pooled forecast metrics over all rows and horizons.

    Each task reduces its rows to one small row per chain (count, Σe², Σ|e|,
    Σ|e|/max(|a|, ε), Σa, Σa²), and one aggregation adds them up. Constant actuals
    are told by their extremes, since rounding leaves their variance above zero.
    """
    feats, labels = chains[0].features, chains[0].labels
    eff = [c.effective() for c in chains]
    eps = 2.220446049250313e-16

    def sums(batches):
        acc = np.zeros((len(chains), 6))
        low, high = np.inf, -np.inf
        for batch in batches:
            x, a = _inputs(batch, feats), _inputs(batch, labels)[1:]
            low, high = min(low, a.min(initial=np.inf)), max(high, a.max(initial=-np.inf))
            for i, e in enumerate(eff):
                err = a - e @ x
                acc[i] += [a.size, (err ** 2).sum(), np.abs(err).sum(),
                           (np.abs(err) / np.maximum(np.abs(a), eps)).sum(), a.sum(),
                           (a ** 2).sum()]
        yield pa.RecordBatch.from_pydict({"chain": np.arange(len(chains)), **{
            k: acc[:, j] for j, k in enumerate(("n", "sse", "sae", "sape", "sa", "saa"))},
            "low": np.full(len(chains), low), "high": np.full(len(chains), high)})

    parts = df.select(*feats, *labels).mapInArrow(
        sums, "chain long, n double, sse double, sae double, sape double, sa double, saa double, "
              "low double, high double")
    agg = parts.groupBy("chain").agg(*[F.sum(c).alias(c) for c in
                                       ("n", "sse", "sae", "sape", "sa", "saa")],
                                     F.min("low").alias("low"), F.max("high").alias("high"))
    mse = F.col("sse") / F.col("n")
    var = F.greatest(F.col("saa") / F.col("n") - (F.col("sa") / F.col("n")) ** 2, F.lit(0.0))
    r2 = (F.when((F.col("low") < F.col("high")) & (var > 0), 1 - mse / var).when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select("chain", F.sqrt(mse).alias("rmse"), (F.col("sae") / F.col("n")).alias("mae"),
                      r2.alias("r2"), (F.col("sape") / F.col("n")).alias("mape"))


def chain_from_gram(g: np.ndarray, features: Sequence[str], labels: Sequence[str],
                    ridge: float = 0.0) -> LinearChain:
    f = len(features)
    weights = []
    for h in range(len(labels)):
        inputs = list(range(1, f + 1)) + list(range(f + 1, f + 1 + h))
        weights.append(solve_link(g, inputs, f + 1 + h, ridge).tolist())
    return LinearChain(list(features), list(labels), weights, ridge)


def fit_linear_chain(train: DataFrame, features: Sequence[str], labels: Sequence[str],
                     ridge: float = 0.0) -> LinearChain:
    """Fit a least-squares chain; link h sees the features and the true labels 0…h−1."""
    g, _ = gram(train, [*features, *labels])
    return chain_from_gram(g, features, labels, ridge)
