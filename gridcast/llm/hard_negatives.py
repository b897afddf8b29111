"""Hard negatives for training embeddings: rows of another label that score just below a positive.

Every anchor is scored against every row. The pairs are dealt out in cells, a
block of anchors against a group of rows, both of bounded size. A cell keeps
what can still matter: the best rows of the anchor's own label and, once the
positives of an anchor are known, the first rows inside each one's window. What
is left is packed into (anchor, falling score, id) keys and dealt out by anchor
with a secondary sort. One pass over the sorted keys then opens a window at each
positive and writes the negatives that follow, holding no more than the windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import stored

ANCHOR_BLOCK = 4096
ROW_GROUP = 16_384
CHUNK = 256  # anchors scored at once within a cell
NEGATIVES = ("anchor_id long, positive_id long, rank int, negative_id long, "
             "positive_score long, negative_score long")


def _usable(items: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column,
            scale: int) -> DataFrame:
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = items.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.struct(
            F.col(label_col).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")).alias("row"))
    return stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    sizes = lists.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.combine_chunks().flatten().to_numpy()
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; those beyond 64 bits count as the end of that range."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    most = np.outer(np.abs(x).max(axis=1, initial=0), np.abs(y).max(axis=1, initial=0)) * max(1, a.shape[1])
    large = most >= 2.0 ** 53  # a double may round these
    out = np.where(large, 0, x @ y.T).astype(np.int64)
    for i, j in zip(*np.nonzero(large)):
        exact = sum(p * q for p, q in zip(a[i].tolist(), b[j].tolist()))
        out[i, j] = min(max(exact, -2 ** 63), 2 ** 63 - 1)
    return out


def _first(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores ``among`` the rows, which are in order of id."""
    at = np.flatnonzero(among)
    falling = ~scores[at]
    if len(at) > n:
        near = falling <= np.partition(falling, n - 1)[n - 1]
        at, falling = at[near], falling[near]
    return at[np.argsort(falling, kind="stable")[:n]]


def _scored(anchors: DataFrame, rows: DataFrame, choose) -> DataFrame:
    """``anchor_id, id, score`` of the pairs that ``choose`` takes in each cell.

    ``choose(anchor, scores, same_label, ids)`` gets one anchor with all rows of the
    group and returns their places.
    """
    n_blocks, n_groups = anchors.count() // ANCHOR_BLOCK + 1, rows.count() // ROW_GROUP + 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[], [], []]
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
                        for t in (left, right))
            ids, labels, vectors = right["id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"], width)
            for start in range(0, left.num_rows, CHUNK):
                some = left.slice(start, CHUNK)
                products = inner_products(_matrix(some["vector"], width), vectors)
                for anchor, scores in zip(some.drop_columns("vector").to_pylist(), products):
                    at = choose(anchor, scores, labels == anchor["label"], ids)
                    for column, values in zip(found, (np.full(len(at), anchor["id"]), ids[at], scores[at])):
                        column.append(values)
        none = np.zeros(0, np.int64)
        return pa.table(dict(zip(("anchor_id", "id", "score"), (np.concatenate([none, *c]) for c in found))))

    return (anchors.select("*", part(n_blocks).alias("block"), every(n_groups).alias("group")).groupBy("block", "group")
            .cogroup(rows.select(*(F.col(c).alias(c) for c in rows.columns), part(n_groups).alias("group"),
                                 every(n_blocks).alias("block")).groupBy("block", "group"))
            .applyInArrow(cell, "anchor_id long, id long, score long"))


def open_windows(sorted_keys, n_negatives: int, lowest_percent: int) -> Iterator[tuple]:
    """Rows of ``NEGATIVES`` from ``((anchor, -score, is_negative, id), None)`` in ascending order."""
    anchor, windows = None, []
    for (of, falling, is_negative, item), _ in sorted_keys:
        score = -falling
        if of != anchor:
            anchor, windows = of, []
        if not is_negative:
            windows.append((item, score, 0))
            continue
        still_open = []
        for positive, positive_score, rank in windows:
            if 100 * score >= lowest_percent * positive_score and score <= positive_score:
                yield anchor, positive, rank + 1, item, positive_score, score
                if rank + 1 < n_negatives:
                    still_open.append((positive, positive_score, rank + 1))
        windows = still_open


def hard_negatives(items: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", n_positives: int = 5, n_negatives: int = 5,
                   lowest_percent: int = 80, scale: int = 256) -> DataFrame:
    """The first negatives below each of an anchor's best positives; columns as in ``NEGATIVES``.

    A score is the inner product of vectors whose components are multiplied by
    ``scale`` and rounded down. An anchor's positives are the ``n_positives``
    other rows of its label with the highest scores. The negatives of a positive
    are the first ``n_negatives`` rows of other labels that score no more than it
    and at least ``lowest_percent`` of it. Equal scores are ordered by id.

    Rows without id, label or vector, and vectors with a component that is null or
    not finite take no part. Of rows that repeat an id, the one with the smallest
    label and vector counts. Shorter vectors are filled up with zeros. Anchors
    without positives, and positives without negatives, have no rows in the result.
    """
    rows = _usable(items, id_col, vector_col, label_col, is_anchor, scale)
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def best_of_label(anchor, scores, same_label, ids):
        return _first(scores, same_label & (ids != anchor["id"]), n_positives)

    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    positives = stored(_scored(anchors, rows, best_of_label).withColumn("rank", rank)
                       .where(F.col("rank") <= n_positives).drop("rank"), "positives")

    def inside_windows(anchor, scores, same_label, ids):
        places = [np.zeros(0, np.int64)]
        for score in set(anchor["positive_scores"]):
            lowest = max(-(-lowest_percent * score // 100), -2 ** 63)
            if lowest <= score:
                places.append(_first(scores, ~same_label & (scores >= lowest) & (scores <= score), n_negatives))
        return np.unique(np.concatenate(places))

    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positive_scores"))
    negatives = _scored(anchors.join(windows, "id"), rows, inside_windows)
    keys = positives.withColumn("is_negative", F.lit(False)).unionByName(negatives.withColumn("is_negative", F.lit(True)))

    spark = items.sparkSession
    found = (keys.rdd.map(lambda r: ((r.anchor_id, -r.score, r.is_negative, r.id), None))
             .repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                                 lambda key: hash(key[:1]))
             .mapPartitions(lambda part: open_windows(part, n_negatives, lowest_percent)))
    return spark.createDataFrame(found, NEGATIVES)
