"""Splitting one long series without a key, so that window operators run on it in many tasks.

A window without a partition key puts the whole series into one task. Here the
series is cut into buckets of time or of rows instead, and each bucket also gets
copies of the rows around it that its own rows can depend on. The window
operators then take the bucket for the key, and the copies are dropped again.

Only one short row per bucket passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timefn import hour_position

BUCKET, COPIED = "_bucket", "_copied"
BUCKET_HOURS = 2048
BUCKET_ROWS = 2048


def _time_bucket(ts: str) -> Column:
    return F.floor(hour_position(ts) / BUCKET_HOURS).cast("long")


def own_rows(df: DataFrame) -> DataFrame:
    """What is left without the copies, and without the columns of this module."""
    return df.where(~F.coalesce(F.col(COPIED), F.lit(False))).drop(BUCKET, COPIED)


def number_rows(df: DataFrame, ts: str, out: str) -> DataFrame:
    """Number the rows from 0 in time order: the place in the bucket plus the rows of earlier buckets."""
    staged = df.withColumn(BUCKET, _time_bucket(ts))
    offsets, total = [], 0
    for bucket, n in sorted((r[0], r[1]) for r in staged.groupBy(BUCKET).count().collect()):
        offsets.append((bucket, total))
        total += n
    before = df.sparkSession.createDataFrame(offsets, f"{BUCKET} long, _before long")
    place = F.row_number().over(Window.partitionBy(BUCKET).orderBy(ts))
    return (staged.join(before, BUCKET).withColumn(out, (F.col("_before") + place - 1).cast("long"))
            .select(*df.columns, out))


def with_rows_around(df: DataFrame, ts: str, before: int, after: int) -> DataFrame:
    """Buckets of consecutive rows with copies of the ``before`` rows ahead and the ``after`` rows behind."""
    size = max(BUCKET_ROWS, before, after)
    bucket, place = F.floor(F.col("_number") / size).cast("long"), F.col("_number") % size

    def part(shift: int) -> Column:
        return F.struct((bucket + shift).alias(BUCKET), F.lit(shift != 0).alias(COPIED))

    parts = F.array_compact(F.array(part(0), F.when(place >= size - before, part(1)), F.when(place < after, part(-1))))
    return number_rows(df, ts, "_number").select(*df.columns, F.inline(parts))


def _carried(buckets: Iterable[tuple[int, list[list[_dt.datetime]]]], n: int) -> set[tuple[int, _dt.datetime]]:
    """For each bucket the ``n`` stamps of each column that were met last in the buckets before it."""
    out, last = set(), {}
    for bucket, columns in buckets:
        for i, stamps in enumerate(columns):
            known = last.get(i, [])
            out |= {(bucket, stamp) for stamp in known}
            last[i] = (stamps + known)[:n]
    return out


def with_known_around(df: DataFrame, ts: str, cols: Sequence[str], before: int = 2, after: int = 2) -> DataFrame:
    """Buckets of time with copies of the rows that hold the nearest known values around them.

    For each of ``cols``, these are the last ``before`` rows with a value ahead of the bucket
    and the first ``after`` behind it, however far away. ``df`` is unique on ``ts``.
    """
    staged = df.withColumn(BUCKET, _time_bucket(ts))
    known = [F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.col(ts)))) for c in cols]
    ends = staged.groupBy(BUCKET).agg(
        *[F.slice(F.reverse(k), 1, max(1, before)).alias(f"last_{i}") for i, k in enumerate(known)],
        *[F.slice(k, 1, max(1, after)).alias(f"first_{i}") for i, k in enumerate(known)]).orderBy(BUCKET).collect()
    n = len(cols)
    wanted = (_carried(((r[0], list(r[1:n + 1])) for r in ends), before)
              | _carried(((r[0], list(r[n + 1:])) for r in reversed(ends)), after))
    links = df.sparkSession.createDataFrame(sorted(wanted), f"{BUCKET} long, {ts} timestamp_ntz")
    copies = df.join(links, ts).select(*df.columns, BUCKET, F.lit(True).alias(COPIED))
    return staged.withColumn(COPIED, F.lit(False)).unionByName(copies)
