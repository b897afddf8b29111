"""Time-grid inspection and repair: bounds, spines, gaps, completion, keep-first.

Grid completion uses one window pass per series: each row looks at the next
stamp and emits itself plus the hours of the gap up to it. That needs no
spine join, keeps the partitioning by series key for the windows that follow,
and never materialises a whole series in one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timefn import hour_position, hours
from gridcast.operators import buckets


def series_window(keys: Sequence[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts) if keys else Window.orderBy(ts)


def time_bounds(df: DataFrame, keys: Sequence[str], ts: str = "datetime",
                step_hours: int = 1) -> DataFrame:
    """First and last stamp per series, rows present and grid steps expected."""
    first, last = F.min(ts), F.max(ts)
    return (df.groupBy(*keys)
            .agg(first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("n_rows"))
            .withColumn("expected", (F.floor((hour_position("last") - hour_position("first"))
                                             / step_hours) + 1).cast("long")))


def time_spine(bounds: DataFrame, keys: Sequence[str], first: str = "first",
               last: str = "last", out_ts: str = "datetime", step_hours: int = 1,
               chunk: int = 1024) -> DataFrame:
    """Every grid step from ``first`` to ``last`` per series, both included.

    Steps are generated in two levels: chunks of ``chunk`` steps first, then
    the steps inside a chunk, so no array holds a whole long range and the
    second explode spreads over partitions.
    """
    span = F.floor((hour_position(last) - hour_position(first)) / step_hours).cast("long")
    chunks = bounds.select(*keys, F.col(first).alias("_f"), span.alias("_n"),
                           F.explode(F.sequence(F.lit(0).cast("long"),
                                                F.floor(span / chunk).cast("long"))).alias("_c"))
    steps = chunks.select(*keys, "_f", F.explode(
        F.sequence(F.col("_c") * chunk, F.least(F.col("_c") * chunk + chunk - 1, F.col("_n"))
                   )).alias("_i"))
    return steps.select(*keys, (F.col("_f") + F.make_dt_interval(
        hours=(F.col("_i") * step_hours).cast("int"))).alias(out_ts))


def complete_grid(df: DataFrame, keys: Sequence[str], ts: str = "datetime",
                  flag_col: str | None = "is_added", step_hours: int = 1) -> DataFrame:
    """Insert an all-null row for every missing step between a series' first and last stamp.

    ``df`` must be unique on ``(*keys, ts)``. Existing rows are kept unchanged;
    added rows carry nulls in every other column and ``flag_col = true``.
    Running it on its own output adds nothing. Without keys, ``df`` is one
    series, and each time bucket sees the row that follows it.
    """
    if not keys:
        return buckets.own_rows(complete_grid(buckets.with_known_around(df, ts, [ts], before=0, after=1),
                                              [buckets.BUCKET], ts, flag_col, step_hours))
    w = series_window(keys, ts)
    step = hours(step_hours)
    nxt = F.lead(ts).over(w)
    last_in_gap = F.coalesce(nxt - step, F.col(ts))
    others = [c for c in df.columns if c not in (*keys, ts)]
    staged = df.select("*", F.greatest(F.col(ts), last_in_gap).alias("_gap_end"))
    with_gap = staged.select("*", F.posexplode(F.sequence(F.col(ts), F.col("_gap_end"),
                                                          step)).alias("_pos", "_t"))
    out = [*[F.col(k) for k in keys], F.col("_t").alias(ts)]
    out += [F.when(F.col("_pos") == 0, F.col(c)).alias(c) for c in others]
    if flag_col:
        out.append((F.col("_pos") > 0).alias(flag_col))
    return with_gap.select(*out)


def missing_timestamps(df: DataFrame, keys: Sequence[str], ts: str = "datetime",
                       step_hours: int = 1) -> DataFrame:
    """Grid steps between a series' first and last stamp that have no row."""
    g = complete_grid(df.select(*keys, ts).distinct(), keys, ts, "_added", step_hours)
    return g.where("_added").select(*keys, ts)


def duplicate_timestamps(df: DataFrame, keys: Sequence[str], ts: str = "datetime") -> DataFrame:
    """Stamps occurring more than once per series, with row and distinct-row counts."""
    values = [c for c in df.columns if c not in (*keys, ts) and not c.startswith("_")]
    row = F.struct(*[F.col(c) for c in values]) if values else F.lit(1)
    return (df.groupBy(*keys, ts)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_distinct"))
            .where("n_rows > 1"))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` order; values are never merged.

    Uses a minimum over ``struct(order..., row)`` so the map side can drop
    later copies before the shuffle. ``order_by`` must make rows unique within
    a key (a file path and row position do).
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c)
                                                       for c in payload])
