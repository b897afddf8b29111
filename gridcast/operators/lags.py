"""Lags, horizon targets and row indices along each series.

Lags and labels count rows, so they equal fixed time offsets only on a
complete, de-duplicated grid (see ``grid.complete_grid`` and
``grid.keep_first``). A series without keys is split into buckets first (see
``buckets``).

A row with a week of lags is seventy times larger than the row itself, though
neighbouring rows share nearly all of them. ``pack_series`` therefore gathers
the rows of a series in short blocks, each with one array of the target values
that its rows need, and ``unpack_series`` reads the columns from there. Only the
blocks are shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators import buckets
from gridcast.operators.grid import series_window

LAG_PREFIX = "target_lag_"
LABEL_PREFIX = "target_forward_"


def lag_names(n_lag: int, prefix: str = LAG_PREFIX) -> list[str]:
    return [f"{prefix}{i}" for i in range(n_lag)]


def label_names(n_forecast: int, prefix: str = LABEL_PREFIX) -> list[str]:
    return [f"{prefix}{h}" for h in range(n_forecast)]


def pack_series(df: DataFrame, keys: Sequence[str], ts: str, target: str, n_lag: int, n_forecast: int) -> DataFrame:
    """Blocks of consecutive rows: ``keys, _block, _rows, _series``.

    ``_series`` holds the target of the ``n_lag`` rows before the block (null where
    there are none), of its own rows, and of the ``n_forecast - 1`` rows behind it.
    """
    size = max(n_lag, n_forecast - 1, 1)
    number = (F.row_number().over(series_window(keys, ts)) - 1).cast("int")
    row = F.struct("_number", *[F.col(c) for c in df.columns if c not in keys])
    blocks = (df.withColumn("_number", number).groupBy(*keys, F.floor(F.col("_number") / size).alias("_block"))
              .agg(F.sort_array(F.collect_list(row)).alias("_rows"))
              .withColumn("_own", F.col("_rows").getField(target)))
    w = Window.partitionBy(*keys).orderBy("_block")
    kind = df.schema[target].dataType
    parts = [F.col("_own")]
    if n_lag:
        parts.insert(0, F.coalesce(F.slice(F.lag("_own").over(w), size - n_lag + 1, n_lag),
                                   F.array_repeat(F.lit(None).cast(kind), n_lag)))
    if n_forecast > 1:
        behind = F.slice(F.lead("_own").over(w), 1, n_forecast - 1)
        parts.append(F.coalesce(behind, F.slice("_own", 1, 0)))
    return blocks.withColumn("_series", F.concat(*parts)).drop("_own")


def mark_complete(df: DataFrame, keys: Sequence[str], ts: str, target: str, n_lag: int, n_forecast: int,
                  out: str = "_complete") -> DataFrame:
    """Tell whether a row has all its lags and horizon targets, from running counts of known values."""
    w = series_window(keys, ts)
    known = F.count(F.when(~F.isnan(target), 1)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    upto = F.lead("_known", n_forecast - 1).over(w) - F.coalesce(F.lag("_known", n_lag + 1).over(w), F.lit(0))
    return df.withColumn("_known", known).withColumn(
        out, F.coalesce(upto == n_lag + n_forecast, F.lit(False))).drop("_known")


def unpack_series(blocks: DataFrame, columns: Sequence[str], n_lag: int, n_forecast: int, prefix: str = LAG_PREFIX,
                  label_prefix: str = LABEL_PREFIX, align: str = "offset") -> DataFrame:
    """The ``columns`` of the packed rows with ``n_lag`` lags and ``n_forecast`` horizon targets."""
    size = max(n_lag, n_forecast - 1, 1)
    rows = blocks.select(*[c for c in blocks.columns if c != "_rows"], F.inline("_rows"))
    rows = rows.withColumn("_at", F.col("_number") % size)
    lag = "get(_series, _at + {0})"
    if align == "left":
        missing = f"greatest({n_lag} - _number, 0)"
        lag = f"CASE WHEN {{0}} + {missing} < {n_lag} THEN get(_series, _at + {{0}} + {missing}) END"
    return rows.select(*columns, *[F.expr(f"{lag.format(i)} AS `{prefix}{i}`") for i in range(n_lag)],
                       *[F.expr(f"get(_series, _at + {n_lag + h}) AS `{label_prefix}{h}`") for h in range(n_forecast)])


def add_lags(df: DataFrame, keys: Sequence[str], ts: str, target: str, n_lag: int = 168,
             prefix: str = LAG_PREFIX, align: str = "offset") -> DataFrame:
    """Add the ``n_lag`` previous values of ``target``, oldest first.

    ``target_lag_0`` is ``n_lag`` rows back and ``target_lag_{n_lag-1}`` the
    previous row. With ``align="offset"`` a lag with too short a history is
    null; ``align="left"`` packs a short history to the left (the first lags
    hold the oldest available rows).
    """
    if align not in ("offset", "left"):
        raise ValueError(f"align must be 'offset' or 'left', not {align!r}")
    if not keys:
        return buckets.own_rows(add_lags(buckets.with_rows_around(df, ts, n_lag, 0), [buckets.BUCKET], ts,
                                         target, n_lag, prefix, align))
    return unpack_series(pack_series(df, keys, ts, target, n_lag, 0), df.columns, n_lag, 0, prefix, align=align)


def add_horizon_targets(df: DataFrame, keys: Sequence[str], ts: str, target: str,
                        n_forecast: int = 24, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Add ``target_forward_h`` = the value ``h`` rows ahead; h = 0 is the current value."""
    if not keys:
        return buckets.own_rows(add_horizon_targets(buckets.with_rows_around(df, ts, 0, n_forecast - 1),
                                                    [buckets.BUCKET], ts, target, n_forecast, prefix))
    return unpack_series(pack_series(df, keys, ts, target, 0, n_forecast), df.columns, 0, n_forecast,
                         label_prefix=prefix)


def index_by_time(df: DataFrame, keys: Sequence[str], ts: str,
                  out: str = "row_index") -> DataFrame:
    """Number each series' rows from 0 in time order."""
    if not keys:
        return buckets.number_rows(df, ts, out)
    return df.withColumn(out, (F.row_number().over(series_window(keys, ts)) - 1).cast("long"))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any missing cell (in ``subset`` when given)."""
    return df.na.drop("any", subset=list(subset) if subset else None)

