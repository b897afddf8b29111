"""Filling of missing cells along each series: quadratic interpolation and carry fills.

A series without keys is split into buckets that also hold the nearest known
values around them (see ``buckets``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timefn import hour_position
from gridcast.operators import buckets
from gridcast.operators.grid import series_window


def fill_forward_backward(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                          flag_col: str | None = None) -> DataFrame:
    """Carry the last known value forward, then fill leading nulls with the first known one.

    A null that follows a known value takes the latest earlier value; a
    leading null takes the earliest known value of the series, which is the
    first non-null over the whole partition (one linear pass, no reversed
    frame). A column with no known value stays null. ``flag_col`` marks rows
    where any of ``cols`` was replaced.
    """
    if not keys:
        return buckets.own_rows(fill_forward_backward(buckets.with_known_around(df, ts, cols), [buckets.BUCKET],
                                                      ts, cols, flag_col))
    w = series_window(keys, ts)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(before),
                            F.first(c, ignorenulls=True).over(whole)) for c in cols}
    out = [filled[c].alias(c) if c in filled else F.col(c) for c in df.columns]
    if flag_col:
        replaced = [F.col(c).isNull() & filled[c].isNotNull() for c in cols]
        any_replaced = replaced[0]
        for r in replaced[1:]:
            any_replaced = any_replaced | r
        out.append(any_replaced.alias(flag_col))
    return df.select(*out)


def _through(points: Sequence[str]) -> str:
    """SQL for the value at ``_x`` of the polynomial through ``points``, columns with fields x and y."""
    terms = []
    for p in points:
        others = "".join(f" * (_x - {q}.x) / ({p}.x - {q}.x)" for q in points if q != p)
        terms.append(f"{p}.y{others}")
    return " + ".join(terms)


def _quadratic_fill(c: str) -> str:
    """SQL for a value from the known points before (b1, b2) and after (a1, a2) it, nearest first.

    Two points before and one after give a parabola, and so do one before and
    two after; one on each side gives a line. Without a point on both sides the
    result is null.
    """
    b1, b2, a1, a2 = (f"`_{name}_{c}`" for name in ("b1", "b2", "a1", "a2"))
    return (f"CASE WHEN {b1} IS NULL OR {a1} IS NULL THEN NULL"
            f" WHEN {b2} IS NOT NULL THEN {_through([b2, b1, a1])}"
            f" WHEN {a2} IS NOT NULL THEN {_through([b1, a1, a2])} ELSE {_through([b1, a1])} END")


def interpolate_quadratic(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                          position: Column | None = None) -> DataFrame:
    """Fill null cells inside each series by local quadratic interpolation.

    ``x`` is the stamp's position in hours (or ``position``). Known values are
    unchanged; nulls before the first or after the last known value stay null.
    The neighbours are found with ``lag``/``lead ... IGNORE NULLS`` over one
    window, so the work is linear in the series length.
    """
    if not keys:
        return buckets.own_rows(interpolate_quadratic(buckets.with_known_around(df, ts, cols), [buckets.BUCKET],
                                                      ts, cols, position))
    w = series_window(keys, ts)
    x = (position if position is not None else hour_position(ts)).cast("double")
    points = [F.expr(f"CASE WHEN `{c}` IS NOT NULL THEN struct(_x AS x, `{c}` AS y) END AS `_pt_{c}`") for c in cols]
    near = [F.expr(f"{fn}(`_pt_{c}`, {k}) IGNORE NULLS").over(w).alias(f"_{name}_{c}") for c in cols
            for name, fn, k in (("b1", "lag", 1), ("b2", "lag", 2), ("a1", "lead", 1), ("a2", "lead", 2))]
    staged = df.select("*", x.alias("_x")).select("*", *points).select("*", *near)
    return staged.select(*[F.expr(f"coalesce(`{c}`, {_quadratic_fill(c)}) AS `{c}`") if c in cols else F.col(c)
                           for c in df.columns])
