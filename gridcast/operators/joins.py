"""Joins of hourly series with covariates, calendars and weather stations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import checked_broadcast
from gridcast.sources.tables import FILE_COL, ROW_COL
from gridcast.operators.grid import keep_first

# Largest covariate or calendar table that is broadcast; an hourly table of a
# century holds fewer rows. Larger ones are joined with a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def strip_suffix(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Remove a literal trailing ``suffix`` from column names; a name clash is an error."""
    renames = {c: c[: -len(suffix)] for c in df.columns
               if c.endswith(suffix) and c not in keep and len(c) > len(suffix)}
    final = [renames.get(c, c) for c in df.columns]
    dupes = {n for n in final if final.count(n) > 1}
    if dupes:
        raise ValueError(f"renaming would give duplicate columns: {sorted(dupes)}")
    return df.withColumnsRenamed(renames) if renames else df


def keep_first_in_file(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the first in file order (``_file``, ``_row`` from the scan)."""
    return keep_first(df, keys, [FILE_COL, ROW_COL]).drop(FILE_COL, ROW_COL)


def align_series(base: DataFrame, covariates: Sequence[DataFrame], on: Sequence[str],
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join each covariate on ``on``; unmatched rows get nulls.

    Repeated covariate keys multiply rows. Value column names must not clash
    with the base. A covariate shared by all series (joined on time alone) is
    broadcast when its size is proven small.
    """
    out = base
    for cov in covariates:
        clash = (set(cov.columns) - set(on)) & set(out.columns)
        if clash:
            raise ValueError(f"covariate columns clash with the base: {sorted(clash)}")
        out = out.join(checked_broadcast(cov, max_broadcast_rows), list(on), "left")
    return out


def national_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct dates of national holidays: rows without a canton, or all where there is no such column.

    The calendar that ``holiday_calendar`` makes from rules has none.
    """
    if "canton" in holidays.columns:
        holidays = holidays.where(F.col("canton").isNull())
    return holidays.select("holiday_date").distinct()


def flag_holidays(df: DataFrame, dates: DataFrame, ts: str = "datetime",
                  date_col: str = "holiday_date", out: str = "holiday_name",
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``out`` = 1 when the date of ``ts`` is in ``dates``, else 0."""
    d = dates.select(F.col(date_col).alias("_hd")).distinct().withColumn("_hit", F.lit(1))
    joined = df.join(checked_broadcast(d, max_broadcast_rows),
                     F.to_date(F.col(ts)) == F.col("_hd"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_hd", "_hit")
