"""Calendar features, cyclical encodings and rule-based holiday calendars.

Calendar parts follow the forecasting convention of the project: ``hour`` is
1–24, ``wday`` is 1 (Monday) to 7 (Sunday), ``week_hour = 24·(wday − 1) +
hour`` (1–168). ``weekend`` is Saturday and Sunday; ``work_hour`` covers the
hours 07:00–17:59, weekends and holidays included.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Periods of the cyclical encodings, by calendar part.
CYCLE_PERIODS = {"hour": 24, "week_hour": 168, "month": 12, "quarter": 4, "wday": 7}
CATEGORICAL_FLAGS = ["weekend", "work_hour", "year", "holiday_name"]


def hour_of_day(ts: Column) -> Column:
    return (F.hour(ts) + 1).cast("int")


def weekday_1(ts: Column) -> Column:
    return (F.weekday(ts) + 1).cast("int")


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    t = F.col(ts) if isinstance(ts, str) else ts
    hour, wday = hour_of_day(t), weekday_1(t)
    return {
        "hour": hour,
        "month": F.month(t).cast("int"),
        "quarter": F.quarter(t).cast("int"),
        "wday": wday,
        "week_hour": (F.lit(24) * (wday - 1) + hour).cast("int"),
        "year": F.year(t).cast("int"),
        "weekend": (F.weekday(t) >= 5).cast("int"),
        "work_hour": F.hour(t).between(7, 17).cast("int"),
    }


def cyclical(x: Column, period: int) -> tuple[Column, Column]:
    angle = x.cast("double") / F.lit(float(period)) * F.lit(2.0 * math.pi)
    return F.sin(angle), F.cos(angle)


def add_calendar_features(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """Add ``weekend``, ``work_hour``, ``year`` and the sin/cos pairs of the cyclical parts."""
    parts = calendar_parts(ts)
    cols = [parts["weekend"].alias("weekend"), parts["work_hour"].alias("work_hour"),
            parts["year"].alias("year")]
    return df.select("*", *cols), parts


def add_cyclical(df: DataFrame, parts: dict[str, Column],
                 periods: dict[str, int] = CYCLE_PERIODS) -> DataFrame:
    out = []
    for name, period in periods.items():
        s, c = cyclical(parts[name], period)
        out += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return df.select("*", *out)


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus, integer arithmetic)."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    month = F.floor((h + l_ - 7 * m + 114) / 31).cast("int")
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(y, month, day)


@dataclass(frozen=True)
class HolidayRule:
    """A holiday on a fixed month and day, or at an offset in days from Easter Sunday."""
    name: str
    month: int | None = None
    day: int | None = None
    easter_offset: int | None = None


# National holidays generated by default.
DEFAULT_RULES = (
    HolidayRule("New Year's Day", month=1, day=1),
    HolidayRule("Ascension Day", easter_offset=39),
    HolidayRule("National Day", month=8, day=1),
    HolidayRule("Christmas Day", month=12, day=25),
)
# Movable days that may be switched on.
OPTIONAL_RULES = (
    HolidayRule("Good Friday", easter_offset=-2),
    HolidayRule("Easter Monday", easter_offset=1),
    HolidayRule("Whit Monday", easter_offset=50),
)


def holiday_calendar(years: DataFrame, year_col: str = "year",
                     rules: Sequence[HolidayRule] = DEFAULT_RULES) -> DataFrame:
    """One row per (holiday_name, holiday_date) for every year in ``years``.

    The rules are expanded per year with ``explode`` of a literal array, so the
    result is a narrow transformation of the (small, distinct) year table.
    """
    rule_structs = F.array(*[F.struct(F.lit(r.name).alias("name"),
                                      F.lit(r.month).cast("int").alias("month"),
                                      F.lit(r.day).cast("int").alias("day"),
                                      F.lit(r.easter_offset).cast("int").alias("offset"))
                             for r in rules])
    y = F.col(year_col).cast("int")
    per_year = years.select(y.alias("_y"), F.explode(rule_structs).alias("_r"))
    date = F.when(F.col("_r.offset").isNotNull(),
                  F.date_add(easter_sunday(F.col("_y")), F.col("_r.offset"))).otherwise(
        F.make_date(F.col("_y"), F.col("_r.month"), F.col("_r.day")))
    return per_year.select(F.col("_r.name").alias("holiday_name"),
                           date.alias("holiday_date")).distinct()
