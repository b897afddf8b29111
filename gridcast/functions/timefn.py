"""Wall-clock time arithmetic on zone-less (``timestamp_ntz``) columns.

All stamps of the project are local wall-clock times without a zone. The
helpers below never pass through a zoned timestamp, so the spring hour that
the clock skips still exists and the autumn hour that repeats is one hour,
whatever the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def ntz(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal that never passes through the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} MINUTES")


def hours(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} HOURS")


def floor_hour(ts: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` to its hour in wall-clock terms."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def interval_hour(stamp: str | Column, shift_minutes: int = 15) -> Column:
    """Hour of an interval whose stamp marks its END: 00:15 … 01:00 give 00:00."""
    return floor_hour(col_of(stamp) - minutes(shift_minutes))


def _days(t: Column) -> Column:
    return F.datediff(F.to_date(t), F.make_date(F.lit(1970), F.lit(1), F.lit(1))).cast("long")


def hour_position(ts: str | Column) -> Column:
    """Whole hours since 1970-01-01 00:00 wall-clock, as a long.

    Built from the calendar day and clock fields, because zone-aware
    differences would merge the skipped spring hour with the next one.
    """
    t = col_of(ts)
    return _days(t) * 24 + F.hour(t)


def quarter_position(ts: str | Column) -> Column:
    """Whole quarter-hours since 1970-01-01 00:00 wall-clock, as a long."""
    t = col_of(ts)
    return _days(t) * 96 + F.hour(t) * 4 + F.floor(F.minute(t) / 15).cast("long")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds (with fraction) since 1970-01-01 00:00 wall-clock, as a double."""
    t = col_of(ts)
    return ((_days(t) * 86400 + F.hour(t) * 3600 + F.minute(t) * 60).cast("double")
            + F.date_part(F.lit("SECOND"), t).cast("double"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` as plain timestamps."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 3600.0
