"""Parsing of raw kWh cells.

Valid cells are decimal text: optional sign, digits with an optional
decimal point (digits on at least one side) and an optional exponent,
surrounded by optional spaces or tabs. A decimal comma is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number accepted in a kWh cell after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters trimmed from both ends of a cell.
BLANKS = " \t"

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_BAD = "bad_number"


def trimmed(kwh: Column) -> Column:
    return F.trim(kwh, F.lit(BLANKS))


def kwh_status(kwh: Column) -> Column:
    t = trimmed(kwh)
    return (F.when(t.isNull() | (t == ""), F.lit(STATUS_MISSING))
            .when(t.rlike(NUMBER_PATTERN), F.lit(STATUS_OK))
            .otherwise(F.lit(STATUS_BAD)))


def kwh_to_mwh(kwh: Column, divisor: float = 1000.0) -> Column:
    """Number / divisor for valid cells, null for missing or malformed ones."""
    t = trimmed(kwh)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double") / F.lit(divisor))
