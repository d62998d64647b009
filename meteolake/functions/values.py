"""Reading values: text parsing, wind bearings and the stored three-decimal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.text import is_placeholder, parse_number, strip
from meteolake.schemas import VALUE

# First '(' directly followed by a signed number with an optional fraction.
_BEARING = r"\(([+-]?[0-9]+(\.[0-9]+)?)"


def parse_value(text: Column) -> Column:
    """A double from a reading's text; placeholders and junk give NULL."""
    return _number(strip(text))


def parse_bearing(text: Column) -> Column:
    """Bearing degrees from compass text such as 'WNW (303.1°)'; otherwise as parse_value."""
    return _bearing(strip(text))


def _number(trimmed: Column) -> Column:
    return F.when(is_placeholder(trimmed), F.lit(None).cast("double")).otherwise(parse_number(trimmed))


def _bearing(trimmed: Column) -> Column:
    bracketed = F.regexp_extract(trimmed, _BEARING, 1)
    return (
        F.when(is_placeholder(trimmed), F.lit(None).cast("double"))
        .when(bracketed != "", bracketed.try_cast("double"))
        .otherwise(parse_number(trimmed))
    )


def parse_measure_value(trimmed: Column, code: Column) -> Column:
    """The number of a reading from already-trimmed text: bearings for wind direction, plain numbers otherwise."""
    return F.when(code == "wind-direction", _bearing(trimmed)).otherwise(_number(trimmed))


def quantize(value: Column) -> Column:
    """Round half away from zero to the stored decimal(10,3); NULL when it cannot be stored."""
    return value.try_cast(VALUE)


def overflows(value: Column) -> Column:
    """True when a non-NULL number rounds to 10^7 or more in magnitude."""
    return value.isNotNull() & quantize(value).isNull()
