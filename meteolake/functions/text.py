"""Text helpers: Unicode trimming and strict number and id recognition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake import settings

# Unicode white space: the characters Python's str.isspace() accepts (tab, line feed,
# vertical tab, form feed, carriage return, the four information separators, space,
# next line, no-break space, Ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic
# space). Spark's one-argument trim() removes only ASCII spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# An optionally signed decimal with optional fraction and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL.

    Trimming looks every character up in the whole list, so text that begins and ends
    with a visible ASCII character, as nearly all does, is passed through untrimmed.
    """
    last = F.substring(col, -1, 1)
    tidy = (col >= "!") & (col < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(tidy, col).otherwise(F.trim(col, F.lit(WHITESPACE)))


def is_blank(col: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col.isNull() | (strip(col) == "")


def is_placeholder(trimmed: Column) -> Column:
    """Empty text or a 'no reading' placeholder in any case."""
    return (trimmed == "") | F.upper(trimmed).isin(*settings.VALUE_PLACEHOLDERS)


def parse_number(trimmed: Column) -> Column:
    """A double from already-trimmed text in plain decimal or exponent notation, else NULL.

    The pattern guard keeps out what a cast would otherwise take ('1d', 'NaN', 'inf', hex).
    """
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def parse_integer(trimmed: Column) -> Column:
    """A 64-bit integer from already-trimmed signed digits ('0123' is 123), else NULL."""
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))
