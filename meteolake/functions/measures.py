"""Measure names, units, arrival rank and sensor-fault rules as column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.functions.text import is_blank, strip


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def canonical_measure(name: Column) -> Column:
    """Map a feed alias onto its measure code; codes and unknown names pass unchanged."""
    return F.coalesce(F.try_element_at(_literal_map(settings.MEASURE_ALIASES), name), name)


def requested_measure(requested: Column, record_parameter: Column) -> Column:
    """The measure of a landed row: the requested name, or the record's own when blank."""
    return canonical_measure(F.when(is_blank(requested), record_parameter).otherwise(requested))


def is_known_measure(code: Column) -> Column:
    return code.isin(*settings.MEASURE_CODES)


def measure_rank(code: Column) -> Column:
    """Position of a measure code in request order (1-based); unknown codes rank last."""
    ranks = {code: i + 1 for i, code in enumerate(settings.MEASURE_CODES)}
    return F.coalesce(F.try_element_at(_literal_map(ranks), code), F.lit(len(ranks) + 1))


def canonical_unit(code: Column) -> Column:
    return F.try_element_at(_literal_map(settings.MEASURE_UNITS), code)


def sanitize_unit(unit: Column, code: Column) -> Column:
    """Repair a unit text for a measure code.

    U+FFFD becomes a degree sign and the text is trimmed; an empty unit or 'mslp' in any
    case becomes the measure's unit (kept as is for an unknown measure); text with a
    capital C and no degree sign becomes '°C'; anything else is kept.
    """
    cleaned = strip(F.replace(F.coalesce(unit, F.lit("")), F.lit("�"), F.lit("°")))
    return (
        F.when((cleaned == "") | (F.lower(cleaned) == "mslp"),
               F.coalesce(canonical_unit(code), cleaned))
        .when(cleaned.contains("C") & ~cleaned.contains("°"), F.lit("°C"))
        .otherwise(cleaned)
    )


def nullify_faults(code: Column, value: Column) -> Column:
    """NULL for a known sensor fault: zero temperature, heat index or humidity, and
    pressure at or below zero. Everything else, NULL included, is unchanged."""
    fault = (code.isin(*settings.ZERO_FAULT_MEASURES) & (value == 0)) | (
        code.isin(*settings.NON_POSITIVE_FAULT_MEASURES) & (value <= 0)
    )
    return F.when(fault, F.lit(None).cast("double")).otherwise(value)
