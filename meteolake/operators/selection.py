"""Run configuration: which measures a run loads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import settings

_NAME = re.compile(r"^[A-Za-z0-9_-]+$")


def parse_measure_list(text: str | None) -> list[str]:
    """Split a comma-separated measure list, trimming items and dropping blanks.

    A blank list means all seven measures. Names may hold only letters, digits, '_'
    and '-'; anything else is a configuration error.
    """
    items = [item.strip() for item in (text or "").split(",") if item.strip()]
    if not items:
        return list(settings.MEASURE_CODES)
    bad = [item for item in items if not _NAME.match(item)]
    if bad:
        raise ValueError(f"invalid measure names: {bad}")
    return items


def select_measures(raw: DataFrame, measures: list[str]) -> DataFrame:
    """Landed rows whose requested measure is one of ``measures`` (exact match).

    The predicate is a plain ``IN`` on the requested column, so it reaches the scan and
    prunes partitions where landed files are partitioned by requested measure.
    """
    return raw.where(F.col("requested").isin(*measures))
