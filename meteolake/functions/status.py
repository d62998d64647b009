"""Station status of a snapshot entry at an evaluation instant."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.functions.times import instant


def station_status(value: Column, observed_at: Column, as_of: datetime) -> Column:
    """'Offline / Fault' for a NULL value (never reported included), else 'Stale' when
    observed more than 90 minutes before as_of, else 'Active' (future times included)."""
    stale_before = instant(as_of - settings.STALE_AFTER)
    return (
        F.when(value.isNull(), F.lit("Offline / Fault"))
        .when(observed_at < stale_before, F.lit("Stale"))
        .otherwise(F.lit("Active"))
    )
