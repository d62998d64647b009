"""Station wall time, UTC instants and rollup buckets, independent of the session zone.

Instants are handled as epoch microseconds so that no expression depends on
``spark.sql.session.timeZone``; the station zone has a fixed offset.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake import settings

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_OFFSET_MICROS = settings.STATION_OFFSET_HOURS * _MICROS_PER_HOUR
# 'Y-M-D h:m:s' with a four-digit year, one- or two-digit fields and one space.
_WALL_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def wall_text_to_utc(text: Column) -> Column:
    """Read 'Y-M-D h:m:s' station wall time as a UTC instant; other layouts and
    impossible dates or times give NULL."""
    wall = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_WALL_TIME), F.to_utc_timestamp(wall, settings.STATION_ZONE))


def _micros(instant: Column) -> Column:
    return F.unix_micros(instant)


def station_day(instant: Column) -> Column:
    """Calendar date of an instant in station time (days run 16:00 to 16:00 UTC)."""
    return F.date_from_unix_date(F.floor((_micros(instant) + _OFFSET_MICROS) / _MICROS_PER_DAY).cast("int"))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(_micros(instant) / _MICROS_PER_DAY).cast("int"))


def hour_start(instant: Column) -> Column:
    """The instant truncated to its whole UTC hour."""
    micros = _micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def station_day_start(day: Column) -> Column:
    """The UTC instant at which a station calendar day begins (its local midnight)."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * _MICROS_PER_DAY - _OFFSET_MICROS)


def to_station_wall(instant: Column) -> Column:
    """Render an instant as zone-less station wall time (timestamp_ntz)."""
    local = _micros(instant) + _OFFSET_MICROS
    day = F.date_from_unix_date(F.floor(local / _MICROS_PER_DAY).cast("int"))
    in_day = F.pmod(local, F.lit(_MICROS_PER_DAY))
    seconds = (F.pmod(in_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(in_day / _MICROS_PER_HOUR).cast("int"),
        F.floor(F.pmod(in_day, F.lit(_MICROS_PER_HOUR)) / 60_000_000).cast("int"),
        seconds,
    )


def instant(value: datetime) -> Column:
    """A literal UTC instant that does not depend on the session zone."""
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
