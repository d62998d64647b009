"""Domain settings: the measure catalog, the station time zone and the time windows.

The defaults are the operating values of the feed the warehouse was built for.
Every job takes ``as_of`` explicitly; the values here only describe the domain.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

# Station-local wall time: Asia/Manila, UTC+8 all year (no daylight saving).
STATION_ZONE = "Asia/Manila"
STATION_OFFSET_HOURS = 8

# The seven measure codes in request order; the order is also the arrival rank of a
# measure inside one poll.
MEASURE_CODES = (
    "rainfall",
    "temperature",
    "heat-index",
    "humidity",
    "pressure",
    "wind-speed",
    "wind-direction",
)

# Feed aliases of the measure codes (matched exactly, case-sensitively).
MEASURE_ALIASES = {
    "accumulated_rain_1h": "rainfall",
    "currentTemp": "temperature",
    "heat_index": "heat-index",
    "currentPres": "pressure",
    "wind_speed": "wind-speed",
    "wind_direction": "wind-direction",
}

# Canonical unit of each measure code.
MEASURE_UNITS = {
    "rainfall": "mm",
    "temperature": "°C",
    "heat-index": "°C",
    "humidity": "%",
    "pressure": "hPa",
    "wind-speed": "m/s",
    "wind-direction": "°",
}

# Seed rows of the measure dimension: code, display name, default unit, zero_is_fault.
MEASURE_SEED = (
    ("rainfall", "Hourly Rainfall", "mm", False),
    ("temperature", "Temperature", "°C", True),
    ("heat-index", "Heat Index", "°C", True),
    ("humidity", "Humidity", "%", True),
    ("pressure", "Pressure (MSLP)", "hPa", True),
    ("wind-speed", "Wind Speed", "m/s", False),
    ("wind-direction", "Wind Direction", "°", False),
)

# Sensor-fault rules: a reading of exactly zero is a fault for these measures ...
ZERO_FAULT_MEASURES = ("temperature", "heat-index", "humidity")
# ... and a reading at or below zero is a fault for these.
NON_POSITIVE_FAULT_MEASURES = ("pressure",)

# Placeholder texts that mean "no reading" (compared case-insensitively after trimming).
VALUE_PLACEHOLDERS = ("NA", "N/A", "NULL", "-")

# A station reading older than this is Stale.
STALE_AFTER = timedelta(minutes=90)
# Snapshot candidates: readings ingested within this window before the run.
SNAPSHOT_LOOKBACK = timedelta(hours=2)
# Rollup recompute windows.
HOURLY_LOOKBACK = timedelta(hours=48)
DAILY_LOOKBACK = timedelta(days=40)
# Retention of the three time tables.
RAW_RETENTION = timedelta(hours=48)
HOURLY_RETENTION = timedelta(days=30)
DAILY_RETENTION_DAYS = 365
# Storage budget of the whole store before the footprint report raises a flag (400 MiB).
STORAGE_BUDGET_BYTES = 400 * 1024 * 1024
# Longest station name the dimension stores.
MAX_NAME_LENGTH = 255
# Stored values are NUMERIC(10,3): magnitudes must stay below 10^7.
VALUE_LIMIT = 10_000_000

STATION_STATUSES = ("Active", "Stale", "Offline / Fault")
UNKNOWN_REGION = "Unknown"

# Evaluation instants of the bundled feed replay: the scheduled run after its last poll,
# and the snapshot refresh half an hour after the stored readings end. Jobs accept an
# explicit as_of, or read one from the Spark conf key below.
FEED_AS_OF = datetime(2026, 4, 15, 0, 0, tzinfo=timezone.utc)
SNAPSHOT_AS_OF = datetime(2026, 4, 14, 12, 30, tzinfo=timezone.utc)
AS_OF_CONF = "spark.meteolake.asOf"
SNAPSHOT_AS_OF_CONF = "spark.meteolake.snapshotAsOf"

# Largest piece of a file that one task reads.
SPLIT_BYTES = "16m"
# Pieces that a shuffle is dealt into before Spark joins small ones to tasks of even size.
SHUFFLE_PIECES = "1000"
