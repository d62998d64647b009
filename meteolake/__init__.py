"""Spark-native weather-station telemetry warehouse.

Landed poll responses are validated, cleaned and deduplicated into a star schema
(stations, measures, readings, a latest-reading snapshot, hourly and daily rollups,
and a run audit), which then serves station-status views and dashboard measures.
Every job is a DataFrame plan; nothing funnels data through the Spark driver.
"""

__version__ = "0.1.0"
