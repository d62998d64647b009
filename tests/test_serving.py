"""Latest view, dashboard measures, response files and reopened warehouses, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.operators.kpis import KPI_COLUMNS, dashboard_measures
from meteolake.operators.views import latest_view
from meteolake.sources.envelopes import check_envelopes, explode_envelopes
from meteolake.sources.warehouse import Warehouse

AS_OF = datetime(2026, 5, 2, 12, 0)


@pytest.fixture(scope="module")
def view(spark):
    """Three made-up stations and two measures; one station has never reported."""
    stations = spark.createDataFrame([(i, name, 10.0, 120.0, region, AS_OF) for i, name, region in
                                      ((1, "Fen", "North"), (2, "Ash", "North"), (3, "Elm", "South"))], schemas.WAREHOUSE["dim_station"][0])
    measures = spark.createDataFrame([("temperature", "Temperature", "°C", True), ("rainfall", "Rainfall", "mm", False)],
                                     schemas.WAREHOUSE["dim_parameter"][0])
    new, old = datetime(2026, 5, 2, 11, 45), datetime(2026, 5, 2, 8, 0)
    latest = spark.createDataFrame([(1, "temperature", new, Decimal("21.5"), "°C", new), (2, "temperature", new, Decimal("24"), "", new),
                                    (1, "rainfall", old, Decimal("3"), "mm", old)], schemas.WAREHOUSE["fact_latest"][0])
    return latest_view(stations, measures, latest, AS_OF)


def test_latest_view(view):
    rows = {(r.site_id, r.parameter): (r.value, r.unit, r.station_status == "Active") for r in view.collect()}
    assert rows == {(1, "temperature"): (Decimal("21.500"), "°C", True), (2, "temperature"): (Decimal("24.000"), "°C", True),
                    (3, "temperature"): (None, "°C", False), (1, "rainfall"): (Decimal("3.000"), "mm", False),
                    (2, "rainfall"): (None, "mm", False), (3, "rainfall"): (None, "mm", False)}


def test_dashboard_measures(view):
    got = dashboard_measures(view)
    assert got.columns == list(KPI_COLUMNS)
    assert [tuple(r) for r in got.collect()] == [(22.75, 2, 1, "Ash", datetime(2026, 5, 2, 19, 45), 3.0)]
    by_region = {r.region: (r.latest_temperature, r.active_stations, r.offline_stations) for r in dashboard_measures(view, ["region"]).collect()}
    assert by_region == {"North": (22.75, 2, 0), "South": (None, 0, 1)}


def test_dashboard_of_an_empty_view_is_one_row(view):
    assert [tuple(r) for r in dashboard_measures(view.where("false")).collect()] == [(None, 0, 0, None, None, None)]


def test_catalog_of_any_length(spark, view):
    stations = spark.createDataFrame([(1, "Fen", 10.0, 120.0, "North", AS_OF)], schemas.WAREHOUSE["dim_station"][0])
    measures = spark.range(10_001).select(F.concat(F.lit("m"), "id").alias("parameter_code"), F.lit("x").alias("display_name"),
                                          F.lit("u").alias("default_unit"), F.lit(False).alias("zero_is_fault"))
    assert latest_view(stations, measures, spark.createDataFrame([], schemas.WAREHOUSE["fact_latest"][0]), AS_OF).count() == 10_001


def test_response_files_keep_number_text(spark):
    element = '{"site_id": 7, "site_name": "a: 5, \\"b\\" -1", "lat": 14.50, "lon": 1e3, "value": -0.10, "readable_unit": "mm"}'
    bodies = [f'{{"success": true, "data": [{element}]}}', f'{{"success": true, "data": [{element}]}} trailing',
              '{"success": true, "success": true, "data": []}', "{} {}", "[1]"]
    files = spark.createDataFrame([(i, i, "rainfall", AS_OF, b) for i, b in enumerate(bodies)],
                                  "envelope_id long, poll_id long, requested string, landed_at timestamp, body string")
    checked = check_envelopes(files)
    assert [r.reason for r in checked.orderBy("envelope_id").collect()] == [None, "not_json", None, "not_json", "not_object"]
    rows = explode_envelopes(checked).collect()
    assert [(r.site_id, r.site_name, r.lat, r.lon, r.value) for r in rows] == [("7", 'a: 5, "b" -1', "14.50", "1e3", "-0.10")]


def test_a_reopened_warehouse_expires_partitions(spark, tmp_path):
    rows = [(i, 1, datetime(2026, 5, day, 1), "rainfall", Decimal("1"), "mm", AS_OF) for i, day in enumerate((1, 2, 3))]
    Warehouse(spark, str(tmp_path)).write("fact_telemetry", spark.createDataFrame(rows, schemas.WAREHOUSE["fact_telemetry"][0]))
    reopened = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        reopened.drop_partitions("fact_telemetry", reopened.partitions("fact_telemetry")[:2])
        assert [r.reading_id for r in reopened.read("fact_telemetry").collect()] == [2]
