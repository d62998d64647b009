"""Outages, station versions, region proposals and sorted files on small made-up tables."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from statistics import median

from meteolake import schemas
from meteolake.operators.cleaning import as_facts
from meteolake.operators.history import station_versions
from meteolake.operators.outages import outages
from meteolake.operators.regions import propose_regions
from meteolake.plans.transform import clean_raw_readings
from meteolake.sources.sorted_files import read_positions, write_sorted
from tests.builders import raw, reading

NOON = datetime(2026, 8, 10, 12, tzinfo=timezone.utc)


def facts(spark, *rows):
    """Facts from (site, measure, minutes after noon, value)."""
    return spark.createDataFrame([(i, site, NOON + timedelta(minutes=m), code, None if value is None else Decimal(value), "", NOON) for i, (site, code, m, value) in enumerate(rows)],
                                 schemas.FACT_TELEMETRY)


def test_outages_need_more_than_ninety_minutes(spark):
    table = facts(spark, (1, "rainfall", 0, 1), (1, "rainfall", 90, 1), (1, "rainfall", 180.5, 1), (1, "rainfall", 200, None),
                  (1, "rainfall", 300, 2), (1, "Rainfall", 400, 2), (2, "rainfall", 0, None), (3, "rainfall", 500, 1), (3, "rainfall", 500, 1))
    found = {(r.site_id, r.parameter, (r.outage_start - datetime(2026, 8, 10, 12)) / timedelta(minutes=1)): (r.outage_end is None, r.minutes)
             for r in outages(table, NOON + timedelta(minutes=490.5)).collect()}
    assert found == {(1, "rainfall", 90): (False, 90.5), (1, "rainfall", 180.5): (False, 119.5), (1, "rainfall", 300): (True, 190.5),
                     (1, "Rainfall", 400): (True, 90.5)}


def test_every_second_reports_reach_the_window_as_one_row_a_slot(spark):
    plan = outages(facts(spark, (1, "rainfall", 0, 1)), NOON)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("HashAggregate")      # the window is above the aggregation


def test_a_return_to_an_earlier_name_is_a_new_version(spark):
    rows = raw(spark, reading(1, site_name="Old"), reading(2, site_name=" Old "), reading(4, site_name="New"), reading(4, seq=1, site_name="Newer"),
               reading(5, site_name="Old"), reading(7, site_name="Old", lat="14.75"), reading(9, site_name=None), reading(3, site_id="7"))
    cleaned = as_facts(clean_raw_readings(rows), "poll_id", "arrival")
    found = sorted((r.site_id, r.first_poll, r.last_poll, r.site_name, r.latitude, r.is_current) for r in station_versions(cleaned).collect())
    assert found == [(7, 3, 3, "Heron Flat", 14.5, True), (412, 1, 2, "Old", 14.5, False), (412, 4, 4, "Newer", 14.5, False),
                     (412, 5, 5, "Old", 14.5, False), (412, 7, 7, "Old", 14.75, True)]


def ground_km(a, b):
    """Great-circle distance by the haversine formula."""
    (p, q), (r, s) = (map(math.radians, a), map(math.radians, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def stations(spark, rows):
    return spark.createDataFrame([(i, f"s{i}", lat, lon, region, NOON) for i, lat, lon, region in rows], schemas.DIM_STATION)


def test_nearest_region_equals_a_search_of_all_stations(spark):
    pick = random.Random(8)
    anywhere = lambda: (pick.choice([-90.0, 90.0, 89.9, pick.uniform(-90, 90)]), pick.choice([180.0, -180.0, 179.99, -179.99, pick.uniform(-180, 180)]))
    city = lambda: (14.5 + pick.uniform(0, 0.01), 121 + pick.uniform(0, 0.01))
    rows = [(i, *(city() if i % 3 else anywhere()), pick.choice(["Unknown", "Unknown", "North", "unknown", ""])) for i in range(400)]
    rows += [(1000 + i, *rows[i][1:3], "Twin") for i in range(0, 40, 3)] + [(2000, *rows[7][1:3], "Later twin")]
    set_ones = [r for r in rows if r[3] != "Unknown"]
    found = {r.site_id: r for r in propose_regions(stations(spark, rows)).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == "Unknown"}
    region_of = {r[0]: r[3] for r in rows}
    for i, lat, lon, region in rows:
        if region == "Unknown":
            best = min(ground_km((lat, lon), r[1:3]) for r in set_ones)
            row = found[i]
            source = next(r for r in rows if r[0] == row.nearest_site_id)
            assert abs(row.distance_km - best) < 1e-6 and abs(ground_km((lat, lon), source[1:3]) - best) < 1e-6
            assert row.region == region_of[row.nearest_site_id] and source[0] == min(r[0] for r in set_ones if r[1:3] == source[1:3])


def test_without_any_set_region_all_stay_unknown(spark):
    rows = propose_regions(stations(spark, [(1, 10.0, 20.0, "Unknown"), (2, 10.0, 20.0, "Unknown")])).collect()
    assert sorted(map(tuple, rows)) == [(1, "Unknown", None, None), (2, "Unknown", None, None)]


def test_files_in_name_order_are_sorted(spark, tmp_path):
    rows = [(i % 17, str(i)) for i in range(500)] + [(None, "x")]
    folder = f"{tmp_path}/out"
    write_sorted(spark.createDataFrame(rows, "k int, v string").repartition(7), folder, "k", "v")
    stored = [r.k for name in sorted(os.listdir(folder)) if name.startswith("part") for r in spark.read.parquet(f"{folder}/{name}").collect()]
    assert len(stored) == 501 and stored == sorted(stored, key=lambda k: (k is not None, k or 0))
    placed = sorted((r.position, r.k) for r in read_positions(spark, folder).collect())
    assert placed == list(enumerate(stored, 1))


def test_neighbours_within_both_limits(spark):
    from meteolake.operators.neighbours import neighbour_gaps
    # A degree of latitude is 111.19 km; stations 1 and 2 lie on both sides of the 180th meridian, 3 and 4 near the pole.
    places = stations(spark, [(1, 0.0, 179.6, ""), (2, 0.0, -179.6, ""), (3, 89.9, 0.0, ""), (4, 89.9, 180.0, ""), (5, 0.95, 179.6, "")])
    table = facts(spark, (1, "wind-direction", 0, 350), (2, "wind-direction", 15, 10), (2, "wind-direction", 15.1, 20), (2, "humidity", 0, 50),
                  (2, "wind-direction", -15, 730), (3, "pressure", 29, 1000), (4, "pressure", 31, 1004), (4, "pressure", 32, None), (9, "pressure", 30, 7))
    found = {r.reading_id: (r.neighbours, r.median_gap) for r in neighbour_gaps(table, places).collect()}
    assert found == {0: (2, 20), 1: (1, 20), 2: (0, None), 3: (0, None), 4: (1, 20), 5: (1, 4), 6: (1, 4), 8: (0, None)}


def test_dense_networks_are_compared_without_shuffling_pairs(spark):
    from meteolake.operators.neighbours import neighbour_gaps
    places = stations(spark, [(s, 10 + s / 100, 120 + s % 7 / 5, "") for s in range(80)])
    rows = [(s, "humidity", minute + s % 5, s * minute % 97) for s in range(80) for minute in range(0, 300, 12)]
    table = facts(spark, *rows)
    near = {s: {o for o in range(80) if o != s and ground_km((10 + s / 100, 120 + s % 7 / 5), (10 + o / 100, 120 + o % 7 / 5)) <= 30} for s in range(80)}
    gaps = neighbour_gaps(table, places, kilometres=30)
    for r in gaps.collect():
        site, _, minute, value = rows[r.reading_id]
        others = [abs(value - v) for o, _, m, v in rows if o in near[site] and abs(m - minute) <= 15]
        assert (r.neighbours, r.median_gap) == (len(others), median(others) if others else None)
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert all("site_id" in line and "slot" not in line for line in plan.splitlines() if "Join" in line)


def test_station_estimates_of_every_span_are_close(spark, data_root):
    from meteolake.plans import expected_sql, jobs
    from tests.compare import duck
    for folder in ("sf0.01", "odd"):
        exact = {r[:3]: r[3] for r in duck(f"{data_root}/{folder}").execute(expected_sql.COVERAGE_SQL).fetchall()}
        found = {tuple(r)[:3]: r.stations for r in jobs.coverage_sketches_job(spark, f"{data_root}/{folder}").collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[key] - n) <= 0.05 * n for key, n in exact.items())


def test_spans_unite_the_days_they_cover(spark):
    from datetime import date

    from meteolake.operators.coverage import daily_sketches, stations_over_spans
    rows = [(site, "rainfall", date(2026, 1, 1) + timedelta(days=day), None, None, None, 1) for day in range(0, 40, 3) for site in range(day * 50, day * 50 + 400)]
    rows += [(1, "rainfall", date(2026, 3, 1), None, None, None, 0), (1, "rainfall", date(2026, 3, 2), None, None, None, 2)]
    sketches = daily_sketches(spark.createDataFrame(rows, schemas.AGG_DAILY))
    found = {(r.day_local, r.span_days): r.stations for r in stations_over_spans(sketches, (1, 4, 10)).collect()}
    assert len(found) == 61 * 3
    for (day, span), n in found.items():
        exact = len({r[0] for r in rows if r[6] and day - timedelta(days=span) < r[2] <= day})
        assert n == 0 if exact == 0 else abs(n - exact) <= 0.05 * exact
