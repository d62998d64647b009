"""Storms and gap-free hourly series on small made-up tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from meteolake import schemas
from meteolake.operators.components import group_roots
from meteolake.operators.infill import infilled_hours
from meteolake.operators.storms import storms
from tests.test_monitoring import NOON, facts, ground_km, stations


def found_storms(spark, rows, places):
    return {r.storm_id: (r.started_at, r.ended_at, r.stations, r.reports, r.peak_value, r.peak_site_id)
            for r in storms(facts(spark, *rows), stations(spark, places)).collect()}


def storms_by_search(rows, places):
    """Every report spreads its storm to all reports in reach."""
    position = {p[0]: p[1:3] for p in places}
    rain = [(i, *row) for i, row in enumerate(rows) if row[1] == "rainfall" and (row[3] or 0) > 0 and row[0] in position]
    left, result = dict((r[0], r) for r in rain), {}
    while left:
        group = [left.pop(min(left))]
        for one in group:
            reach = [r for r in left.values() if abs(r[3] - one[3]) <= 60 and ground_km(position[r[1]], position[one[1]]) <= 50]
            group += [left.pop(r[0]) for r in reach]
        peak = min(group, key=lambda r: (-r[4], r[3], r[1]))
        at = [datetime(2026, 8, 10, 12) + timedelta(minutes=m) for m in (min(r[3] for r in group), max(r[3] for r in group))]
        result[min(r[0] for r in group)] = (*at, len({r[1] for r in group}), len(group), Decimal(peak[4]), peak[1])
    return result


def test_storms_equal_a_search_from_report_to_report(spark):
    pick = random.Random(3)
    # Stations on both sides of the 180th meridian, about 20 km apart, a far one, and one that reports every minute.
    places = [(i, pick.uniform(-1, 1), pick.choice([179.9, -179.9, 179.5, -179.5]) + pick.uniform(-0.1, 0.1), "") for i in range(25)] + [(90, 60.0, 10.0, "")]
    rows = [(pick.choice([*range(27), 90]), pick.choice(["rainfall"] * 5 + ["Rainfall"]), pick.randrange(0, 4000), pick.choice([None, 0, 1, 2, 3]))
            for _ in range(500)] + [(4, "rainfall", m, 1) for m in range(300, 700)]
    expected = storms_by_search(rows, places)
    assert 20 < len(expected) < 300 and max(s[2] for s in expected.values()) > 5
    assert found_storms(spark, rows, places) == expected


def test_an_hour_still_links_and_a_longer_pause_does_not(spark):
    places = [(1, 0.0, 0.0, ""), (2, 0.0, 0.4, "")]      # 44 km apart
    rows = [(1, "rainfall", 10, 5), (2, "rainfall", 70, 5), (1, "rainfall", 130.5, 7), (1, "rainfall", 190.5, 7), (3, "rainfall", 100, 1)]
    found = found_storms(spark, rows, places)
    assert {i: s[2:] for i, s in found.items()} == {0: (2, 2, 5, 1), 2: (1, 2, 7, 1)}
    assert found_storms(spark, rows[4:], places) == {} == found_storms(spark, rows, [])


def test_a_long_chain_is_one_group(spark):
    order = list(range(1, 301))
    random.Random(5).shuffle(order)
    links = [*zip(order, order[1:]), (1000, 1001), (1001, 1001), (1002, 1000), (1003, 1003)]
    roots = {r.node: r.root for r in group_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {**{i: 1 for i in range(2, 301)}, 1001: 1000, 1002: 1000}


MIDNIGHT = datetime(2026, 8, 10, tzinfo=timezone.utc)


def hourly(spark, *rows):
    """Rollup buckets of (site, measure, hours after midnight, average)."""
    return spark.createDataFrame([(site, code, MIDNIGHT + timedelta(hours=h), *[None if v is None else Decimal(v)] * 3, int(v is not None))
                                  for site, code, h, v in rows], schemas.AGG_HOURLY)


def estimates(table):
    rows = [(r.site_id, r.parameter, (r.hour_start - MIDNIGHT.replace(tzinfo=None)) // timedelta(hours=1), r.avg_value, r.estimate) for r in infilled_hours(table).collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3:] for r in rows}


def test_series_run_from_the_first_to_the_last_measured_hour(spark):
    found = estimates(hourly(spark, (1, "humidity", 0, None), (1, "humidity", 1, 50), (1, "humidity", 3, None), (1, "humidity", 4, 60), (1, "humidity", 6, None),
                             (2, "humidity", 25, 80), (3, "pressure", 5, 1000), (4, "rainfall", 5, None)))
    assert {key: value for key, (value, _) in found.items()} == {
        (1, "humidity", 1): 50, (1, "humidity", 2): None, (1, "humidity", 3): None, (1, "humidity", 4): 60, (2, "humidity", 25): 80, (3, "pressure", 5): 1000}
    assert found[1, "humidity", 1][1] == 80                                   # the other station at that hour of day
    assert found[1, "humidity", 4][1] == 65                                   # no other bucket at that hour: all others
    assert found[1, "humidity", 2][1] == pytest.approx(190 / 3)
    assert found[3, "pressure", 5][1] is None                                 # the measure's only bucket


def test_a_bucket_never_influences_its_own_estimate(spark):
    pick = random.Random(1)
    rows = [(site, "temperature", h, f"{pick.uniform(20, 30):.3f}") for site in range(4) for h in range(0, 100) if pick.random() < 0.6]
    before = estimates(hourly(spark, *rows))
    for i in (5, 60, 130):
        for value in ("9999999.999", "-0.001", None):
            site, code, h, _ = rows[i]
            after = estimates(hourly(spark, *rows[:i], (site, code, h, value), *rows[i + 1:]))
            assert after[site, code, h][1] == before[site, code, h][1]


def test_estimates_are_far_closer_than_the_overall_mean(spark, data_root):
    from pyspark.sql import functions as F

    from meteolake.plans.jobs import hourly_infill_job
    for folder in ("sf0.001", "sf0.01"):
        measured = hourly_infill_job(spark, f"{data_root}/{folder}").where("avg_value IS NOT NULL AND parameter IN ('temperature', 'heat-index', 'humidity')")
        means = measured.groupBy("parameter").agg(F.avg("avg_value").alias("mean"))
        errors = measured.join(means, "parameter").groupBy("parameter").agg(
            (F.avg(F.abs(F.col("estimate") - F.col("avg_value"))) / F.avg(F.abs(F.col("mean") - F.col("avg_value")))).alias("share")).collect()
        assert len(errors) == 3 and all(r.share <= 0.6 for r in errors)
