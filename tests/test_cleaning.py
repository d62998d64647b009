"""Cleaning rules on small landed batches: measures, units, values, faults, times, names."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meteolake.functions.text import WHITESPACE, strip
from meteolake.operators.selection import parse_measure_list
from meteolake.plans.transform import clean_raw_readings, transform_readings
from tests.builders import mixed_readings, raw, reading

AS_OF = datetime(2026, 8, 10, 15, 0)


def facts(spark, *rows):
    return {(r.site_id, r.parameter, r.observed_at): r for r in transform_readings(raw(spark, *rows), AS_OF)
            .facts.collect()}


def cleaned(spark, *rows):
    return clean_raw_readings(raw(spark, *rows)).orderBy("seq").collect()


def test_measure_list_defaults_and_split():
    assert parse_measure_list("") == ["rainfall", "temperature", "heat-index", "humidity", "pressure",
                                      "wind-speed", "wind-direction"]
    assert parse_measure_list(None)[0] == "rainfall"
    assert parse_measure_list(" temperature, ,rainfall,wind-direction ") == ["temperature", "rainfall",
                                                                           "wind-direction"]
    with pytest.raises(ValueError):
        parse_measure_list("temperature;drop")


def test_a_poll_of_mixed_readings(spark):
    out = {(r.site_id, r.parameter): r for r in transform_readings(mixed_readings(spark), AS_OF).facts.collect()}
    values = {key: None if r.value is None else float(r.value) for key, r in out.items()}
    assert values == {(210, "humidity"): 71.0, (305, "humidity"): None, (305, "pressure"): None,
                      (77, "temperature"): 18.25, (77, "wind-direction"): 131.5}
    assert out[(77, "temperature")].observed_at == datetime(2026, 3, 1, 22, 10)


def test_station_names_are_stripped(spark):
    stations = {r.site_id: r.site_name for r in transform_readings(mixed_readings(spark), AS_OF)
                .stations.collect()}
    assert stations[305] == "Larch Hut"
    # Unicode white space, tabs and the ideographic space are stripped too; inner spacing stays.
    rows = cleaned(spark, reading(site_name="\t　Old  Mill  "))
    assert rows[0].c_site_name == "Old  Mill"


def test_last_element_of_a_poll_wins_even_when_later(spark):
    base = reading(seq=0, value="24.75")
    dup = reading(seq=1, value="99.9")
    out = facts(spark, base, dup)
    assert [float(r.value) for r in out.values()] == [99.9]


def test_earliest_poll_wins_across_polls(spark):
    first = reading(poll_id=1, seq=0, value="24.75")
    resent = reading(poll_id=2, seq=0, value="27.5")
    out = facts(spark, resent, first)
    assert [float(r.value) for r in out.values()] == [24.75]


def test_null_value_of_the_last_element_still_wins(spark):
    out = facts(spark, reading(seq=0, value="26.1"), reading(seq=1, value="N/A"))
    assert [r.value for r in out.values()] == [None]


def test_aliases_forced_measure_and_units(spark):
    rows = cleaned(spark,
                   reading(requested="currentTemp", seq=0, parameter="Air Temperature", unit="�C"),
                   reading(requested="pressure", seq=1, unit="MSLP", value="1008.2"),
                   reading(requested="wind-speed", seq=2, unit="", value="3"),
                   reading(requested="wind-speed", seq=3, unit="kph", value="3"),
                   reading(requested="temperature", seq=4, unit="degC"),
                   reading(requested="dewpoint", seq=5, unit="", value="3"),
                   reading(requested=" ", seq=6, parameter="heat_index", unit=None, value="30"))
    assert [r.measure for r in rows] == ["temperature", "pressure", "wind-speed", "wind-speed", "temperature",
                                         "dewpoint", "heat-index"]
    assert [r.c_unit for r in rows] == ["°C", "hPa", "m/s", "kph", "°C", "", "°C"]
    assert rows[5].reject_reason == "unknown_measure"
    assert rows[6].reject_reason == "missing_field"


@pytest.mark.parametrize("text,expected", [
    ("n/a", None), ("-", None), ("1,5", None), ("1d", None), ("1e3", 1000.0), ("7", 7.0), (" 12.4 ", 12.4),
    ("nan", None), ("inf", None), ("--", None), ("1_000", None), (".5", 0.5), ("+3.0", 3.0), ("NULL", None),
    ("", None), (None, None), ("0x1p3", None),
])
def test_value_parsing(spark, text, expected):
    rows = cleaned(spark, reading(requested="rainfall", unit="mm", value=text))
    assert rows[0].c_value_num == expected


@pytest.mark.parametrize("text,expected", [
    ("SE (135", 135.0), ("(-5.5°)", -5.5), ("270", 270.0), ("WNW", None), ("N ( 5°)", None), ("N (0°)", 0.0),
    ("WNW (303.1°)", 303.1), ("N/A", None),
])
def test_wind_bearings(spark, text, expected):
    rows = cleaned(spark, reading(requested="wind_direction", unit="°", value=text))
    assert rows[0].c_value_num == expected


@pytest.mark.parametrize("measure,text,expected", [
    ("pressure", "0", None), ("pressure", "-1", None), ("humidity", "0", None), ("heat-index", "0", None),
    ("temperature", "-3", -3.0), ("wind-speed", "0", 0.0), ("rainfall", "0", 0.0), ("temperature", "0.0004", 0.0004),
])
def test_fault_rules(spark, measure, text, expected):
    rows = cleaned(spark, reading(requested=measure, value=text))
    assert rows[0].c_value_clean == expected


def test_rounding_and_overflow(spark):
    out = transform_readings(raw(spark,
                                 reading(seq=0, observed_at="2026-08-10 21:00:00", value="0.0004"),
                                 reading(seq=1, observed_at="2026-08-10 21:10:00", value="2.0005"),
                                 reading(seq=2, observed_at="2026-08-10 21:20:00", value="-2.0005"),
                                 reading(seq=3, observed_at="2026-08-10 21:30:00", value="10000000")), AS_OF)
    values = [str(r.value) for r in out.facts.orderBy("observed_at").collect()]
    assert values == ["0.000", "2.001", "-2.001"]
    reasons = [r.reject_reason for r in out.cleaned.orderBy("seq").collect()]
    assert reasons == [None, None, None, "value_overflow"]


def test_times_and_days(spark):
    rows = cleaned(spark,
                   reading(seq=0, observed_at="2026-08-10 20:35:00"),
                   reading(seq=1, observed_at="2026-2-3 1:2:3"),
                   reading(seq=2, observed_at="2026-02-30 00:00:00"),
                   reading(seq=3, observed_at="2026-08-10T20:35:00"))
    assert rows[0].c_observed_at == datetime(2026, 8, 10, 12, 35)
    assert rows[1].c_observed_at == datetime(2026, 2, 2, 17, 2, 3)
    assert [r.reject_reason for r in rows] == [None, None, "bad_time", "bad_time"]


def test_reject_reasons_in_order(spark):
    rows = cleaned(spark,
                   reading(seq=0, unit=None),
                   reading(seq=1, lat="north"),
                   reading(seq=2, site_id="x4471"),
                   reading(seq=3, site_id="4471.0"),
                   reading(seq=4, site_name="n" * 256),
                   reading(seq=5, lat="91.0"),
                   reading(seq=6, site_id=" 0123 ", lat="1,5"),
                   reading(seq=7, value=None))
    assert [r.reject_reason for r in rows] == ["missing_field", "bad_coordinate", "bad_id", "bad_id",
                                               "name_too_long", "out_of_range", "bad_coordinate", None]
    assert cleaned(spark, reading(site_id=" 0123 "))[0].c_site_id == 123


def test_result_does_not_depend_on_partitioning(spark):
    rows = [reading(poll_id=p, seq=s, site_id=str(100 + s % 3), value=str(p * 10 + s),
                    observed_at=f"2026-08-10 21:{s % 4}0:00") for p in (3, 1, 2) for s in range(12)]
    df = raw(spark, *rows)
    one = sorted(transform_readings(df.coalesce(1), AS_OF).facts.collect())
    many = sorted(transform_readings(df.repartition(7), AS_OF).facts.collect())
    assert one == many and len(one) == 12
    # Every key appears once per poll; the earliest poll (1) wins.
    assert {float(r.value) for r in one} == {10.0 + s for s in range(12)}


def test_station_takes_the_newest_poll(spark):
    out = transform_readings(raw(spark,
                                 reading(poll_id=1, seq=0, site_name="Old Name"),
                                 reading(poll_id=2, seq=0, site_name="New Name", observed_at="2026-08-10 21:30:00")),
                             AS_OF).stations.collect()
    assert [r.site_name for r in out] == ["New Name"]


def test_plans_have_no_python_udfs(spark):
    plan = transform_readings(mixed_readings(spark), AS_OF).facts._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_measure_selection_filters_requested(spark):
    from meteolake.operators.selection import select_measures
    df = raw(spark, reading(seq=0, requested="temperature"), reading(seq=1, requested="currentTemp"),
             reading(seq=2, requested="rainfall"))
    got = select_measures(df, parse_measure_list("temperature,wind-direction")).select("seq").collect()
    assert [r.seq for r in got] == [0]


def test_text_around_a_json_document_is_not_json(spark):
    from datetime import datetime

    from meteolake import schemas
    from meteolake.sources.envelopes import check_envelopes
    good = '{"success": true, "data": []}'
    bodies = [good, f" {good}\n", *[good + rest for rest in ("] x", "} x", "}] x", "]} x", ", 1", '], [1', ', "d": 3', " x", good)]]
    rows = spark.createDataFrame([(i, 1, "rainfall", datetime(2026, 8, 10), body) for i, body in enumerate(bodies)], schemas.RAW_ENVELOPE)
    reasons = [r.reason for r in check_envelopes(rows).orderBy("envelope_id").collect()]
    assert reasons == [None, None] + ["not_json"] * 9


def test_every_kind_of_white_space_is_stripped_at_either_end(spark):
    texts = [end for space in WHITESPACE for end in (f"{space}a b", f"a b{space}", f"{space}é{space}", space)]
    rows = spark.createDataFrame([(text,) for text in [*texts, "a b", "é", "", None]], "text string")
    for text, stripped in rows.select("text", strip(F.col("text"))).collect():
        assert stripped == (text if text is None else text.strip()), repr(text)


@pytest.mark.parametrize("text,expected", [
    ("2026-8-1 7:5:09", datetime(2026, 7, 31, 23, 5, 9)), ("2024-02-29 08:00:00", datetime(2024, 2, 29)),
    ("2026-02-29 08:00:00", None), ("2026-08-01 24:00:00", None), ("2026-08-01 08:00:60", None),
    ("2026-08-01 08:00:00\n", None), ("2026-08-01 08:00:00Z", None), ("2026-08-01 08:00", None),
])
def test_observation_times(spark, text, expected):
    assert cleaned(spark, reading(observed_at=text))[0].c_observed_at == expected
