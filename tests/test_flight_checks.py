"""Rebooking waits, the data audit and carrier name periods on small tables with known results."""

from __future__ import annotations

from datetime import date

import pytest

from flightdesk.operators import audit, lookups, rebooking
from flightdesk.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

# An invented flight that breaks no rule; the tests change single columns of it.
SOUND = {
    "FL_DATE": date(2015, 3, 1), "OP_CARRIER": "MW", "OP_CARRIER_FL_NUM": 1, "ORIGIN": "AAA", "DEST": "BBB",
    "CRS_DEP_TIME": 900, "DEP_DELAY": 0.0, "ARR_DELAY": 0.0, "CANCELLED": 0.0, "DIVERTED": 0.0, "TAXI_OUT": 10.0,
    "AIR_TIME": 50.0, "TAXI_IN": 5.0, "ACTUAL_ELAPSED_TIME": 65.0, "DISTANCE": 300.0,
}
CANCELLED = {"CANCELLED": 1.0, "CANCELLATION_CODE": "B", "DEP_DELAY": None, "ARR_DELAY": None}


def _flights(spark, *changes):
    rows = [tuple((SOUND | change).get(c) for c in FLIGHT_COLUMNS) for change in changes]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


@pytest.fixture(scope="module")
def dimensions(spark):
    airports = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "airport_code string")
    carriers = spark.createDataFrame(
        [
            ("MW", "Old Midway", date(2009, 1, 1), date(2011, 12, 31)),
            ("MW", "New Midway", date(2014, 1, 1), None),
            ("ZZ", "Zephyr", date(2009, 1, 1), date(2012, 6, 30)),
        ],
        "carrier_code string, carrier_name string, valid_from date, valid_to date",
    )
    return airports, carriers


def _waits(spark, *changes):
    rows = rebooking.rebooking_waits(_flights(spark, *changes)).collect()
    return sorted(((r.flight_number, r.wait_minutes) for r in rows), key=str)


def test_wait_ends_at_the_next_later_departure_that_operated(spark):
    waits = _waits(
        spark,
        CANCELLED,
        CANCELLED,
        {"CRS_DEP_TIME": 900},
        {"CRS_DEP_TIME": 930, "DIVERTED": 1.0},
        {"CRS_DEP_TIME": 940, "DEST": "CCC"},
        {"CRS_DEP_TIME": 950} | CANCELLED | {"OP_CARRIER_FL_NUM": 2},
        {"CRS_DEP_TIME": 1005, "OP_CARRIER": "ZZ"},
    )
    assert waits == [(1, 65), (1, 65), (2, 15)]


def test_wait_crosses_days_and_reads_2400_as_the_end_of_the_day(spark):
    late = CANCELLED | {"CRS_DEP_TIME": 2400}
    assert _waits(spark, late, {"FL_DATE": date(2015, 3, 2), "CRS_DEP_TIME": 0}) == [(1, None)]
    assert _waits(spark, late, {"FL_DATE": date(2015, 3, 2), "CRS_DEP_TIME": 1}) == [(1, 1)]
    assert _waits(spark, CANCELLED, {"CRS_DEP_TIME": 2400}) == [(1, 900)]
    assert _waits(spark, CANCELLED, {"FL_DATE": date(2015, 4, 1)}) == [(1, 31 * 1440)]


def test_wait_spans_periods_without_departures(spark):
    days = rebooking.PERIOD_DAYS
    start = date.fromordinal(date(1970, 1, 1).toordinal() + 500 * days)
    last = date.fromordinal(start.toordinal() - 1)
    after = date.fromordinal(start.toordinal() + 3 * days)
    waits = _waits(
        spark,
        {"FL_DATE": last, "CRS_DEP_TIME": 100},
        {"FL_DATE": last} | CANCELLED,
        # The end of a period is the same minute as the start of the next one, so this flight does not wait for that one.
        {"FL_DATE": last, "CRS_DEP_TIME": 2400, "OP_CARRIER_FL_NUM": 2} | CANCELLED,
        {"FL_DATE": start, "CRS_DEP_TIME": 0},
        {"FL_DATE": start, "CRS_DEP_TIME": 0},
        {"FL_DATE": start, "CRS_DEP_TIME": 1, "OP_CARRIER_FL_NUM": 3} | CANCELLED,
        {"FL_DATE": after, "CRS_DEP_TIME": 1},
        {"FL_DATE": after, "CRS_DEP_TIME": 2},
        {"FL_DATE": after, "CRS_DEP_TIME": 2, "OP_CARRIER_FL_NUM": 4} | CANCELLED,
    )
    assert waits == [(1, 900), (2, 3 * days * 1440 + 1), (3, 3 * days * 1440), (4, None)]


def test_wait_is_null_without_airport_or_time(spark):
    later = {"CRS_DEP_TIME": 1000}
    assert _waits(spark, CANCELLED | {"ORIGIN": None}, later | {"ORIGIN": None}) == [(1, None)]
    assert _waits(spark, CANCELLED | {"CRS_DEP_TIME": None}, later) == [(1, None)]
    assert _waits(spark, CANCELLED | {"FL_DATE": None}, later) == [(1, None)]
    assert _waits(spark, CANCELLED, later | {"CRS_DEP_TIME": None}, later | {"DIVERTED": None}) == [(1, None)]
    assert _waits(spark, later) == []


@pytest.mark.parametrize(
    "change,broken",
    [
        ({}, []),
        (CANCELLED, []),
        ({"ORIGIN": "aaa"}, ["unknown_airport"]),
        ({"DEST": None}, ["unknown_airport"]),
        ({"FL_DATE": date(2012, 5, 1)}, ["unknown_carrier"]),
        ({"OP_CARRIER": None}, ["unknown_carrier"]),
        ({"CANCELLATION_CODE": "A"}, ["code_mismatch"]),
        (CANCELLED | {"CANCELLATION_CODE": None}, ["code_mismatch"]),
        ({"ARR_DELAY": float("nan")}, ["missing_delay"]),
        ({"ARR_DELAY": None, "DIVERTED": 1.0}, []),
        ({"AIR_TIME": 51.0}, ["elapsed_mismatch"]),
        ({"AIR_TIME": 51.0, "TAXI_IN": float("nan")}, []),
        ({"ARR_DELAY": 15.0}, ["cause_mismatch"]),
        ({"ARR_DELAY": 15.0, "NAS_DELAY": 5.0, "CARRIER_DELAY": 10.0}, []),
        ({"ARR_DELAY": 14.0}, []),
        ({"ORIGIN": "xxx", "AIR_TIME": 1.0}, ["unknown_airport", "elapsed_mismatch"]),
    ],
)
def test_each_rule(spark, dimensions, change, broken):
    row = audit.broken_rules(_flights(spark, change), *dimensions).first()
    assert row.broken_rules == broken


def test_audit_stores_clean_and_quarantined_rows(spark, dimensions, scratch_dir):
    flights = _flights(
        spark, {}, {}, {}, {"DEST": "CCC"}, {"DEST": "CCC", "DISTANCE": 301.0}, {"DEST": "CCC", "DISTANCE": None}
    )
    checked = audit.audit_flights(flights, *dimensions, f"{scratch_dir}/audit")
    counts = {r.rule: r.n_rows for r in audit.rule_counts(checked).collect()}
    assert counts == dict.fromkeys(audit.RULES, 0) | {"repeated_row": 2, "distance_conflict": 3}
    clean = spark.read.parquet(f"{scratch_dir}/audit/verdict=clean").select(*FLIGHT_COLUMNS)
    assert clean.collect() == _flights(spark, {}).collect()
    assert spark.read.parquet(f"{scratch_dir}/audit/verdict=quarantined").count() == 5


def test_audit_writes_every_copy_of_a_row(spark, dimensions, scratch_dir, monkeypatch):
    monkeypatch.setattr(audit, "COPIES_AT_ONCE", 3)
    checked = audit.audit_flights(_flights(spark, *[{}] * 7), *dimensions, f"{scratch_dir}/copies")
    assert checked.count() == 7
    assert checked.where("verdict = 'clean'").count() == 1


def test_audit_compares_more_rows_in_more_tasks(spark, dimensions, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_A_TASK", 2)
    tasks = 5 * spark.sparkContext.defaultParallelism
    flights = _flights(spark, *[{"OP_CARRIER_FL_NUM": n} for n in range(2 * tasks)])
    checked = audit.broken_rules(flights, *dimensions)
    assert checked.rdd.getNumPartitions() == tasks
    assert checked.count() == 2 * tasks


@pytest.mark.parametrize("rows_a_task", [1, 250_000])
def test_audit_counts_rows_with_equal_gaps_as_copies(spark, dimensions, monkeypatch, rows_a_task):
    monkeypatch.setattr(audit, "ROWS_A_TASK", rows_a_task)
    times = spark.sparkContext.defaultParallelism
    nan = float("nan")
    changes = [
        {"DEP_TIME": None}, {"DEP_TIME": nan}, {"DEP_TIME": nan}, {"TAXI_IN": 0.0}, {"TAXI_IN": -0.0}, {"TAXI_IN": 0.0},
        {"OP_CARRIER": None}, {"OP_CARRIER": ""},
    ]
    rows = audit.broken_rules(_flights(spark, *changes * times), *dimensions).collect()
    assert sorted(r.copies for r in rows) == [times, times, times, 2 * times, 3 * times]


def test_audit_of_an_empty_table(spark, dimensions, scratch_dir):
    checked = audit.audit_flights(_flights(spark, {}).limit(0), *dimensions, f"{scratch_dir}/empty")
    assert {r.rule: r.n_rows for r in audit.rule_counts(checked).collect()} == dict.fromkeys(audit.RULES, 0)


def test_flights_by_carrier_name_period_and_gap(spark, dimensions):
    flights = _flights(
        spark,
        {"FL_DATE": date(2011, 12, 31)},
        {"FL_DATE": date(2012, 1, 1)},
        {"FL_DATE": date(2013, 12, 31)},
        {"FL_DATE": date(2014, 1, 1)},
        {"FL_DATE": date(2008, 1, 1)},
        {"OP_CARRIER": "ZZ"},
        {"OP_CARRIER": None},
    )
    rows = [tuple(r) for r in lookups.carrier_name_history_report(flights, dimensions[1]).collect()]
    assert rows == [
        (None, None, None, None, 1),
        ("MW", None, None, None, 1),
        ("MW", date(2009, 1, 1), date(2011, 12, 31), "Old Midway", 1),
        ("MW", date(2012, 1, 1), date(2013, 12, 31), None, 2),
        ("MW", date(2014, 1, 1), None, "New Midway", 1),
        ("ZZ", date(2009, 1, 1), date(2012, 6, 30), "Zephyr", 0),
        ("ZZ", date(2012, 7, 1), None, None, 1),
    ]
