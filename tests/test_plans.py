"""Physical plans: one scan, filters and column pruning at the scan, no Python evaluation."""

from __future__ import annotations

import pytest

from flightdesk import jobs
from flightdesk.operators import cleaning
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [
    ("cancellations_by_carrier", "EqualTo(CANCELLED,1.0)"),
    ("cancellations_by_origin", "EqualTo(CANCELLED,1.0)"),
    ("cancellations_by_date", "EqualTo(CANCELLED,1.0)"),
    ("cancellations_by_month", "EqualTo(CANCELLED,1.0)"),
    ("delays_by_carrier", "GreaterThan(ARR_DELAY,0.0)"),
    ("delays_by_origin", "GreaterThan(ARR_DELAY,0.0)"),
    ("on_time_by_date", "EqualTo(ARR_DELAY,0.0)"),
    ("recoveries_by_carrier", "GreaterThan(DEP_DELAY,0.0)"),
    ("incidents_by_month", "Or(GreaterThan(ARR_DELAY,0.0),EqualTo(CANCELLED,1.0))"),
    ("best_worst_day", "Or(GreaterThan(ARR_DELAY,0.0),EqualTo(CANCELLED,1.0))"),
    ("routes_most_delayed", "IsNotNull(DEP_DELAY)"),
    ("route_schedule_slack", "IsNotNull(DEP_DELAY)"),
    ("delays_by_origin_city", "GreaterThan(ARR_DELAY,0.0)"),
    ("cancellations_by_carrier_name", "EqualTo(CANCELLED,1.0)"),
    ("cause_counts_by_month", "GreaterThan(CARRIER_DELAY,0.0)"),
]


@pytest.mark.parametrize("name,pushed", REPORTS, ids=[r[0] for r in REPORTS])
def test_filter_reaches_the_scan(spark, name, pushed):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert pushed in text
    assert text.count("flight_records.parquet") == 1
    assert "Python" not in text


@pytest.mark.parametrize(
    "name",
    ["cause_counts_by_month", "cause_share_by_month", "route_scorecard", "monthly_punctuality_summary",
     "daily_top_routes", "pairwise_counts", "column_profile", "arrival_delay_quantiles_by_carrier"],
)
def test_single_scan_without_python(spark, name):
    job = getattr(jobs, name)
    if name == "cause_share_by_month":
        from flightdesk.operators import causes
        from flightdesk.sources import tables

        df = causes.cause_share_by_month(tables.flight_records(spark, data_dir("sf0.001")))
    else:
        df = job(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert text.count("flight_records.parquet") == 1
    assert "Python" not in text


def test_scan_reads_only_used_columns(spark):
    text = plan_text(jobs.delays_by_carrier(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<OP_CARRIER:string,ARR_DELAY:double>" in text


def test_top_routes_limit_before_shuffle(spark):
    text = plan_text(jobs.daily_top_routes(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_distinct_rows_are_shuffled_before_they_are_compared(spark):
    rows = [(1, 0.0, None), (1, -0.0, None), (1, float("nan"), "a"), (1, float("nan"), "a"), (None, None, None), (None, None, None)]
    got = cleaning.distinct_flight_records(spark.createDataFrame(rows, "n int, x double, s string"))
    plan = plan_text(got).split("\n\n")[0]
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert got.count() == 3


def test_rebooking_waits_scan_flights_once_and_shuffle_them_without_a_join(spark):
    text = plan_text(jobs.rebooking_wait_after_cancellation(spark, data_dir("sf0.001")))
    assert text.count("flight_records.parquet") == 1
    plan = text.split("\n\n")[0]
    assert plan.count("Exchange") == 2 and "Join" not in plan
