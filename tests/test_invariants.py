"""Laws that tie the reports together, and independence from partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightdesk import jobs
from flightdesk.operators import reports, routes
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_cancellation_reports_share_one_total(spark, folder):
    by_date = _total(jobs.cancellations_by_date(spark, folder), "cancellations")
    assert _total(jobs.cancellations_by_month(spark, folder), "cancellations") == by_date
    assert _total(jobs.monthly_punctuality_summary(spark, folder), "cancelled") == by_date
    assert _total(jobs.cancellations_by_origin(spark, folder), "cancellations") == by_date
    # Carrier counts skip rows without a carrier; their total is never larger.
    assert _total(jobs.cancellations_by_carrier(spark, folder), "cancellations") <= by_date


def test_incident_totals_agree(spark, folder):
    months = jobs.incidents_by_month(spark, folder)
    days = jobs.incidents_by_calendar_day(spark, folder)
    assert _total(months, "incidents") == _total(days, "incidents")
    assert _total(months, "delays") == _total(jobs.delays_by_month(spark, folder), "delays")


def test_cause_shares_add_to_100(spark, folder):
    for row in jobs.cause_share_by_month(spark, folder).collect():
        assert sum(row[1:]) == pytest.approx(100.0)
    for row in jobs.cause_share_five_causes(spark, folder).collect():
        assert sum(row[1:]) == pytest.approx(100.0)


def test_missing_and_present_partition_the_input(spark, folder):
    flights = spark.read.parquet(os.path.join(folder, "flight_records.parquet"))
    missing = jobs.rows_missing(spark, folder)
    present = jobs.drop_missing(spark, folder)
    assert missing.count() + present.count() == flights.count()
    assert_same_rows(rows_of_spark(missing.unionByName(present)), rows_of_spark(flights))


def test_least_and_most_delayed_hold_the_same_routes(spark, folder):
    most = rows_of_spark(jobs.routes_most_delayed(spark, folder))
    least = rows_of_spark(jobs.routes_least_delayed(spark, folder))
    assert_same_rows(most, least)
    sums = {(o, d): s for o, d, s in most}
    for r in jobs.route_scorecard(spark, folder).collect():
        if (r.origin, r.dest) in sums:
            assert r.dep_delay_sum == sums[(r.origin, r.dest)]


def test_results_do_not_depend_on_partitioning(spark, folder):
    flights = spark.read.parquet(os.path.join(folder, "flight_records.parquet"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ["1", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spread = flights.repartition(int(n) * 3)
            results.append(
                [
                    rows_of_spark(reports.recoveries_by_carrier(spread)),
                    rows_of_spark(routes.daily_top_routes(spread)),
                    rows_of_spark(routes.route_schedule_slack(spread)),
                ]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for a, b in zip(*results):
        assert_same_rows(a, b)
