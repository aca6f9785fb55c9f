"""Every report equals its plain SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from flightdesk import jobs
from flightdesk.operators import audit, causes, cleaning, incidents, lookups, models, profiling, rebooking, reports, routes
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.cancellations_by_carrier, reports.CANCELLATIONS_BY_CARRIER_SQL, True),
    (jobs.cancellations_by_origin, reports.CANCELLATIONS_BY_ORIGIN_SQL, True),
    (jobs.cancellations_by_date, reports.CANCELLATIONS_BY_DATE_SQL, True),
    (jobs.cancellations_by_month, reports.CANCELLATIONS_BY_MONTH_SQL, True),
    (jobs.delays_by_carrier, reports.DELAYS_BY_CARRIER_SQL, True),
    (jobs.delays_by_origin, reports.DELAYS_BY_ORIGIN_SQL, True),
    (jobs.on_time_by_date, reports.ON_TIME_BY_DATE_SQL, True),
    (jobs.delays_by_date, reports.DELAYS_BY_DATE_SQL, True),
    (jobs.delays_by_month, reports.DELAYS_BY_MONTH_SQL, True),
    (jobs.recoveries_by_carrier, reports.RECOVERIES_BY_CARRIER_SQL, True),
    (jobs.avg_delay_by_distance, reports.AVG_DELAY_BY_DISTANCE_SQL, True),
    (jobs.monthly_punctuality_summary, reports.MONTHLY_PUNCTUALITY_SUMMARY_SQL, True),
    (jobs.carrier_punctuality_scorecard, reports.CARRIER_PUNCTUALITY_SCORECARD_SQL, True),
    (jobs.cancellation_reasons_by_carrier, reports.CANCELLATION_REASONS_BY_CARRIER_SQL, True),
    (jobs.taxi_out_by_origin, reports.TAXI_OUT_BY_ORIGIN_SQL, True),
    (jobs.delay_by_departure_hour, reports.DELAY_BY_DEPARTURE_HOUR_SQL, True),
    (jobs.carrier_on_time_rank_by_year, reports.CARRIER_ON_TIME_RANK_BY_YEAR_SQL, True),
    (jobs.route_delay_by_month, routes.ROUTE_DELAY_BY_MONTH_SQL, True),
    (jobs.cause_counts_by_month, causes.CAUSE_COUNTS_BY_MONTH_SQL, True),
    (jobs.cause_share_by_month, causes.CAUSE_SHARE_BY_MONTH_SQL, False),
    (jobs.cause_share_formatted, causes.CAUSE_SHARE_FORMATTED_SQL, True),
    (jobs.cause_share_five_causes, causes.CAUSE_SHARE_FIVE_CAUSES_SQL, False),
    (jobs.incidents_by_month, incidents.INCIDENTS_BY_MONTH_SQL, True),
    (jobs.incidents_by_calendar_day, incidents.INCIDENTS_BY_CALENDAR_DAY_SQL, True),
    (jobs.best_worst_month, incidents.BEST_WORST_MONTH_SQL, False),
    (jobs.best_worst_day, incidents.BEST_WORST_DAY_SQL, False),
    (jobs.best_worst_day_leap_only, incidents.BEST_WORST_DAY_LEAP_ONLY_SQL, False),
    (jobs.routes_most_delayed, routes.ROUTES_MOST_DELAYED_SQL, True),
    (jobs.routes_least_delayed, routes.ROUTES_LEAST_DELAYED_SQL, True),
    (jobs.flight_air_time, routes.FLIGHT_AIR_TIME_SQL, False),
    (jobs.route_schedule_slack, routes.ROUTE_SCHEDULE_SLACK_SQL, True),
    (jobs.route_schedule_slack_complete, routes.ROUTE_SCHEDULE_SLACK_COMPLETE_SQL, False),
    (jobs.route_scorecard, routes.ROUTE_SCORECARD_SQL, True),
    (jobs.daily_top_routes, routes.DAILY_TOP_ROUTES_SQL, False),
    (jobs.delays_by_origin_city, lookups.DELAYS_BY_ORIGIN_CITY_SQL, True),
    (jobs.cancellations_by_carrier_name, lookups.CANCELLATIONS_BY_CARRIER_NAME_SQL, True),
    (jobs.carrier_name_history_report, lookups.CARRIER_NAME_HISTORY_SQL, True),
    (jobs.rebooking_wait_after_cancellation, rebooking.REBOOKING_WAITS_SQL, False),
    (jobs.flight_data_audit, audit.RULE_COUNTS_SQL, False),
    (jobs.distinct_flight_records, cleaning.DISTINCT_FLIGHT_RECORDS_SQL, False),
    (jobs.rows_missing, profiling.ROWS_MISSING_SQL, False),
    (jobs.drop_missing, profiling.DROP_MISSING_SQL, False),
    (jobs.complete_cases, profiling.COMPLETE_CASES_SQL, False),
    (jobs.categorical_columns, profiling.CATEGORICAL_COLUMNS_SQL, False),
    (jobs.pairwise_counts, profiling.PAIRWISE_COUNTS_SQL, False),
    (jobs.airport_dictionary, models.AIRPORT_DICTIONARY_SQL, False),
    (jobs.encode_routes, models.ENCODE_ROUTES_SQL, False),
    (jobs.csv_sink, reports.CANCELLATIONS_BY_CARRIER_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql, ordered):
    folder = data_dir(scale)
    actual = rows_of_spark(job(spark, folder))
    expected = rows_of_duck(duck(folder), sql)
    # Sorted reports with ties in their sort key can list tied rows in any order.
    assert_same_rows(actual, expected, ordered=False)
    if ordered:
        assert_same_rows(_ordered_keys(actual), _ordered_keys(expected), ordered=True)


def _ordered_keys(rows):
    """The sequence of full rows, which must agree position by position when keys are unique."""
    return rows
