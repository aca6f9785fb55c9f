"""Jobs: every report and study bound to a folder of flight Parquet tables.

Each job takes a Spark session and the folder holding ``flight_records.parquet``
and its sibling tables, and returns a lazy DataFrame (jobs that store tables or
fit models run those steps before returning).  Jobs that store tables write them
under a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from flightdesk.operators import audit, causes, cleaning, forecast, incidents, lookups, models, profiling, rebooking, reports, routes
from flightdesk.plans import studies
from flightdesk.plans.sql import CARRIER_SUMMARY_SQL, sql_over_flights as _sql_over_flights
from flightdesk.plans.storage import fresh_dir
from flightdesk.schema import FLIGHT_COLUMNS
from flightdesk.sources import csv_files, exports, tables
from flightdesk.streaming import board, lateness
from flightdesk.streaming.feed import read_feed_stream
from flightdesk.streaming.running import route_running_delay as _route_running_delay


# The feed table inside a tables folder, one file or a folder of part files.  A file stream
# reads either when the path is a pattern.
FEED_PATTERN = "feed_messages.parque[t]"


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return tables.flight_records(spark, folder)


# -- ingest and storage ------------------------------------------------------------


def ingest_flight_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export lines; store typed flights and a quarantine; return the flights."""
    accepted, _ = exports.ingest_export_lines(tables.export_lines(spark, folder), fresh_dir(spark, "ingest"))
    return accepted


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that fail parsing, with file name and line number."""
    return exports.rejected_lines(exports.parse_export_lines(tables.export_lines(spark, folder)))


def merge_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all accepted export records into a stored flight table; latest record wins."""
    parsed = exports.parse_export_lines(tables.export_lines(spark, folder))
    merged = exports.upsert_flights(spark, exports.accepted_records(parsed), fresh_dir(spark, "flights"))
    return merged.select(*FLIGHT_COLUMNS)


def distinct_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN."""
    return cleaning.distinct_flight_records(_flights(spark, folder))


def flights_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``n`` rows in an explicit order (ascending, NULL first); ``None`` keeps all."""
    return cleaning.flights_head(_flights(spark, folder), 10000)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cancellations-per-carrier report as one CSV file and read it back."""
    report = reports.cancellations_by_carrier(_flights(spark, folder))
    target = fresh_dir(spark, "report")
    csv_files.csv_sink(report, target)
    return csv_files.read_report_csv(spark, target, report)


def sql_over_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay per carrier, as an SQL statement over the flight view."""
    return _sql_over_flights(_flights(spark, folder), CARRIER_SUMMARY_SQL)


# -- models ------------------------------------------------------------------------


def airport_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL origins, coded 0, 1, 2, ... in code-point order: airport, code."""
    return models.airport_dictionary(_flights(spark, folder))


def encode_routes(spark: SparkSession, folder: str) -> DataFrame:
    """origin_code, dest_code and the cancelled label for every flight."""
    return models.encode_routes(_flights(spark, folder))


def _fitted_cancellation(spark: SparkSession, folder: str) -> tuple[models.CancellationModel, DataFrame]:
    """The cancellation model fitted on every flight of ``folder`` and the rows it was fitted to."""
    encoded = models.encode_routes(_flights(spark, folder))
    return models.fit_cancellation_model(encoded), encoded


def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """term (origin_code, dest_code, intercept) and weight of a fitted model."""
    return models.cancellation_weights(_fitted_cancellation(spark, folder)[0])


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    fitted, encoded = _fitted_cancellation(spark, folder)
    return models.model_predictions(fitted, encoded)


def model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Label and hard prediction of the cancellation model for every flight it was trained on."""
    return _scored(spark, folder)


def prediction_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared difference of label and prediction, unrounded: mse."""
    return models.prediction_mse(_scored(spark, folder))


def prediction_r2(spark: SparkSession, folder: str) -> DataFrame:
    """1 - SSE / SST of the predictions; NULL when every label is equal: r2."""
    return models.prediction_r2(_scored(spark, folder))


def cancellation_model_study(spark: SparkSession, folder: str) -> DataFrame:
    """One row: n_rows, origin_weight, dest_weight, intercept, mse, r2."""
    return studies.cancellation_model_study(_flights(spark, folder))


def departure_slot_model(spark: SparkSession, folder: str) -> DataFrame:
    """Slot model over all complete flights: its coefficients per class and feature."""
    return models.slot_coefficients(models.departure_slot_model(_flights(spark, folder)))


def departure_slot_model_study(spark: SparkSession, folder: str) -> DataFrame:
    """One row: n_rows, n_classes, iterations, mse, r2 of the slot model on its training rows."""
    return studies.departure_slot_model_study(_flights(spark, folder))


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of both models fitted on the standard training set (first 10,000 flights)."""
    train = studies.training_set(_flights(spark, folder))
    encoded = models.encode_routes(train, models.airport_dictionary(train))
    return models.model_coefficients(models.fit_cancellation_model(encoded), models.departure_slot_model(train))


def late_arrival_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and actual late arrivals by month of the latest year, from a stored model of the earlier years."""
    return forecast.late_arrival_forecast(_flights(spark, folder), fresh_dir(spark, "late-arrivals"))


# -- profiling ---------------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: name, simple type name, row count and number of present values."""
    return profiling.column_profile(_flights(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: the number of missing values, zeros included, in column order."""
    return profiling.null_counts(_flights(spark, folder))


def rows_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The rows whose ``column`` is missing, all columns unchanged."""
    return profiling.rows_missing(_flights(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The rows whose ``column`` is present, all columns unchanged."""
    return profiling.drop_missing(_flights(spark, folder))


def null_counts_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column among the rows that have ``column``."""
    return profiling.null_counts_after_cleaning(_flights(spark, folder))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Project ``columns`` and keep the rows where none of them is missing."""
    return profiling.complete_cases(_flights(spark, folder))


def categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The text columns of the table, in table order, every row."""
    return profiling.categorical_columns(_flights(spark, folder))


def pairwise_density(spark: SparkSession, folder: str) -> DataFrame:
    """Two-dimensional histograms of every pair of numeric columns."""
    return profiling.pairwise_density(_flights(spark, folder))


def pairwise_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts of value pairs among ``columns`` (as text); NULL is its own value."""
    return profiling.pairwise_counts(_flights(spark, folder))


# -- reports -----------------------------------------------------------------------


def cancellations_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier code; carrier ascending."""
    return reports.cancellations_by_carrier(_flights(spark, folder))


def cancellations_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per origin airport; origin ascending."""
    return reports.cancellations_by_origin(_flights(spark, folder))


def cancellations_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per flight date; date ascending."""
    return reports.cancellations_by_date(_flights(spark, folder))


def cancellations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per calendar month, years pooled; month descending."""
    return reports.cancellations_by_month(_flights(spark, folder))


def delays_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals (ARR_DELAY > 0) per carrier code; carrier ascending."""
    return reports.delays_by_carrier(_flights(spark, folder))


def delays_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals counted by the origin airport of the flight; origin ascending."""
    return reports.delays_by_origin(_flights(spark, folder))


def on_time_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Flights arriving at exactly zero delay, per date; date ascending."""
    return reports.on_time_by_date(_flights(spark, folder))


def recoveries_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that left late (DEP_DELAY > 0) and arrived early (ARR_DELAY < 0), per carrier."""
    return reports.recoveries_by_carrier(_flights(spark, folder))


def avg_delay_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean signed arrival delay per exact distance; distance descending."""
    return reports.avg_delay_by_distance(_flights(spark, folder))


def delays_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per flight date; date ascending."""
    return reports.delays_by_date(_flights(spark, folder))


def delays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per calendar month, years pooled; month descending."""
    return reports.delays_by_month(_flights(spark, folder))


def monthly_punctuality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (year, month): flights, cancellations, diversions, late arrivals, mean delay."""
    return reports.monthly_punctuality_summary(_flights(spark, folder))


def carrier_punctuality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per carrier (NULL included): flights, cancellations, late, recoveries, rates."""
    return reports.carrier_punctuality_scorecard(_flights(spark, folder))


def cancellation_reasons_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier and cancellation code."""
    return reports.cancellation_reasons_by_carrier(_flights(spark, folder))


def taxi_out_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport: departed flights with a taxi-out time and their mean taxi-out minutes."""
    return reports.taxi_out_by_origin(_flights(spark, folder))


def delay_by_departure_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled departure hour (0-24 from hhmm): flights, late arrivals, mean arrival delay."""
    return reports.delay_by_departure_hour(_flights(spark, folder))


def carrier_on_time_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, carriers ranked by the share of arrivals less than 15 minutes late."""
    return reports.carrier_on_time_rank_by_year(_flights(spark, folder))


def route_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and calendar month (years pooled): flights, mean departure and arrival delay."""
    return routes.route_delay_by_month(_flights(spark, folder))


def cause_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: flights with positive carrier, weather, NAS and late-aircraft minutes."""
    return causes.cause_counts_by_month(_flights(spark, folder))


def cause_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly cause shares, also written as one header CSV file and read back."""
    shares = causes.cause_share_by_month(_flights(spark, folder))
    target = fresh_dir(spark, "cause-share")
    csv_files.csv_sink(shares.orderBy("month"), target)
    return csv_files.read_report_csv(spark, target, shares)


def cause_share_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The four shares as printed text: rounded half-even to two decimals, width 12."""
    return causes.cause_share_formatted(_flights(spark, folder))


def cause_share_five_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: each of the five causes' percentage of the five counts, as doubles."""
    return causes.cause_share_five_causes(_flights(spark, folder))


def incidents_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: late arrivals, cancellations and their sum; month ascending."""
    return incidents.incidents_by_month(_flights(spark, folder))


def best_worst_month(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose incidents equal the minimum or the maximum over all months."""
    return incidents.best_worst_month(_flights(spark, folder))


def incidents_by_calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per (month, day of month): late arrivals, cancellations and their sum."""
    return incidents.incidents_by_calendar_day(_flights(spark, folder))


def best_worst_day(spark: SparkSession, folder: str) -> DataFrame:
    """Days at the maximum, or at the minimum taken outside February and every 29th."""
    return incidents.best_worst_day(_flights(spark, folder))


def best_worst_day_leap_only(spark: SparkSession, folder: str) -> DataFrame:
    """Days at the minimum or maximum, with only 29 February removed beforehand."""
    return incidents.best_worst_day_leap_only(_flights(spark, folder))


def routes_most_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """Routes by total departure delay, largest first; ties by origin, then dest."""
    return routes.routes_most_delayed(_flights(spark, folder))


def routes_least_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """Routes by total departure delay, smallest first; ties by origin, then dest."""
    return routes.routes_least_delayed(_flights(spark, folder))


def flight_air_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight with a departure delay: scheduled time, time in the air and slack."""
    return routes.flight_air_time(_flights(spark, folder))


def route_schedule_slack(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: summed scheduled time, air time and slack; one missing value voids a sum."""
    return routes.route_schedule_slack(_flights(spark, folder))


def route_schedule_slack_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: the same sums over complete flights only, so they are never NULL."""
    return routes.route_schedule_slack_complete(_flights(spark, folder))


def route_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per route: flights, cancellations, delay total, mean arrival delay, distance."""
    return routes.route_scorecard(_flights(spark, folder))


def daily_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """For every flight date, the k routes with the largest total departure delay."""
    return routes.daily_top_routes(_flights(spark, folder))


def delays_by_origin_city(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per (city, state) of the origin airport."""
    return lookups.delays_by_origin_city(_flights(spark, folder), tables.airports(spark, folder))


def cancellations_by_carrier_name(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier code and the carrier name valid on the flight date."""
    return lookups.cancellations_by_carrier_name(_flights(spark, folder), tables.carriers(spark, folder))


def carrier_name_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per name period of each carrier code, and per gap between two periods."""
    return lookups.carrier_name_history_report(_flights(spark, folder), tables.carriers(spark, folder))


def rebooking_wait_after_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from each cancelled flight to the next one on its route that operated."""
    return rebooking.rebooking_waits(_flights(spark, folder))


def flight_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that break each audit rule; stores a clean flight table and a quarantine table."""
    checked = audit.audit_flights(
        _flights(spark, folder), tables.airports(spark, folder), tables.carriers(spark, folder), fresh_dir(spark, "audit")
    )
    return audit.rule_counts(checked)


def arrival_delay_quantiles_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier."""
    return lookups.arrival_delay_quantiles_by_carrier(_flights(spark, folder))


# -- the live feed -----------------------------------------------------------------


def _logged_feed(spark: SparkSession, folder: str) -> str:
    """Log the feed of ``folder`` under a new root, and return that.

    To follow a feed over time, keep the root and call ``log_feed`` with it again.
    """
    root = fresh_dir(spark, "feed")
    board.log_feed(read_feed_stream(spark, f"{folder}/{FEED_PATTERN}"), root).awaitTermination()
    return root


def _feed_log(spark: SparkSession, folder: str) -> DataFrame:
    return board.feed_log(spark, _logged_feed(spark, folder))


def stream_parse_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid feed record, parsed into typed columns."""
    return _feed_log(spark, folder)


def stream_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed message that fails parsing, with its seq and raw payload."""
    return board.feed_quarantine(spark, _logged_feed(spark, folder))


def stream_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Route delay totals per flight date of the logged feed; late records count for their own date."""
    return board.route_totals(_feed_log(spark, folder))


def stream_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most delayed routes of every flight date of the logged feed."""
    return routes.top_routes_per_date(board.route_totals(_feed_log(spark, folder)), board.BOARD_SIZE)


def stream_current_day(spark: SparkSession, folder: str) -> DataFrame:
    """Route totals of the current run of one date: any change of date discards what was held."""
    return board.current_day(_feed_log(spark, folder))


def route_running_delay(spark: SparkSession, folder: str) -> DataFrame:
    """For each feed record, its route's delay total for that date right after it arrived."""
    return _route_running_delay(_feed_log(spark, folder))


def stream_day_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log of valid feed records, exactly once across stops and restarts."""
    return _feed_log(spark, folder)


def live_delay_board(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most delayed routes of the current day, as published after the last trigger."""
    root = _logged_feed(spark, folder)
    board.publish_boards(spark, root).awaitTermination()
    return board.live_board(spark, root)


def stream_route_delay_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day route totals of the feed without the records that came over 3 days late."""
    return lateness.route_delay_with_lateness(_feed_log(spark, folder), 3)
