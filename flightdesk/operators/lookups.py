"""Reports that look up airports and carriers in their dimension tables.

Flights are first reduced to one row per lookup key (airport, or carrier and date)
with a partial aggregation; only that small result meets the dimension table, so
the join never sees the hub airport's skew.  The dimension side is broadcast only
after its row count is checked against a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.functions.expressions import cancelled, has_value, late

# Largest dimension table (rows) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def delays_by_origin_city(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Late arrivals per (city, state) of the origin airport.

    Codes match exactly as stored; unmatched origins form one row with NULL city and
    state.  Ordered by delays descending, then city and state.
    """
    per_origin = (
        flights.where(late())
        .groupBy("ORIGIN")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dims = bounded_broadcast(airports.select("airport_code", "city_name", "state_code"))
    joined = per_origin.join(dims, per_origin["ORIGIN"] == dims["airport_code"], "left")
    return (
        joined.groupBy("city_name", "state_code")
        .agg(F.sum("n").alias("delays"))
        .orderBy(F.desc("delays"), F.asc_nulls_first("city_name"), F.asc_nulls_first("state_code"))
    )


def cancellations_by_carrier_name(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Cancelled flights per carrier code and the carrier name valid on the flight date.

    Periods of one code do not overlap, so at most one name matches a flight; a
    flight outside every period, or with an unknown or NULL code, gets a NULL name.
    """
    per_day = (
        flights.where(cancelled())
        .groupBy("OP_CARRIER", "FL_DATE")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dims = bounded_broadcast(carriers.select("carrier_code", "carrier_name", "valid_from", "valid_to"))
    cond = (
        (per_day["OP_CARRIER"] == dims["carrier_code"])
        & (dims["valid_from"] <= per_day["FL_DATE"])
        & (dims["valid_to"].isNull() | (per_day["FL_DATE"] <= dims["valid_to"]))
    )
    joined = per_day.join(dims, cond, "left")
    return (
        joined.groupBy(F.col("OP_CARRIER").alias("carrier"), "carrier_name")
        .agg(F.sum("n").alias("cancellations"))
        .orderBy(F.asc_nulls_first("carrier"), F.asc_nulls_first("carrier_name"))
    )


def carrier_name_history_report(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights per name period of a carrier code, and per gap between periods that has flights.

    A flight belongs to the latest period that starts on or before its date.  If that period has
    ended by then, it counts for the gap after it: ``carrier_name`` is NULL, and ``last_day`` is
    the day before the code's next period, NULL if there is none.  Flights before the first period
    of their code, or with an unknown or NULL code, form one row per code without days.  Equal
    rows of ``carriers`` count as one.  The flights add up to the number of rows of ``flights``.
    """
    per_day = flights.groupBy(F.col("OP_CARRIER").alias("carrier"), "FL_DATE").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("carrier_code").orderBy("valid_from", "valid_to", "carrier_name")
    periods = carriers.select("carrier_code", "carrier_name", "valid_from", "valid_to").distinct().withColumn(
        "next_from", F.lead("valid_from").over(in_order)
    )
    in_period = (
        (F.col("carrier") == F.col("carrier_code"))
        & (F.col("valid_from") <= F.col("FL_DATE"))
        & (F.col("next_from").isNull() | (F.col("FL_DATE") < F.col("next_from")))
    )
    in_gap = F.coalesce(F.col("valid_to") < F.col("FL_DATE"), F.lit(False))
    counted = per_day.join(bounded_broadcast(periods), in_period, "left").select(
        "carrier",
        F.when(in_gap, F.date_add("valid_to", 1)).otherwise(F.col("valid_from")).alias("first_day"),
        F.when(in_gap, F.date_sub("next_from", 1)).otherwise(F.col("valid_to")).alias("last_day"),
        F.when(~in_gap, F.col("carrier_name")).alias("carrier_name"),
        "n",
    )
    without_flights = periods.select("carrier_code", "valid_from", "valid_to", "carrier_name", F.lit(0).cast("bigint"))
    return (
        counted.union(without_flights)
        .groupBy("carrier", "first_day", "last_day", "carrier_name")
        .agg(F.sum("n").alias("flights"))
        .orderBy("carrier", "first_day")
    )


def arrival_delay_quantiles_by_carrier(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier.

    ``percentile_approx`` merges mergeable sketches built inside each task, so one
    carrier with a third of all rows costs no more than any other; the rank error is
    at most n / ``accuracy``.  Each returned value is an actual delay of the carrier.
    """
    clean = df.where(has_value("ARR_DELAY"))
    q = F.percentile_approx("ARR_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy(F.col("OP_CARRIER").alias("carrier"))
        .agg(F.count("ARR_DELAY").alias("n"), q.alias("q"))
        .select(
            "carrier",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# Plain SQL statements of the same reports, over views named after the tables.

DELAYS_BY_ORIGIN_CITY_SQL = """
SELECT a.city_name, a.state_code, COUNT(*) AS delays
FROM flight_records f LEFT JOIN airports a ON f.ORIGIN = a.airport_code
WHERE (CASE WHEN isnan(f.ARR_DELAY) THEN NULL ELSE f.ARR_DELAY END) > 0
GROUP BY a.city_name, a.state_code
ORDER BY delays DESC, a.city_name NULLS FIRST, a.state_code NULLS FIRST
"""

CANCELLATIONS_BY_CARRIER_NAME_SQL = """
SELECT f.OP_CARRIER AS carrier, c.carrier_name, COUNT(*) AS cancellations
FROM flight_records f LEFT JOIN carriers c
  ON f.OP_CARRIER = c.carrier_code AND c.valid_from <= f.FL_DATE
 AND (c.valid_to IS NULL OR f.FL_DATE <= c.valid_to)
WHERE f.CANCELLED = 1.0
GROUP BY 1, 2 ORDER BY carrier NULLS FIRST, carrier_name NULLS FIRST
"""

CARRIER_NAME_HISTORY_SQL = """
WITH placed AS (
  SELECT f.OP_CARRIER AS carrier, f.FL_DATE AS day,
    (SELECT MAX(c.valid_from) FROM carriers c WHERE c.carrier_code = f.OP_CARRIER AND c.valid_from <= f.FL_DATE) AS start
  FROM flight_records f
), named AS (
  SELECT DISTINCT c.carrier_code, c.carrier_name, c.valid_from, c.valid_to,
    (SELECT MIN(d.valid_from) FROM carriers d WHERE d.carrier_code = c.carrier_code AND d.valid_from > c.valid_from) AS later
  FROM carriers c
)
SELECT c.carrier_code AS carrier, c.valid_from AS first_day, c.valid_to AS last_day, c.carrier_name, COUNT(p.day) AS flights
FROM named c LEFT JOIN placed p
  ON p.carrier = c.carrier_code AND p.start = c.valid_from AND (c.valid_to IS NULL OR p.day <= c.valid_to)
GROUP BY ALL
UNION ALL
SELECT p.carrier, CAST(c.valid_to + 1 AS DATE), CAST(c.later - 1 AS DATE), NULL, COUNT(*)
FROM placed p JOIN named c ON p.carrier = c.carrier_code AND p.start = c.valid_from AND p.day > c.valid_to
GROUP BY ALL
UNION ALL
SELECT carrier, NULL, NULL, NULL, COUNT(*) FROM placed WHERE start IS NULL GROUP BY ALL
ORDER BY carrier NULLS FIRST, first_day NULLS FIRST
"""
