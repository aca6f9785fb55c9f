"""How long passengers of a cancelled flight wait for the next flight on their route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.functions.expressions import cancelled

MINUTES_A_DAY = 1440

# Days of a route that are searched together for the next departure.
PERIOD_DAYS = 30


def scheduled_minute(day: str = "FL_DATE", clock: str = "CRS_DEP_TIME") -> Column:
    """Minutes from 1970-01-01 to an hhmm clock time on a date; 2400 is 0000 of the next day."""
    minutes = F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100
    return F.unix_date(F.col(day)).cast("bigint") * MINUTES_A_DAY + minutes


def _nearest_departure(direction: str, part: Column) -> Column:
    """The ``lead`` or ``lag`` departure on the route within ``part``; a flight at the same minute counts as before a cancelled one."""
    in_order = Window.partitionBy("ORIGIN", "DEST", part).orderBy("minute", F.asc_nulls_last("departure"))
    return F.expr(f"{direction}(departure) IGNORE NULLS").over(in_order)


def rebooking_waits(flights: DataFrame) -> DataFrame:
    """One row per cancelled flight with ``wait_minutes`` to the next operated departure on its route.

    Only strictly later departures count, of any carrier, neither cancelled nor diverted; the wait
    is NULL if none follows, or if the flight lacks an airport, a date or a time.

    The next departure is first looked up within periods of ``PERIOD_DAYS``.  What is left of a period
    then are its cancelled flights and its first departure, among which the others find theirs.  So all
    flights are shuffled once, and a busy route is spread over its periods.
    """
    minute = scheduled_minute()
    operated = (F.col("CANCELLED") == 0.0) & (F.col("DIVERTED") == 0.0)
    reachable = operated & F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull() & minute.isNotNull()
    # Of an operated flight, only the route and the time are needed; one empty column for the rest keeps its row short.
    details = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "CRS_DEP_TIME"]
    timed = flights.where(cancelled() | reachable).select(
        "ORIGIN",
        "DEST",
        minute.alias("minute"),
        F.floor(minute / (MINUTES_A_DAY * PERIOD_DAYS)).alias("period"),
        F.when(operated, minute).alias("departure"),
        F.when(cancelled(), F.struct(*details)).alias("flight"),
    )
    is_cancelled = F.col("departure").isNull()
    left = timed.select(
        "*",
        _nearest_departure("lead", F.col("period")).alias("in_period"),
        _nearest_departure("lag", F.col("period")).alias("earlier"),
    ).where(is_cancelled | F.col("earlier").isNull())
    # Cancelled flights that have their next departure stay apart, by period, from those that still look for it.
    found = F.when(is_cancelled & F.col("in_period").isNotNull(), F.col("period"))
    return left.withColumn("in_later_period", _nearest_departure("lead", found)).where(is_cancelled).select(
        F.col("flight.FL_DATE").alias("fl_date"),
        F.col("flight.OP_CARRIER").alias("carrier"),
        F.col("flight.OP_CARRIER_FL_NUM").alias("flight_number"),
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"),
        F.col("flight.CRS_DEP_TIME").alias("crs_dep_time"),
        (F.coalesce("in_period", "in_later_period") - F.col("minute")).alias("wait_minutes"),
    )


# Plain SQL statement of the same result, over a view named flight_records.
REBOOKING_WAITS_SQL = """
WITH timed AS (
  SELECT *, (FL_DATE - DATE '1970-01-01') * 1440 + (CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100 AS minute
  FROM flight_records
), operated AS (SELECT DISTINCT ORIGIN, DEST, minute FROM timed WHERE CANCELLED = 0.0 AND DIVERTED = 0.0)
SELECT c.FL_DATE AS fl_date, c.OP_CARRIER AS carrier, c.OP_CARRIER_FL_NUM AS flight_number, c.ORIGIN AS origin,
  c.DEST AS dest, c.CRS_DEP_TIME AS crs_dep_time, CAST(o.minute - c.minute AS BIGINT) AS wait_minutes
FROM (SELECT * FROM timed WHERE CANCELLED = 1.0) c
ASOF LEFT JOIN operated o ON c.ORIGIN = o.ORIGIN AND c.DEST = o.DEST AND c.minute < o.minute
"""
