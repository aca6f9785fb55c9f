"""Incidents (late arrivals plus cancellations) per calendar month and calendar day.

The counts are pooled over years.  A flight that is both late and cancelled counts
twice: the report adds two separate counts.  The best and worst periods are
found with a window over the small aggregate (12 or 366 rows), so the flight table
is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.functions.expressions import cancelled, late


def _incidents(df: DataFrame, keys: list[Column]) -> DataFrame:
    # The first filter is a superset the Parquet scan can apply (NaN > 0 holds in
    # Spark); the second is the exact test.
    counts = (
        df.where((F.col("ARR_DELAY") > 0.0) | cancelled())
        .where(late() | cancelled())
        .groupBy(*keys)
        .agg(F.count_if(late()).alias("delays"), F.count_if(cancelled()).alias("cancellations"))
    )
    return counts.withColumn("incidents", F.col("delays") + F.col("cancellations"))


def incidents_by_month(df: DataFrame) -> DataFrame:
    """Per calendar month: late arrivals, cancellations and their sum; month ascending."""
    out = _incidents(df, [F.month("FL_DATE").alias("month")])
    return out.where(F.col("month").isNotNull()).orderBy("month")


def incidents_by_calendar_day(df: DataFrame) -> DataFrame:
    """Per (month, day of month): late arrivals, cancellations and their sum."""
    out = _incidents(df, [F.month("FL_DATE").alias("month"), F.dayofmonth("FL_DATE").alias("day")])
    return out.where(F.col("month").isNotNull()).orderBy("month", "day")


def _extremes(counts: DataFrame, keys: list[str], eligible_for_min: Column | None) -> DataFrame:
    everything = Window.partitionBy()
    min_source = F.col("incidents") if eligible_for_min is None else F.when(eligible_for_min, F.col("incidents"))
    marked = counts.select(
        *keys,
        "incidents",
        F.min(min_source).over(everything).alias("_lo"),
        F.max("incidents").over(everything).alias("_hi"),
    )
    return marked.where((F.col("incidents") == F.col("_lo")) | (F.col("incidents") == F.col("_hi"))).select(
        *keys, "incidents"
    )


def best_worst_month(df: DataFrame) -> DataFrame:
    """Months whose incidents equal the minimum or the maximum over all months."""
    return _extremes(incidents_by_month(df), ["month"], None)


def best_worst_day(df: DataFrame) -> DataFrame:
    """Days at the maximum, or at the minimum taken outside February and every 29th.

    The minimum leaves out all of February and every 29th; a February day or a 29th that ties that minimum is still returned.
    """
    eligible = (F.col("month") != 2) & (F.col("day") != 29)
    return _extremes(incidents_by_calendar_day(df), ["month", "day"], eligible)


def best_worst_day_leap_only(df: DataFrame) -> DataFrame:
    """Days at the minimum or maximum, with only 29 February removed beforehand."""
    days = incidents_by_calendar_day(df).where(~((F.col("month") == 2) & (F.col("day") == 29)))
    return _extremes(days, ["month", "day"], None)


# Plain SQL statements of the same reports, over a view named flight_records.

INCIDENTS_BY_MONTH_SQL = """
SELECT CAST(month(FL_DATE) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0) AS delays,
       COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS cancellations,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0)
         + COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS incidents
FROM flight_records
WHERE FL_DATE IS NOT NULL AND ((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0 OR CANCELLED = 1.0)
GROUP BY 1 ORDER BY month
"""

INCIDENTS_BY_CALENDAR_DAY_SQL = """
SELECT CAST(month(FL_DATE) AS INTEGER) AS month, CAST(day(FL_DATE) AS INTEGER) AS day,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0) AS delays,
       COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS cancellations,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0)
         + COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS incidents
FROM flight_records
WHERE FL_DATE IS NOT NULL AND ((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0 OR CANCELLED = 1.0)
GROUP BY 1, 2 ORDER BY month, day
"""

BEST_WORST_MONTH_SQL = """
WITH m AS (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0)
           + COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS incidents
  FROM flight_records
  WHERE FL_DATE IS NOT NULL AND ((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0 OR CANCELLED = 1.0)
  GROUP BY 1
)
SELECT month, incidents FROM m
WHERE incidents = (SELECT MIN(incidents) FROM m) OR incidents = (SELECT MAX(incidents) FROM m)
"""

BEST_WORST_DAY_SQL = """
WITH d AS (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month, CAST(day(FL_DATE) AS INTEGER) AS day,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0)
           + COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS incidents
  FROM flight_records
  WHERE FL_DATE IS NOT NULL AND ((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0 OR CANCELLED = 1.0)
  GROUP BY 1, 2
)
SELECT month, day, incidents FROM d
WHERE incidents = (SELECT MIN(incidents) FROM d WHERE month <> 2 AND day <> 29)
   OR incidents = (SELECT MAX(incidents) FROM d)
"""

BEST_WORST_DAY_LEAP_ONLY_SQL = """
WITH d AS (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month, CAST(day(FL_DATE) AS INTEGER) AS day,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0)
           + COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS incidents
  FROM flight_records
  WHERE FL_DATE IS NOT NULL AND ((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0 OR CANCELLED = 1.0)
  GROUP BY 1, 2
), kept AS (SELECT * FROM d WHERE NOT (month = 2 AND day = 29))
SELECT month, day, incidents FROM kept
WHERE incidents = (SELECT MIN(incidents) FROM kept) OR incidents = (SELECT MAX(incidents) FROM kept)
"""
