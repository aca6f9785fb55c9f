"""Directed routes (ORIGIN, DEST): departure delay totals, schedule slack, scorecards.

Route aggregations group on two string columns; a partial aggregation runs before
the shuffle, so the hub airport's large share of rows is reduced on the map side to
one row per route and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.functions.expressions import cancelled, has_value, nan_to_null, trunc_minutes, with_nan_as_null


def route_delay_totals(df: DataFrame) -> DataFrame:
    """Per route with a departure delay: the sum of delays truncated to whole minutes."""
    minutes = trunc_minutes(F.col("DEP_DELAY"))
    return (
        df.where(F.col("DEP_DELAY").isNotNull() & minutes.isNotNull())
        .groupBy(F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"))
        .agg(F.sum(minutes).alias("dep_delay_sum"))
    )


def routes_most_delayed(df: DataFrame, n: int | None = None) -> DataFrame:
    """Routes by total departure delay, largest first; ties by origin, then dest.

    ``n`` keeps the first n routes (20 for a printed report); ``None`` keeps every route.
    """
    out = route_delay_totals(df).orderBy(F.desc("dep_delay_sum"), "origin", "dest")
    return out if n is None else out.limit(n)


def routes_least_delayed(df: DataFrame, n: int | None = None) -> DataFrame:
    """Routes by total departure delay, smallest first; ties by origin, then dest."""
    out = route_delay_totals(df).orderBy(F.asc("dep_delay_sum"), "origin", "dest")
    return out if n is None else out.limit(n)


def flight_air_time(df: DataFrame) -> DataFrame:
    """Per flight with a departure delay: scheduled time, time in the air and slack.

    air_time = ACTUAL_ELAPSED_TIME - (TAXI_IN + TAXI_OUT); slack = scheduled - air_time,
    so slack includes the planned taxi time.  Any missing input makes a value NULL.
    """
    clean = with_nan_as_null(
        df.where(has_value("DEP_DELAY")), ["CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "TAXI_IN", "TAXI_OUT"]
    )
    air_time = F.col("ACTUAL_ELAPSED_TIME") - (F.col("TAXI_IN") + F.col("TAXI_OUT"))
    return clean.select(
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"),
        F.col("CRS_ELAPSED_TIME").alias("scheduled"),
        air_time.alias("air_time"),
        (F.col("CRS_ELAPSED_TIME") - air_time).alias("slack"),
    )


def _strict_sum(column: str) -> F.Column:
    """Sum that is NULL as soon as one value of the group is NULL."""
    return F.when(F.count(column) == F.count(F.lit(1)), F.sum(column))


def route_schedule_slack(df: DataFrame) -> DataFrame:
    """Per route: summed scheduled time, air time and slack; one missing value voids a sum.

    Ordered by slack ascending with NULLs last, ties by origin, then dest.
    """
    return (
        flight_air_time(df)
        .groupBy("origin", "dest")
        .agg(
            _strict_sum("scheduled").alias("scheduled"),
            _strict_sum("air_time").alias("air_time"),
            _strict_sum("slack").alias("slack"),
        )
        .orderBy(F.asc_nulls_last("slack"), "origin", "dest")
    )


def route_schedule_slack_complete(df: DataFrame) -> DataFrame:
    """Per route: the same sums over complete flights only, so they are never NULL."""
    return (
        flight_air_time(df)
        .where(F.col("scheduled").isNotNull() & F.col("air_time").isNotNull())
        .groupBy("origin", "dest")
        .agg(
            F.sum("scheduled").alias("scheduled"),
            F.sum("air_time").alias("air_time"),
            F.sum("slack").alias("slack"),
        )
        .orderBy("slack", "origin", "dest")
    )


def route_scorecard(df: DataFrame) -> DataFrame:
    """One row per route: flights, cancellations, delay total, mean arrival delay, distance."""
    clean = with_nan_as_null(df)
    return (
        clean.groupBy(F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(cancelled()).alias("cancellations"),
            F.coalesce(F.sum(trunc_minutes(F.col("DEP_DELAY"))), F.lit(0)).cast("bigint").alias("dep_delay_sum"),
            F.avg("ARR_DELAY").alias("avg_arr_delay"),
            F.max("DISTANCE").alias("distance"),
        )
        .orderBy("origin", "dest")
    )


def top_routes_per_date(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the largest totals within each date, ranked from 1.

    Ties break by origin, then dest, ascending.  Spark plans a per-partition group
    limit before the shuffle, so only k rows per date and task are exchanged.
    """
    ranking = Window.partitionBy("fl_date").orderBy(
        F.desc("dep_delay_sum"), F.asc_nulls_first("origin"), F.asc_nulls_first("dest")
    )
    return (
        totals.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("fl_date", "origin", "dest", "dep_delay_sum", "rank")
    )


def daily_route_delay(df: DataFrame) -> DataFrame:
    """Per (date, route): departure delay truncated to minutes, missing counting 0."""
    minutes = F.coalesce(trunc_minutes(F.col("DEP_DELAY")), F.lit(0))
    return df.groupBy(
        F.col("FL_DATE").alias("fl_date"), F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest")
    ).agg(F.sum(minutes).cast("bigint").alias("dep_delay_sum"))


def daily_top_routes(df: DataFrame, k: int = 10) -> DataFrame:
    """For every flight date, the k routes with the largest total departure delay."""
    return top_routes_per_date(daily_route_delay(df), k)


def route_delay_by_month(df: DataFrame) -> DataFrame:
    """Per route and calendar month (years pooled): flights, mean departure and arrival delay.

    Shows routes that are late in some seasons only.  Ordered by origin, dest, month.
    """
    return (
        df.groupBy(
            F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"), F.month("FL_DATE").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(nan_to_null(F.col("DEP_DELAY"))).alias("avg_dep_delay"),
            F.avg(nan_to_null(F.col("ARR_DELAY"))).alias("avg_arr_delay"),
        )
        .orderBy("origin", "dest", "month")
    )


# Plain SQL statements of the same reports, over a view named flight_records.

ROUTES_MOST_DELAYED_SQL = """
SELECT ORIGIN AS origin, DEST AS dest,
       CAST(SUM(CAST(trunc((CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END)) AS BIGINT)) AS BIGINT) AS dep_delay_sum
FROM flight_records WHERE (CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) IS NOT NULL
GROUP BY ORIGIN, DEST ORDER BY dep_delay_sum DESC, origin, dest
"""

ROUTES_LEAST_DELAYED_SQL = """
SELECT ORIGIN AS origin, DEST AS dest,
       CAST(SUM(CAST(trunc((CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END)) AS BIGINT)) AS BIGINT) AS dep_delay_sum
FROM flight_records WHERE (CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) IS NOT NULL
GROUP BY ORIGIN, DEST ORDER BY dep_delay_sum, origin, dest
"""

FLIGHT_AIR_TIME_SQL = """
WITH f AS (
  SELECT ORIGIN, DEST, (CASE WHEN isnan(CRS_ELAPSED_TIME) THEN NULL ELSE CRS_ELAPSED_TIME END) AS s,
         (CASE WHEN isnan(ACTUAL_ELAPSED_TIME) THEN NULL ELSE ACTUAL_ELAPSED_TIME END)
           - ((CASE WHEN isnan(TAXI_IN) THEN NULL ELSE TAXI_IN END) + (CASE WHEN isnan(TAXI_OUT) THEN NULL ELSE TAXI_OUT END)) AS a
  FROM flight_records WHERE (CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) IS NOT NULL
)
SELECT ORIGIN AS origin, DEST AS dest, s AS scheduled, a AS air_time, s - a AS slack FROM f
"""

ROUTE_SCHEDULE_SLACK_SQL = """
WITH f AS (
  SELECT ORIGIN, DEST, (CASE WHEN isnan(CRS_ELAPSED_TIME) THEN NULL ELSE CRS_ELAPSED_TIME END) AS s,
         (CASE WHEN isnan(ACTUAL_ELAPSED_TIME) THEN NULL ELSE ACTUAL_ELAPSED_TIME END)
           - ((CASE WHEN isnan(TAXI_IN) THEN NULL ELSE TAXI_IN END) + (CASE WHEN isnan(TAXI_OUT) THEN NULL ELSE TAXI_OUT END)) AS a
  FROM flight_records WHERE (CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) IS NOT NULL
)
SELECT ORIGIN AS origin, DEST AS dest,
       CASE WHEN COUNT(s) = COUNT(*) THEN SUM(s) END AS scheduled,
       CASE WHEN COUNT(a) = COUNT(*) THEN SUM(a) END AS air_time,
       CASE WHEN COUNT(s - a) = COUNT(*) THEN SUM(s - a) END AS slack
FROM f GROUP BY ORIGIN, DEST ORDER BY slack NULLS LAST, origin, dest
"""

ROUTE_SCHEDULE_SLACK_COMPLETE_SQL = """
WITH f AS (
  SELECT ORIGIN, DEST, (CASE WHEN isnan(CRS_ELAPSED_TIME) THEN NULL ELSE CRS_ELAPSED_TIME END) AS s,
         (CASE WHEN isnan(ACTUAL_ELAPSED_TIME) THEN NULL ELSE ACTUAL_ELAPSED_TIME END)
           - ((CASE WHEN isnan(TAXI_IN) THEN NULL ELSE TAXI_IN END) + (CASE WHEN isnan(TAXI_OUT) THEN NULL ELSE TAXI_OUT END)) AS a
  FROM flight_records WHERE (CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) IS NOT NULL
)
SELECT ORIGIN AS origin, DEST AS dest, SUM(s) AS scheduled, SUM(a) AS air_time, SUM(s - a) AS slack
FROM f WHERE s IS NOT NULL AND a IS NOT NULL
GROUP BY ORIGIN, DEST ORDER BY slack, origin, dest
"""

ROUTE_SCORECARD_SQL = """
SELECT ORIGIN AS origin, DEST AS dest, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS cancellations,
       CAST(COALESCE(SUM(CAST(trunc((CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END)) AS BIGINT)), 0) AS BIGINT) AS dep_delay_sum,
       AVG((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END)) AS avg_arr_delay,
       MAX((CASE WHEN isnan(DISTANCE) THEN NULL ELSE DISTANCE END)) AS distance
FROM flight_records GROUP BY ORIGIN, DEST ORDER BY origin, dest
"""

DAILY_TOP_ROUTES_SQL = """
WITH t AS (
  SELECT FL_DATE AS fl_date, ORIGIN AS origin, DEST AS dest,
         CAST(SUM(COALESCE(CAST(trunc((CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END)) AS BIGINT), 0)) AS BIGINT) AS dep_delay_sum
  FROM flight_records GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY fl_date
                 ORDER BY dep_delay_sum DESC, origin NULLS FIRST, dest NULLS FIRST) AS INTEGER) AS rank
  FROM t
)
SELECT fl_date, origin, dest, dep_delay_sum, rank FROM r WHERE rank <= 10
"""

ROUTE_DELAY_BY_MONTH_SQL = """
SELECT ORIGIN AS origin, DEST AS dest, CAST(month(FL_DATE) AS INTEGER) AS month, COUNT(*) AS flights,
       AVG(CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) AS avg_dep_delay,
       AVG(CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) AS avg_arr_delay
FROM flight_records GROUP BY 1, 2, 3 ORDER BY origin, dest, month
"""
