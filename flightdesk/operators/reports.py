"""Counting reports: cancellations, late arrivals, on-time arrivals and recoveries.

Every report filters first and groups second, so a group without a qualifying row
is absent rather than zero.  The count is taken over the grouping column itself, so
a NULL key forms one row with count 0.  NaN in a double column counts as NULL.
All reports are one scan, one filter pushed to Parquet, and one aggregation with a
partial (map-side) step, which also absorbs the hub airport's share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.functions.expressions import cancelled, has_value, late, nan_to_null, on_time, recovered


def _filtered_count(
    df: DataFrame,
    condition: Column,
    key: Column,
    key_name: str,
    count_name: str,
    order: list[Column],
) -> DataFrame:
    return (
        df.where(condition)
        .groupBy(key.alias(key_name))
        .agg(F.count(key).alias(count_name))
        .orderBy(*order)
    )


def cancellations_by_carrier(df: DataFrame) -> DataFrame:
    """Cancelled flights per carrier code; carrier ascending."""
    return _filtered_count(
        df, cancelled(), F.col("OP_CARRIER"), "carrier", "cancellations", [F.asc("carrier")]
    )


def cancellations_by_origin(df: DataFrame) -> DataFrame:
    """Cancelled flights per origin airport; origin ascending."""
    return _filtered_count(
        df, cancelled(), F.col("ORIGIN"), "origin", "cancellations", [F.asc("origin")]
    )


def cancellations_by_date(df: DataFrame) -> DataFrame:
    """Cancelled flights per flight date; date ascending."""
    return _filtered_count(
        df, cancelled(), F.col("FL_DATE"), "fl_date", "cancellations", [F.asc("fl_date")]
    )


def cancellations_by_month(df: DataFrame) -> DataFrame:
    """Cancelled flights per calendar month, years pooled; month descending.

    :func:`delays_by_month` counts late arrivals per month instead.
    """
    month = F.month("FL_DATE")
    return _filtered_count(df, cancelled(), month, "month", "cancellations", [F.desc("month")])


def delays_by_carrier(df: DataFrame) -> DataFrame:
    """Late arrivals (ARR_DELAY > 0) per carrier code; carrier ascending."""
    return _filtered_count(df, late(), F.col("OP_CARRIER"), "carrier", "delays", [F.asc("carrier")])


def delays_by_origin(df: DataFrame) -> DataFrame:
    """Late arrivals counted by the origin airport of the flight; origin ascending."""
    return _filtered_count(df, late(), F.col("ORIGIN"), "origin", "delays", [F.asc("origin")])


def on_time_by_date(df: DataFrame) -> DataFrame:
    """Flights arriving at exactly zero delay, per date; date ascending.

    :func:`delays_by_date` counts late arrivals per date instead.
    """
    return _filtered_count(
        df, on_time(), F.col("FL_DATE"), "fl_date", "flights", [F.asc("fl_date")]
    )


def delays_by_date(df: DataFrame) -> DataFrame:
    """Late arrivals per flight date; date ascending."""
    return _filtered_count(df, late(), F.col("FL_DATE"), "fl_date", "delays", [F.asc("fl_date")])


def delays_by_month(df: DataFrame) -> DataFrame:
    """Late arrivals per calendar month, years pooled; month descending."""
    return _filtered_count(df, late(), F.month("FL_DATE"), "month", "delays", [F.desc("month")])


def recoveries_by_carrier(df: DataFrame) -> DataFrame:
    """Flights that left late (DEP_DELAY > 0) and arrived early (ARR_DELAY < 0), per carrier.

    Ordered by the count descending, ties by carrier ascending.
    """
    return _filtered_count(
        df,
        recovered(),
        F.col("OP_CARRIER"),
        "carrier",
        "recoveries",
        [F.desc("recoveries"), F.asc("carrier")],
    )


def avg_delay_by_distance(df: DataFrame) -> DataFrame:
    """Mean signed arrival delay per exact distance; distance descending.

    No filter: a distance whose flights all lack ARR_DELAY appears with NULL.
    """
    return (
        df.groupBy(nan_to_null(F.col("DISTANCE")).alias("distance"))
        .agg(F.avg(nan_to_null(F.col("ARR_DELAY"))).alias("avg_delay"))
        .orderBy(F.desc("distance"))
    )


def monthly_punctuality_summary(df: DataFrame) -> DataFrame:
    """One row per (year, month): flights, cancellations, diversions, late arrivals, mean delay."""
    return (
        df.groupBy(F.year("FL_DATE").alias("year"), F.month("FL_DATE").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(cancelled()).alias("cancelled"),
            F.count_if(F.col("DIVERTED") == 1.0).alias("diverted"),
            F.count_if(late()).alias("late"),
            F.avg(nan_to_null(F.col("ARR_DELAY"))).alias("avg_arr_delay"),
        )
        .orderBy("year", "month")
    )


def carrier_punctuality_scorecard(df: DataFrame) -> DataFrame:
    """One row per carrier (NULL included): flights, cancellations, late, recoveries, rates."""
    return (
        df.groupBy(F.col("OP_CARRIER").alias("carrier"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(cancelled()).alias("cancellations"),
            F.count_if(late()).alias("late"),
            F.count_if(recovered()).alias("recoveries"),
            F.avg(nan_to_null(F.col("ARR_DELAY"))).alias("avg_arr_delay"),
        )
        .select(
            "carrier",
            "flights",
            "cancellations",
            "late",
            "recoveries",
            (F.col("cancellations") / F.col("flights")).alias("cancellation_rate"),
            "avg_arr_delay",
        )
        .orderBy(F.asc_nulls_first("carrier"))
    )


def cancellation_reasons_by_carrier(df: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and cancellation code (A carrier, B weather, C system, D security).

    The code is taken as stored; a cancelled flight without a code forms its own NULL row.
    Ordered by carrier, then code, NULL first.
    """
    return (
        df.where(cancelled())
        .groupBy(F.col("OP_CARRIER").alias("carrier"), F.col("CANCELLATION_CODE").alias("reason"))
        .agg(F.count(F.lit(1)).alias("cancellations"))
        .orderBy(F.asc_nulls_first("carrier"), F.asc_nulls_first("reason"))
    )


def taxi_out_by_origin(df: DataFrame) -> DataFrame:
    """Per origin airport: departed flights with a taxi-out time and their mean taxi-out minutes.

    Ordered by the mean descending, then origin.
    """
    return (
        df.where(has_value("TAXI_OUT"))
        .groupBy(F.col("ORIGIN").alias("origin"))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("TAXI_OUT").alias("avg_taxi_out"))
        .orderBy(F.desc("avg_taxi_out"), F.asc_nulls_first("origin"))
    )


def delay_by_departure_hour(df: DataFrame) -> DataFrame:
    """Per scheduled departure hour (0-24 from hhmm): flights, late arrivals, mean arrival delay.

    The best and worst hours of the day to fly; hour 24 holds flights scheduled at 2400.
    """
    return (
        df.where(F.col("CRS_DEP_TIME").isNotNull())
        .groupBy((F.col("CRS_DEP_TIME") / 100).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(late()).alias("late"),
            F.avg(nan_to_null(F.col("ARR_DELAY"))).alias("avg_arr_delay"),
        )
        .orderBy("hour")
    )


# Minutes of arrival delay still counted as on time in the usual punctuality measure.
ON_TIME_MARGIN = 15.0


def carrier_on_time_rank_by_year(df: DataFrame) -> DataFrame:
    """Per year, carriers ranked by the share of arrivals less than 15 minutes late.

    Arrivals are flights with an arrival delay (cancelled and diverted flights have
    none).  rank is 1-based, ties broken by carrier code; a NULL carrier is ranked too.
    The ranking window holds one row per carrier and year.
    """
    arrivals = df.where(has_value("ARR_DELAY"))
    per_carrier = arrivals.groupBy(F.year("FL_DATE").alias("year"), F.col("OP_CARRIER").alias("carrier")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("ARR_DELAY") < ON_TIME_MARGIN).alias("on_time"),
    )
    share = per_carrier.withColumn("on_time_share", F.col("on_time") / F.col("arrivals"))
    ranking = Window.partitionBy("year").orderBy(F.desc("on_time_share"), F.asc_nulls_first("carrier"))
    return share.withColumn("rank", F.row_number().over(ranking)).orderBy("year", "rank")


# Plain SQL statements of the same reports, over a view named flight_records.  They
# state each report's result independently of the DataFrame code above.

CANCELLATIONS_BY_CARRIER_SQL = """
SELECT OP_CARRIER AS carrier, COUNT(OP_CARRIER) AS cancellations
FROM flight_records WHERE CANCELLED = 1.0
GROUP BY OP_CARRIER ORDER BY carrier
"""

CANCELLATIONS_BY_ORIGIN_SQL = """
SELECT ORIGIN AS origin, COUNT(ORIGIN) AS cancellations
FROM flight_records WHERE CANCELLED = 1.0
GROUP BY ORIGIN ORDER BY origin
"""

CANCELLATIONS_BY_DATE_SQL = """
SELECT FL_DATE AS fl_date, COUNT(FL_DATE) AS cancellations
FROM flight_records WHERE CANCELLED = 1.0
GROUP BY FL_DATE ORDER BY fl_date
"""

CANCELLATIONS_BY_MONTH_SQL = """
SELECT CAST(month(FL_DATE) AS INTEGER) AS month, COUNT(*) AS cancellations
FROM flight_records WHERE CANCELLED = 1.0
GROUP BY 1 ORDER BY month DESC
"""

DELAYS_BY_CARRIER_SQL = """
SELECT OP_CARRIER AS carrier, COUNT(OP_CARRIER) AS delays
FROM flight_records WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0
GROUP BY OP_CARRIER ORDER BY carrier
"""

DELAYS_BY_ORIGIN_SQL = """
SELECT ORIGIN AS origin, COUNT(ORIGIN) AS delays
FROM flight_records WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0
GROUP BY ORIGIN ORDER BY origin
"""

ON_TIME_BY_DATE_SQL = """
SELECT FL_DATE AS fl_date, COUNT(FL_DATE) AS flights
FROM flight_records WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) = 0
GROUP BY FL_DATE ORDER BY fl_date
"""

DELAYS_BY_DATE_SQL = """
SELECT FL_DATE AS fl_date, COUNT(*) AS delays
FROM flight_records WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0
GROUP BY FL_DATE ORDER BY fl_date
"""

DELAYS_BY_MONTH_SQL = """
SELECT CAST(month(FL_DATE) AS INTEGER) AS month, COUNT(*) AS delays
FROM flight_records WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0
GROUP BY 1 ORDER BY month DESC
"""

RECOVERIES_BY_CARRIER_SQL = """
SELECT OP_CARRIER AS carrier, COUNT(OP_CARRIER) AS recoveries
FROM flight_records
WHERE (CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) > 0 AND (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) < 0
GROUP BY OP_CARRIER ORDER BY recoveries DESC, carrier
"""

AVG_DELAY_BY_DISTANCE_SQL = """
SELECT (CASE WHEN isnan(DISTANCE) THEN NULL ELSE DISTANCE END) AS distance, AVG((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END)) AS avg_delay
FROM flight_records GROUP BY 1 ORDER BY distance DESC
"""

MONTHLY_PUNCTUALITY_SUMMARY_SQL = """
SELECT CAST(year(FL_DATE) AS INTEGER) AS year, CAST(month(FL_DATE) AS INTEGER) AS month,
       COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS cancelled,
       COUNT(*) FILTER (WHERE DIVERTED = 1.0) AS diverted,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0) AS late,
       AVG((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END)) AS avg_arr_delay
FROM flight_records GROUP BY 1, 2 ORDER BY year, month
"""

CARRIER_PUNCTUALITY_SCORECARD_SQL = """
SELECT OP_CARRIER AS carrier, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE CANCELLED = 1.0) AS cancellations,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0) AS late,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END) > 0
                          AND (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) < 0) AS recoveries,
       COUNT(*) FILTER (WHERE CANCELLED = 1.0) / COUNT(*) AS cancellation_rate,
       AVG((CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END)) AS avg_arr_delay
FROM flight_records GROUP BY OP_CARRIER ORDER BY carrier NULLS FIRST
"""

CANCELLATION_REASONS_BY_CARRIER_SQL = """
SELECT OP_CARRIER AS carrier, CANCELLATION_CODE AS reason, COUNT(*) AS cancellations
FROM flight_records WHERE CANCELLED = 1.0
GROUP BY 1, 2 ORDER BY carrier NULLS FIRST, reason NULLS FIRST
"""

TAXI_OUT_BY_ORIGIN_SQL = """
SELECT ORIGIN AS origin, COUNT(*) AS flights, AVG(TAXI_OUT) AS avg_taxi_out
FROM flight_records WHERE TAXI_OUT IS NOT NULL AND NOT isnan(TAXI_OUT)
GROUP BY 1 ORDER BY avg_taxi_out DESC, origin NULLS FIRST
"""

DELAY_BY_DEPARTURE_HOUR_SQL = """
SELECT CAST(CRS_DEP_TIME // 100 AS INTEGER) AS hour, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) > 0) AS late,
       AVG(CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END) AS avg_arr_delay
FROM flight_records WHERE CRS_DEP_TIME IS NOT NULL
GROUP BY 1 ORDER BY hour
"""

CARRIER_ON_TIME_RANK_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(FL_DATE) AS INTEGER) AS year, OP_CARRIER AS carrier, COUNT(*) AS arrivals,
         COUNT(*) FILTER (WHERE ARR_DELAY < 15) AS on_time
  FROM flight_records WHERE ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY)
  GROUP BY 1, 2
)
SELECT year, carrier, arrivals, on_time, on_time / arrivals AS on_time_share,
       CAST(row_number() OVER (PARTITION BY year ORDER BY on_time / arrivals DESC, carrier NULLS FIRST) AS INTEGER) AS rank
FROM c ORDER BY year, rank
"""
