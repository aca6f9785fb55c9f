"""Delay causes per calendar month: counts of flights and their shares.

The four-cause reports count flights with positive minutes for the carrier,
weather, air-system and late-aircraft causes (the security cause is left out of
these four); :func:`cause_share_five_causes` adds the security cause.  All counts
come from one scan and one aggregation with a conditional count per cause, instead
of one query and one join per cause.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdesk.functions.expressions import positive

# Output name and source column of the four causes in the monthly cause reports.
FOUR_CAUSES: list[tuple[str, str]] = [
    ("carrier", "CARRIER_DELAY"),
    ("weather", "WEATHER_DELAY"),
    ("nas", "NAS_DELAY"),
    ("late_aircraft", "LATE_AIRCRAFT_DELAY"),
]

# All five causes of the export layout.
FIVE_CAUSES: list[tuple[str, str]] = [
    ("carrier", "CARRIER_DELAY"),
    ("weather", "WEATHER_DELAY"),
    ("nas", "NAS_DELAY"),
    ("security", "SECURITY_DELAY"),
    ("late_aircraft", "LATE_AIRCRAFT_DELAY"),
]


def _cause_counts(df: DataFrame, causes: list[tuple[str, str]]) -> DataFrame:
    # Only flights with some positive cause can count; the plain comparisons form a
    # filter the Parquet scan applies, and the exact NaN-safe tests follow.
    any_raw = reduce(lambda a, b: a | b, [F.col(src) > 0.0 for _, src in causes])
    any_cause = reduce(lambda a, b: a | b, [positive(src) for _, src in causes])
    counts = df.where(any_raw).where(any_cause).groupBy(F.month("FL_DATE").alias("month")).agg(
        *[F.count_if(positive(src)).alias(f"n_{name}") for name, src in causes]
    )
    total = sum((F.col(f"n_{name}") for name, _ in causes), F.lit(0))
    return counts.where(F.col("month").isNotNull() & (total > 0))


def cause_counts_by_month(df: DataFrame) -> DataFrame:
    """Per month: flights with positive carrier, weather, NAS and late-aircraft minutes."""
    return _cause_counts(df, FOUR_CAUSES).orderBy("month")


def _shares(counts: DataFrame, causes: list[tuple[str, str]]) -> DataFrame:
    total = sum((F.col(f"n_{name}") for name, _ in causes), F.lit(0))
    return counts.select(
        "month",
        *[
            (F.col(f"n_{name}") * 100.0 / total).alias(f"{name}_pct")
            for name, _ in causes
        ],
    )


def cause_share_by_month(df: DataFrame) -> DataFrame:
    """Per month: each of the four causes' percentage of the four counts, as doubles."""
    return _shares(_cause_counts(df, FOUR_CAUSES), FOUR_CAUSES)


def cause_share_five_causes(df: DataFrame) -> DataFrame:
    """Per month: each of the five causes' percentage of the five counts, as doubles."""
    return _shares(_cause_counts(df, FIVE_CAUSES), FIVE_CAUSES)


def cause_share_formatted(df: DataFrame) -> DataFrame:
    """The four shares as printed text: rounded half-even to two decimals, width 12."""
    shares = cause_share_by_month(df)
    return shares.select(
        "month",
        *[
            F.format_string("%12.2f", F.bround(F.col(f"{name}_pct"), 2)).alias(f"{name}_pct")
            for name, _ in FOUR_CAUSES
        ],
    ).orderBy("month")


# Plain SQL statements of the same reports, over a view named flight_records.

CAUSE_COUNTS_BY_MONTH_SQL = """
SELECT * FROM (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(CARRIER_DELAY) THEN NULL ELSE CARRIER_DELAY END) > 0) AS n_carrier,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(WEATHER_DELAY) THEN NULL ELSE WEATHER_DELAY END) > 0) AS n_weather,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(NAS_DELAY) THEN NULL ELSE NAS_DELAY END) > 0) AS n_nas,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN NULL ELSE LATE_AIRCRAFT_DELAY END) > 0) AS n_late_aircraft
  FROM flight_records GROUP BY 1
) WHERE n_carrier + n_weather + n_nas + n_late_aircraft > 0
ORDER BY month
"""

CAUSE_SHARE_BY_MONTH_SQL = """
WITH c AS (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(CARRIER_DELAY) THEN NULL ELSE CARRIER_DELAY END) > 0) AS a,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(WEATHER_DELAY) THEN NULL ELSE WEATHER_DELAY END) > 0) AS w,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(NAS_DELAY) THEN NULL ELSE NAS_DELAY END) > 0) AS n,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN NULL ELSE LATE_AIRCRAFT_DELAY END) > 0) AS l
  FROM flight_records GROUP BY 1
)
SELECT month, 100.0::DOUBLE * a / (a + w + n + l) AS carrier_pct, 100.0::DOUBLE * w / (a + w + n + l) AS weather_pct,
       100.0::DOUBLE * n / (a + w + n + l) AS nas_pct, 100.0::DOUBLE * l / (a + w + n + l) AS late_aircraft_pct
FROM c WHERE a + w + n + l > 0
"""

CAUSE_SHARE_FORMATTED_SQL = """
WITH c AS (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(CARRIER_DELAY) THEN NULL ELSE CARRIER_DELAY END) > 0) AS a,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(WEATHER_DELAY) THEN NULL ELSE WEATHER_DELAY END) > 0) AS w,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(NAS_DELAY) THEN NULL ELSE NAS_DELAY END) > 0) AS n,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN NULL ELSE LATE_AIRCRAFT_DELAY END) > 0) AS l
  FROM flight_records GROUP BY 1
)
SELECT month,
       printf('%12.2f', round_even(100.0::DOUBLE * a / (a + w + n + l), 2)) AS carrier_pct,
       printf('%12.2f', round_even(100.0::DOUBLE * w / (a + w + n + l), 2)) AS weather_pct,
       printf('%12.2f', round_even(100.0::DOUBLE * n / (a + w + n + l), 2)) AS nas_pct,
       printf('%12.2f', round_even(100.0::DOUBLE * l / (a + w + n + l), 2)) AS late_aircraft_pct
FROM c WHERE a + w + n + l > 0 ORDER BY month
"""

CAUSE_SHARE_FIVE_CAUSES_SQL = """
WITH c AS (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(CARRIER_DELAY) THEN NULL ELSE CARRIER_DELAY END) > 0) AS a,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(WEATHER_DELAY) THEN NULL ELSE WEATHER_DELAY END) > 0) AS w,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(NAS_DELAY) THEN NULL ELSE NAS_DELAY END) > 0) AS n,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(SECURITY_DELAY) THEN NULL ELSE SECURITY_DELAY END) > 0) AS s,
         COUNT(*) FILTER (WHERE (CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN NULL ELSE LATE_AIRCRAFT_DELAY END) > 0) AS l
  FROM flight_records GROUP BY 1
)
SELECT month, 100.0::DOUBLE * a / (a + w + n + s + l) AS carrier_pct, 100.0::DOUBLE * w / (a + w + n + s + l) AS weather_pct,
       100.0::DOUBLE * n / (a + w + n + s + l) AS nas_pct, 100.0::DOUBLE * s / (a + w + n + s + l) AS security_pct,
       100.0::DOUBLE * l / (a + w + n + s + l) AS late_aircraft_pct
FROM c WHERE a + w + n + s + l > 0
"""
