"""Checking flights against the rules that the reports rely on, and setting apart those that break one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdesk.functions.expressions import cancelled, diverted, has_value, nan_to_null
from flightdesk.operators.lookups import bounded_broadcast
from flightdesk.plans.parallelism import deal
from flightdesk.schema import CAUSE_COLUMNS, DOUBLE_COLUMNS

RULES = [
    "repeated_row",
    "unknown_airport",
    "unknown_carrier",
    "code_mismatch",
    "missing_delay",
    "elapsed_mismatch",
    "cause_mismatch",
    "distance_conflict",
]

# Sums of minutes that lie further apart than this differ.
MINUTES_APART = 0.01

# Rows that one task holds to find equal ones among them.
ROWS_A_TASK = 250_000

# Copies of one row that are written out from one array.
COPIES_AT_ONCE = 10_000


def _is(condition: Column) -> Column:
    """``condition`` with NULL read as false."""
    return F.coalesce(condition, F.lit(False))


def _differs(a: Column, b: Column) -> Column:
    return F.abs(a - b) > MINUTES_APART


def _rules_on_one_row() -> dict[str, Column]:
    """The rules that need no other row or table."""
    parts = reduce(Column.__add__, [nan_to_null(F.col(c)) for c in ["TAXI_OUT", "AIR_TIME", "TAXI_IN"]])
    causes = reduce(Column.__add__, [F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)) for c in CAUSE_COLUMNS])
    delay = nan_to_null(F.col("ARR_DELAY"))
    return {
        "code_mismatch": _is(cancelled()) != F.col("CANCELLATION_CODE").isNotNull(),
        "missing_delay": ~_is(cancelled()) & ~_is(diverted()) & ~(has_value("DEP_DELAY") & has_value("ARR_DELAY")),
        "elapsed_mismatch": _is(_differs(nan_to_null(F.col("ACTUAL_ELAPSED_TIME")), parts)),
        "cause_mismatch": _is((delay >= 15) & _differs(delay, causes)),
    }


def broken_rules(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each different row of ``flights`` once, with its number of ``copies`` and the names of the rules it breaks.

    The rules, NaN counting as missing: an airport or a carrier period that the look-up tables lack; a
    cancellation code on a flight that flew, or none on a cancelled one; no delay on a flight that
    arrived; parts that do not add up to the elapsed time, or causes to a delay of 15 minutes or more;
    a route with several distances.  ``repeated_row`` is not among them, as ``copies`` tells it.

    Rows of a large table are dealt to tasks before they are compared, as nearly all differ: comparing
    them inside each scan task first would hold all of its rows and fold few.
    """
    columns = flights.columns
    # Grouping normalises floating-point values, so rows dealt by those would be shuffled again.
    dealt = deal(flights, [c for c in columns if c not in DOUBLE_COLUMNS], ROWS_A_TASK)
    rows = dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    known = airports.where(F.col("airport_code").isNotNull()).select("airport_code").distinct()
    known = bounded_broadcast(known)
    periods = carriers.where(F.col("carrier_code").isNotNull()).groupBy("carrier_code").agg(
        F.collect_set(F.struct("valid_from", "valid_to")).alias("periods")
    )
    distance = nan_to_null(F.col("DISTANCE"))
    conflicts = (
        flights.groupBy(F.col("ORIGIN").alias("from_airport"), F.col("DEST").alias("to_airport"))
        .agg(F.min(distance).alias("least"), F.max(distance).alias("most"))
        .where("least < most")
        .select("from_airport", "to_airport", F.lit(True).alias("conflict"))
    )
    joined = (
        rows.join(known.select(F.col("airport_code").alias("known_origin")), F.col("ORIGIN") == F.col("known_origin"), "left")
        .join(known.select(F.col("airport_code").alias("known_dest")), F.col("DEST") == F.col("known_dest"), "left")
        .join(bounded_broadcast(periods), F.col("OP_CARRIER") == F.col("carrier_code"), "left")
        .join(
            bounded_broadcast(conflicts),
            F.col("ORIGIN").eqNullSafe(F.col("from_airport")) & F.col("DEST").eqNullSafe(F.col("to_airport")),
            "left",
        )
    )
    day = F.col("FL_DATE")
    covered = F.exists("periods", lambda p: _is((p.valid_from <= day) & (p.valid_to.isNull() | (day <= p.valid_to))))
    tests = {
        "unknown_airport": F.col("known_origin").isNull() | F.col("known_dest").isNull(),
        "unknown_carrier": ~_is(covered),
        "distance_conflict": F.col("conflict").isNotNull(),
    } | _rules_on_one_row()
    names = F.array_compact(F.array(*[F.when(tests[rule], F.lit(rule)) for rule in RULES if rule in tests]))
    return joined.select(*columns, "copies", names.alias("broken_rules"))


def audit_flights(flights: DataFrame, airports: DataFrame, carriers: DataFrame, target: str) -> DataFrame:
    """Store every row of ``flights`` with its ``broken_rules`` under ``target``, and return the stored table.

    One write makes two tables: ``target/verdict=clean`` holds the rows that break no rule, and
    ``target/verdict=quarantined`` the others.  Of equal rows, all but one break ``repeated_row``.
    """
    checked = broken_rules(flights, airports, carriers)
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / COPIES_AT_ONCE))
    start = F.col("block") * COPIES_AT_ONCE
    copies = F.sequence(start, F.least(start + COPIES_AT_ONCE, F.col("copies")) - 1)
    rules = F.when(F.col("copy") > 0, F.array_prepend("broken_rules", F.lit(RULES[0]))).otherwise(F.col("broken_rules"))
    every_row = (
        checked.withColumn("block", F.explode(blocks))
        .withColumn("copy", F.explode(copies))
        .select(*flights.columns, rules.alias("broken_rules"))
        .withColumn("verdict", F.when(F.size("broken_rules") > 0, "quarantined").otherwise("clean"))
    )
    every_row.write.partitionBy("verdict").parquet(target)
    return flights.sparkSession.read.schema(every_row.schema).parquet(target)


def rule_counts(checked: DataFrame) -> DataFrame:
    """Rows of an audited table that break each rule, 0 if none: rule, n_rows."""
    quarantined = checked.where(F.col("verdict") == "quarantined")
    totals = quarantined.agg(*[F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in RULES])
    return totals.unpivot([], RULES, "rule", "n_rows")


# Plain SQL statement of the counts, over views named after the tables.
RULE_COUNTS_SQL = """
WITH f AS (
  SELECT * REPLACE (CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END AS ARR_DELAY,
    CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END AS DEP_DELAY,
    CASE WHEN isnan(TAXI_IN) THEN NULL ELSE TAXI_IN END AS TAXI_IN)
  FROM flight_records
)
SELECT 'repeated_row' AS rule, (SELECT COUNT(*) FROM flight_records) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM flight_records)) AS n_rows
UNION ALL SELECT 'unknown_airport', COUNT(*) FROM f
  WHERE NOT EXISTS (SELECT 1 FROM airports WHERE airport_code = ORIGIN) OR NOT EXISTS (SELECT 1 FROM airports WHERE airport_code = DEST)
UNION ALL SELECT 'unknown_carrier', COUNT(*) FROM f WHERE NOT EXISTS (
  SELECT 1 FROM carriers WHERE carrier_code = OP_CARRIER AND valid_from <= FL_DATE AND FL_DATE <= COALESCE(valid_to, FL_DATE))
UNION ALL SELECT 'code_mismatch', COUNT(*) FROM f
  WHERE (CANCELLED IS NOT DISTINCT FROM 1.0) <> (CANCELLATION_CODE IS NOT NULL)
UNION ALL SELECT 'missing_delay', COUNT(*) FROM f
  WHERE CANCELLED IS DISTINCT FROM 1.0 AND DIVERTED IS DISTINCT FROM 1.0 AND (DEP_DELAY IS NULL OR ARR_DELAY IS NULL)
UNION ALL SELECT 'elapsed_mismatch', COUNT(*) FROM f WHERE abs(ACTUAL_ELAPSED_TIME - (TAXI_OUT + AIR_TIME + TAXI_IN)) > 0.01
UNION ALL SELECT 'cause_mismatch', COUNT(*) FROM f
  WHERE ARR_DELAY >= 15 AND abs(ARR_DELAY - (COALESCE(CARRIER_DELAY, 0) + COALESCE(WEATHER_DELAY, 0) + COALESCE(NAS_DELAY, 0)
    + COALESCE(SECURITY_DELAY, 0) + COALESCE(LATE_AIRCRAFT_DELAY, 0))) > 0.01
UNION ALL SELECT 'distance_conflict', COUNT(*) FROM f WHERE (ORIGIN, DEST) IN (
  SELECT (ORIGIN, DEST) FROM f GROUP BY ORIGIN, DEST HAVING COUNT(DISTINCT DISTANCE) > 1)
"""
