"""Removing exact repeats and taking an ordered head of the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdesk.schema import FLIGHT_KEY


def distinct_flight_records(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN.

    Rows are shuffled before they are compared.  Nearly all are distinct, so a comparison inside each
    scan task would save little and hold the whole task's rows in memory.  The columns that
    deal them leave out floating-point ones, which Spark would normalise and shuffle again.
    """
    keys = [name for name, kind in df.dtypes if kind not in ("double", "float")]
    return (df.repartition(*keys) if keys else df).distinct()


def flights_head(df: DataFrame, n: int | None = 10000, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in an explicit order (ascending, NULL first); ``None`` keeps all.

    The default order is the flight key.  Rows are first counted per value of the leading order
    column, to find the value at which the total reaches ``n``; the scan then reads only rows up
    to that value, and only those are sorted.
    """
    order_by = order_by or FLIGHT_KEY
    order = [F.asc_nulls_first(c) for c in order_by]
    if n is None:
        return df.orderBy(*order)
    lead = F.col(order_by[0])
    # At most n values can be needed, as each has a row or more.
    sizes = df.groupBy(lead.alias("value")).count().orderBy(F.asc_nulls_first("value")).limit(n)
    total = 0
    for row in sizes.toLocalIterator():
        total += row["count"]
        if total >= n:
            df = df.where(lead.isNull() if row["value"] is None else lead.isNull() | (lead <= F.lit(row["value"])))
            break
    return df.orderBy(*order).limit(n)


# Plain SQL statement of the same result, over a view named flight_records.
DISTINCT_FLIGHT_RECORDS_SQL = "SELECT DISTINCT * FROM flight_records"
