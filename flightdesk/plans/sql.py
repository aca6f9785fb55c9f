"""Ad-hoc SQL over the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# An example statement: flights, cancellations and mean arrival delay per carrier.
CARRIER_SUMMARY_SQL = """
SELECT OP_CARRIER AS carrier,
       COUNT(*) AS flights,
       COUNT_IF(CANCELLED = 1.0) AS cancellations,
       AVG(NANVL(ARR_DELAY, NULL)) AS avg_arr_delay
FROM flights
GROUP BY OP_CARRIER
ORDER BY carrier
"""


def sql_over_flights(df: DataFrame, sql: str, view: str = "flights") -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``sql`` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
