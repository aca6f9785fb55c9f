"""Per-day route totals with bounded lateness, by order of arrival.

A record is late by the days that its flight date lies behind the newest date that arrived before it.
The newest date so far is a running maximum over the sequence numbers, taken in two levels: over
buckets of numbers, then inside each bucket.  So the result does not depend on how the feed was cut
into batches, and no task orders the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.streaming.feed import delay_minutes

SEQ_BUCKET = 100_000


def accepted_records(records: DataFrame, days: int) -> DataFrame:
    """``records`` (seq, FL_DATE, ...) that are at most ``days`` behind the newest date before them, and those without a date."""
    dealt = records.withColumn("_bucket", F.floor(F.col("seq") / SEQ_BUCKET))
    newest = dealt.groupBy("_bucket").agg(F.max("FL_DATE").alias("_newest"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.select("_bucket", F.max("_newest").over(earlier).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = dealt.join(before, "_bucket").withColumn("_seen", F.greatest("_before", F.max("FL_DATE").over(inside)))
    on_time = F.col("_seen").isNull() | F.col("FL_DATE").isNull() | (F.datediff("_seen", "FL_DATE") <= days)
    return seen.where(on_time).select(*records.columns)


def route_delay_with_lateness(records: DataFrame, days: int = 3) -> DataFrame:
    """fl_date, origin, dest and dep_delay_sum over the valid feed ``records`` that came in time."""
    accepted = accepted_records(records, days)
    return accepted.groupBy(
        F.col("FL_DATE").alias("fl_date"), F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest")
    ).agg(F.sum(delay_minutes(accepted)).alias("dep_delay_sum"))
