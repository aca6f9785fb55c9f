"""Running route totals: what the board showed right after each record arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.streaming.feed import delay_minutes

# Width of a seq bucket: no window group holds more records than this, however many
# records one route and date have.
SEQ_BUCKET_WIDTH = 1 << 20


def route_running_delay(log: DataFrame, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Per logged record: seq, its date and route, and the route's total for that date so far.

    A prefix sum in two levels, so that one busy route-day never lands in one task
    whole: records are cut into seq buckets of ``bucket_width``; a running sum inside
    each (date, route, bucket) group is added to the sum of the route-day's earlier
    buckets, found by a running sum over the small table of bucket totals.
    """
    key = ["fl_date", "origin", "dest"]
    rows = log.select(
        "seq",
        F.col("FL_DATE").alias("fl_date"),
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"),
        delay_minutes(log).alias("v"),
        F.floor(F.col("seq") / bucket_width).alias("bucket"),
    )
    inside = Window.partitionBy(*key, "bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    bucket_totals = rows.groupBy(*key, "bucket").agg(F.sum("v").alias("bucket_sum"))
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *key, "bucket", F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0)).alias("offset")
    )
    running = rows.select(*key, "bucket", "seq", F.sum("v").over(inside).alias("within"))
    # NULL key values form their own group, so the join matches them null-safely.
    r, o = running.alias("r"), offsets.alias("o")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in key + ["bucket"]]
    return r.join(o, cond, "inner").select(
        F.col("r.seq").alias("seq"),
        *[F.col(f"r.{c}").alias(c) for c in key],
        (F.col("r.within") + F.col("o.offset")).cast("bigint").alias("dep_delay_sum"),
    )
