"""The live delay board: a stored log of the feed, and the boards and totals that come from it.

Two Structured Streaming queries do the work, and Spark keeps their state and progress.  The first parses the feed,
drops messages that came before, and appends the records to a table, with corrupt ones in a partition of their own.
The second reads that table as a stream, holds the delay total of every route and date as state, and publishes the
board of the current day after every trigger.  Both start where they stopped, and the table's own commit log makes each
record count once.

Folders under the root of a feed::

    records/kind=valid|corrupt    every message once
    boards                        each published board, with the trigger that published it
    progress                      checkpoints of the two queries
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdesk.operators.routes import top_routes_per_date
from flightdesk.schema import FLIGHT_COLUMNS, FLIGHT_FIELDS
from flightdesk.sources.exports import PARSED_EXPORT_LINES_SQL
from flightdesk.streaming.feed import delay_minutes, parse_feed

RECORD_SCHEMA = "seq bigint, payload string, " + ", ".join(f"{n} {t.simpleString()}" for n, t in FLIGHT_FIELDS) + ", kind string"
BOARD_SCHEMA = "fl_date date, origin string, dest string, dep_delay_sum bigint, rank int, trigger bigint"
BOARD_SIZE = 10


def log_feed(messages: DataFrame, root: str, repeats_within: str | None = None) -> StreamingQuery:
    """Start to append every message of the stream ``messages`` that has arrived by now to the log under ``root``.

    A message that is delivered again repeats its seq and is dropped.  Spark remembers every seq for that; where repeats
    come within a known time by ``sent_at``, such as "7 days", ``repeats_within`` lets it forget older ones.  Messages
    that are sent later than that behind the newest are then dropped too.
    """
    records = parse_feed(messages)
    if repeats_within:
        records = records.withWatermark("sent_at", repeats_within).dropDuplicatesWithinWatermark(["seq"])
    else:
        records = records.dropDuplicates(["seq"])
    kind = F.when(F.col("valid"), "valid").otherwise("corrupt").alias("kind")
    return (
        records.select("seq", F.when(~F.col("valid"), F.col("payload")).alias("payload"), *FLIGHT_COLUMNS, kind)
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("checkpointLocation", f"{root}/progress/records")
        .trigger(availableNow=True)
        .start(f"{root}/records")
    )


def publish_boards(spark: SparkSession, root: str, size: int = BOARD_SIZE, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start to publish the board after every trigger, for all records that were logged since the last one.

    The current day is that of the record with the highest seq; records that come late count for their own date.  What a
    trigger handles is one row for each route and date seen so far, however many records there were.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    valid = reader.parquet(f"{root}/records").where("kind = 'valid'")
    # Readers find an empty table until the first board is out.
    spark.createDataFrame([], BOARD_SCHEMA).write.mode("ignore").parquet(f"{root}/boards")

    def publish(totals: DataFrame, trigger: int) -> None:
        days = totals.groupBy("fl_date").agg(F.max("last_seq").alias("last_seq"))
        newest = days.orderBy(F.desc("last_seq")).limit(1).select(F.struct("fl_date").alias("day"))
        today = totals.join(F.broadcast(newest), F.struct("fl_date") == F.col("day"))
        board = top_routes_per_date(today.select("fl_date", "origin", "dest", "dep_delay_sum"), size)
        board.withColumn("trigger", F.lit(trigger).cast("long")).coalesce(1).write.mode("append").parquet(f"{root}/boards")

    return (
        route_totals(valid, F.max("seq").alias("last_seq"))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/progress/boards")
        .trigger(availableNow=True)
        .start()
    )


def run_feed(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Log all messages that have arrived by now; the valid records so far.  Call it again for those that arrive later."""
    log_feed(messages, root).awaitTermination()
    return feed_log(spark, root)


def feed_log(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record once: seq and the 27 typed columns."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/records").where("kind = 'valid'").select("seq", *FLIGHT_COLUMNS)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every message that doesn't parse, once: seq and payload as received."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/records").where("kind = 'corrupt'").select("seq", "payload")


def live_board(spark: SparkSession, root: str) -> DataFrame:
    """The board that was published last.  A trigger that had to run twice may have published its board twice."""
    boards = spark.read.schema(BOARD_SCHEMA).parquet(f"{root}/boards")
    newest = boards.agg(F.max("trigger").alias("trigger"))
    return boards.join(F.broadcast(newest), "trigger").distinct().select("fl_date", "origin", "dest", "dep_delay_sum", "rank")


def route_totals(log: DataFrame, *more: F.Column) -> DataFrame:
    """Departure delay minutes per route and flight date: fl_date, origin, dest, dep_delay_sum, and ``more`` aggregates."""
    key = F.col("FL_DATE").alias("fl_date"), F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest")
    return log.groupBy(*key).agg(F.sum(delay_minutes(log)).alias("dep_delay_sum"), *more)


def current_day(log: DataFrame) -> DataFrame:
    """Route totals over the last run of records, by seq, that share one date: each change of date starts anew.

    The run begins after the last record of any other date, so two rows of a table of dates say where.
    """
    days = log.groupBy("FL_DATE").agg(F.max("seq").alias("last")).orderBy(F.desc("last")).limit(2).collect()
    return route_totals(log.where(F.col("seq") > days[1]["last"]) if len(days) > 1 else log)


# Plain SQL statements of the feed results, over a view named feed_messages.  Feed
# payloads follow the export layout, so the export parsing statement is reused with
# the distinct messages (one per seq) in place of export lines.
FEED_RECORDS_SQL = PARSED_EXPORT_LINES_SQL.replace(
    "SELECT file_name, line_no, line FROM flight_csv_lines",
    "SELECT 'feed' AS file_name, seq AS line_no, payload AS line FROM (SELECT DISTINCT seq, payload FROM feed_messages)",
)

FEED_VALID_SQL = (
    "SELECT line_no AS seq, " + ", ".join(FLIGHT_COLUMNS) + " FROM (" + FEED_RECORDS_SQL + ") WHERE accepted"
)

FEED_CORRUPT_SQL = "SELECT line_no AS seq, line AS payload FROM (" + FEED_RECORDS_SQL + ") WHERE NOT accepted"

ROUTE_TOTALS_SQL = (
    "SELECT FL_DATE AS fl_date, ORIGIN AS origin, DEST AS dest,\n"
    "       CAST(SUM(COALESCE(CAST(trunc(DEP_DELAY) AS BIGINT), 0)) AS BIGINT) AS dep_delay_sum\n"
    "FROM (" + FEED_VALID_SQL + ") GROUP BY 1, 2, 3"
)

TOP_ROUTES_SQL = (
    "SELECT fl_date, origin, dest, dep_delay_sum, rank FROM (\n"
    "  SELECT *, CAST(row_number() OVER (PARTITION BY fl_date ORDER BY dep_delay_sum DESC,\n"
    "                 origin NULLS FIRST, dest NULLS FIRST) AS INTEGER) AS rank\n"
    "  FROM (" + ROUTE_TOTALS_SQL + ")) WHERE rank <= 10"
)

CURRENT_DAY_SQL = (
    "WITH v AS (" + FEED_VALID_SQL + "),\n"
    "last AS (SELECT FL_DATE AS d FROM v ORDER BY seq DESC LIMIT 1),\n"
    "cut AS (SELECT MAX(seq) AS c FROM v, last WHERE v.FL_DATE IS DISTINCT FROM last.d)\n"
    "SELECT FL_DATE AS fl_date, ORIGIN AS origin, DEST AS dest,\n"
    "       CAST(SUM(COALESCE(CAST(trunc(DEP_DELAY) AS BIGINT), 0)) AS BIGINT) AS dep_delay_sum\n"
    "FROM v, cut WHERE cut.c IS NULL OR v.seq > cut.c GROUP BY 1, 2, 3"
)

LIVE_BOARD_SQL = (
    "WITH t AS (" + TOP_ROUTES_SQL + "),\n"
    "last AS (SELECT FL_DATE AS d FROM (" + FEED_VALID_SQL + ") ORDER BY seq DESC LIMIT 1)\n"
    "SELECT t.* FROM t, last WHERE t.fl_date IS NOT DISTINCT FROM last.d"
)

RUNNING_DELAY_SQL = (
    "SELECT seq, FL_DATE AS fl_date, ORIGIN AS origin, DEST AS dest,\n"
    "       CAST(SUM(COALESCE(CAST(trunc(DEP_DELAY) AS BIGINT), 0)) OVER (PARTITION BY FL_DATE, ORIGIN, DEST\n"
    "            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS dep_delay_sum\n"
    "FROM (" + FEED_VALID_SQL + ")"
)
