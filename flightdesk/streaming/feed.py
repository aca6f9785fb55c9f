"""Reading and parsing the live feed of flight records.

Each feed message carries one headerless export record in ``payload``.  Parsing
uses the export rules of :mod:`flightdesk.functions.parsing`; a record that breaks
them is corrupt and is kept aside with its raw text instead of stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdesk.functions.expressions import trunc_minutes
from flightdesk.functions.parsing import parse_lines
from flightdesk.schema import FLIGHT_COLUMNS

FEED_SCHEMA = "seq bigint, sent_at timestamp, payload string"


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of feed messages stored as Parquet files in ``folder``.

    ``file_pattern`` (a glob on file names) picks the feed's files when the folder
    holds other files too; new matching files are picked up as they arrive.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def parse_feed(messages: DataFrame) -> DataFrame:
    """seq, sent_at, payload, valid and the 27 typed columns of every non-empty message.

    Works on a batch or a streaming DataFrame.  Empty payloads are no record and are
    dropped; typed columns are NULL on corrupt records.
    """
    parsed = parse_lines(messages.where(F.col("payload") != ""), "payload", ["seq", "sent_at", "payload"])
    return parsed.select(
        "seq",
        "sent_at",
        "payload",
        F.col("r.ok").alias("valid"),
        *[F.when(F.col("r.ok"), F.col(f"r.{c}")).alias(c) for c in FLIGHT_COLUMNS],
    )


def delay_minutes(df: DataFrame) -> F.Column:
    """A record's departure delay truncated to whole minutes, missing counting 0."""
    return F.coalesce(trunc_minutes(F.col("DEP_DELAY")), F.lit(0).cast("bigint"))
