"""Loading the Parquet tables of a flight data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; the scan is lazy and prunes columns and row groups."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """The flight table: one row per scheduled flight leg, 27 columns."""
    return read_table(spark, folder, "flight_records")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the monthly export files: file_name, line_no, line."""
    return read_table(spark, folder, "flight_csv_lines")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the live feed: seq, sent_at, payload."""
    return read_table(spark, folder, "feed_messages")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airport lookup: airport_code, airport_name, city_name, state_code."""
    return read_table(spark, folder, "airports")


def carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier code history: carrier_code, carrier_name, valid_from, valid_to."""
    return read_table(spark, folder, "carriers")
