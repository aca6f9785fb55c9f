"""Header CSV files: scans with inferred or declared types, and a single-file report sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdesk.functions.parsing import NULL_TOKENS
from flightdesk.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, FLIGHT_TYPES, UNNAMED_FIELD


# Stands for a quoted empty field while a report is read, to tell it from a missing one.
EMPTY_TEXT = "\u0000empty"


def _drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop columns the reader named itself (the empty field after the trailing comma)."""
    keep = [c for c in df.columns if c and not c.startswith("_c") and c != UNNAMED_FIELD]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def csv_scan_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read header CSV files, names from the header and types guessed from the values.

    Inference costs one extra pass over the files; :func:`csv_scan_typed` avoids it.
    The unnamed column produced by each line's trailing comma is dropped.
    """
    return _drop_unnamed(spark.read.csv(path, header=True, inferSchema=True))


def csv_scan_typed(spark: SparkSession, path: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Read flight export CSV files by the declared schema, keeping ``columns`` (default all).

    No inference pass; Spark prunes the unread columns while parsing.
    """
    schema = T.StructType(FLIGHT_SCHEMA.fields + [T.StructField(UNNAMED_FIELD, T.StringType())])
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.select(*(columns or FLIGHT_COLUMNS))


def csv_scan_many(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several export files read as one typed flight table."""
    return csv_scan_typed(spark, paths)


def csv_null_tokens(spark: SparkSession, path: str | list[str], tokens: list[str] | None = None) -> DataFrame:
    """Read export files where several spellings mean missing (``n/a``, ``na``, one space...).

    The CSV reader accepts a single null spelling, so fields are read as text, every
    listed token becomes NULL, and the rest is cast with ``try_cast``.
    """
    tokens = NULL_TOKENS if tokens is None else tokens
    text_schema = ", ".join(f"`{c}` string" for c in FLIGHT_COLUMNS + [UNNAMED_FIELD])
    raw = spark.read.schema(text_schema).option("header", True).csv(path)
    out = []
    for c in FLIGHT_COLUMNS:
        v = F.when(~F.col(c).isin(tokens), F.col(c))
        out.append(v.try_cast(FLIGHT_TYPES[c]).alias(c))
    return raw.select(*out)


def csv_sink(report: DataFrame, path: str) -> None:
    """Write a report as exactly one header CSV file in the fresh folder ``path``.

    Reports are small aggregates; they are gathered into one partition without
    re-sorting, so the report's own row order is kept in the file.  The write fails
    if ``path`` already exists.  Outer spaces, quotes, line breaks and empty texts are kept.
    """
    report.coalesce(1).write.mode("errorifexists").csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_report_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a report written by :func:`csv_sink` with the report's names and types."""
    read = spark.read.schema(like.schema).csv(path, header=True, escape='"', multiLine=True, emptyValue=EMPTY_TEXT)
    texts = {f.name for f in like.schema if f.dataType.typeName() == "string"}
    return read.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in read.columns])
