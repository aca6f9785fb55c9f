"""Predicates and cleaning expressions over flight columns.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and filters built from them are pushed to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """A double column with NaN read as NULL, so that comparisons and aggregates skip it.

    Spark orders NaN above every number, so without this ``NaN > 0`` would be true.
    """
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the double columns of ``df`` (or in ``columns``).

    A projection only: Catalyst drops the columns a later step does not use.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = doubles if columns is None else doubles.intersection(columns)
    return df.select(
        *[nan_to_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def missing(df: DataFrame, column: str) -> Column:
    """True when ``column`` is NULL or, for a floating-point column, NaN."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, column: str) -> Column:
    """The negation of :func:`missing`; never NULL itself."""
    return ~missing(df, column)


# The predicates below compare the raw columns, so Spark pushes the comparisons into
# the Parquet scan.  NaN never equals a number, but Spark orders it above every
# number, so the strict "greater than" tests also exclude NaN explicitly.


def positive(c: str) -> Column:
    """Strictly positive, with NaN counting as missing."""
    return (F.col(c) > 0.0) & ~F.isnan(F.col(c))


def cancelled(c: str = "CANCELLED") -> Column:
    """A cancelled flight: the flag equals 1.0."""
    return F.col(c) == 1.0


def diverted(c: str = "DIVERTED") -> Column:
    """A diverted flight: the flag equals 1.0."""
    return F.col(c) == 1.0


def late(c: str = "ARR_DELAY") -> Column:
    """A late arrival: strictly positive delay, no grace period."""
    return positive(c)


def on_time(c: str = "ARR_DELAY") -> Column:
    """An arrival at exactly zero minutes of delay."""
    return F.col(c) == 0.0


def recovered(dep: str = "DEP_DELAY", arr: str = "ARR_DELAY") -> Column:
    """A flight that left late and still arrived early, both strictly."""
    return positive(dep) & (F.col(arr) < 0.0)


def has_value(c: str) -> Column:
    """Neither NULL nor NaN; the NULL test is pushed into the scan."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def trunc_minutes(c: Column) -> Column:
    """Minutes truncated toward zero to a whole number, as bigint (25.9 -> 25, -3.4 -> -3).

    NULL and NaN give NULL; values outside the bigint range give NULL rather than failing.
    """
    return nan_to_null(c).try_cast("bigint")
