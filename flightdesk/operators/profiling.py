"""Profiling and cleaning of the flight table.

Per-column profiles are one aggregation with one expression per column, unpivoted
afterwards, so the table is scanned once however many columns it has.  A value is
missing when it is NULL or, in a floating-point column, NaN.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdesk.functions.expressions import missing, present


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, simple type name, row count and number of present values."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(present(df, c)).alias(f"_p{i}") for i, c in enumerate(names)],
    )
    types = dict(df.dtypes)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ordinal"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"_p{i}").alias("n_non_null"),
                )
                for i, c in enumerate(names)
            ]
        )
    )
    return (
        counts.select(F.col("_n_rows").alias("n_rows"), stack.alias("s"))
        .select("s.ordinal", "s.column_name", "s.data_type", "n_rows", "s.n_non_null")
        .orderBy("ordinal")
        .drop("ordinal")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: the number of missing values, zeros included, in column order."""
    names = df.columns
    counts = df.agg(*[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)])
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_null"))
                for i, c in enumerate(names)
            ]
        )
    )
    return counts.select(stack.alias("s")).select("s.ordinal", "s.column_name", "s.n_null").orderBy("ordinal").drop(
        "ordinal"
    )


def rows_missing(df: DataFrame, column: str = "DEP_DELAY") -> DataFrame:
    """The rows whose ``column`` is missing, all columns unchanged."""
    return df.where(missing(df, column))


def drop_missing(df: DataFrame, column: str = "DEP_DELAY") -> DataFrame:
    """The rows whose ``column`` is present, all columns unchanged."""
    return df.where(present(df, column))


def null_counts_after_cleaning(df: DataFrame, column: str = "DEP_DELAY") -> DataFrame:
    """Missing values per column among the rows that have ``column``."""
    return null_counts(drop_missing(df, column))


def complete_cases(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Project ``columns`` and keep the rows where none of them is missing."""
    columns = columns or ["CRS_DEP_TIME", "WHEELS_ON", "WHEELS_OFF"]
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(df, c)
    return df.where(cond).select(*columns)


def categorical_columns(df: DataFrame) -> DataFrame:
    """The text columns of the table, in table order, every row."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating-point columns, in table order."""
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]


def pairwise_density(df: DataFrame, columns: list[str] | None = None, bins: int = 20) -> DataFrame:
    """Two-dimensional histograms of every pair of numeric columns.

    lo and hi are each column's minimum and maximum present value, found in one
    aggregation whose single result row becomes literals.  A value's bin is
    floor(bins * (v - lo) / (hi - lo)), the maximum in the last bin, and every value
    in bin 0 when hi = lo.  Each task counts its rows in one array of
    pairs * bins^2 cells, and only the filled cells cross the network.
    """
    columns = columns or numeric_columns(df)
    present_value = {
        c: F.when(present(df, c), F.col(c).cast("double")) for c in columns
    }
    bounds = df.agg(
        *[F.min(present_value[c]).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(present_value[c]).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    binned = []
    for i, c in enumerate(columns):
        lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
        v = present_value[c]
        if lo is None:
            b = F.lit(None).cast("int")
        elif hi == lo:
            b = F.when(v.isNotNull(), F.lit(0))
        else:
            raw = F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)).cast("int")
            # The maximum falls in the last bin; least() would also turn NULL into a bin.
            b = F.when(raw > bins - 1, F.lit(bins - 1)).otherwise(raw)
        binned.append(b.alias(f"b{i}"))
    # Each cell is one integer: pair number * bins^2 + x_bin * bins + y_bin.
    pairs = list(combinations(list(enumerate(columns)), 2))

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(pairs), bins * bins + 1), np.int64)
        for batch in batches:
            values = [column.fill_null(-1).to_numpy().astype(np.int64) for column in batch.columns]
            for p, ((i, _), (j, _)) in enumerate(pairs):
                # Rows that lack one of the two values are counted behind the last cell.
                cell = np.where((values[i] < 0) | (values[j] < 0), bins * bins, values[i] * bins + values[j])
                counts[p] += np.bincount(cell, minlength=bins * bins + 1)
        cells = counts[:, :-1].ravel()
        filled = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(cells[filled])], ["cell", "n"])

    counts = df.select(*binned).mapInArrow(count_cells, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    pair = (F.col("cell") / (bins * bins)).cast("int")
    x_names = F.array(*[F.lit(x) for (_, x), _ in pairs])
    y_names = F.array(*[F.lit(y) for _, (_, y) in pairs])
    return counts.select(
        F.element_at(x_names, pair + 1).alias("x_col"),
        F.element_at(y_names, pair + 1).alias("y_col"),
        ((F.col("cell") % (bins * bins)) / bins).cast("int").alias("x_bin"),
        (F.col("cell") % bins).cast("int").alias("y_bin"),
        "n",
    )


def pairwise_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact counts of value pairs among ``columns`` (as text); NULL is its own value."""
    columns = columns or ["ORIGIN", "DEST", "CANCELLED"]
    text = {c: F.col(c).cast("string") for c in columns}
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("x_col"),
                    F.lit(y).alias("y_col"),
                    text[x].alias("x_value"),
                    text[y].alias("y_value"),
                )
                for x, y in combinations(columns, 2)
            ]
        )
    )
    return (
        df.select(cells.alias("c"))
        .select("c.*")
        .groupBy("x_col", "y_col", "x_value", "y_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Plain SQL statements of the same results, over a view named flight_records.

ROWS_MISSING_SQL = "SELECT * FROM flight_records WHERE DEP_DELAY IS NULL OR isnan(DEP_DELAY)"

DROP_MISSING_SQL = "SELECT * FROM flight_records WHERE NOT (DEP_DELAY IS NULL OR isnan(DEP_DELAY))"

COMPLETE_CASES_SQL = """
SELECT CRS_DEP_TIME, WHEELS_ON, WHEELS_OFF FROM flight_records
WHERE CRS_DEP_TIME IS NOT NULL AND (CASE WHEN isnan(WHEELS_ON) THEN NULL ELSE WHEELS_ON END) IS NOT NULL
  AND (CASE WHEN isnan(WHEELS_OFF) THEN NULL ELSE WHEELS_OFF END) IS NOT NULL
"""

CATEGORICAL_COLUMNS_SQL = "SELECT OP_CARRIER, ORIGIN, DEST, CANCELLATION_CODE FROM flight_records"

PAIRWISE_COUNTS_SQL = """
WITH t AS (
  SELECT ORIGIN AS o, DEST AS d,
         CASE WHEN CANCELLED IS NULL THEN NULL ELSE printf('%.1f', CANCELLED) END AS c
  FROM flight_records
)
SELECT 'ORIGIN' AS x_col, 'DEST' AS y_col, o AS x_value, d AS y_value, COUNT(*) AS n FROM t GROUP BY 3, 4
UNION ALL
SELECT 'ORIGIN', 'CANCELLED', o, c, COUNT(*) FROM t GROUP BY 3, 4
UNION ALL
SELECT 'DEST', 'CANCELLED', d, c, COUNT(*) FROM t GROUP BY 3, 4
"""
