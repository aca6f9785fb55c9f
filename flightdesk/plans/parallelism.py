"""Matching the number of tasks of CPU-heavy stages to the cluster.

A scan makes one task per file split; a small table (or one with few row groups)
can give fewer tasks than there are cores.  Model training passes first spread
their narrow, projected input over the default parallelism when it has fewer partitions.  On large inputs
the scan already has more splits than cores and nothing is shuffled.

Steps that hold the rows of their task in memory need the opposite: more tasks as the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` round-robin repartitioned to the default parallelism if it has fewer partitions."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def deal(df: DataFrame, keys: list[str], rows_a_task: int) -> DataFrame:
    """``df`` shuffled by ``keys`` into partitions of about ``rows_a_task`` rows, if it is large.

    Left to itself, a scan or shuffle task gets rows by their compressed size, and can get more than fit
    its memory.  A table of at most four such partitions for each core is small enough and stays as it is.
    Counts the rows first, which for stored tables reads no columns.
    """
    tasks = -(-df.count() // rows_a_task)
    return df.repartition(tasks, *keys) if tasks > 4 * df.sparkSession.sparkContext.defaultParallelism else df
