"""Searches of every row of a table of vectors: the rows are dealt to shards, and each request visits every shard.

One task holds one shard and reads the requests after it batch by batch, so its memory depends on the size of a
shard and not on how many requests there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.llm.encoding import bound_batches

SHARD_ROWS = 20_000


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and each is a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def first_copies(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The rows with the ``most`` lowest ids of each group that is equal in ``keys``; later copies can't be among so many best.

    A row that occurs more than once counts once.
    """
    order = Window.partitionBy(*keys).orderBy("id")
    return rows.dropDuplicates(["id", *keys]).withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= most).drop("copy")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Each stretch of rows of one shard that are all held rows, or all requests."""
    for batch in batches:
        kind = batch["shard"].to_numpy().astype(np.int64) * 2 + batch["asks"].to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1], True]) if len(kind) else []
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield kind[start] // 2, bool(kind[start] % 2), batch.slice(start, end - start)


def search_shards(
    rows: DataFrame,
    requests: DataFrame,
    search: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    shard_rows: int = SHARD_ROWS,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """What ``search`` finds for all ``requests`` in each shard of ``rows``; both have a column ``vector``.

    ``search`` takes the rows of a shard and then the requests, in the order of their columns ``order``.  Vectors of
    different length never meet, and equal vectors are in the same shard.
    """
    spark = rows.sparkSession
    bound_batches(spark)
    # One row for each length of vector: the number of its first shard, and how many it has.
    size = F.size("vector").alias("size")
    shards = rows.groupBy(size).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("n"))
    shards = shards.withColumn("first", (F.sum("n").over(Window.orderBy("size")) - F.col("n")).cast("int")).checkpoint()
    total = shards.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    held = rows.withColumn("size", F.size("vector")).join(shards, "size")
    held = held.withColumn("shard", F.col("first") + F.pmod(F.xxhash64("vector"), "n").cast("int")).withColumn("asks", F.lit(False))
    asked = requests.withColumn("size", F.size("vector")).join(shards, "size").withColumn("asks", F.lit(True))
    asked = asked.withColumn("shard", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
    both = held.drop("size", "first", "n").unionByName(asked.drop("size", "first", "n"), allowMissingColumns=True)
    dealt = both.repartitionById(int(total), "shard").sortWithinPartitions("shard", "asks", *order)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), lambda run: run[0]):
            parts, first = [], None
            for _, asks, batch in runs:
                if asks:
                    first = batch
                    break
                parts.append(batch)
            if parts and first is not None:
                yield from search(pa.Table.from_batches(parts), chain([first], (batch for _, _, batch in runs)))

    return dealt.mapInArrow(visit, schema)
