"""Approximate nearest neighbours: a small-world graph per shard, whose results are merged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdesk.llm.graphs import Graph
from flightdesk.llm.vectors import SHARD_ROWS, first_copies, is_finite, matrix, search_shards
from flightdesk.plans.storage import shared_dir

NEIGHBOURS = 10
BREADTH = 300
FOUND = "query_id bigint, vec_id bigint, score double"


def graph_search(k: int, breadth: int) -> Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A search of one shard that returns the ``k`` nearest rows found for each query, the query's own row apart."""

    def search(shard: pa.Table, queries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shard["id"].to_numpy()
        vectors, node = np.unique(matrix(shard["vector"]), axis=0, return_inverse=True)
        shuffled = np.random.default_rng(len(vectors)).permutation(len(vectors))
        vectors, node = vectors[shuffled], np.argsort(shuffled)[node.ravel()]
        rows = np.lexsort((ids, node))
        bounds = np.searchsorted(node[rows], np.arange(len(vectors) + 1))
        graph = Graph(vectors)
        for batch in queries:
            own, points = batch["id"].to_numpy(), matrix(batch["vector"])
            found = graph.nearest(points, max(breadth, k + 1))
            query, place = np.nonzero(found >= 0)
            nodes = found[query, place]
            score = np.sqrt(((vectors[nodes] - points[query]) ** 2).sum(1))
            # Each node stands for the rows that share its vector.
            copies = np.diff(bounds)[nodes]
            row = rows[np.repeat(bounds[nodes] - np.r_[0, np.cumsum(copies)[:-1]], copies) + np.arange(copies.sum())]
            query, score, near = np.repeat(query, copies), np.repeat(score, copies), ids[row]
            other = near != own[query]
            query, score, near = query[other], score[other], near[other]
            order = np.lexsort((near, score, query))
            order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
            yield pa.record_batch([pa.array(own[query[order]]), pa.array(near[order]), pa.array(score[order])], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    k: int = NEIGHBOURS, breadth: int = BREADTH, shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` rows nearest to each query by Euclidean distance, as found in the graphs: query_id, rank, vec_id, score.

    A search follows the ``breadth`` most promising nodes of each graph; more find more of the true neighbours (about
    99 in 100 by default, for vectors in 64 dimensions) and take longer.  Distances are exact, and ties go to the lower id.

    Ids are whole numbers.  Vectors that are null, empty or zero, or hold a null or non-finite component, take no part on
    either side, and those of another length than the query's aren't near it.  A query is never its own neighbour, and a
    row that occurs several times counts once.  Other columns are not used.  With fewer than ``k`` candidates, all are returned.
    """
    shared_dir(rows.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        table = table.where(F.col(id_column).isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0))
        return table.select(F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))

    held = first_copies(usable(rows), ["vector"], k + 1).checkpoint()
    found = search_shards(held, usable(queries).dropDuplicates(["id"]), graph_search(k, breadth), FOUND, shard_rows)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one: a regular check of what the index finds for known queries."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
