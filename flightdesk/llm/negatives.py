"""Hard negatives: for an anchor and one of its positives, the rows of other labels that score nearly as high.

Scores are inner products.  Anchors that point the same way form a cluster and share one list of a shard's rows,
sorted once by an upper bound of their score with any member: no angle between a row and a member is smaller than the
row's angle to the cluster's centre less the widest angle of a member.  Each member walks down the list and stops when
the bound shows that no later row can be among its best.  So the result is exact, however well the clusters fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from flightdesk.llm.vectors import SHARD_ROWS, first_copies, is_finite, matrix, search_shards
from flightdesk.plans.storage import shared_dir

POSITIVES = 5
NEGATIVES = 10
CLUSTERS = 64
CLUSTER_SAMPLE = 4096
MEMBERS = 512  # of a cluster that walk a list together
FIRST_ROWS = 256
FOUND = "anchor_id bigint, tag bigint, id bigint, score bigint"


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cluster_centres(anchors: DataFrame, clusters: int = CLUSTERS, sample: int = CLUSTER_SAMPLE) -> dict[int, np.ndarray]:
    """Centres of ``clusters`` groups of directions, by length of vector, fitted to at most ``sample`` anchors.

    They only decide which anchors share a list, never which rows are found.
    """
    chosen = anchors.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow()["vector"].to_pylist()
    centres = {}
    for size in {len(v) for v in chosen}:
        points = _directions(np.array([v for v in chosen if len(v) == size], float))
        means = points[:clusters]
        for _ in range(10):
            nearest = (points @ means.T).argmax(1)
            means = _directions(np.stack([points[nearest == c].sum(0) if (nearest == c).any() else means[c] for c in range(len(means))]))
        centres[size] = means
    return centres


def in_cluster(centres: dict[int, np.ndarray]):
    """A column function from a vector to the number of the nearest centre; 0 for a length without centres."""

    @F.arrow_udf(IntegerType())
    def nearest(column: pa.Array) -> pa.Array:
        vectors = column.to_pylist()
        return pa.array([int((centres[len(v)] @ np.array(v, float)).argmax()) if len(v) in centres else 0 for v in vectors], pa.int32())

    return nearest


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point, which is much faster, wherever every sum fits."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2.0**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def bounded_walk(k: int, same_label: bool) -> Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A search of one shard: for each request, the ``k`` best rows of its label, or of other labels, that score from ``low`` to ``high``."""

    def search(shard: pa.Table, requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shard["id"].to_numpy(), matrix(shard["vector"])
        # Ties go to the lower id, as rows that score alike keep this order.
        labels = shard["label"].to_numpy()
        lengths, directions = np.linalg.norm(vectors.astype(float), axis=1), _directions(vectors.astype(float))

        def walk(block: pa.RecordBatch) -> pa.RecordBatch:
            own, label, tag = (block[name].to_numpy() for name in ("id", "label", "tag"))
            low, high, members = block["low"].to_numpy(), block["high"].to_numpy(), matrix(block["vector"])
            size, towards = np.linalg.norm(members.astype(float), axis=1), _directions(members.astype(float))
            centre = _directions(towards.sum(0, keepdims=True))[0]
            widest = np.arccos(np.clip(towards[size > 0] @ centre, -1, 1)).max(initial=0)
            angle = np.maximum(np.arccos(np.clip(directions @ centre, -1, 1)) - widest - 1e-6, 0)
            bound = lengths * np.cos(angle)
            shared = np.argsort(-bound, kind="stable")
            best = np.full(len(own), np.iinfo(np.int64).min)  # the k-th best score of each request so far
            found = np.zeros((3, 0), np.int64)  # request, score and row
            going, at, step = np.arange(len(own)), 0, FIRST_ROWS
            while len(going) and at < len(shared):
                rows = shared[at : at + step]
                scores = _scores(members[going], vectors[rows])
                fits = (labels[rows] == label[going, None]) == same_label
                fits &= (scores >= np.maximum(low, best)[going, None]) & (scores <= high[going, None]) & (ids[rows] != own[going, None])
                request, row = np.nonzero(fits)
                found = np.concatenate([found, np.stack([going[request], scores[request, row], rows[row]])], 1)
                order = np.lexsort((ids[found[2]], -found[1], found[0]))
                rank = np.arange(len(order)) - np.searchsorted(found[0][order], found[0][order])
                best[found[0][order[rank == k - 1]]] = found[1][order[rank == k - 1]]
                found = found[:, order[rank < k]]
                at, step = at + step, min(2 * step, 4096)
                if at < len(shared):
                    # Equal scores may still win by their id, so only a lower bound ends a walk.
                    most = size[going] * bound[shared[at]]
                    going = going[most + 1e-6 * np.abs(most) + 1e-6 >= np.maximum(low, best)[going]]
            request, score, row = found
            return pa.record_batch([pa.array(own[request]), pa.array(tag[request]), pa.array(ids[row]), pa.array(score)], ["anchor_id", "tag", "id", "score"])

        for batch in requests:
            cluster = batch["cluster"].to_numpy()
            bounds = np.flatnonzero(np.r_[True, cluster[1:] != cluster[:-1], True])
            for start, end in zip(bounds[:-1], bounds[1:]):
                for first in range(start, end, MEMBERS):
                    yield walk(batch.slice(first, min(MEMBERS, end - first)))

    return search


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = 256,
    lowest: int = 30, highest: int = 90, shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """For each of ``anchors`` and its ``positives`` best rows of the same label, the best ``negatives`` of other labels.

    Both tables have the columns vec_id, embedding and label, and ids are whole numbers.  Components are scaled by
    ``scale`` and rounded down, so that scores are whole numbers.  A negative scores from ``lowest`` to ``highest`` percent of its
    positive: near enough to be hard, and not so near that its label is in doubt.  Ties go to the lower id.

    Rows with a null label, id or vector, or a null or non-finite component, take no part.  A row that occurs several times
    counts once, and an anchor is never its own positive.  Only vectors of the same length are compared.  An anchor
    without positives, or without rows in the range, gives no rows.
    """
    spark = rows.sparkSession
    shared_dir(spark)

    def usable(table: DataFrame) -> DataFrame:
        table = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        return table.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"), F.col("label").cast("long").alias("label"))

    held = first_copies(usable(rows), ["vector", "label"], max(positives, negatives) + 1).checkpoint()
    asked = usable(anchors).dropDuplicates(["id"])
    asked = asked.withColumn("cluster", in_cluster(cluster_centres(asked))("vector")).checkpoint()

    def best(requests: DataFrame, k: int, same_label: bool, *keys: str) -> DataFrame:
        found = search_shards(held, requests, bounded_walk(k, same_label), FOUND, shard_rows, ("cluster",))
        order = Window.partitionBy("anchor_id", *keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    any_score = {"tag": F.lit(0).cast("long"), "low": F.lit(-(2**62)).cast("long"), "high": F.lit(2**62).cast("long")}
    near = best(asked.withColumns(any_score), positives, True)
    near = near.select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).where("positive_score >= 0").checkpoint()
    # Positives with equal scores have the same negatives.
    ranges = near.select("id", F.col("positive_score").alias("tag")).distinct()
    score = F.col("tag").cast("decimal(19, 0)")
    low, high = F.ceil(score * lowest / 100).cast("long"), F.floor(score * highest / 100).cast("long")
    requests = asked.join(ranges.withColumns({"low": low, "high": high}), "id")
    far = best(requests, negatives, False, "tag")
    far = far.select(F.col("anchor_id").alias("id"), F.col("tag").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["id", "positive_score"]).select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with a seventh of the labels moved on by one.

    Moved labels stand for labelling errors, whose rows score as high as true positives.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))
