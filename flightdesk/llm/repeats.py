"""Substring dedup: remove passages of 50 words or more that an earlier document has too.

Every window of 50 words that can repeat gets a Rabin-Karp hash; Spark finds the first document of each
hash, and the windows that are not in their first document merge into maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdesk.llm.anchors import in_lists, join_lists, lowest, repeated_anchors, row_key
from flightdesk.llm.columns import numbered
from flightdesk.llm.encoding import Texts, rolling_sums, span_hashes, text_blocks

WINDOW = 50
HALF = WINDOW // 2


def window_anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor and anchor place of every window of ``WINDOW`` words."""
    n = len(texts.word_starts)
    starts = np.arange(max(0, n - WINDOW + 1))
    starts = starts[texts.word_rows[starts] == texts.word_rows[starts + WINDOW - 1]]
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    runs = np.arange(n - HALF + 1)
    hashes = span_hashes(rolling_sums(texts.word_hashes), runs, runs + HALF)
    places = lowest(hashes, starts, WINDOW - HALF + 1)
    return starts, hashes[places], places


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (_id, _key, text) that has any, a ``_list`` of first words of windows that stand in a document with a lower id.

    The windows in the list cover every word of all such windows.  Neighbouring windows with the same anchor form
    a region.  Equal regions are folded before their windows are counted, so a passage costs as much
    as its different forms, however many documents have it.
    """
    kind = docs.schema["_id"].dataType.simpleString()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("_id"), batch.column("_key")
            for rows, texts in text_blocks(batch.column("text")):
                starts, values, places = window_anchors(texts)
                chosen = in_lists(values, texts.rows_of(starts), batch.column("_list")[rows])
                starts, places = starts[chosen], places[chosen]
                sums = rolling_sums(texts.word_hashes)
                hashes = span_hashes(sums, starts, starts + WINDOW)
                head = np.flatnonzero(np.r_[True, places[1:] != places[:-1]][: len(places)])
                bounds = np.r_[head, len(places)]
                first, last = starts[head], starts[bounds[1:] - 1] if len(head) else starts
                of = texts.rows_of(first)
                place = pa.array(rows.start + of)
                content = pa.array(span_hashes(sums, first, last + WINDOW).view(np.int64))
                windows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                columns = [ids.take(place), keys.take(place), pa.array(first - texts.word_bounds[of]), content, windows]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "_key", "start", "content", "hashes"])

    candidates = join_lists(docs, repeated_anchors(docs, window_anchors, Texts.rows_of), "inner")
    regions = candidates.mapInArrow(emit, f"_id {kind}, _key bigint, start bigint, content bigint, hashes array<bigint>")
    distinct = regions.groupBy("content").agg(F.min("_id").alias("first"), F.first("hashes").alias("hashes")).checkpoint()
    windows = distinct.select("content", "first", F.posexplode("hashes").alias("offset", "hash"))
    # A window may also stand in a different region of an earlier document.
    shared = windows.groupBy("hash").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    earlier = windows.join(shared, "hash").where("earliest < first").groupBy("content").agg(F.collect_list("offset").alias("offsets"))
    judged = distinct.select("content", "first").join(earlier, "content", "left")
    # The first and last window of a region cover all of its words.
    whole = F.array(F.col("start"), F.col("start") + F.size("hashes") - 1)
    some = F.transform("offsets", lambda offset: F.col("start") + offset)
    found = regions.join(judged, "content").select("_id", "_key", F.when(F.col("_id") > F.col("first"), whole).otherwise(some).alias("starts"))
    return found.where(F.size("starts") > 0).groupBy("_id", "_key").agg(F.flatten(F.collect_list("starts")).alias("_list"))


KEPT = "n_words bigint, n_removed bigint, kept_text string"


def _without(texts: Texts, starts: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
    """Word counts, removed words and kept words joined by one space, less the windows from ``starts`` (in their text) on."""
    n = len(texts.word_starts)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, texts.word_bounds[rows] + starts, 1)
    np.add.at(change, texts.word_bounds[rows] + starts + WINDOW, -1)
    kept = np.cumsum(change[:n]) == 0
    words = np.flatnonzero(kept)
    counts = np.searchsorted(words, texts.word_bounds)
    # Each kept word brings the byte behind it, as a space, unless it is the last of its text.
    data, take = texts.data.copy(), np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(take, texts.word_starts[words], 1)
    np.add.at(take, texts.word_ends[words], -1)
    take = np.cumsum(take[:-1]) > 0
    gaps = texts.word_ends[np.delete(words, counts[1:][counts[1:] > counts[:-1]] - 1)]
    data[gaps], take[gaps] = 32, True
    sums = np.zeros(len(take) + 1, np.int64)
    np.cumsum(take, out=sums[1:])
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sums[texts.bounds]), pa.py_buffer(data[take]))
    total = np.diff(texts.word_bounds)
    return [pa.array(total), pa.array(total - np.diff(counts)), text.cast(pa.string())]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a window of ``WINDOW`` words that is also in a document with a lower id.
    Windows are compared by 64-bit hashes.  A null text counts as empty; rows with a null id stay
    whole; rows that share an id do not take words from one another.  ``kept_text`` has one space
    between words.  A column already named ``into`` is replaced.
    """

    @F.arrow_udf(KEPT)
    def keep(column: pa.Array, found: pa.Array) -> pa.Array:
        parts = []
        for rows, texts in text_blocks(column):
            lists = found[rows]
            lengths = np.diff(lists.offsets.to_numpy())
            parts.append(_without(texts, lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(texts)), lengths)))
        if not parts:
            parts = [[pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.string())]]
        return pa.StructArray.from_arrays([pa.concat_arrays(list(p)) for p in zip(*parts)], names=["n_words", "n_removed", "kept_text"])

    docs, named_again, (id_column, text_column) = numbered(docs, id_column, text_column, without=into)
    keyed = docs.withColumn("_id", F.col(id_column)).withColumn("_key", row_key(text_column))
    removed = repeated_windows(keyed.select("_id", "_key", F.col(text_column).alias("text"))).checkpoint()
    joined = join_lists(keyed, removed, "left")
    spans = F.coalesce("_list", F.array().cast("array<bigint>"))
    return joined.select(*named_again, keep.asNondeterministic()(F.col(text_column), spans).alias(into))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = remove_repeats(docs)
    return kept.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2(F.col("passages.kept_text").cast("binary"), 256).alias("kept_sha256"))
