"""Which windows of a text may repeat elsewhere: a filter that loses none.

The anchor of a window is the run of half its length, inside it, with the lowest hash.  Equal windows
have equal anchors, and neighbouring windows mostly share one, so counting anchors over the corpus costs
a small part of counting windows.  Only windows whose anchor occurs twice need to be looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdesk.llm.encoding import Texts, text_blocks
from flightdesk.plans.storage import shared_dir

BROADCAST_BYTES = 48 << 20

# From texts: the starts of all windows, and the hash of the anchor of each with its place.
Anchors = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]


def lowest(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each start, the place of the lowest of ``width`` hashes from there on; the first of equal ones."""
    bits = max(1, int(len(hashes)).bit_length())
    best = (hashes >> np.uint64(bits) << np.uint64(bits)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    found = np.minimum(best[starts], best[starts + width - reach])
    return (found & np.uint64((1 << bits) - 1)).astype(np.int64)


def row_key(text_column: str) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(F.col(text_column))


def join_lists(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``docs`` with the list that ``lists`` (_id, _key, _list of 8-byte values) has for it.

    ``lists`` is broadcast if it is small enough; otherwise both sides are shuffled.
    """
    size = lists.agg(F.sum(F.size("_list") * 8 + 64)).first()[0] or 0
    return docs.join(F.broadcast(lists) if size <= BROADCAST_BYTES else lists, ["_id", "_key"], how)


def repeated_anchors(docs: DataFrame, anchors: Anchors, rows_of: Callable[[Texts, np.ndarray], np.ndarray]) -> DataFrame:
    """For each row of ``docs`` (_id, _key, text) that has any, the ``_list`` of its anchors that occur twice or more.

    ``rows_of`` gives the texts in which windows with such starts stand.
    """
    shared_dir(docs.sparkSession)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("_id"), batch.column("_key")
            for rows, texts in text_blocks(batch.column("text")):
                starts, values, places = anchors(texts)
                new = np.r_[True, places[1:] != places[:-1]][: len(places)]
                of = pa.array(rows.start + rows_of(texts, starts[new]))
                yield pa.RecordBatch.from_arrays([ids.take(of), keys.take(of), pa.array(values[new].view(np.int64))], ["_id", "_key", "anchor"])

    kind = docs.schema["_id"].dataType.simpleString()
    found = docs.mapInArrow(emit, f"_id {kind}, _key bigint, anchor bigint")  # made twice: that costs less than to store it
    twice = found.groupBy("anchor").count().where("count > 1").select("anchor")
    return found.join(twice, "anchor").groupBy("_id", "_key").agg(F.collect_set("anchor").alias("_list")).checkpoint()


def in_lists(values: np.ndarray, rows: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which ``values`` are in the list of their row."""
    lengths = np.diff(lists.offsets.to_numpy())
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    own = np.repeat(np.arange(len(lists), dtype=np.uint64), lengths)
    spread = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(values + rows.astype(np.uint64) * spread, listed + own * spread)
