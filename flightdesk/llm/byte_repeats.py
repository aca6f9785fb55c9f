"""Suffix-array dedup: remove every byte in a 100-byte string that also starts earlier in the corpus.

Texts are cut into regions, each holding the windows that share an anchor, so equal strings always meet under
one anchor.  First only hashes and places of regions are compared: all but the earliest of equal regions go.  Where
an anchor has different regions, the bytes of the earliest of each are fetched and their suffixes sorted, which
brings equal strings next to each other, and all but the earliest are removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from flightdesk.llm.anchors import join_lists, lowest, row_key
from flightdesk.llm.columns import numbered
from flightdesk.llm.encoding import Texts, mix, rolling_sums, span_hashes, text_blocks
from flightdesk.llm.suffixes import suffix_array
from flightdesk.plans.storage import shared_dir

LENGTH = 100
ANCHOR = 48
AROUND = LENGTH - ANCHOR  # bytes of a string beside its anchor
BUCKET_BYTES = 1 << 23
TASK_BYTES = 1 << 20
# Anchors with more different regions than this have their strings grouped by hash, over many tasks.
MANY_REGIONS = 2000


def rows_of(texts: Texts, places: np.ndarray) -> np.ndarray:
    """The texts in which these bytes stand."""
    return np.searchsorted(texts.bounds, places, "right") - 1


def string_anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, anchor and anchor place of every string of ``LENGTH`` bytes."""
    sizes = np.maximum(np.diff(texts.bounds) - LENGTH + 1, 0)
    starts = np.arange(sizes.sum()) + np.repeat(texts.bounds[:-1] - np.cumsum(sizes) + sizes, sizes)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    runs = np.arange(len(texts.data) - ANCHOR + 1)
    hashes = span_hashes(texts.byte_sums, runs, runs + ANCHOR)
    places = lowest(hashes, starts, LENGTH - ANCHOR + 1)
    return starts, hashes[places], places


def _region_hashes(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What gives the regions of texts, dealt into ``buckets`` by their anchors: hashes and places, as one list for each bucket."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows, texts in text_blocks(batch.column("text")):
                starts, values, places = string_anchors(texts)
                first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]][: len(places)])
                last = np.r_[first[1:], len(places)][: len(first)] - 1
                of, ends = rows_of(texts, starts[first]), starts[last] + LENGTH
                content = span_hashes(texts.byte_sums, starts[first], ends)
                found.append((rows.start + of, values[first], content, starts[first] - texts.bounds[of], ends - starts[first], places[first] - starts[first]))
            if not found:
                continue
            of, anchor, content, start, size, at = map(np.concatenate, zip(*found))
            bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint64), kind="stable")
            filled, first = np.unique(bucket[order], return_index=True)
            offsets, rows = pa.array(np.r_[first, len(order)], pa.int32()), pa.array(of[order])
            values = [
                batch.column("_id").take(rows), batch.column("_key").take(rows), pa.array(anchor[order].astype(np.uint32).view(np.int32)), pa.array(content[order].view(np.int64)),
                pa.array(start[order].astype(np.int32)), pa.array(size[order].astype(np.int16)), pa.array(at[order].astype(np.int8)),
            ]
            lists = [pa.ListArray.from_arrays(offsets, column) for column in values]
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int64)), *lists], ["bucket", "_id", "_key", "anchor", "content", "start", "size", "at"])

    return emit


def repeated_regions(table: pa.Table) -> pa.Table:
    """For the regions of a bucket: those that equal an earlier one, and the earliest of each kind where an anchor has several.

    The latter have ``forms``, the number of kinds, and are still to be compared string by string.
    """
    lists = {name: table[name].combine_chunks().flatten() for name in table.column_names if name != "bucket"}
    _, anchor, count = np.unique(lists["anchor"].to_numpy(), return_inverse=True, return_counts=True)
    some = np.flatnonzero(count[anchor] > 1)
    lists, anchor = {name: column.take(pa.array(some)) for name, column in lists.items()}, anchor[some]
    ids = pc.rank(lists["_id"], tiebreaker="dense").to_numpy()
    keys, content, start = (lists[name].to_numpy() for name in ("_key", "content", "start"))
    order = np.lexsort((start, keys, ids, content, anchor))
    anchor, content, places = anchor[order], content[order], np.stack([ids[order].astype(np.int64), keys[order], start[order]])
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])][: len(order)]
    earliest = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    forms = np.bincount(anchor[new], minlength=len(count))[anchor]
    again = (places != places[:, earliest]).any(0)  # equal rows share a place
    chosen = again | new & (forms > 1)
    out = {name: column.take(pa.array(order[chosen])) for name, column in lists.items()}
    begin, forms = out["start"].cast(pa.int64()), pa.array(forms[chosen], pa.int64(), mask=again[chosen])
    columns = [out["_id"], out["_key"], begin, pc.add(begin, out["size"].cast(pa.int64())), out["at"].cast(pa.int64()), out["anchor"].cast(pa.int64()), forms]
    return pa.table(columns, ["_id", "_key", "start", "end", "at", "anchor", "forms"])


@F.arrow_udf(ArrayType(LongType()))
def joined_spans(column: pa.Array) -> pa.Array:
    """Lists of spans (start, end) as start, end, start, end and so on; spans that touch become one."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    spans = column.flatten()
    shift = rows << 40
    start, end = spans.field("start").to_numpy() + shift, spans.field("end").to_numpy() + shift
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]][: len(start)])
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    values = np.stack([start[first], reach[last]], 1).ravel() & ((1 << 40) - 1)
    offsets = np.r_[0, 2 * np.cumsum(np.bincount(rows[first], minlength=len(column)))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the regions in the ``_list`` of each text, which has two numbers for each, as packed by ``remove_repeated_bytes``."""
    for batch in batches:
        of, regions, wanted = [], [], []
        for row, (text, asked) in enumerate(zip(batch.column("text"), batch.column("_list"))):
            data, (place, anchor) = text.as_buffer().to_pybytes(), np.array(asked.values).reshape(-1, 2).T
            own = np.stack([place >> 16, place & 255, anchor >> 1, anchor & 1])
            of += [row] * len(place)
            regions += [data[start : start + size] for start, size in zip(own[0].tolist(), (place >> 8 & 255).tolist())]
            wanted.append(own)
        if of:
            columns = [batch.column("_id").take(pa.array(of)), batch.column("_key").take(pa.array(of)), *map(pa.array, np.concatenate(wanted, 1)), pa.array(regions, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "_key", "start", "at", "anchor", "many", "region"])


def _may_share(sides: list[tuple[int, bytes, bytes]]) -> list[int]:
    """Which regions, given as anchor and the bytes before and after it, may share a string with another; none that do is lost.

    A shared string reaches back over the anchor by some number of bytes, and as far on as is left of ``AROUND``.
    """
    chosen: set[int] = set()
    step = AROUND // 4
    for least in range(0, AROUND + 1, step):
        rest = max(0, AROUND - least - step + 1)
        keys = [(a, left[len(left) - least :], right[:rest]) if len(left) >= least and len(right) >= rest else None for a, left, right in sides]
        count = Counter(keys)
        chosen.update(i for i, key in enumerate(keys) if key and count[key] > 1)
    return sorted(chosen)


def later_strings(table: pa.Table) -> pa.Table:
    """The spans of all strings in these regions (anchor, region, and the place of both) that start earlier in another one.

    The anchor, which all strings of a region hold, counts as one symbol.
    """
    anchors: dict[bytes, int] = {}
    sides = []
    for region, at in zip(table["region"].to_pylist(), table["at"].to_pylist()):
        sides.append((anchors.setdefault(region[at : at + ANCHOR], 258 + len(anchors)), region[:at], region[at + ANCHOR :]))
    some = _may_share(sides)
    table, sides = table.take(pa.array(some, pa.int64())), [sides[i] for i in some]
    text: list[int] = []
    for anchor, left, right in sides:
        text += [*(b + 2 for b in left), anchor, *(b + 2 for b in right), 1]
    lengths = np.array([len(left) + len(right) + 1 for _, left, right in sides], np.int64)
    heads = np.r_[0, np.cumsum(lengths + 1)][:-1]
    order = np.array(suffix_array([*text, 0]))
    region = np.maximum(np.searchsorted(heads, order, "right") - 1, 0)
    inside = order + AROUND + 1 <= (heads + lengths)[region] if len(heads) else np.zeros(len(order), bool)
    order, region = order[inside], region[inside]
    hashes = span_hashes(rolling_sums(mix(np.array(text, np.uint64))), order, order + AROUND + 1)
    group = np.cumsum(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    # The earliest of each group of equal strings goes by its document, then by its place there.
    names = list(zip(table["_id"].to_pylist(), table["_key"].to_pylist()))
    number = {name: n for n, name in enumerate(sorted(set(names)))}
    document = np.array([number[name] for name in names], np.int64)[region]
    place = table["start"].to_numpy()[region] + order - heads[region]
    sort = np.lexsort((place, document, group))
    group, document, place, region = group[sort], document[sort], place[sort], region[sort]
    first = np.searchsorted(group, group)
    later = (document != document[first]) | (place != place[first])
    region, place = region[later], place[later]
    sort = np.lexsort((place, region))
    region, place = region[sort], place[sort]
    new = np.flatnonzero(np.r_[True, (region[1:] != region[:-1]) | (place[1:] != place[:-1] + 1)][: len(place)])
    last = np.r_[new[1:], len(place)][: len(new)] - 1
    rows = table.take(pa.array(region[new]))
    return pa.table([rows["_id"], rows["_key"], pa.array(place[new]), pa.array(place[last] + LENGTH)], ["_id", "_key", "start", "end"])


def later_strings_of_many(regions: DataFrame) -> DataFrame:
    """The same as ``later_strings``, for anchors whose regions are too many for one task."""
    offsets = F.explode(F.sequence(F.lit(0), F.length("region") - LENGTH)).alias("offset")
    string = F.xxhash64(F.col("region").substr(F.col("offset") + 1, F.lit(LENGTH))).alias("string")
    place = F.struct("_id", "_key", (F.col("start") + F.col("offset")).alias("start")).alias("place")
    strings = regions.select("_id", "_key", "start", "region", offsets).select(string, place)
    shared = strings.groupBy("string").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest")
    later = strings.join(shared, "string").where("place > earliest")
    return later.select("place._id", "place._key", "place.start", (F.col("place.start") + LENGTH).alias("end"))


KEPT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _without(data: bytes, spans: list[int]) -> tuple[int, int, int, bytes]:
    kept, end, n, removed = [], 0, 0, 0
    for start, stop in sorted(zip(spans[::2], spans[1::2])):
        if start > end or not n:
            kept.append(data[end:start])
            n, removed, end = n + 1, removed + stop - start, stop
        elif stop > end:
            removed, end = removed + stop - end, stop
    kept.append(data[end:])
    return len(data), removed, n, b"".join(kept)


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "strings") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if it lies in a string of ``LENGTH`` bytes that starts earlier too: in a document with a
    lower id, or further ahead in the same one.  What is kept may cut a character in two, so
    it is binary.  A null text counts as empty; rows with a null id stay whole.  A column
    already named ``into`` is replaced.
    """

    @F.arrow_udf(KEPT)
    def keep(column: pa.Array, found: pa.Array) -> pa.Array:
        rows = [_without((text or "").encode(), spans or []) for text, spans in zip(column.to_pylist(), found.to_pylist())]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["n_bytes", "n_removed", "n_spans", "kept"])

    shared_dir(docs.sparkSession)
    docs, named_again, (id_column, text_column) = numbered(docs, id_column, text_column, without=into)
    keyed = docs.withColumn("_id", F.col(id_column)).withColumn("_key", row_key(text_column))
    plain = keyed.where(F.col("_id").isNotNull() & (F.octet_length(text_column) >= LENGTH)).select("_id", "_key", F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    buckets = (plain.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // BUCKET_BYTES + 1
    lists = f"_id array<{kind}>, _key array<bigint>, anchor array<int>, content array<bigint>, start array<int>, size array<smallint>, at array<tinyint>"
    regions = plain.mapInArrow(_region_hashes(buckets), f"bucket bigint, {lists}")
    found = regions.groupBy("bucket").applyInArrow(repeated_regions, f"_id {kind}, _key bigint, start bigint, end bigint, at bigint, anchor bigint, forms bigint")
    span, many = F.struct("start", "end"), (F.col("forms") > MANY_REGIONS).cast("bigint")
    # Two numbers for each region keep the lists short: start, size and place of the anchor; the anchor and whether it has many forms.
    packed = F.array(F.expr("start * 65536 + (end - start) * 256 + at"), F.col("anchor") * 2 + many)
    open_ones = F.when(F.col("forms").isNotNull(), packed)
    by_text = found.groupBy("_id", "_key").agg(F.collect_list(F.when(F.col("forms").isNull(), span)).alias("spans"), F.flatten(F.collect_list(open_ones)).alias("asked"))
    by_text = by_text.select("_id", "_key", joined_spans("spans").alias("_list"), "asked").checkpoint()

    asked = by_text.where(F.size("asked") > 0).select("_id", "_key", F.col("asked").alias("_list"))
    fetched = join_lists(plain, asked, "inner").select("_id", "_key", "text", "_list")
    several = fetched.mapInArrow(_fetch, f"_id {kind}, _key bigint, start bigint, at bigint, anchor bigint, many bigint, region binary").checkpoint()
    few = F.col("many") == 0
    tasks = int((several.where(few).agg(F.sum(F.length("region"))).first()[0] or 0) // TASK_BYTES) + 1
    dealt = several.where(few).select("_id", "_key", "start", "at", "region", F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
    later = dealt.groupBy("task").applyInArrow(later_strings, f"_id {kind}, _key bigint, start bigint, end bigint").union(later_strings_of_many(several.where(~few)))
    later = later.groupBy("_id", "_key").agg(F.collect_list(span).alias("spans")).select("_id", "_key", joined_spans("spans").alias("_list"))
    removed = by_text.where(F.size("_list") > 0).select("_id", "_key", "_list").union(later)
    removed = removed.groupBy("_id", "_key").agg(F.flatten(F.collect_list("_list")).alias("_list")).checkpoint()
    joined = join_lists(keyed, removed, "left")
    return joined.select(*named_again, keep.asNondeterministic()(F.col(text_column), F.col("_list")).alias(into))


def document_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat an earlier passage, in how many runs, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_bytes(docs)
    return kept.select("doc_id", "strings.n_bytes", "strings.n_removed", "strings.n_spans", F.sha2("strings.kept", 256).alias("kept_sha256"))
