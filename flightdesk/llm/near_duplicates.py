"""Near-duplicate documents by ProbMinHash: signatures, banding, exact verification, groups.

A shingle with weight w sends arrivals at rate w to random registers, and each register keeps the shingle
that arrives first, so two texts agree in a register with the probability Jaccard similarity of their
weighted shingles.  Once all registers of a text are taken, later arrivals cannot change it and are not made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from flightdesk.llm.columns import numbered
from flightdesk.llm.encoding import Texts, bound_batches, mix, text_blocks
from flightdesk.llm.similarity import SIMILAR, shingles, similarity, weighted
from flightdesk.plans.storage import shared_dir

BANDS = 28
BAND_ROWS = 5  # texts at the least similarity share a band with a chance of 1 - (1 - 0.8 ** 5) ** 28 > 0.99998
REGISTERS = BANDS * BAND_ROWS
SMALL_BAND = 8
LED_BANDS = 3
BLOCK = 4000
PART, TEXT_WEIGHT = 4_000_000, 1000  # characters of half a block of texts, where each text counts for so many more
ROWS_AT_ONCE, COLUMNS_AT_ONCE = 256, 1024
BROADCAST_IDS = 2_000_000
LINKS_PER_TASK = 200_000


def signatures(texts: Texts) -> np.ndarray:
    """The ``REGISTERS`` winning shingles of each text, as 16-bit numbers."""
    hashes, rows, counts = weighted(*shingles(texts))
    # The time of arrival in the high bits, the shingle in the low ones: the lowest number is the first arrival.
    taken = np.full((len(texts), REGISTERS), np.iinfo(np.uint64).max)
    flat, low = taken.reshape(-1), np.uint64((1 << 32) - 1)
    time, made, points = np.zeros(len(hashes)), 0, 1
    while len(hashes):
        for k in range(made + 1, made + points + 1):
            draw = mix(hashes + np.uint64(k * 0xA0761D6478BD642F % (1 << 64)))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / counts
            register = (mix(draw) >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
            first = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | (hashes & low)
            np.minimum.at(flat, rows * REGISTERS + register.astype(np.int64), first)
        made += points
        points = min(64, max(1, made // 2))
        last = (taken.max(1) >> np.uint64(32)).astype(np.uint32)
        early = time.astype(np.float32).view(np.uint32) <= last[rows]
        hashes, rows, counts, time = hashes[early], rows[early], counts[early], time[early]
    return (taken & low).astype(np.uint16)


@F.arrow_udf(BinaryType())
def signature(column: pa.Array) -> pa.Array:
    """The registers of a text as bytes; null for a text without words."""
    out = []
    for _, texts in text_blocks(column):
        filled = np.diff(texts.word_bounds) > 0
        out += [row.tobytes() if some else None for row, some in zip(signatures(texts), filled)]
    return pa.array(out, pa.binary())


@F.arrow_udf(ArrayType(LongType()))
def bands(column: pa.Array) -> pa.Array:
    """One hash for each band of a signature."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), BANDS, BAND_ROWS).astype(np.uint64)
    band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(column), BANDS))
    for k in range(BAND_ROWS):
        band = mix(band + rows[:, :, k])
    return pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, BANDS, dtype=np.int32)), pa.array(band.view(np.int64).ravel()))


def joined(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The lowest of the numbers below ``n`` that each is joined to by the links between ``left`` and ``right``."""
    label = np.arange(n)
    while (label[left] != label[right]).any():
        low = np.minimum(label[left], label[right])
        for side in (left, right):
            np.minimum.at(label, label[side], low)
        while (label != label[label]).any():
            label = label[label]
    return label


def similar_labels(table: pa.Table) -> pa.Table:
    """Pairs (a, b) that join the labels of a block (label, text) wherever two of its texts are similar.

    All texts are compared, some at a time with all others: the shingles that two have in common are the product of
    their rows in a table of shingles, where one that a text repeats has a column for each time.
    """
    names = table["label"].combine_chunks().dictionary_encode()
    labels, names = names.indices.to_numpy(), names.dictionary
    parts = [(*weighted(*shingles(texts)), rows.start) for rows, texts in text_blocks(table["text"])]
    hashes, rows, counts = (np.concatenate(x) for x in zip(*[(h, r + start, c) for h, r, c, start in parts]))
    sizes = np.bincount(rows, counts, len(table))
    times = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.repeat(rows, counts)
    _, columns, found = np.unique(mix(np.repeat(hashes, counts) + times.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = found[columns] > 1
    order = np.flatnonzero(again)[np.argsort(rows[again], kind="stable")]
    rows, columns = rows[order], columns[order]
    groups = np.arange(len(names))
    for at in range(0, len(table), ROWS_AT_ONCE):
        end = min(at + ROWS_AT_ONCE, len(table))
        first, last = np.searchsorted(rows, [at, end])
        own = np.unique(columns[first:last])
        place = np.full(len(found), -1)
        place[own] = np.arange(len(own))
        held = np.flatnonzero(place[columns[first:]] >= 0) + first  # earlier texts have met these
        common = np.zeros((end - at, len(table) - at), np.float32)
        for low in range(0, len(own), COLUMNS_AT_ONCE):
            some = held[(place[columns[held]] >= low) & (place[columns[held]] < low + COLUMNS_AT_ONCE)]
            has = np.zeros((len(table) - at, min(COLUMNS_AT_ONCE, len(own) - low)), np.float32)
            has[rows[some] - at, place[columns[some]] - low] = 1
            common += has[: end - at] @ has.T
        left, right = np.nonzero(common >= SIMILAR * np.maximum(sizes[at:end, None], sizes[at:]) - 1)
        shared = common[left, right].astype(np.float64)
        near = shared / np.maximum(sizes[left + at] + sizes[right + at] - shared, 1) >= SIMILAR
        ends = groups[labels[left[near] + at]], groups[labels[right[near] + at]]
        groups = joined(*ends, len(names))[groups]
    moved = np.flatnonzero(groups != np.arange(len(names)))
    return pa.table([names.take(pa.array(moved)), names.take(pa.array(groups[moved]))], ["a", "b"])


def around_leaders(table: pa.Table) -> pa.Table:
    """Pairs (a, b) that link the texts (id, signature) of a block: the first text leads all that agree with it, then the first of the rest."""
    ids, left, pairs = table["id"].combine_chunks(), np.arange(len(table)), []
    rows = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), REGISTERS)
    while len(left) > 1:
        leader, left = left[0], left[1:]
        near = (rows[left] == rows[leader]).sum(1) >= SIMILAR * REGISTERS
        pairs.append(np.stack([np.full(near.sum(), leader), left[near]]))
        left = left[~near]
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *pairs], 1)
    return pa.table([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links (id, other) of a task as stars: each id with the lowest one that the task's links join it to."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    table = pa.Table.from_batches(held)
    ends = [table[name].to_numpy() for name in ("id", "other")]
    ids, place = np.unique(np.concatenate(ends), return_inverse=True)
    label = joined(*place.reshape(2, -1), len(ids))
    linked = np.flatnonzero(label != np.arange(len(ids)))
    kind = table["id"].type
    yield pa.record_batch([pa.array(ids[linked], kind), pa.array(ids[label[linked]], kind)], ["id", "other"])


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as groups: every id in them with the lowest id that it is linked to in any way, as ``label``.

    Each task first turns its own links into stars, which are the groups if one task can hold all links.  Otherwise labels
    spread between the stars of all tasks, and each round also follows labels of labels, so that long chains take few
    rounds.  The tables have as many partitions as their rows call for, since a partition costs files in every round.
    """
    links = links.where("a <> b").toDF("id", "other").checkpoint()
    tasks = links.count() // LINKS_PER_TASK + 1
    found = links.repartition(tasks).mapInArrow(stars, links.schema)
    if tasks == 1:
        found = found.toDF("id", "label").checkpoint()
        return found.union(found.select("label", "label").distinct())
    edges = found.union(found.select("other", "id")).distinct().coalesce(tasks).checkpoint()
    labels = edges.groupBy("id").agg(F.min("other").alias("other")).select("id", F.least("id", "other").alias("label")).coalesce(tasks).checkpoint()
    while True:
        near = edges.join(labels.toDF("other", "near").hint("merge"), "other").groupBy("id").agg(F.min("near").alias("near"))
        lower = labels.join(near.hint("merge"), "id").select("id", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        jump = lower.select(F.col("id").alias("label"), F.col("label").alias("next"))
        moved = lower.join(jump.hint("merge"), "label", "left").select("id", F.least("label", "next").alias("label"), "old").coalesce(tasks).checkpoint()
        changed = not moved.where("label <> old").isEmpty()
        labels = moved.select("id", "label")
        if not changed:
            return labels


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, label) after the ``links`` (a, b) between ids have joined their groups."""
    ends = links.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b").select("label_a", "label_b")
    groups = components(ends.distinct().toDF("a", "b")).toDF("label", "lowest")
    return labels.join(groups, "label", "left").select("id", F.coalesce("lowest", "label").alias("label")).checkpoint()


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``docs`` whose ``_id`` is among the distinct ``ids``."""
    ids = ids.toDF("_id").checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "_id", "left_semi")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of ids whose texts are similar."""
    needed = _with_ids(docs, pairs.select("a").union(pairs.select("b")).distinct())
    with_a = pairs.join(needed.toDF("a", "text_a"), "a")
    both = with_a.join(needed.toDF("b", "text_b"), "b")
    return both.where(similarity("text_a", "text_b") >= SIMILAR).select("a", "b")


def _blocks(members: DataFrame) -> DataFrame:
    """The ``members`` (id, label, length, band) of bands with several labels, each in the ``block``s where it meets the others.

    A band is cut into parts of bounded length, and a block has two of them.  The texts of the most common label have parts
    of their own, which needn't meet each other; any two other texts of a band share a block.
    """
    weight = F.sum(F.col("length") + TEXT_WEIGHT)
    counts = members.groupBy("band", "label").agg(F.count("*").alias("n"), weight.alias("weight")).groupBy("band")
    most = F.max_by(F.struct("label", "weight"), F.struct("n", "label")).alias("most")
    mixed = counts.agg(most, F.sum("weight").alias("weight"), F.count("*").alias("labels")).where("labels > 1")
    inner, outer = F.ceil(F.col("most.weight") / PART), F.ceil((F.col("weight") - F.col("most.weight")) / PART)
    parts = mixed.select("band", F.col("most.label").alias("common"), inner.alias("inner"), outer.alias("outer"))
    common, dealt = F.col("label") == F.col("common"), F.xxhash64("id", "band")
    part = F.when(common, F.pmod(dealt, "inner")).otherwise(F.col("inner") + F.pmod(dealt, "outer"))
    others = F.sequence(F.when(common, F.col("inner")).otherwise(F.lit(0)), F.col("inner") + F.col("outer") - 1)
    met = members.join(parts, "band").withColumn("part", part).select("*", F.explode(others).alias("other")).where("part <> other")
    return met.select("id", "label", F.struct("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).alias("block"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``class_id``: the lowest id among all documents that similar texts link it to.

    Texts are similar if the weighted Jaccard similarity of their five-word shingles is 0.8 or more.
    Equal texts are one class without being compared.  A null text is in no group, and a null id
    has the class null; rows that share an id are one document.  A ``class_id`` column is replaced.

    The members of a small band are all compared.  In a larger one, texts are first compared with a leader that they
    agree with, which joins most groups.  Bands that still have several groups are then compared whole, in blocks, each
    of which gives only the groups that it joins.  So a large band never gives a row for each of its pairs.
    """
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    docs, named_again, (id_column, text_column) = numbered(docs.drop("class_id"), id_column, text_column)
    text = F.col(text_column)
    plain = docs.where(F.col(id_column).isNotNull() & text.isNotNull()).select(F.col(id_column).alias("_id"), text.alias("text"))
    marked = plain.select("_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), F.length("text").alias("length"), signature("text").alias("signature")).checkpoint()
    first = marked.groupBy("h1", "h2").agg(F.min("_id").alias("first"), F.count("*").alias("copies"))
    first = first.join(marked, ["h1", "h2"]).checkpoint()
    copies = first.where("_id <> first").select(F.col("first").alias("a"), F.col("_id").alias("b"))
    texts = first.where("_id = first AND signature IS NOT NULL").select(F.col("_id").alias("id"), "length", "signature")

    members = texts.select("id", F.explode(bands("signature")).alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(sizes, "band").checkpoint()
    labels = shared.select("id", F.col("id").alias("label")).distinct().checkpoint()
    small, large = shared.where(F.col("size") <= SMALL_BAND), shared.where(F.col("size") > SMALL_BAND)
    pairs = small.select("band", F.col("id").alias("a")).join(small.select("band", F.col("id").alias("b")), "band").where("a < b").select("a", "b")

    # Each text of a large band first meets a leader in the largest of its bands.  These are dealt in blocks, each by another
    # rule, so that the members of a large group are linked whole over a few bands.
    large = large.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("size", "band")), asc=False).alias("bands")).join(texts, "id").checkpoint()
    key = F.pmod(F.xxhash64("id", "band"), F.ceil(F.col("size") / BLOCK)).alias("block")
    led = large.select("id", "signature", F.inline(F.slice("bands", 1, LED_BANDS))).select("id", "signature", "band", key)
    led = led.groupBy("band", "block").applyInArrow(around_leaders, f"a {kind}, b {kind}")
    found = pairs.union(led).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = merged(labels, _verified(found, plain))

    placed = _blocks(large.join(labels, "id").select("id", "label", "length", F.inline("bands")))
    placed = placed.groupBy("id", "label").agg(F.collect_list("block").alias("blocks")).checkpoint()
    needed = _with_ids(plain, placed.select("id")).toDF("id", "text").join(placed, "id")
    blocks = needed.select("label", "text", F.explode("blocks").alias("block")).groupBy("block")
    labels = merged(labels, blocks.applyInArrow(similar_labels, f"a {kind}, b {kind}").checkpoint())

    # Copies follow the first of them.
    copies = copies.join(labels.toDF("a", "label"), "a", "left").select(F.col("b").alias("id"), F.coalesce("label", "a").alias("label"))
    groups = labels.where("id <> label").union(copies).toDF("_id", "_label").checkpoint()
    groups = F.broadcast(groups) if groups.count() <= BROADCAST_IDS else groups
    joined = docs.join(groups, F.col(id_column) == F.col("_id"), "left")
    return joined.select(*named_again, F.coalesce("_label", id_column).alias("class_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates; the one whose id is the class id would stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("stays"))
