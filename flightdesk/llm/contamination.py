"""Benchmark decontamination: find documents that hold a benchmark item or a near copy of one.

Each item has a 256-bit SimHash of its weighted five-word shingles.  Windows as long as the items slide over
the documents; a multi-index of 16-bit blocks gives every item within ``RADIUS`` bits of a window, and the
exact similarity of the shingles decides.  A similar window has most shingles of its item, in whatever
order, so only windows with that many of them get a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightdesk.llm.encoding import Texts, mix, text_blocks
from flightdesk.llm.similarity import SHINGLE_WORDS, SIMILAR, bags, jaccard

BITS = 256
BLOCKS = BITS // 16
# At the least similarity 39 bits differ on average, with a standard deviation of 6.
RADIUS = 63
ITEMS_AT_ONCE = 20_000
WINDOWS_AT_ONCE = 2_000
# Within the radius, some block differs in at most RADIUS // BLOCKS bits: all such differences.
NEAR_BLOCKS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), n)], np.uint16)


def spans_of(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start on for its length, and the number of the span of each."""
    of = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[of], of


def simhash(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows, the sign of every bit summed over its shingles, as ``BLOCKS`` 16-bit numbers."""
    words = np.stack([mix(hashes + np.uint64(k + 1)) for k in range(BITS // 64)], 1)
    signs = np.unpackbits(words.view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    sums = np.zeros((len(signs) + 1, BITS), np.int32)
    np.cumsum(signs, axis=0, out=sums[1:])
    ends = np.searchsorted(rows, np.arange(n + 1))
    return np.packbits(sums[ends[1:]] - sums[ends[:-1]] > 0, axis=1).view(np.uint16)


class Items:
    """Benchmark items: their shingles, fingerprints, and the multi-index over the blocks of these."""

    def __init__(self, texts: list[str]):
        hashes, rows, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        for at, block in text_blocks(pa.array(texts, pa.string())):
            starts, values = block.windows(SHINGLE_WORDS)
            hashes.append(values)
            rows.append(block.word_rows[starts] + at.start)
            lengths.append(np.diff(block.word_bounds))
        self.hashes, self.rows, self.lengths = map(np.concatenate, (hashes, rows, lengths))
        self.fingerprints = simhash(self.hashes, self.rows, len(texts))
        self.bounds = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        self.order = np.argsort(self.fingerprints, axis=0, kind="stable")
        values = np.take_along_axis(self.fingerprints, self.order, 0)
        self.lists = [np.searchsorted(column, np.arange((1 << 16) + 1)) for column in values.T]
        self.by_hash = np.argsort(self.hashes, kind="stable")
        self.sorted = self.hashes[self.by_hash]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def within_radius(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item that differ in at most ``RADIUS`` bits."""
        pairs = [np.zeros(0, np.int64)]
        for block, lists in enumerate(self.lists):
            keys = (fingerprints[:, block, None] ^ NEAR_BLOCKS).astype(np.int64)
            first, count = lists[keys], lists[keys + 1] - lists[keys]
            window, key = np.nonzero(count)
            places, of = spans_of(first[window, key], count[window, key])
            pairs.append(np.unique(window[of] * len(self.lengths) + self.order[places, block]))
        window, item = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.lengths)))
        near = np.bitwise_count(fingerprints[window] ^ self.fingerprints[item]).sum(1) <= RADIUS
        return window[near], item[near]

    def windows(self, texts: Texts, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """First word, length and row of every window as long as an item that has enough of its shingles to be similar."""
        common = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        low, high = np.searchsorted(self.sorted, hashes[common]), np.searchsorted(self.sorted, hashes[common], "right")
        places, of = spans_of(low, high - low)
        # Each word with a shingle of an item, by item and place.
        item, word = np.divmod(np.unique(self.rows[self.by_hash[places]] * len(texts.word_starts) + starts[common[of]]), max(1, len(texts.word_starts)))
        row = texts.word_rows[word]
        first, stop = texts.word_bounds[row], texts.word_bounds[row + 1]
        length = np.minimum(self.lengths[item], stop - first)
        inside = length - SHINGLE_WORDS + 1
        least = np.ceil(SIMILAR / (1 + SIMILAR) * (inside + self.lengths[item] - SHINGLE_WORDS + 1) - 1e-9).astype(np.int64)
        # The windows whose first such word is this one, and which reach the last that they need.
        last = np.arange(len(word)) + least - 1
        enough = last < len(word)
        last = np.where(enough, last, 0)
        enough &= (item[last] == item) & (row[last] == row)
        before = np.r_[-1, word[:-1]][: len(word)]
        before[1:][(item[1:] != item[:-1]) | (row[1:] != row[:-1])] = -1
        begin = np.maximum(np.maximum(first, before + 1), word[last] - inside + 1)
        count = np.where(enough, np.maximum(np.minimum(word, stop - length) - begin + 1, 0), 0)
        begin, of = spans_of(begin, count)
        return np.unique(np.stack([begin, length[of], row[of]], 1), axis=0)

    def find(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Row, item, similarity and first word of the most similar window, for every item that a text holds."""
        starts, hashes = texts.windows(SHINGLE_WORDS)
        windows = self.windows(texts, starts, hashes)
        # The place of each word's shingle among the hashes.
        at = np.searchsorted(starts, np.arange(len(texts.word_starts) + 1))
        out = [np.zeros((4, 0))]
        for k in range(0, len(windows), WINDOWS_AT_ONCE):
            begin, length, row = windows[k : k + WINDOWS_AT_ONCE].T
            inside, window = spans_of(at[begin], length - SHINGLE_WORDS + 1)
            pair, item = self.within_radius(simhash(hashes[inside], window, len(begin)))
            own = length[pair] == np.minimum(self.lengths[item], np.diff(texts.word_bounds)[row[pair]])
            pair, item = pair[own], item[own]
            ours, of_ours = spans_of(at[begin[pair]], length[pair] - SHINGLE_WORDS + 1)
            theirs, of_theirs = spans_of(self.bounds[item], np.diff(self.bounds)[item])
            similar = jaccard(bags(hashes[ours], of_ours), bags(self.hashes[theirs], of_theirs), len(pair))
            good = similar >= SIMILAR
            out.append(np.stack([row[pair], item, similar, begin[pair] - texts.word_bounds[row[pair]]])[:, good])
        row, item, similar, begin = np.concatenate(out, 1)
        best = np.lexsort((begin, -similar, item, row))
        new = np.r_[True, (np.diff(row[best]) != 0) | (np.diff(item[best]) != 0)][: len(best)]
        best = best[new]
        return row[best].astype(np.int64), item[best].astype(np.int64), similar[best], begin[best].astype(np.int64)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, item_id, similarity, first_word) for each item of ``benchmark`` (item_id, text) that a document holds.

    Words are compared in lower case.  A document holds an item if a window of the item's length has a
    weighted Jaccard similarity of 0.8 or more with it over five-word shingles; ``first_word`` counts from 0.
    Items that are null or have under five words cannot be told from ordinary text and are left
    out; null and empty texts hold none.  Equal rows of either table give equal rows.  The benchmark
    is a query set that passes through the driver, ``ITEMS_AT_ONCE`` items for each pass over ``docs``.
    """
    kinds = docs.schema[id_column].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"`{id_column}` {kinds[0]}, item_id {kinds[1]}, similarity double, first_word bigint"
    rows = docs.select(F.col(id_column), F.lower(text_column).alias("_text"))

    def search(texts: list[str], item_ids: pa.Array):
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(texts)
            for batch in batches:
                for at, block in text_blocks(batch.column("_text")):
                    row, item, similar, begin = items.find(block)
                    if len(row):
                        ids = batch.column(0).take(pa.array(at.start + row)), item_ids.take(pa.array(item))
                        yield pa.RecordBatch.from_arrays([*ids, pa.array(similar), pa.array(begin)], [id_column, "item_id", "similarity", "first_word"])

        return rows.mapInArrow(emit, schema)

    found = docs.sparkSession.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)))
    items = benchmark.where("text IS NOT NULL").select("item_id", F.lower("text").alias("text")).toArrow()
    for at in range(0, len(items), ITEMS_AT_ONCE):
        block = items.slice(at, ITEMS_AT_ONCE)
        found = found.union(search(block["text"].to_pylist(), block["item_id"].combine_chunks()))
    return found


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, so that they can be left out of training."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
