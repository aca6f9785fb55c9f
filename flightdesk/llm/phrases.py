"""Collocations: phrases of two or three words that occur together far more often than their parts.

Counting follows the stripes pattern.  Each word keys a stripe: an associative counter of what follows it, either
the next word or the next two.  A task merges the stripes of its own texts before they are shuffled, and stripes of
the same word are then merged element by element.  A merged stripe gives the counts of all phrases that begin with
its word, the totals of their beginnings, and for each pair the most frequent phrase that extends it.  A stripe is
split into ``PARTS`` by the next word, so that a very common word is not one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdesk.llm.encoding import LOWER, Texts, bound_batches, mix, text_blocks
from flightdesk.plans.storage import shared_dir

LEAST_COUNT = 10
TOP = 2000
PARTS = 4
TEXT_BYTES = 3 << 20  # text whose stripes a task merges before it hands them on
MERGED_ENTRIES = 1 << 19
ROWS_AT_ONCE = 20_000
BROADCAST_LANGS = 10_000

# Lower case, and a line break wherever a piece ends.
PIECES = LOWER.copy()
PIECES[[*b".,;:!?\n\x0b\x0c\r"]] = 10

STRIPES = "key bigint, lang string, stripe string, counts binary"
ENTRY = ["key", "lang", "word", "second", "third"]
PHRASES = "lang string, word string, rest string, words int, a bigint, pair bigint, longer bigint"


def _distinct_words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The vocabulary of ``texts``, a hash of each of its words, and the number of every word in it."""
    hashes, first, ids = np.unique(texts.word_hashes, return_index=True, return_inverse=True)
    starts, lengths = texts.word_starts[first], texts.word_ends[first] - texts.word_starts[first]
    offsets = np.r_[0, np.cumsum(lengths)]
    letters = texts.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    return words, hashes, ids


def _stripes(texts: Texts, langs: pa.Array) -> pa.RecordBatch:
    """The stripes of some texts, as lines: the word, then each next word with all third words after it.

    ``counts`` has a number for each next and third word in turn, and is null where all are 1.  An empty line stands for
    the end of a piece, so the counts of next words add up to the word's own.  ``key`` is a hash of word and part.
    """
    words, hashes, ids = _distinct_words(texts)
    coded = langs.dictionary_encode()
    lang = coded.indices.to_numpy()[texts.word_rows].astype(np.int64)
    n, end = len(ids), len(words)
    breaks = np.r_[0, np.cumsum(texts.data == 10)]
    follows = np.zeros(n + 1, bool)
    follows[: n - 1] = (texts.word_rows[1:] == texts.word_rows[:-1]) & (breaks[texts.word_starts[1:]] == breaks[texts.word_ends[:-1]])
    pairs, pair_of, pair_counts = np.unique((lang * end + ids) * (end + 1) + np.where(follows[:n], np.r_[ids[1:], end], end), return_inverse=True, return_counts=True)
    whole = np.flatnonzero(follows[:n] & follows[1:])
    triples, triple_counts = np.unique(pair_of[whole] * end + ids[np.minimum(whole + 2, n - 1)], return_counts=True)

    # Pairs in order of their stripes, and each followed by its triples.
    heads, second = np.divmod(pairs, end + 1)
    stripes = heads * PARTS + (np.r_[hashes, 0][second] % np.uint64(PARTS)).astype(np.int64)
    place = np.empty(len(pairs), np.int64)
    place[np.argsort(stripes, kind="stable")] = np.arange(len(pairs))
    order = np.argsort(np.r_[2 * place, 2 * place[triples // end] + 1], kind="stable")
    stripe = np.r_[stripes, stripes[triples // end]][order]
    bounds = np.flatnonzero(np.r_[True, stripe[1:] != stripe[:-1], True])
    names = pa.concat_arrays([pc.binary_join_element_wise("\n", words, ""), pa.array(["\n"]), pc.binary_join_element_wise(" ", words, "")])
    entries = names.take(pa.array(np.r_[second, end + 1 + triples % end][order]))
    follow = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries), "")
    heads, parts = np.divmod(stripe[bounds[:-1]], PARTS)
    word = heads % end
    counts = np.r_[pair_counts, triple_counts][order].astype("<i4")
    once = np.maximum.reduceat(counts, bounds[:-1]) == 1
    held = np.repeat(~once, np.diff(bounds))
    offsets = np.r_[0, np.cumsum(np.where(once, 0, 4 * np.diff(bounds)))].astype(np.int32)
    columns = [
        pa.array(mix(hashes[word] + parts.astype(np.uint64)).view(np.int64)), coded.dictionary.take(pa.array(heads // end)),
        pc.binary_join_element_wise(words.take(pa.array(word)), follow, ""),
        pc.if_else(pa.array(once), None, pa.Array.from_buffers(pa.binary(), len(once), [None, pa.py_buffer(offsets), pa.py_buffer(counts[held])])),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "lang", "stripe", "counts"])


def text_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all texts (lang, text) of a task, merged over ``TEXT_BYTES`` of text at a time."""

    def made(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        for rows, texts in text_blocks(table["text"], TEXT_BYTES):
            texts = Texts(PIECES[texts.data], texts.bounds)
            if len(texts.word_starts):
                stripes = _stripes(texts, table["lang"].combine_chunks()[rows])
                yield from (stripes.slice(at, ROWS_AT_ONCE) for at in range(0, len(stripes), ROWS_AT_ONCE))

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TEXT_BYTES:
            yield from made(held)
            held, size = [], 0
    if held:
        yield from made(held)


def _entries(batch: pa.RecordBatch) -> pa.Table:
    """Stripes as rows of ``ENTRY`` and a count; ``third`` is empty for the count of a next word."""
    lines = pc.split_pattern(batch["stripe"], "\n")
    row, flat = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines)
    first = np.r_[True, row[1:] != row[:-1]][: len(row)]
    row, word = row[~first], flat.filter(pa.array(first))
    tokens = pc.split_pattern(flat.filter(pa.array(~first)), " ")
    line, token = pc.list_parent_indices(tokens).to_numpy(), pc.list_flatten(tokens)
    pair = np.r_[True, line[1:] != line[:-1]][: len(line)]
    row = row[line]
    counts = np.ones(len(row), np.int64)
    counts[pc.is_valid(batch["counts"]).to_numpy(zero_copy_only=False)[row]] = np.frombuffer(b"".join(batch["counts"].drop_null().to_pylist()), "<i4")
    second, rows = token.filter(pa.array(pair)).take(pa.array(line)), pa.array(row)
    columns = [batch["key"].take(rows), batch["lang"].take(rows), word.take(rows), second, pc.if_else(pa.array(pair), "", token)]
    return pa.table([*columns, pa.array(counts)], [*ENTRY, "count"])


def _phrases(merged: pa.Table) -> pa.RecordBatch:
    """What whole stripes say: phrases with ``LEAST_COUNT`` occurrences, and each word's own count.

    ``pair`` is the count of a triple's first two words, and ``longer`` that of the most frequent triple that a pair begins.
    """
    own = merged.filter(pc.equal(merged["third"], "")).group_by(["lang", "word"]).aggregate([("count", "sum")])
    often = merged.filter(pc.and_(pc.greater_equal(merged["count"], LEAST_COUNT), pc.not_equal(merged["second"], ""))).combine_chunks()
    counts, triple = often["count"].to_numpy(), pc.not_equal(often["third"], "").to_numpy()
    pairs = pc.binary_join_element_wise(often["lang"], often["word"], often["second"], "\n").combine_chunks().dictionary_encode()
    ids, pair, longer = pairs.indices.to_numpy(), np.zeros(len(pairs.dictionary), np.int64), np.zeros(len(pairs.dictionary), np.int64)
    pair[ids[~triple]] = counts[~triple]
    np.maximum.at(longer, ids[triple], counts[triple])
    rest = pc.if_else(pa.array(triple), pc.binary_join_element_wise(often["second"], often["third"], " "), often["second"])
    none = np.zeros(len(own), np.int64)
    columns = {
        "lang": pa.chunked_array([*often["lang"].chunks, *own["lang"].chunks], pa.string()),
        "word": pa.chunked_array([*often["word"].chunks, *own["word"].chunks], pa.string()),
        "rest": pa.chunked_array([*rest.chunks, pa.array([""] * len(own), pa.string())], pa.string()),
        "words": pa.array(np.r_[2 + triple, none + 1], pa.int32()),
        "a": pa.array(np.r_[counts, own["count_sum"].to_numpy()]),
        "pair": pa.array(np.r_[np.where(triple, pair[ids], 0), none]),
        "longer": pa.array(np.r_[np.where(triple, 0, longer[ids]), none]),
    }
    return pa.RecordBatch.from_arrays([column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column for column in columns.values()], list(columns))


def merged_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``PHRASES`` from the stripes of a task, which come in order of ``key``."""

    def merge(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by(ENTRY, use_threads=False).aggregate([("count", "sum")]).rename_columns([*ENTRY, "count"])

    held, size = [], 0
    for batch in batches:
        held.append(_entries(batch))
        size += len(held[-1])
        if size >= MERGED_ENTRIES and batch.num_rows:
            table = merge(held)
            last = pc.equal(table["key"], batch["key"][-1])  # this stripe may go on in the next batch
            yield _phrases(table.filter(pc.invert(last)))
            held, size = [table.filter(last)], 0
    if held:
        yield _phrases(merge(held))


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 * a * a / (left * right)) of three columns of counts, exact for counts of up to 15 digits."""
    exact = [f"CAST({name} AS DECIMAL(15, 0))" for name in (a, left, right)]
    return F.expr(f"(1000000BD * ({exact[0]} * {exact[0]})) DIV ({exact[1]} * {exact[2]})")


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts would by chance.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line breaks; a phrase never crosses a cut.
    Phrases of two or three words with ``LEAST_COUNT`` occurrences are scored by a * a / (l * r), where l and r count
    the two parts of a cut, and the lowest cut counts.  A pair that at least half of the time belongs to one longer
    phrase gives way to it.  Ties go to the more frequent phrase, then to byte order.

    A null language is ``und``; a null or empty text has no words.  Repeated rows count as often as they occur, and
    other columns play no part.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    bound_batches(spark)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    stripes = texts.mapInArrow(text_stripes, STRIPES).repartition("key").sortWithinPartitions("key")
    found = stripes.mapInArrow(merged_stripes, PHRASES).checkpoint()

    words = found.where("words = 1").groupBy("lang", "word").agg(F.sum("a").alias("f"))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= LEAST_COUNT)
    pairs, triples = found.where("words = 2"), found.where("words = 3")
    # How often the last two words of a triple occur, and the most frequent triple that ends in a pair.
    ends = pairs.select("lang", F.concat_ws(" ", "word", "rest").alias("rest"), F.col("a").alias("tail"))
    triples = triples.join(ends, ["lang", "rest"])
    before = triples.groupBy("lang", F.col("rest").alias("phrase")).agg(F.max("a").alias("before"))
    columns = ["lang", "word", "phrase", "last", "a", "pair", "tail"]
    pairs = pairs.withColumn("phrase", F.concat_ws(" ", "word", "rest")).join(before, ["lang", "phrase"], "left")
    pairs = pairs.where(F.greatest("longer", F.coalesce("before", F.lit(0))) * 100 < F.col("a") * 50)
    pairs = pairs.select("lang", "word", "phrase", F.col("rest").alias("last"), "a", F.lit(None).cast("long").alias("pair"), F.lit(None).cast("long").alias("tail"))
    triples = triples.select("lang", "word", F.concat_ws(" ", "word", "rest").alias("phrase"), F.substring_index("rest", " ", -1).alias("last"), "a", "pair", "tail")
    phrases = pairs.select(columns).union(triples.select(columns))
    phrases = phrases.join(words.withColumnRenamed("f", "first_count"), ["lang", "word"])
    phrases = phrases.join(words.select("lang", F.col("word").alias("last"), F.col("f").alias("last_count")), ["lang", "last"])

    def cut(k: int, left: str, right: str) -> Column:
        return F.struct(cut_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    # A pair has one cut, and a triple two; the least of the structs has the lowest score, then the earliest cut.
    phrases = phrases.withColumn("tail", F.coalesce("tail", "last_count"))
    first = cut(1, "first_count", "tail")
    scored = phrases.withColumn("cut", F.least(first, F.when(F.col("pair").isNotNull(), cut(2, "pair", "last_count"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_LANGS else sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the documents: names and set phrases to keep whole when text is split or indexed."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
