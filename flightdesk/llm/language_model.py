"""Language-model scores: how likely each text is, learned from the training documents of the corpus.

A word's chance joins three predictors: which words stand before it (``word_mixing``, learned from the running text
of all training documents), how it is spelled if it is not frequent (``bit_mixing``, learned from every distinct
training word), and how often the text has used it already.
Frequent words are looked up in a table of bounded size that every task holds; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdesk.llm.bit_mixing import GATES, ORDERS, SLOTS, Mixer, count_bits
from flightdesk.llm.encoding import Texts, mix, per_row, span_hashes, text_blocks
from flightdesk.llm.toxicity import held_out
from flightdesk.llm.word_mixing import SUMS, Code, Learner, Predictor, Tokens
from flightdesk.plans.storage import fresh_dir

FREQUENT_WORDS = 1_000_000
CODED_WORDS = 1 << 14  # the most frequent ones, which are foreseen one by one from the words before them
RECENT = 0.1
CHUNK = 8192


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _binary(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The runs from ``starts`` to ``ends`` as an Arrow column."""
    lengths = ends - starts
    offsets = np.r_[0, np.cumsum(lengths)]
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, lengths)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[at])]).cast(pa.binary())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch and how often they occur in its training texts."""
    for batch in batches:
        training = batch.column("training").to_numpy(zero_copy_only=False)
        hashes, counts, words = [np.zeros(0, np.uint64)], [np.zeros(0)], []
        for rows, texts in text_blocks(batch.column("text")):
            texts = texts.lower()
            own, first, of = np.unique(texts.word_hashes, return_index=True, return_inverse=True)
            hashes.append(own)
            counts.append(np.bincount(of, training[rows][texts.word_rows], len(own)))
            words.append(_binary(texts, texts.word_starts[first], texts.word_ends[first]))
        if words:
            own, first, of = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            n = np.bincount(of, np.concatenate(counts), len(own)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(words).take(pa.array(first)), pa.array(n)], ["word", "n"])


def _batch_words(batch: pa.RecordBatch) -> Texts:
    column = batch.column("word").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if len(column) else np.zeros(0, np.uint8), bounds - bounds[0])


def _chunks(flat: np.ndarray) -> pa.RecordBatch:
    """The parts of ``flat`` that are not all zero."""
    filled = [at for at in range(0, len(flat), CHUNK) if flat[at : at + CHUNK].any()]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array([flat[at : at + CHUNK].tobytes() for at in filled], pa.binary())], ["at", "counts"])


def _summed(chunks: DataFrame, size: int) -> np.ndarray:
    """The ``_chunks`` of all tasks, added up."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32) for x in table["counts"])
        return pa.table({"at": table["at"][:1], "counts": [total.tobytes()]})

    flat, found = np.zeros(size, np.float32), chunks.groupBy("at").applyInArrow(add, "at bigint, counts binary").toArrow()
    for at, part in zip(found["at"].to_pylist(), found["counts"]):
        values = np.frombuffer(part.as_buffer(), np.float32)
        flat[at : at + len(values)] = values
    return flat


def fit_order(texts: DataFrame, code: Code) -> Predictor:
    """The model of which words follow each other in all ``texts`` (text).

    Every task sends a table of counts, so there are no more tasks than the cluster runs at once.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                learner.learn(Tokens(block.lower(), code))
        yield _chunks(learner.sums())

    tasks = texts.sparkSession.sparkContext.defaultParallelism
    sums = _summed(texts.coalesce(tasks).mapInArrow(learn, "at bigint, counts binary"), SUMS)
    return Predictor.new(sums if sums.any() else Learner().sums())


def fit_spelling(words: DataFrame) -> Mixer:
    """The spelling model of all ``words`` (word): counts summed over the tasks, weights averaged over them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS), np.float32)
        for batch in batches:
            count_bits(_batch_words(batch), counts)
        yield _chunks(counts.reshape(-1))

    counts = _summed(words.mapInArrow(count, "at bigint, counts binary"), 2 * SLOTS).reshape(2, SLOTS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = Mixer.new(counts), 0
        for batch in batches:
            model.learn(_batch_words(batch))
            n += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([model.weights.tobytes()]), pa.array([model.seen.tobytes()])], ["n", "weights", "seen"])

    learned = [r for r in words.mapInArrow(learn, "n bigint, weights binary, seen binary").collect() if r.n]
    model = Mixer.new(counts)
    if learned:
        total = sum(r.n for r in learned)
        model.weights = sum(np.frombuffer(r.weights) * (r.n / total) for r in learned).reshape(GATES, len(ORDERS) + 1)
        model.seen = sum(np.frombuffer(r.seen) for r in learned).reshape(model.seen.shape)
    return model


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words in lower case and one end for each text; the model learns from the rows where
    ``training`` is true.  ``base_score`` is the log10 chance under smoothed word counts, ``score`` that
    under the model; divided by the length of a text and log10(2), it gives bits per byte.  A
    null text counts as empty; with no training rows, every word is judged as new.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counted = texts.select("text", "training").mapInArrow(_count_words, "word binary, n bigint")
    vocabulary = _stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    ends = texts.where("training").count()
    words, distinct, once = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    total, distinct = words + ends, distinct + (ends > 0)
    new = max(once, 1) / total if total else 1.0  # the chance that the next word is one never seen
    model = fit_spelling(vocabulary.where("n > 0").select("word"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, n = _batch_words(batch), batch.column("n").to_numpy()
            whole = Texts(own.data, own.bounds)
            chance = (1 - new) * n / max(total, 1) + new * 10 ** model.log10_chances(whole)
            yield pa.RecordBatch.from_arrays([pa.array(_hash_each(whole).view(np.int64)), batch.column("n"), pa.array(chance)], ["hash", "n", "chance"])

    judged = _stored(vocabulary.mapInArrow(judge, "hash bigint, n bigint, chance double"), "judged")
    sizes = judged.groupBy("n").count().orderBy(F.desc("n")).withColumn("upto", F.expr("sum(count) OVER (ORDER BY n DESC)"))
    least = sizes.where(F.col("upto") <= FREQUENT_WORDS).agg(F.min("n")).first()[0]
    table = judged.where(F.col("n") >= (least if least is not None else 1 << 62)).toArrow()
    order = np.argsort(table["hash"].to_numpy().view(np.uint64))
    known, counts, chances = table["hash"].to_numpy().view(np.uint64)[order], table["n"].to_numpy()[order], table["chance"].to_numpy()[order]
    smooth = total + 0.1 * (distinct + 1)
    end_base = np.log10((ends + 0.1) / smooth)
    log_counts = np.log10((counts + 0.1) / smooth)
    coded = np.lexsort((known, -counts))[:CODED_WORDS]
    coded = coded[counts[coded] > 0]
    others, written = words - int(counts[coded].sum()), (1 - new) * counts[coded] / max(total, 1)
    code = Code.new(known[coded], counts[coded], others, ends)
    order_model = fit_order(texts.where("training").select("text"), code)
    uncoded = (1 - new) * others / max(total, 1) + max(new - (chances[coded] - written).sum(), new * 1e-6)  # the chance of all words without a code

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                block = block.lower()
                hashes, bounds = block.word_hashes, block.word_bounds
                place = np.arange(len(hashes)) - bounds[block.word_rows]
                recent = _used_before(hashes, block.word_rows) / np.maximum(place, 1)
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                running = Tokens(block, code)
                follows = order_model.log10_chances(running)
                share = np.where(running.coded, 1, 1 / uncoded) * 10 ** follows[running.words]
                chance = np.where(found, share * np.where(running.coded, 1, chances[at] if len(known) else 1), 1)
                log = np.where(found, np.log10(np.where(place > 0, (1 - RECENT) * chance + RECENT * recent, chance)), 0)
                tokens = np.diff(bounds)
                last = follows[running.ends] + np.where(tokens > 0, np.log10(1 - RECENT), 0)
                base = np.where(found, log_counts[at] if len(known) else 0, 0.0)
                seen = found & (counts[at] > 0) if len(known) else found
                ids = batch.column("row")[rows]
                none = pa.nulls(len(block), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    ids, none, pa.nulls(len(block), pa.float64()), pa.nulls(len(block), pa.float64()), batch.column("_id")[rows], pa.array(tokens + 1), pa.array(per_row(seen, bounds) + (ends > 0)),
                    pa.array(per_row(base, bounds) + end_base), pa.array(per_row(log, bounds) + last),
                ], names)
                rare = np.flatnonzero(~found)
                empty = [pa.nulls(len(rare), kind) for kind in (batch.column("_id").type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(block.word_rows[rare])), pa.array(hashes[rare].view(np.int64)), pa.array(np.where(place > 0, recent, -1.0)[rare]), pa.array(share[rare]), *empty], names)

    names = ["row", "hash", "recent", "share", "_id", "n_tokens", "n_known", "base_score", "score"]
    kind = docs.schema[id_column].dataType.simpleString()
    numbered = texts.select("_id", "text", F.monotonically_increasing_id().alias("row"))
    scored = _stored(numbered.mapInArrow(score, f"row bigint, hash bigint, recent double, share double, _id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"), "scored")

    chance = F.col("share") * F.col("chance")
    mixed = F.when(F.col("recent") < 0, chance).otherwise((1 - RECENT) * chance + RECENT * F.col("recent"))
    rare = scored.where("hash IS NOT NULL").select("row", "hash", "recent", "share").join(judged, "hash").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10((F.col("n") + 0.1) / smooth)).alias("more_base"), F.sum(F.log10(mixed)).alias("more_score")
    )
    joined = scored.where("hash IS NULL").drop("hash", "recent", "share").join(rare, "row", "left")
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return joined.select(
        F.col("_id").alias(id_column), "n_tokens", plus("n_known", "more_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"),
    )


def _hash_each(words: Texts) -> np.ndarray:
    """The hashes that ``Texts.word_hashes`` gives these words in a text."""
    return span_hashes(words.byte_sums, words.bounds[:-1], words.bounds[1:])


def _used_before(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each word stands earlier in its text."""
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> bits << bits
    keys = np.sort(keys | np.arange(len(hashes), dtype=np.uint64))
    group, place = keys >> bits, (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.r_[True, group[1:] != group[:-1]][: len(group)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0)) if len(group) else np.zeros(0, np.int64)
    out = np.zeros(len(hashes), np.int64)
    out[place] = np.arange(len(group)) - first
    return out


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of the corpus without the held-out tenth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_texts(docs, ~held_out("doc_id", 10))
    return scores.select("doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
