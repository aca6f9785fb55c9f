"""Toxicity: a convolutional text classifier over hashed word embeddings, written in NumPy.

Filters of several widths slide over the words of a text, each keeps its highest response, and a
logistic layer turns those into a score.  It is fitted on the driver to a bounded sample of labelled
texts; scoring runs in the tasks, where a filter is a sum of table look-ups.  The thresholds of the
languages come from all other labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from flightdesk.llm.encoding import Texts, bound_batches, mix, span_hashes, text_blocks
from flightdesk.llm.near_duplicates import BROADCAST_IDS

BUCKETS = 1 << 16
STEM_BYTES = 4
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
PADDING = max(WIDTHS)
# The sample that the classifier is fitted to: at most so many texts of at most so many words.
TRAINING_TEXTS = 8000
TRAINING_WORDS = 5000
CUTS = np.linspace(0.1, 0.9, 17)
LEAST_FOR_THRESHOLD = 20  # toxic texts of a language; with fewer, it shares the common threshold

# Letters in lower case, anything else below 0x80 a space.
_WORDS_ONLY = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256)], np.uint8)


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each word, ``PADDING`` zeros after each text, and the places where texts start.

    One bucket is that of the word, the other that of its first letters, which inflected forms share.
    """
    texts = Texts(_WORDS_ONLY[texts.data], texts.bounds)
    stems = span_hashes(texts.byte_sums, texts.word_starts, np.minimum(texts.word_ends, texts.word_starts + STEM_BYTES))
    out = np.zeros((len(texts.word_starts) + PADDING * len(texts), 2), np.int32)
    both = np.stack([texts.word_hashes, mix(stems)], 1) % np.uint64(BUCKETS - 1) + np.uint64(1)
    out[np.arange(len(texts.word_starts)) + PADDING * texts.word_rows] = both
    return out, texts.word_bounds + PADDING * np.arange(len(texts) + 1)


def _highest(responses: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Highest response of each filter in each text, over windows that start at a word or the first zero."""
    cuts = np.stack([starts[:-1], np.minimum(starts[1:] - PADDING + 1, len(responses))], 1).ravel()
    cuts = cuts[:-1] if cuts[-1] >= len(responses) else cuts
    return np.maximum.reduceat(responses, cuts, axis=0)[::2]


@dataclass
class Classifier:
    """``predict`` gives scores from 0 to 1; ``thresholds`` has the calibrated cut of each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # by width: (width, DIMENSIONS, FILTERS)
    biases: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def tables(self) -> list[np.ndarray]:
        """The response of every filter to every bucket, by width and place in the window."""
        return [np.stack([self.embeddings @ part for part in f]).astype(np.float32) for f in self.filters]

    def predict(self, buckets: np.ndarray, starts: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        padded = np.r_[buckets, np.zeros((PADDING, 2), np.int32)]
        best = []
        for table in tables:
            response = np.zeros((len(buckets), FILTERS), np.float32)
            for k, part in enumerate(table):
                response += part[padded[k : len(buckets) + k, 0]]
                response += part[padded[k : len(buckets) + k, 1]]
            best.append(_highest(response, starts))
        hidden = np.maximum(np.concatenate(best, 1) + self.biases, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.offset, -30, 30)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, steps: int = 1000, batch: int = 64, seed: int = 7) -> Classifier:
    """Fit by at least ``steps`` steps of Adam to texts given as ``word_buckets`` (zeros at the end included).

    Without both labels the score is the share of toxic texts.
    """
    rng = np.random.default_rng(seed)
    sizes = [(w, DIMENSIONS, FILTERS) for w in WIDTHS]
    params = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), *(rng.normal(0, 0.3, s) for s in sizes), np.zeros(FILTERS * len(WIDTHS)), rng.normal(0, 0.3, FILTERS * len(WIDTHS)), np.zeros(1)]
    params[0][0] = 0
    share = float(np.clip(np.mean(toxic) if len(toxic) else 0, 1e-3, 1 - 1e-3))
    params[-1][0] = np.log(share / (1 - share))
    model = lambda: Classifier(params[0], params[1:-3], params[-3], params[-2], float(params[-1][0]))
    if not len(toxic) or toxic.min() == toxic.max():
        params[-2][:] = 0
        return model()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    while step < steps:
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            buckets = np.concatenate([texts[i] for i in rows])
            starts = np.r_[0, np.cumsum([len(texts[i]) for i in rows])]
            padded = np.r_[buckets, np.zeros((PADDING, 2), np.int32)]
            vectors, places, best = params[0][padded].sum(1), [], []
            for f in params[1:-3]:
                response = sum(vectors[k : len(buckets) + k] @ part for k, part in enumerate(f))
                top = _highest(response, starts)
                hit = response == np.repeat(top, np.diff(starts), axis=0)
                # The first window that reaches the top of its text, for each filter.
                place = np.stack([np.flatnonzero(h)[np.searchsorted(np.flatnonzero(h), starts[:-1])] for h in hit.T], 1)
                places.append(place)
                best.append(top)
            before = np.concatenate(best, 1) + params[-3]
            hidden = np.maximum(before, 0)
            score = 1 / (1 + np.exp(-np.clip(hidden @ params[-2] + params[-1], -30, 30)))
            error = (score - toxic[rows]) / len(rows)
            back = error[:, None] * params[-2] * (before > 0)
            grads = [None, *(np.zeros_like(f) for f in params[1:-3]), back.sum(0), hidden.T @ error + 1e-4 * params[-2], error.sum(keepdims=True)]
            touched, pushes = [], []
            for n, (f, place) in enumerate(zip(params[1:-3], places)):
                own = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k, part in enumerate(f):
                    grads[1 + n][k] = np.einsum("rfd,rf->df", vectors[place + k], own)
                    push = (own[:, :, None] * part.T[None]).reshape(-1, DIMENSIONS)
                    for column in (0, 1):
                        touched.append(padded[place + k, column].ravel())
                        pushes.append(push)
            words, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            push = np.zeros((len(words), DIMENSIONS))
            np.add.at(push, inverse, np.concatenate(pushes))
            step += 1
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for n, p in enumerate(params):
                part, grad = (words, push) if n == 0 else (slice(None), grads[n])
                m, v = moments[n]
                m[part] = 0.9 * m[part] + 0.1 * grad
                v[part] = 0.999 * v[part] + 0.001 * grad**2
                p[part] -= rate * m[part] / (np.sqrt(v[part]) + 1e-8)
            params[0][0] = 0
    return model()


def _thresholds(model: Classifier, labelled: DataFrame) -> dict[str, float]:
    """By language, the cut with the best F1 on ``labelled`` (text, lang, toxic); of equal cuts the one nearest 0.5."""
    scored = labelled.where("lang IS NOT NULL").select("lang", "toxic", toxicity_score(model, "text").alias("score"))
    reached = F.size(F.filter(F.array(*map(F.lit, CUTS.tolist())), lambda c: c <= F.col("score")))
    counts: dict[str, np.ndarray] = {}
    for r in scored.groupBy("lang", reached.alias("reached")).agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).collect():
        counts.setdefault(r.lang, np.zeros((2, len(CUTS) + 1)))[:, r.reached] = r.texts, r.toxic
    out = {}
    for language, own in sorted(counts.items()):
        toxic = own[1].sum()
        if toxic >= LEAST_FOR_THRESHOLD:
            above, hits = own[:, ::-1].cumsum(1)[:, ::-1][:, 1:]
            f1 = 2 * hits / (toxic + above)
            out[language] = float(min(CUTS[f1 == f1.max()], key=lambda c: abs(c - 0.5)))
    return out


@F.arrow_udf(BinaryType())
def _encoded(column: pa.Array) -> pa.Array:
    out = []
    for _, texts in text_blocks(column):
        buckets, starts = word_buckets(texts)
        out += [buckets[a:b].tobytes() for a, b in zip(starts, starts[1:])]
    return pa.array(out, pa.binary())


def _training_rows(docs: DataFrame, marks: DataFrame, most: int) -> DataFrame:
    """The ``most`` documents with the lowest hash of their id among those that ``marks`` covers, their words as buckets."""
    chosen = docs.select("doc_id").join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    encoded = _encoded.asNondeterministic()("text")  # so that it runs once, though the words are also filtered by length
    return sample.select("doc_id", "lang", "toxic", encoded.alias("words")).where(F.length("words") <= 8 * (TRAINING_WORDS + PADDING))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Classifier:
    """Fit to at most ``most`` texts of ``docs`` that ``labels`` (doc_id, toxic) covers, and set the thresholds by all others.

    The sample is the rows with the lowest hash of their id, so it is the same at every run; every fifth
    of them stays out of the fit.  So do texts of over ``TRAINING_WORDS`` words.  Rows with a null id or
    label are not used.
    """
    bound_batches(docs.sparkSession)
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = _training_rows(docs, marks, most).collect()
    rows.sort(key=lambda r: (r.doc_id * 0x9E3779B1 % (1 << 32), r.doc_id))
    rows = [r for i, r in enumerate(rows) if i % 5 or len(rows) < 50]
    model = fit([np.frombuffer(r.words, np.int32).reshape(-1, 2) for r in rows], np.array([r.toxic for r in rows], float))
    # As an Arrow table, which the executors read without a Python process.
    fitted = docs.sparkSession.createDataFrame(pa.table({"doc_id": pa.array([*{r.doc_id for r in rows}], pa.int64())}))
    others = marks.join(F.broadcast(fitted), "doc_id", "left_anti")
    others = F.broadcast(others) if others.count() <= BROADCAST_IDS else others
    model.thresholds = _thresholds(model, docs.select("doc_id", "text", "lang").join(others, "doc_id"))
    return model


def toxicity_score(model: Classifier, text: Column | str) -> Column:
    """The score of a text from 0 to 1; a null text counts as empty."""
    tables = model.tables()
    head = Classifier(np.zeros((0, 0)), [], model.biases, model.weights, model.offset)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [head.predict(*word_buckets(texts), tables) for _, texts in text_blocks(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score.asNondeterministic()(text)  # so that it runs once, however often it is used


def is_toxic(model: Classifier, score: Column, language: Column) -> Column:
    """Whether ``score`` reaches the calibrated threshold of ``language``; 0.5 where it has none."""
    cut = F.lit(0.5)
    for name, threshold in model.thresholds.items():
        cut = F.when(language == name, threshold).otherwise(cut)
    return score >= cut


def held_out(doc_id: str, folds: int = 5) -> Column:
    """Whether a document is kept from training: one of ``folds`` by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out("doc_id")), spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", "lang", held_out("doc_id").alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        is_toxic(model, F.col("score"), F.col("lang")).alias("above_language_threshold"),
    )
