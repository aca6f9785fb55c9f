"""Line-first quality rules: judge every line, drop the bad ones, then the documents that lose too much."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdesk.llm.encoding import Texts, mix, per_row, rolling_sums, span_hashes, text_blocks

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|"
SENTENCE_ENDS = tuple(b".!?:;,") + tuple(b"\"')")
# Phrases of lines that belong to a site or a licence and not to its text.
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy|cookie policy"
    rb"|we use cookies|enable javascript|lorem ipsum|powered by|sign up for|subscribe to our|follow us on"
)
BOILERPLATE_WORDS = 25  # a longer line only mentions the phrase

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5

_NUMBERS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed", "n_words_removed"]
ASSESSMENT = ", ".join(f"{name} bigint" for name in _NUMBERS) + ", base_failed boolean, kept boolean, clean_text string"


def _share(data: np.ndarray, members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table[data]


def _repeated_words(texts: Texts) -> np.ndarray:
    """Which words stand in a run of three words that occurs twice or more in their text."""
    starts, hashes = texts.windows(3)
    keys = hashes ^ mix(texts.word_rows[starts].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(texts.word_starts), bool)
    for k in range(3):
        covered[starts[twice] + k] = True
    return covered


def _assess(texts: Texts, with_text: bool) -> dict[str, np.ndarray | list]:
    data, words, rows = texts.data, texts.word_starts, len(texts)
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.r_[texts.bounds[:-1], breaks + 1]), np.sort(np.r_[breaks, texts.bounds[1:]])
    inner = np.searchsorted(breaks, texts.bounds)
    line_bounds = inner + np.arange(rows + 1)  # each text has one line more than breaks
    line_rows = np.repeat(np.arange(rows), np.diff(line_bounds))
    of_words = np.searchsorted(words, starts), np.searchsorted(words, ends)
    n_words = of_words[1] - of_words[0]

    def in_line(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[ends] - sums[starts]

    stutter = np.zeros(len(words) + 1, np.int64)
    np.cumsum(texts.word_hashes[1:] == texts.word_hashes[:-1], out=stutter[2:] if len(words) else stutter[:0])
    stutters = stutter[of_words[1]] - stutter[np.minimum(of_words[0] + 1, of_words[1])]
    symbols, separators = in_line(_share(data, SYMBOLS)), in_line(_share(data, SEPARATORS))
    capitals = in_line((data >= 65) & (data <= 90))
    letters = capitals + in_line((data >= 97) & (data <= 122))
    last = texts.word_ends[np.maximum(of_words[1] - 1, 0)] - 1 if len(words) else np.zeros(len(starts), np.int64)
    closed = np.isin(data[last], SENTENCE_ENDS) | (data[last] >= 0x80) if len(words) else np.zeros(len(starts), bool)
    boilerplate = np.zeros(len(starts), bool)
    lower = texts.lower().data.tobytes()
    found = [start + m.start() for start, end in zip(texts.bounds[:-1], texts.bounds[1:]) for m in BOILERPLATE.finditer(lower[start:end])]
    boilerplate[np.searchsorted(starts, found, "right") - 1] = True

    bad = (
        ((n_words < 4) & ~closed)  # punctuation: a heading or a menu entry
        | ((symbols - separators) * 5 > n_words)  # punctuation: symbols among the words
        | ((separators >= 3) & (separators * 5 > n_words))  # navigation: a bar of links or a table row
        | ((n_words >= 3) & (capitals * 2 > letters))  # shouting
        | ((n_words >= 5) & (stutters * 3 > n_words))  # the same word over and over
        | (boilerplate & (n_words <= BOILERPLATE_WORDS))
    ) & (n_words > 0)

    lines = span_hashes(texts.byte_sums, starts, ends) ^ mix(line_rows.astype(np.uint64))
    filled = np.flatnonzero(n_words > 0)
    repeated = np.ones(len(starts), bool)
    repeated[filled[np.unique(lines[filled], return_index=True)[1]]] = False
    total, lost = np.diff(texts.word_bounds), per_row(np.where(bad, n_words, 0), line_bounds)
    out = {
        "n_words": total,
        "word_chars": texts.code_points[texts.bounds[1:]] - texts.code_points[texts.bounds[:-1]]
        - per_row(np.isin(data, [32, 9, 10, 11, 12, 13]), texts.bounds),
        "n_symbols": per_row(_share(data, SYMBOLS), texts.bounds),
        "n_dup_lines": per_row(repeated & (n_words > 0), line_bounds),
        "n_repeat_words": per_row(_repeated_words(texts), texts.word_bounds),
        "n_lines_removed": per_row(bad, line_bounds),
        "n_words_removed": lost,
    }
    out["base_failed"] = (total < MIN_WORDS) | (out["n_repeat_words"] > MAX_REPEATED * total)
    out["kept"] = ~out["base_failed"] & (lost <= MAX_LOST * total)
    out["clean_text"] = [None] * rows
    if with_text:
        raw = data.tobytes()
        for i in range(rows):
            good = [raw[starts[j] : ends[j]] for j in range(line_bounds[i], line_bounds[i + 1]) if not bad[j]]
            out["clean_text"][i] = b"\n".join(good).decode()
    return out


def line_assessment(with_text: bool = True):
    """A column function from a text to its ``ASSESSMENT``; ``clean_text`` is null unless asked for."""

    @F.arrow_udf(ASSESSMENT)
    def assess(column: pa.Array) -> pa.Array:
        parts = [_assess(texts, with_text) for _, texts in text_blocks(column)]
        kinds = dict.fromkeys(_NUMBERS, pa.int64()) | {"base_failed": pa.bool_(), "kept": pa.bool_(), "clean_text": pa.string()}
        arrays = [pa.concat_arrays([pa.array(p[name], kind) for p in parts] or [pa.array([], kind)]) for name, kind in kinds.items()]
        return pa.StructArray.from_arrays(arrays, names=list(kinds))

    return assess.asNondeterministic()  # so that it runs once, however many fields are used


def clean_lines(docs: DataFrame, text_column: str = "text", into: str = "assessment") -> DataFrame:
    """``docs`` with a struct column ``into``: counts, the verdict ``kept``, and the text without its bad lines.

    A line fails for missing end punctuation (under four words), symbols, link bars, capitals, a
    stuttering word or a boilerplate phrase.  A document fails with under ``MIN_WORDS`` words, with more
    than half of its words in repeated three-word runs, or when the bad lines hold more than half of its
    words.  A null text counts as empty and fails; a column already named ``into`` is replaced.  Rows
    are judged one by one, so repeated rows and ties need no rule.
    """
    return docs.withColumn(into, line_assessment()(F.col(text_column)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document: which ones are worth training on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = docs.select("doc_id", line_assessment(with_text=False)("text").alias("a"))
    return judged.select(
        "doc_id", "a.n_words", "a.word_chars", "a.n_symbols", "a.n_dup_lines", "a.n_repeat_words",
        "a.base_failed", "a.kept", "a.n_lines_removed", "a.n_words_removed",
    )
