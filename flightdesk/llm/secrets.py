"""Secret scan: known credential patterns, and tokens that a battery of tests finds to be random."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdesk.llm.encoding import per_row, text_blocks

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "random"]
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

# Encodings from the smallest alphabet to the largest; a token has the first that holds all of it.
ALPHABETS = ["0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"]
ALPHABETS += ["0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
ALPHABETS += ["0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"]

NOT_RANDOM = 0.001  # a token that any test of randomness rejects at this level is no secret
FALSE_DISCOVERIES = 0.001

# By byte: its letter from 0 to 25, or 26; and its kind, which is digit, small letter, capital or sign.
LETTER = np.array([ord(chr(b).lower()) - 97 if b < 128 and chr(b).isalpha() else 26 for b in range(256)])
KIND = np.array([0 if 48 <= b <= 57 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 for b in range(256)])

# How often each kind follows a digit, a small letter, a capital and a sign in names that people write, such
# as "getItem2" or "MAX_SIZE_64".  Set by judgement: words keep their case, and a capital often begins one.
NEXT_KIND = np.array([[0.70, 0.10, 0.10, 0.10], [0.05, 0.84, 0.06, 0.05], [0.05, 0.45, 0.45, 0.05], [0.30, 0.40, 0.25, 0.05]])
ANY_LETTER = np.full((27, 26), 1 / 26)


def alphabet_of(token: str) -> str:
    """The smallest alphabet that holds all of ``token``."""
    return next((a for a in ALPHABETS if not set(token) - set(a)), ALPHABETS[-1])


def randomness(token: str) -> float:
    """The lowest p-value of three tests that ``token`` is drawn uniformly from its alphabet.

    The tests are chi-squared uniformity of the symbols, runs above and below the middle of the
    alphabet, and the correlation of each symbol with the next.
    """
    alphabet = alphabet_of(token)
    x = np.array([alphabet.index(c) for c in token])
    n, k = len(x), len(alphabet)
    chi = float((np.bincount(x, minlength=k) ** 2).sum()) * k / n - n
    uniform = (chi - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)
    high = x >= k / 2
    a = int(high.sum())
    b = n - a
    if not a or not b or x.min() == x.max():
        return 0.0
    mean = 1 + 2 * a * b / n
    runs = (1 + int((high[1:] != high[:-1]).sum()) - mean) / sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    y = x - x.mean()
    serial = float((y[1:] * y[:-1]).sum() / (y * y).sum()) * sqrt(n)
    return min(erfc(max(0.0, uniform) / sqrt(2)), erfc(abs(runs) / sqrt(2)), erfc(abs(serial) / sqrt(2)))


def letter_chances(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How likely each letter follows each other one in the texts of ``docs``, or begins a word (last row).

    Counted over all whole texts, capitals as small letters; without any text, all letters are equally likely.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 * 27, np.int64)
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                letters = LETTER[texts.data]
                total += np.bincount(letters[:-1] * 27 + letters[1:], minlength=27 * 27)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(27 * 27), "n": total})

    pairs = np.zeros((27, 27))
    for row in docs.select(text_column).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").sum("n").collect():
        pairs[divmod(row[0], 27)] = row[1]
    follows = pairs[:, :26] + 1.0
    return follows / follows.sum(axis=1, keepdims=True)


def written(token: str, letters: np.ndarray) -> float:
    """A p-value for the token being written by a person: at most this share of such tokens looks as random.

    It is the token's chance as a written one over its chance as a random string of its encoding
    and length.  Written tokens keep to one kind of character for longer, and their letters follow
    each other as ``letters`` tells.  By Markov's inequality the ratio is a p-value at any length.
    """
    x = np.frombuffer(token.encode("ascii"), np.uint8)
    letter, kind = LETTER[x], KIND[x]
    log_written = np.log(NEXT_KIND[kind[:-1], kind[1:]]).sum() - np.log(len(NEXT_KIND))
    before = np.r_[26, letter[:-1]]
    is_letter = letter < 26
    log_written += np.log(letters[before[is_letter], letter[is_letter]]).sum() - np.log(10) * (kind == 0).sum() - np.log(4) * (kind == 3).sum()
    return float(np.exp(min(0.0, log_written + len(x) * np.log(len(alphabet_of(token))))))


def find_in_text(text: str, letters: np.ndarray) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text, in code points, by start and then by kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 32]
    tokens = [m for m in TOKEN.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    if tokens:
        # Benjamini-Hochberg over the tokens of the text: a long token can be surer than a short one.
        chances = [(written(m[0].rstrip("="), letters), m) for m in tokens]
        ranked = sorted(p for p, _ in chances)
        cut = max((p for k, p in enumerate(ranked, 1) if p <= FALSE_DISCOVERIES * k / len(ranked)), default=-1.0)
        base = list(found)
        for p, m in chances:
            apart = all(end <= m.start() or start >= m.end() for _, start, end in base)
            if p <= cut and apart and randomness(m[0].rstrip("=")) >= NOT_RANDOM:
                found.append(("random", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_in_column(column: pa.Array, letters: np.ndarray) -> list[list[tuple[str, int, int]]]:
    """The spans of :func:`find_in_text` for each text of an Arrow column; none for a null one."""
    out = []
    for _, texts in text_blocks(column):
        data = texts.data
        # A span needs a digit, ":" or "=", or is a long run of the letters a to f or of capitals.
        marked = per_row(((data >= 48) & (data <= 58)) | (data == 61), texts.bounds) > 0
        for low, high, least in ((97, 102, 32), (65, 90, 16)):
            edges = np.flatnonzero(np.r_[True, (data < low) | (data > high), True])
            for k in np.flatnonzero(np.diff(edges) > least):
                first, last = np.searchsorted(texts.bounds, [edges[k], edges[k + 1] - 1], "right") - 1
                marked[first : last + 1] = True
        raw = data.tobytes()
        for i, (start, end) in enumerate(zip(texts.bounds, texts.bounds[1:])):
            out.append(find_in_text(raw[start:end].decode(), letters) if marked[i] else [])
    return out


def secret_spans(text: Column | str, letters: np.ndarray = ANY_LETTER) -> Column:
    """The ``SPANS`` of the secrets in a text; none in a null or empty one.

    ``letters``, from :func:`letter_chances`, tells random tokens from names in the texts' own languages.
    """

    @F.arrow_udf(SPANS)
    def scan(column: pa.Array) -> pa.Array:
        out = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in find_in_column(column, letters)]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.list_(kind))

    return scan.asNondeterministic()(text)  # so that it runs once, however often it is used


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mark``; other columns and null texts stay.

    Overlapping spans are replaced together.  Each row is judged alone, so repeated rows give
    repeated results, and an empty table an empty one.
    """
    letters = letter_chances(docs, text_column)

    @F.arrow_udf("string")
    def cover(column: pa.Array) -> pa.Array:
        out = column.to_pylist()
        for i, spans in enumerate(find_in_column(column, letters)):
            merged: list[list[int]] = []
            for _, first, last in spans:  # by start
                if merged and first < merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last)
                else:
                    merged.append([first, last])
            for start, end in reversed(merged):
                out[i] = out[i][:start] + mark + out[i][end:]
        return pa.array(out, pa.string())

    return docs.withColumn(text_column, cover.asNondeterministic()(F.col(text_column)))  # so that it runs once


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the secrets of every document are: counts by kind, all spans, and a digest of the pattern spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans("text", letter_chances(docs)).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("random"))
