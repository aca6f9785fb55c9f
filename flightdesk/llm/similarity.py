"""Weighted sets of word shingles, and their exact similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flightdesk.llm.encoding import Texts, mix, text_blocks

SHINGLE_WORDS = 5
SIMILAR = 0.8
ROWS_AT_ONCE = 500
_SPREAD = np.uint64(0xD1342543DE82EF95)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all runs of ``SHINGLE_WORDS`` words; a shorter text has one shingle, all its words."""
    starts, hashes = texts.windows(SHINGLE_WORDS)
    counts = np.diff(texts.word_bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] + texts.word_hashes[texts.word_bounds[short[more]] + k])
    return np.r_[hashes, whole], np.r_[texts.word_rows[starts], short]


def weighted(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: hash, row and number."""
    order = np.argsort(hashes + rows.astype(np.uint64) * _SPREAD)
    hashes, rows = hashes[order], rows[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][: len(hashes)])
    return hashes[new], rows[new], np.diff(np.r_[new, len(hashes)])


def bags(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles as ``jaccard`` takes them."""
    hashes, rows, counts = weighted(hashes, rows)
    return hashes + rows.astype(np.uint64) * _SPREAD, rows, counts


def _bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [(h, r + rows.start) for rows, texts in text_blocks(column) for h, r in [shingles(texts)]]
    return bags(*(np.concatenate(x) for x in zip(*parts)))


def jaccard(left: tuple, right: tuple, n: int) -> np.ndarray:
    """Weighted Jaccard similarity of row 0, 1, ... ``n`` - 1 of two sets of shingles (key, row, number); keys differ between rows."""
    (keys_a, rows_a, count_a), (keys_b, rows_b, count_b) = left, right
    _, in_a, in_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    common = np.bincount(rows_a[in_a], np.minimum(count_a[in_a], count_b[in_b]), n)
    both = np.bincount(rows_a, count_a, n) + np.bincount(rows_b, count_b, n)
    return common / np.maximum(both - common, 1)


@F.arrow_udf(DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the shingles of two texts; 0 if either has no words."""
    out = []
    for at in range(0, len(left), ROWS_AT_ONCE):
        a, b = left.slice(at, ROWS_AT_ONCE), right.slice(at, ROWS_AT_ONCE)
        out.append(jaccard(_bags(a), _bags(b), len(a)))
    return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())
