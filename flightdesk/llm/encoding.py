"""Words, lines and rolling hashes of many texts at once, as NumPy arrays.

Texts arrive as Arrow string columns.  They are handled in blocks of a quarter of a megabyte
of UTF-8, so the working memory of a task does not depend on how long a batch is; a longer text
is a block of its own.  A word is a run of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 18
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        out = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(max(n, BLOCK_BYTES + 1), base)
            factors[0] = 1
            out.append(np.cumprod(factors))
        _powers = out[0], out[1]
    return _powers[0][:n], _powers[1][:n]


def rolling_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any run of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the runs from ``starts`` to ``ends``; equal runs get equal hashes."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


class Texts:
    """Some texts as one run of bytes; ``bounds[i]`` to ``bounds[i + 1]`` is text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        letter = ~SPACE[self.data]
        first, last = letter.copy(), letter.copy()
        first[1:] &= ~letter[:-1]
        last[:-1] &= ~letter[1:]
        filled = self.bounds[1:] > self.bounds[:-1]
        heads, tails = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[heads], last[tails] = letter[heads], letter[tails]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_edges[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_edges[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words ``word_bounds[i]`` to ``word_bounds[i + 1]`` belong to text ``i``."""
        return np.searchsorted(self.word_starts, self.bounds)

    @cached_property
    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """The texts in which ``words`` stand."""
        return self.word_rows[words]

    @cached_property
    def byte_sums(self) -> np.ndarray:
        return rolling_sums(BYTE_VALUE[self.data])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.byte_sums, self.word_starts, self.word_ends)

    @cached_property
    def code_points(self) -> np.ndarray:
        """Number of code points that start before each byte offset."""
        out = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies within one text."""
        starts = np.arange(max(0, len(self.word_starts) - n + 1))
        starts = starts[self.word_rows[starts] == self.word_rows[starts + n - 1]]
        return starts, span_hashes(rolling_sums(self.word_hashes), starts, starts + n)

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.bounds)


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of at most ``BATCH_ROWS``, for this session.

    The default of 10,000 rows takes gigabytes where texts are long.
    """
    if int(spark.conf.get(BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def text_blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """The texts of an Arrow column in blocks of ``size`` bytes, with the rows they stand in; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield slice(row, end), Texts(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end
