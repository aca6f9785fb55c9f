"""A model of how words are spelled: bit predictors under hashed contexts, mixed by gated logistic weights.

A word is its bytes and one space.  Every bit is predicted from counts under several contexts, the longest
being the start of the word.  A mixer weighs the predictions; its weights depend on the bit and on how long
a context has been seen, and are learned online.  A last table refines the mixed chance by what came of
such chances before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flightdesk.llm.encoding import Texts, mix

ORDERS = (1, 2, 3, 4, 6)  # bytes before the one predicted, none from before the word
TABLE_BITS = (16, 18, 20, 20, 20)
STARTS = np.cumsum([0, *(1 << bits for bits in TABLE_BITS)])
SLOTS = int(STARTS[-1])
TRUST = 4  # steps of how often the longest context was seen
LEVELS = len(ORDERS) * TRUST + 1
GATES = 8 * LEVELS
STEPS = 24
PRIOR = 0.05
SYMBOLS_AT_ONCE = 1 << 17
RATE = 0.3


def slots_of(keys: np.ndarray, size: int, start: int) -> np.ndarray:
    """The slots of 32-bit ``keys``, which are overwritten, in a table of 2 ** ``size`` slots that begins at ``start``."""
    keys ^= keys >> np.uint32(15)
    keys *= np.uint32(0x85EBCA77)
    keys >>= np.uint32(32 - size)
    keys += np.uint32(start)
    return keys.astype(np.int64)


class Bits:
    """All bits of some words: for each of the 8 in a byte, its value and its slot under each context."""

    def __init__(self, words: Texts):
        lengths = np.diff(words.bounds) + 1
        self.ends = np.cumsum(lengths)
        self.symbols = np.full(int(lengths.sum()), 32, np.int64)
        inside = np.ones(len(self.symbols), bool)
        inside[self.ends - 1] = False
        self.symbols[inside] = words.data
        self.place = np.arange(len(self.symbols)) - np.repeat(self.ends - lengths, lengths)
        context, self.contexts = np.zeros(len(self.symbols), np.uint64), []
        for back in range(1, max(ORDERS) + 1):
            before = np.zeros(len(self.symbols), np.uint64)
            before[back:] = self.symbols[:-back] + 1
            before[self.place < back] = 0
            context = context * np.uint64(257) + before
            if back in ORDERS:
                self.contexts.append((mix(context + np.uint64(back)) >> np.uint64(32)).astype(np.uint32))

    def __iter__(self):
        for bit in range(8):
            node = (1 << bit | self.symbols >> (8 - bit)).astype(np.uint32) * np.uint32(0x9E3779B1)
            slots = [slots_of(context + node, size, start) for context, size, start in zip(self.contexts, TABLE_BITS, STARTS.tolist())]
            yield bit, (self.symbols >> (7 - bit)) & 1, slots


def parts(words: Texts) -> list[slice]:
    """The words in runs of about ``SYMBOLS_AT_ONCE`` bytes."""
    cuts = np.unique(np.searchsorted(words.bounds, np.arange(0, len(words.data) + SYMBOLS_AT_ONCE, SYMBOLS_AT_ONCE)).clip(0, len(words)))
    return [slice(a, b) for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(words)]) if b > a]


def part(words: Texts, rows: slice) -> Texts:
    bounds = words.bounds[rows.start : rows.stop + 1]
    return Texts(words.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def count_bits(words: Texts, counts: np.ndarray) -> None:
    """Add to ``counts`` (2, ``SLOTS``) how often each bit was 0 and 1 in each slot."""
    flat = counts.reshape(-1)
    for rows in parts(words):
        for _, value, slots in Bits(part(words, rows)):
            for slot in slots:
                np.add.at(flat, slot + value * SLOTS, np.float32(1))


@dataclass
class Mixer:
    counts: np.ndarray  # (2, SLOTS)
    weights: np.ndarray  # (GATES, orders + 1)
    seen: np.ndarray  # (2, orders + 1, STEPS): bits that were 0 and 1 after such a mixed chance

    @staticmethod
    def new(counts: np.ndarray) -> Mixer:
        return Mixer(counts, np.full((GATES, len(ORDERS) + 1), 0.3), np.zeros((2, LEVELS, STEPS)))

    def _inputs(self, bit: int, slots: list[np.ndarray], own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds under each context and the length of the longest one seen; ``own`` bits do not count themselves."""
        odds, longest = np.ones((len(slots[0]), len(ORDERS) + 1), np.float32), np.zeros(len(slots[0]), np.int16)
        own_zero, own_one = (None, None) if own is None else ((own == 0).astype(np.float32), own.astype(np.float32))
        for k, slot in enumerate(slots):
            zeros, ones = self.counts[0].take(slot), self.counts[1].take(slot)
            if own is not None:
                zeros, ones = np.maximum(zeros - own_zero, 0), np.maximum(ones - own_one, 0)
            odds[:, k] = np.log((ones + np.float32(PRIOR)) / (zeros + np.float32(PRIOR)))
            total = zeros + ones
            longest = np.where(total > 0, np.int16(k * TRUST + 1) + (total > 1) + (total > 4) + (total > 30), longest)
        return odds, longest.astype(np.int64)

    def _mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("ij,ij->i", inputs, self.weights.astype(np.float32).take(gate, 0)), -12, 12)

    @staticmethod
    def _step(odds: np.ndarray) -> np.ndarray:
        return np.clip((odds + 12) * (STEPS / 24), 0, STEPS - 1).astype(np.int64)

    def learn(self, words: Texts) -> None:
        """One online pass: predict each run of words, then move the weights towards what came."""
        for rows in parts(words):
            bits = Bits(part(words, rows))
            for bit, value, slots in bits:
                inputs, longest = self._inputs(bit, slots, value)
                gate = longest * 8 + bit
                odds = self._mixed(inputs, gate)
                error = value.astype(np.float32) - 1 / (1 + np.exp(-odds))
                total = np.maximum(np.bincount(gate, minlength=GATES), 1)
                for k in range(inputs.shape[1]):
                    self.weights[:, k] += RATE / (len(ORDERS) + 1) * np.bincount(gate, error * inputs[:, k], GATES) / total
                self.seen += np.bincount((value * LEVELS + longest) * STEPS + self._step(odds), minlength=self.seen.size).reshape(self.seen.shape)

    def log10_chances(self, words: Texts) -> np.ndarray:
        """The log10 chance of each word among all words; over all possible words the chances add up to 1."""
        out = [np.zeros(0)]
        for rows in parts(words):
            bits = Bits(part(words, rows))
            log = np.zeros(len(bits.symbols))
            for bit, value, slots in bits:
                inputs, longest = self._inputs(bit, slots, None)
                odds = self._mixed(inputs, longest * 8 + bit)
                chance, step = 1 / (1 + np.exp(-odds)), self._step(odds)
                zeros, ones = self.seen[0][longest, step], self.seen[1][longest, step]
                chance = (chance + (ones + 100 * chance) / (zeros + ones + 100)) / 2
                log += np.log10(np.where(value == 1, chance, 1 - chance))
            out.append(np.add.reduceat(log, np.r_[0, bits.ends[:-1]]))
        return np.concatenate(out)
