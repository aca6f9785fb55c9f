"""A model of running text: bit predictors whose contexts are the words before, mixed by gated logistic weights.

A frequent word has a code of some bits; all other words share one code, and the end of a text has its own.
Each bit is predicted from counts under several contexts, which reach back over one or two words.  A mixer
weighs the predictions; its weights depend on how often the contexts have been seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flightdesk.llm.bit_mixing import slots_of
from flightdesk.llm.encoding import Texts, mix

TABLE_BITS = (16, 20, 21)  # by context: none, the word before, the two words before
STARTS = np.cumsum([0, *(1 << bits for bits in TABLE_BITS)])
SLOTS = int(STARTS[-1])
INPUTS = len(TABLE_BITS) + 1
LEVELS = 5  # steps of how often a context was seen
GATES = LEVELS**2
SUMS = 2 * SLOTS + 2 * INPUTS * GATES
PRIOR = np.float32(0.2)
STEPS = 128  # of one unit of log-odds, as ``packed`` keeps them
SLOTS_AT_ONCE = 1 << 16


def huffman(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code without prefixes for symbols of these ``weights``, two or more: its bits as a number, and how many they are."""
    n = len(weights)
    order = np.argsort(weights, kind="stable")
    weight, above = [*weights[order].tolist()], [0] * (2 * n - 1)
    leaf, inner = 0, n
    for new in range(n, 2 * n - 1):
        total = 0
        for _ in range(2):
            if leaf < n and (inner >= new or weight[leaf] <= weight[inner]):
                at, leaf = leaf, leaf + 1
            else:
                at, inner = inner, inner + 1
            above[at] = new
            total += weight[at]
        weight.append(total)
    depth = [0] * (2 * n - 1)
    for at in range(2 * n - 3, -1, -1):
        depth[at] = depth[above[at]] + 1
    lengths = np.zeros(n, np.int64)
    lengths[order] = depth[:n]
    by_length = np.argsort(lengths, kind="stable")
    room = np.int64(1) << (lengths.max() - lengths[by_length])
    codes = np.zeros(n, np.int64)
    codes[by_length] = (np.cumsum(room) - room) >> (lengths.max() - lengths[by_length])
    return codes, lengths


@dataclass
class Code:
    """The codes of the frequent words, by their sorted hashes, then that of all other words and that of the end."""

    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def new(hashes: np.ndarray, counts: np.ndarray, others: int, ends: int) -> Code:
        order = np.argsort(hashes)
        return Code(hashes[order], *huffman(np.r_[counts[order], others + 1, ends + 1]))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word's code."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes))


class Tokens:
    """All words of some texts and an end after each text, with their codes and contexts; those with the longest codes come first."""

    def __init__(self, texts: Texts, code: Code):
        self.words = words = np.arange(len(texts.word_rows)) + texts.word_rows  # their places among the tokens
        self.ends = texts.word_bounds[1:] + np.arange(len(texts))
        firsts = texts.word_bounds[:-1] + np.arange(len(texts))
        symbols = np.full(len(words) + len(texts), len(code.hashes) + 1)
        symbols[words] = code.symbols(texts.word_hashes)
        self.coded = symbols[words] < len(code.hashes)  # which words have a code of their own
        self.order = np.argsort(-code.lengths[symbols].astype(np.int16), kind="stable")
        self.codes, self.lengths = code.codes[symbols[self.order]], code.lengths[symbols[self.order]]
        names = np.zeros(len(symbols) + 2, np.uint64)  # two places before the first text; an end counts as no word
        names[words + 2] = texts.word_hashes
        last, second = names[1:-1], names[:-2].copy()
        second[firsts] = 0
        self.contexts = [np.zeros(len(symbols), np.uint32), *((c[self.order] >> np.uint64(32)).astype(np.uint32) for c in (mix(last), mix(mix(last) + second)))]

    def __iter__(self):
        """For each place in the codes: how many tokens have such a bit, the bits, and their slots under each context."""
        longest = int(self.lengths.max(initial=0))
        counts = len(self.lengths) - np.searchsorted(self.lengths[::-1], np.arange(longest), "right")
        for place, n in enumerate(counts.tolist()):
            left = self.lengths[:n] - place
            node = self.codes[:n] >> left
            node |= 1 << place
            node = node.astype(np.uint32) * np.uint32(0x9E3779B1)
            slots = [slots_of(context[:n] + node, size, start) for context, size, start in zip(self.contexts, TABLE_BITS, STARTS.tolist())]
            yield n, self.codes[:n] >> (left - 1) & 1, slots


def packed(counts: np.ndarray) -> np.ndarray:
    """Log-odds and level of ``counts`` (slots, 2) in one small number for each slot."""
    out = np.empty(len(counts), np.int16)
    for at in range(0, len(counts), SLOTS_AT_ONCE):
        zeros, ones = counts[at : at + SLOTS_AT_ONCE].T
        total = zeros + ones
        level = (total > 0).astype(np.int16) + (total > 2) + (total > 10) + (total > 50)
        odds = np.log((ones + PRIOR) / (zeros + PRIOR))
        out[at : at + SLOTS_AT_ONCE] = (np.clip(odds, -15, 15) * np.float32(STEPS)).astype(np.int16) << 3 | level
    return out


def _chances(slots: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The mixed chance that each bit is 1, the gate that gave its weights, and the log-odds under each context, from ``packed`` slots."""
    gate = ((slots[1] & 7) * np.int16(LEVELS) + (slots[2] & 7)).astype(np.int64)
    inputs = [(slot >> 3) * np.float32(1 / STEPS) for slot in slots]
    odds = weights[-1].take(gate)
    for own, weight in zip(inputs, weights):
        odds += own * weight.take(gate)
    return 1 / (1 + np.exp(-np.clip(odds, -15, 15))), gate, inputs


class Learner:
    """Counts and mixing weights, learned in one pass: each block of text is predicted from earlier ones, then counted."""

    def __init__(self):
        self.counts = np.zeros((SLOTS, 2), np.float32)
        self.table, self.tokens, self.due = packed(self.counts), 0, 0
        self.weights = np.tile(np.array([[0.4], [0.4], [0.3], [0.0]]), GATES)
        self.curve = np.full((INPUTS, GATES), 100.0)  # how steeply the error answers to each weight, summed

    def learn(self, tokens: Tokens) -> None:
        if self.tokens >= self.due:
            self.table, self.due = packed(self.counts), self.tokens + min(max(self.tokens, 1), 1 << 20)
        self.tokens += len(tokens.codes)
        flat = self.counts.reshape(-1)
        for _, value, slots in tokens:
            chance, gate, inputs = _chances([self.table.take(slot) for slot in slots], self.weights.astype(np.float32))
            error, steep = value.astype(np.float32) - chance, chance * (1 - chance)
            for k, own in enumerate([*inputs, np.float32(1)]):
                self.curve[k] += np.bincount(gate, steep * own * own, GATES)
                self.weights[k] += np.bincount(gate, error * own, GATES) / self.curve[k]
            for slot in slots:
                slot += slot
                slot += value
                np.add.at(flat, slot, np.float32(1))

    def sums(self) -> np.ndarray:
        """All that was learned, as numbers that can be added to those of other learners."""
        return np.concatenate([x.ravel() for x in (self.counts, self.weights * self.curve, self.curve)], dtype=np.float32, casting="same_kind")


@dataclass
class Predictor:
    table: np.ndarray  # ``packed`` counts of all texts
    weights: np.ndarray  # (INPUTS, GATES)

    @staticmethod
    def new(sums: np.ndarray) -> Predictor:
        """The model from the added ``Learner.sums``."""
        pulled, curve = sums[2 * SLOTS :].reshape(2, INPUTS, GATES)
        return Predictor(packed(sums[: 2 * SLOTS].reshape(SLOTS, 2)), pulled / curve)

    def log10_chances(self, tokens: Tokens) -> np.ndarray:
        """The log10 chance of each token's code after the words before it; over all codes the chances add up to 1."""
        log = np.zeros(len(tokens.codes))
        for n, value, slots in tokens:
            chance, _, _ = _chances([self.table.take(slot) for slot in slots], self.weights)
            log[:n] += np.log10(np.where(value == 1, chance, 1 - chance))
        out = np.empty(len(log))
        out[tokens.order] = log
        return out
