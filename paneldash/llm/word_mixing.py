"""The chance of each next word, mixed from what followed the words before it.

Frequent words have binary codes, short for the most frequent, and one more code
announces a word that is then spelled. Every bit of a code is predicted three times:
from the code so far, from that and the word before, and from that and the two words
before. The predictions' log-odds are added with weights that a gate selects by how
often the word before and the two before were seen. Counts are hashed into tables of
fixed size, so memory stays the same for every corpus.

Once counted, a slot is one of few states, its rounded log-odds and how well they are
known. How often states meet in the whole training corpus is all it takes to fit the
weights, and a bit's chance is looked up by its three states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paneldash.llm.task_sums import added_tables, moved_weights
from paneldash.llm.words import SPACED, hashed_words, mix

#: Slots of each predictor's table, as powers of two.
SLOT_BITS = (18, 21, 21)
FIRST_SLOTS = np.cumsum([0, *(1 << b for b in SLOT_BITS)])
#: States of a slot of each predictor.
STATES = (128, 64, 64)
GATES = 16
#: Words worked on at once.
WORDS_AT_ONCE = 1 << 14


def with_ends(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed words of many texts, each text closed by its end, which is the word 0."""
    return np.insert(words.view(np.int64), bounds[1:], 0)


def binary_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shannon's code of words with these counts: a 1 and the code's bits, from the
    highest bit on, and the number of the code's bits, 31 at most."""
    counts = np.maximum(counts, counts.sum() / 2**30)
    order = np.argsort(-counts, kind="stable")
    total, own = counts.sum(), counts[order]
    lengths = np.ceil(np.log2(total / own)).astype(np.int8)
    kept = np.floor((np.cumsum(own) - own) / total * 2.0 ** lengths) * 2.0 ** (31 - lengths)
    place = np.argsort(order)
    return kept.astype(np.uint32)[place] | np.uint32(1 << 31), lengths[place]


def slot_states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The state of every slot that was followed so often by a 0 and by a 1."""
    odds = np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))
    seen = zeros + ones
    level = (seen > 0.5).astype(np.int8) + (seen > 3) + (seen > 40)
    states = np.where(level == 0, 0, level * 21 - 10 + np.clip(np.rint(odds / 0.8), -10, 10))
    first = slice(0, FIRST_SLOTS[1])
    states[first] = np.clip(np.rint(odds[first] * 6), -64, 63) + 64
    return states.astype(np.uint8)


def state_inputs() -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the three predictors, and the gate, wherever three states meet."""
    plain = (np.arange(STATES[0]) - 64) / 6
    level = (np.arange(STATES[1]) + 20) // 21
    odds = np.where(level == 0, 0, (np.arange(STATES[1]) - level * 21 + 10) * 0.8)
    meet = np.meshgrid(plain, odds, odds, indexing="ij")
    gate = np.broadcast_to(level[:, None] * 4 + level, STATES)
    return np.stack([x.ravel() for x in meet], 1), gate.ravel()


def fitted_weights(met: np.ndarray) -> np.ndarray:
    """Weights for bits that met these states so often (columns: bits that are 0 and 1)."""
    used = np.flatnonzero(met.any(1))
    (odds, gate), met = (x[used] for x in state_inputs()), met[used]
    size = len(SLOT_BITS)

    def slopes(weights: np.ndarray) -> np.ndarray:
        chance = 1 / (1 + np.exp(-np.clip((odds * weights[gate]).sum(1), -16, 16)))
        missed = met[:, 1] - met.sum(1) * chance
        spread = met.sum(1) * chance * (1 - chance)
        columns = [[missed * odds[:, i], *(spread * odds[:, i] * odds[:, j] for j in range(size))]
                   for i in range(size)]
        return np.moveaxis([[np.bincount(gate, x, GATES) for x in row] for row in columns], 2, 0)

    # The sums are at hand, so the weights can move until they stay.
    return moved_weights(np.full((GATES, size), 0.4), 0, slopes, passes=20)


@dataclass
class WordMixer:
    """Codes of the frequent words (the last code is for all others) and bits' chances."""

    keys: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    states: np.ndarray
    #: Log10 chance of a 0 and of a 1 where three states meet.
    chances: np.ndarray

    @staticmethod
    def trained(keys: np.ndarray, counts: np.ndarray, others: int, texts: DataFrame) -> WordMixer:
        """Learn from all ``texts``. Their frequent words have ``keys`` and ``counts``."""
        order = np.argsort(keys)
        codes, lengths = binary_codes(np.append(counts[order], max(others, 1)).astype(np.float64))
        none = np.empty(0)
        mixer = WordMixer(keys[order], codes, lengths, none, none)
        texts = texts.select("text")

        def follow(table: np.ndarray, batch: pa.RecordBatch) -> None:
            for _, _, words, bounds in hashed_words(batch["text"], SPACED):
                for _, bit, slots in mixer.bits(with_ends(words, bounds)):
                    for own in slots:
                        np.add.at(table, 2 * own + bit, np.uint32(1))

        counted = added_tables(texts, 2 * int(FIRST_SLOTS[-1]), follow, np.uint32)
        zeros, ones = counted.astype(np.float32).reshape(-1, 2).T
        # Each word is left out of the counts that predict it.
        without = np.stack([slot_states(np.maximum(zeros - 1, 0), ones),
                            slot_states(zeros, np.maximum(ones - 1, 0))], 1).ravel()
        shared = texts.sparkSession.sparkContext.broadcast(without)

        def meet(table: np.ndarray, batch: pa.RecordBatch) -> None:
            for _, _, words, bounds in hashed_words(batch["text"], SPACED):
                for _, bit, slots in mixer.bits(with_ends(words, bounds)):
                    states = met_states(shared.value, [2 * own + bit for own in slots])
                    np.add.at(table, states * 2 + bit, np.uint32(1))

        met = added_tables(texts, 2 * int(np.prod(STATES)), meet, np.uint32).reshape(-1, 2)
        odds, gate = state_inputs()
        mixed = np.clip((odds * fitted_weights(met)[gate]).sum(1), -16, 16)
        chances = -np.log1p(np.exp(np.stack([mixed, -mixed], 1))) / np.log(10)
        return WordMixer(mixer.keys, codes, lengths, slot_states(zeros, ones), chances.ravel())

    def bits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Every bit of the words' codes: the words' places, their bits and slots.

        Each step takes the next bit of all words whose codes are that long.
        """
        before = np.append(0, words[:-1])
        earlier = np.append(0, before[:-1])
        earlier[before == 0] = 0  # no text knows the one before it
        one = mix(before.view(np.uint64))
        two = mix(one + earlier.view(np.uint64)).astype(np.uint32)
        one = one.astype(np.uint32)
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start:start + WORDS_AT_ONCE]
            at = np.searchsorted(self.keys, part)
            at[np.append(self.keys, 0)[at] != part] = len(self.keys)
            length = self.lengths[at]
            order = np.argsort(-length, kind="stable")
            code, places = self.codes[at[order]], order + start
            known = one[places], two[places]
            longer = len(part) - np.cumsum(np.bincount(length))
            for depth, n in enumerate(longer[:-1].tolist()):
                node = (code[:n] >> np.uint32(31 - depth)) * np.uint32(0x9E3779B1)
                bit = ((code[:n] >> np.uint32(30 - depth)) & np.uint32(1)).astype(np.int64)
                slots = [node, *((node ^ x[:n]) * np.uint32(0x85EBCA77) for x in known)]
                yield places[:n], bit, [(x >> np.uint32(32 - b)) + first for x, b, first in
                                        zip(slots, SLOT_BITS, FIRST_SLOTS, strict=False)]

    def log10_chances(self, words: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after those before it; others than the frequent
        words still have to be spelled."""
        total = np.zeros(len(words))
        for places, bit, slots in self.bits(words):
            total[places] += self.chances[met_states(self.states, slots) * 2 + bit]
        return total


def met_states(states: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    """One number for the states of a bit's three slots."""
    first, second, third = (states[x] for x in slots)
    return (first.astype(np.int64) * STATES[1] + second) * STATES[2] + third
