"""Toxicity classifier: a bidirectional GRU with attention over word windows.

Each word enters as a learned vector of its own plus the mean of the vectors
of its four-byte n-grams, so unseen forms of a known stem are recognised. Two
gated recurrent layers read a window of words in both directions, attention
pools their states, and a logistic output scores the window. A document's
score is that of its worst window; windows overlap by a quarter and cover the whole
text, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from paneldash.llm.words import (LOWER, PADDING, SPACED, bucket, byte_grams, padded_pieces,
                                 span_hashes, word_spans)

WINDOW, STRIDE = 32, 24
WORD_BITS, GRAM_BITS = 15, 16
INPUT, HIDDEN = 8, 4
#: Long texts are cut into pieces that share at least this many bytes.
OVERLAP = 1024
#: Vectors are read seldom and move in larger steps than the layers.
TABLE_RATE = 20

FOLD = LOWER.copy()
FOLD[9:14] = 32


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class WordTable:
    """Distinct words: their own buckets, and their n-grams' buckets in a row."""

    words: np.ndarray
    grams: np.ndarray
    first: np.ndarray


def windows(texts: pa.Array) -> Iterator[tuple[WordTable, np.ndarray, np.ndarray]]:
    """Yield word tables, windows as rows of word numbers, and their texts.

    Places after a text's last word hold the number after the last word.
    """
    for data, starts, owners in padded_pieces(texts, FOLD, OVERLAP):
        begin, end = word_spans(data, SPACED)
        if not len(begin):
            continue
        hashes = span_hashes(data, begin, end)
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        grams = bucket(byte_grams(data), GRAM_BITS)
        b, sizes = begin[first] - 1, np.maximum(end[first] - begin[first] - 1, 1)
        offsets = np.append(0, np.cumsum(sizes))
        places = np.repeat(b - offsets[:-1], sizes) + np.arange(offsets[-1])
        table = WordTable((distinct >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                          grams[places].astype(np.int64), offsets[:-1])
        bounds = np.append(np.searchsorted(begin, starts), len(begin))
        counts = np.diff(bounds)
        per_piece = np.where(counts > 0, 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0), 0)
        piece = np.repeat(np.arange(len(starts)), per_piece)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(per_piece) - per_piece, per_piece)
        at = (bounds[piece] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < bounds[piece + 1][:, None]
        rows = np.where(inside, number[np.minimum(at, len(number) - 1)], len(distinct))
        yield table, rows, owners[piece]


@dataclass
class ToxicityModel:
    """Weights of the network; ``score`` gives the chance that a text is toxic."""

    p: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fresh(seed: int) -> ToxicityModel:
        rng = np.random.default_rng(seed)

        def some(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        p = {"word": some(1 << WORD_BITS, INPUT, scale=0.01),
             "gram": some(1 << GRAM_BITS, INPUT, scale=0.01),
             "focus": some(2 * HIDDEN, scale=0.1), "out": some(2 * HIDDEN, scale=0.3),
             "bias": np.full(1, -1, np.float32)}
        for side in "fb":  # forward, backward; gates in the order update, reset, new
            p |= {f"{side}_in": some(INPUT, 3 * HIDDEN, scale=INPUT ** -0.5),
                  f"{side}_state": some(HIDDEN, 3 * HIDDEN, scale=HIDDEN ** -0.5),
                  f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}
        return ToxicityModel(p)

    def inputs(self, table: WordTable) -> np.ndarray:
        """Input vector of every distinct word; a zero vector follows for empty places."""
        sizes = np.diff(np.append(table.first, len(table.grams)))
        means = np.add.reduceat(self.p["gram"][table.grams], table.first) / sizes[:, None]
        x = self.p["word"][table.words] + means
        return np.vstack([x, np.zeros((1, INPUT), np.float32)]).astype(np.float32)

    def _read(self, x: np.ndarray, rows: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States of one direction, by place, window and unit."""
        gates = x @ self.p[f"{side}_in"] + self.p[f"{side}_bias"]
        state = np.zeros((len(rows), HIDDEN), np.float32)
        states = np.empty((WINDOW, len(rows), HIDDEN), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            own, past = gates[rows[:, t]], state @ self.p[f"{side}_state"]
            both = _fast_logistic(own[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(own[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, state, update, reset, new, past[:, 2 * HIDDEN:]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of every window."""
        tapes = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, rows, side, tapes[side]) for side in "fb"], 2)
        focus = states @ self.p["focus"]
        focus[(rows == len(x) - 1).T] = -1e9
        weight = np.exp(focus - focus.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"tapes": tapes, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of the worst window of each text; texts without words score 0."""
        worst = np.zeros(len(texts))
        for table, rows, owners in windows(texts):
            x = self.inputs(table)
            for at in range(0, len(rows), 4096):
                part = slice(at, at + 4096)
                np.maximum.at(worst, owners[part], _logistic(self.forward(x, rows[part])))
        return worst


def _fast_logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _gradients(model: ToxicityModel, table: WordTable, rows: np.ndarray,
               labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss; word and n-gram parts by distinct input."""
    p, keep = model.p, {}
    x = model.inputs(table)
    error = (_logistic(model.forward(x, rows, keep)) - labels).astype(np.float32) / len(rows)
    weight, states, pooled = keep["weight"], keep["states"], keep["pooled"]
    grad = {"out": pooled.T @ error, "bias": np.array([error.sum()])}
    d_pooled = error[:, None] * p["out"]
    pull = np.einsum("tbh,bh->tb", states, d_pooled)
    d_focus = weight * (pull - (weight * pull).sum(0))
    grad["focus"] = np.einsum("tb,tbh->h", d_focus, states)
    d_states = weight[:, :, None] * d_pooled + d_focus[:, :, None] * p["focus"]
    d_x = np.zeros_like(x)
    for k, side in enumerate("fb"):
        d_next = np.zeros((len(rows), HIDDEN), np.float32)
        d_gates = np.zeros((len(x), 3 * HIDDEN), np.float32)
        grad[f"{side}_state"] = np.zeros_like(p[f"{side}_state"])
        for t, before, update, reset, new, past in reversed(keep["tapes"][side]):
            d = d_next + d_states[t][:, k * HIDDEN:(k + 1) * HIDDEN]
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (before - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            d_own = np.concatenate([d_update, d_reset, d_new], 1)
            d_past = np.concatenate([d_update, d_reset, d_new * reset], 1)
            np.add.at(d_gates, rows[:, t], d_own)
            grad[f"{side}_state"] += before.T @ d_past
            d_next = d * update + d_past @ p[f"{side}_state"].T
        grad[f"{side}_bias"] = d_gates.sum(0)
        grad[f"{side}_in"] = x.T @ d_gates
        d_x += d_gates @ p[f"{side}_in"].T
    return grad | {"inputs": d_x[:-1]}


def train(texts: pa.Array, labels: np.ndarray, documents_read: int = 9000, batch: int = 32,
          rate: float = 0.07, seed: int = 1) -> ToxicityModel:
    """Fit the network to documents with labels 0 and 1.

    A label speaks of a whole document, so each pass trains on the two windows
    of every document that the network finds worst at that moment. Small samples
    are passed over more often, until ``documents_read`` in all. Without texts the model is left as drawn.
    """
    model, rng = ToxicityModel.fresh(seed), np.random.default_rng(seed)
    epochs = max(1, round(documents_read / max(len(texts), 1)))
    speed = {name: np.zeros(v.shape if name not in ("word", "gram") else len(v), np.float32)
             for name, v in model.p.items()}
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            for table, rows, owners in windows(texts.take(pa.array(chosen))):
                odds = model.forward(model.inputs(table), rows) + rng.normal(0, 0.01, len(rows))
                rank = np.lexsort((-odds, owners))
                new = np.append(True, owners[rank][1:] != owners[rank][:-1])
                worst = new | np.append(False, new[:-1])
                rows, owner = rows[rank[worst]], owners[rank[worst]]
                grad = _gradients(model, table, rows, labels[chosen[owner]])
                _update(model, table, grad, speed, rate)
    return model


def _update(model: ToxicityModel, table: WordTable, grad: dict[str, np.ndarray],
            speed: dict[str, np.ndarray], rate: float) -> None:
    """One AdaGrad step; tables move only in the rows that were read."""
    inputs = grad.pop("inputs")
    for name, g in grad.items():
        speed[name] += g * g
        model.p[name] -= rate * g / np.sqrt(speed[name] + 1e-8)
    read = np.flatnonzero(inputs.any(1))
    inputs, first = inputs[read], table.first[read]
    sizes = np.append(table.first, len(table.grams))[read + 1] - first
    places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    for name, keys, g in (("word", table.words[read], inputs),
                          ("gram", table.grams[places],
                           np.repeat(inputs / sizes[:, None], sizes, 0))):
        rows, where = np.unique(keys, return_inverse=True)
        total = np.zeros((len(rows), INPUT), np.float32)
        np.add.at(total, where, g)
        speed[name][rows] += (total * total).mean(1)
        model.p[name][rows] -= TABLE_RATE * rate * total / np.sqrt(speed[name][rows] + 1e-8)[:, None]
