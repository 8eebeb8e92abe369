"""Rows with awkward values, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A maker of made-up prose: ``prose(seed, words)``."""
    parts = ["ka", "lo", "mi", "ten", "ra", "sul", "vo", "né"]

    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))

    return make
