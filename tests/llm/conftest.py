"""Small made-up texts for the tests of corpus preparation."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """prose(seed, words, syllables): running text of made-up words."""
    def write(seed: int, words: int, syllables: str = "ba lo ri ten sha mu po ka den vi") -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words))
    return write
