"""Texts made up for the tests."""

import random


def prose(seed: int, n_words: int) -> str:
    """Random words; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n_words))
