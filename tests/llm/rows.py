"""Texts made up for the tests."""

import random


def prose(seed: int, words: int) -> str:
    """Invented words, made up for the tests."""
    chosen = random.Random(seed)
    return " ".join(
        "".join(chosen.choices("abcdefghijklmnopqrstuvwxyz", k=chosen.randint(2, 9))) for _ in range(words)
    )
