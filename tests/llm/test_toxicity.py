"""Toxicity in several languages, told by beginnings of words that take many endings."""

import random

import numpy as np
import pandas as pd

from quotelake.llm import toxicity

LETTERS = {"x": "abcdefgh", "y": "éèêàçùôî", "z": "мнопрсту"}
# Made up for the test: beginnings that only toxic texts have, a rare language included.
TYPICAL = {"x": "grubz", "y": "vekçu", "z": "шлягж"}


def _texts(count: int, seed: int) -> pd.DataFrame:
    pick, rows = random.Random(seed), []
    for k in range(count):
        language, toxic = pick.choices("xyz", [8, 2, 1])[0], k % 4 == 0
        word = lambda: "".join(pick.choices(LETTERS[language], k=pick.randint(2, 8)))
        words = [word() for _ in range(pick.randint(30, 120))]
        for place in pick.sample(range(len(words)), 4) if toxic else []:
            words[place] = TYPICAL[language] + word()
        rows.append((language, " ".join(words), int(toxic), 1.0))
    return pd.DataFrame(rows, columns=["language", "text", "label", "weight"])


def test_toxic_texts_of_every_language_are_found():
    model, tested = toxicity.fit_model(_texts(1600, 1)), _texts(600, 2)
    sums = [np.dot(model.weights, toxicity.window_features(t.encode(), model)) for t in tested["text"]]
    found = tested.assign(flagged=1 / (1 + np.exp(-np.array(sums))) >= 0.7)
    recall = found[found["label"] == 1].groupby("language")["flagged"].mean()
    assert len(recall) == 3 and recall.min() > 0.9
    assert found[found["label"] == 0]["flagged"].mean() < 0.02


def test_windows_hold_the_whole_text():
    text = "Ünï  words\n\tand " + "x" * 100 + " end"
    windows = toxicity.text_windows(text.encode())
    parts = [w[len(toxicity.OPENING) : -len(toxicity.ENDING)] for w in windows]
    assert b"".join(parts).replace(toxicity.SPACE, b" ").decode() == " " + " ".join(text.split())
    assert max(map(len, parts)) <= toxicity.WINDOW_BYTES
