"""Small document tables for the corpus operators; every text in them is made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ke li mo nu ra se ti vo zu pla gre shi tron".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of text with odd ones among them: nulls, blanks, repeats, no id, a very long text, and a column with a clashing name."""
    def build(texts: dict | list):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "en", "web", None, "own") for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    return [(1, None), (2, ""), (3, " \n\t "), (4, "!!! ---"), (5, "one"), (5, "one"), (None, "one two"), (6, " ".join(prose(6, 60_000)))]
