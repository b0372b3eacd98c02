import random

import pytest


def prose(seed: int, words: int) -> str:
    """Made-up text of short words, never alike for two seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 8))) for _ in range(words))


@pytest.fixture
def frame(spark):
    """Builds documents from (doc_id, text), with further columns whose names clash with those of results."""

    def build(rows):
        rows = [(i, text, "en", "s", None, 0, "x") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int, score string")

    return build


@pytest.fixture
def odd_rows():
    """Null, empty, blank, repeated and very long texts."""
    long_text = prose(1, 60_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, long_text), (6, prose(2, 80)), (7, prose(2, 80)), (8, "é ü 漢字 😀")]
