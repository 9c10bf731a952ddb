"""Small document tables with odd rows, built by the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi ne ru sta ber tin gor vel".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int, per_line: int = 12) -> str:
    """Invented text: random words of two or three syllables."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.choice((2, 3)))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))


@pytest.fixture(scope="session")
def table(spark):
    """A documents table from ``{doc_id: text}`` or a list of rows."""

    def build(texts, source="a"):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, None, source, len(t) if t else None) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, symbol, non-Latin, very long and repeated texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "word"),
        (5, "#*$ 日本語テキスト 😀\r\n\n  x\x0by"),
        (6, prose(6, 30_000)),
        (7, prose(7, 90)),
        (8, prose(7, 90)),
        (9, "x" * 50_000),
        (9, "x" * 50_000),
        (None, prose(8, 60)),
        (None, None),
    ]
