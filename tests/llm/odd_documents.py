"""Documents made up for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_text(seed: int, words: int) -> str:
    """Random words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9)))
                    for _ in range(words))


def documents(spark, texts, first_id: int = 0):
    """Texts as a documents table, numbered from ``first_id``."""
    rows = [(first_id + i, t, "en", "made-up", len(t) if t else 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows,
    a repeated key, and extra columns whose names operators use themselves."""
    long_text = invented_text(1, 30_000)
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4),
            (4, long_text, "en", "a", len(long_text)), (4, long_text, "en", "a", len(long_text)),
            (5, "word", None, "a", 4), (5, "another text under the same key", "en", None, 31),
            (None, "a text without a key", "en", "a", 20), (6, "word " * 5_000, "en", "a", 25_000),
            (7, "déjà vu 北京 🙂 \x0b x", "fr", "a", None)]
    rows = [(*r, 7, "x", 1.5) for r in rows]
    return spark.createDataFrame(rows, SCHEMA + ", n_words long, start string, score double")
