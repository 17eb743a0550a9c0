"""Small made-up rows that every operator has to take."""

from __future__ import annotations

import random

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " fp long, text_hash string, `group` string, start int, r string"
)


def prose(seed: int, words: int) -> str:
    """Made-up words from a few syllables, so that some of them repeat."""
    draw = random.Random(seed)
    syllables = "ta re mi so lun der ka vo".split()
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    shared = prose(1, 70)
    return [
        (1, shared),
        (2, "before it " + shared + " and after it"),
        (3, shared),
        (3, shared),  # a repeated row
        (3, prose(3, 60)),  # a repeated id with another text
        (4, None),
        (5, ""),
        (6, " \n\t "),
        (7, "word"),
        (8, "$$$ 123 !!!"),
        (None, shared),
        (9, "x" * 30_000),
        (10, prose(10, 4000) + " " + shared),
        (11, "été Ünï 日本 \x1c\x00 🎉"),
    ]


def documents(spark, texts=None):
    """A table of documents with further columns whose names an operator may use itself."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, "en", "s", len(t or ""), 7, "x", "g", 1, "r") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)
