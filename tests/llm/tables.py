"""Small document tables with the rows that jobs stumble over."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, code int"


def invented_text(words: int, seed: int) -> str:
    draw = random.Random(seed)
    parts = ["ba", "do", "ki", "lu", "me", "ra", "so", "ti", "vu", "é"]
    text = []
    for _ in range(words):
        text.append("".join(draw.choices(parts, k=draw.randint(1, 4))) + draw.choice(["", "", ".", ","]))
    return " ".join(text)


def odd_rows() -> list[tuple]:
    """Null, blank, repeated, very long and near-copied texts, with null ids and sources."""
    long = invented_text(6000, 1)
    texts = [None, "", " \t\n", "one", "Two words", long, long, long + " more", "x" * 30_000,
             *(invented_text(n, n) for n in range(20, 60)), "The same. The same. " * 300]
    rows = [(i, text, "en", f"s{i % 3}" if i % 7 else None, 0, "a", 1) for i, text in enumerate(texts)]
    return [*rows, rows[20], rows[20], (None, invented_text(30, 999), None, "", None, None, None)]


def odd_documents(spark):
    """The rows in several partitions, with columns that jobs also use as names."""
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3, "n_chars", "text")


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
