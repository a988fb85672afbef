"""Small made-up tables for the corpus operators' tests, odd rows included."""

from __future__ import annotations

import random

SYLLABLES = ["the", "re", "on", "an", "ti", "wh", "er", "Tha", "é", "ß"]


def words(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, wordless, one word, very long, repeated, and texts of special characters."""
    long = words(30_000, 1)
    return [None, "", " \n\t", "... !!", "one", "Two Words", long, long, words(40, 2), words(40, 2), words(40, 3), "a\x1cb\x00 c", "ΑΣ İ é ﬁ <b>", "\\l \\b \\\\"]


def documents(spark, texts, **more):
    """``doc_id, text`` and one column for each further argument, all with the same value."""
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    for name, value in more.items():
        df = df.selectExpr("*", f"{value} as {name}")
    return df
