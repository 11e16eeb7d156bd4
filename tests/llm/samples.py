"""Rows made up for the tests: odd texts, nulls, repeats and clashing columns."""

from __future__ import annotations

import random

DOCS = "kept string, doc_id long, text string, length int"

ODD_TEXTS = [
    None, "", " ", "\n\t", "a", "A b  c", "İstanbul ΣΑΣ σας", "é ́x", "日本語 text",
    "<|endoftext|>x don't", "1234 5,6.7", "tab\x1cfile\x85next end", "x" * 30_000,
    "word " * 5_000, "😀😀 ok", "Ünïcödé ß ÿ ×÷ ªº", "it's we'LL 'd", "\x00\x01 z",
]


def documents(spark, count: int = 300, seed: int = 1):
    """``count`` short made-up texts after the odd ones; ids are shuffled, some rows repeat."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(400)]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 900)))
                         for _ in range(count)]
    rows = [("k", i * 7 % 100_003, t, i) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, DOCS), {r[1]: r[2] for r in rows}
