from __future__ import annotations

import random
import re

import pytest

from samples import DOCS, ODD_TEXTS
from shopflake.llm import near_dedup


def _set(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def _expected(rows, size):
    sets = {i: _set(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, i in enumerate(ids):
        for j in ids[:k]:
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in sets)


def _texts(seed):
    """Made-up texts: families of copies that drift apart by small edits, and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(500)]
    texts = list(ODD_TEXTS)
    for family in (90, 25, 3, 2, 1, 1):
        text = rng.choices(words, k=70)
        for _ in range(family):
            texts.append(" ".join(text).title() if rng.random() < 0.2 else "  ".join(text))
            text = list(text) if rng.random() < 0.5 else text[1:] + [rng.choice(words)]
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    return texts + ["one", "One", "one two", "one two ", "a b c d e f", "a b c d e g"]


@pytest.mark.parametrize(("size", "block"), [(2, 1000), (5, 12)])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = [(i * 13 % 10_007, t) for i, t in enumerate(_texts(size))]
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in rows], DOCS).repartition(5)
    got = near_dedup.near_duplicates(docs, shingle=size)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, size)


def test_drop_keeps_one_document_of_a_group_and_all_columns(spark):
    text = " ".join(str(k) for k in range(100))
    rows = [("a", 4, text, 1), ("b", 2, text + " x", 2), ("c", 3, "other words", 3),
            ("d", None, text, 4), ("e", 5, None, 5), ("f", 6, "", 6)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["kept", "doc_id", "text", "length"]
    assert sorted(r.kept for r in kept.collect()) == ["b", "c", "d", "e", "f"]


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
