from __future__ import annotations

import random
import re

import pytest

from samples import DOCS, ODD_TEXTS
from shopflake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "note string, item_id long, text string"


def _words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def _expected(texts, items, size=10):
    grams = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - size + 1)) if words else []:
            grams.setdefault(tuple(words[k:k + size]), set()).add(item)
    found = []
    for text in texts:
        words, hit, held = _words(text), set(), set()
        for k in range(len(words)):
            for n in range(1, size + 1):
                gram = tuple(words[k:k + n])
                if len(gram) == n and gram in grams:
                    hit |= set(range(k, k + n))
                    held |= grams[gram]
        found.append((len(words), hit, sorted(str(i) for i in held if i is not None)))
    return found


def _sample():
    """Made-up documents that quote made-up items whole, in part, twice and with other signs."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdéß", k=3)) for _ in range(300)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 40])))) for k in range(30)]
    items += [(3, "only three words"), (None, "an item without an id that has many more words than ten"),
              (7, None), (8, ""), (9, "!?"), (5, items[5][1]), (77, items[5][1])]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            quote = _words(rng.choice(items)[1])
            cut = quote[rng.randint(0, 2):]
            at = rng.randint(0, len(words))
            words[at:at] = cut if rng.random() < 0.8 else cut * 2
        texts.append(rng.choice([" ", ", ", "--"]).join(w.upper() if rng.random() < 0.1 and w.isascii() else w
                                                        for w in words))
    return texts + texts[-3:], items


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_finds_what_comparing_all_runs_finds(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "PASSAGES_AT_ONCE", at_once)
    texts, items = _sample()
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    bench = spark.createDataFrame([("n", *i) for i in items], ITEMS)
    found = decontamination.find_contamination(docs, bench)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    expected = [(n, len(hit), held) for n, hit, held in _expected(texts, items)]
    assert [got[i] for i in range(len(texts))] == expected
    assert sum(hit > 0 for _, hit, _ in expected) > 40


def test_cuts_passages_or_drops_documents(spark):
    texts, items = _sample()
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([("n", *i) for i in items], ITEMS)
    expected = _expected(texts, items)
    cut = decontamination.decontaminate(docs, bench)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert len(left) == len(texts)
    for i, (_, hit, _) in enumerate(expected):
        if hit:
            assert _words(left[i]) == [w for k, w in enumerate(_words(texts[i])) if k not in hit]
        else:
            assert left[i] == texts[i]
    kept = decontamination.decontaminate(docs, bench, whole=True)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, hit, _) in enumerate(expected) if not hit]


def test_empty_tables(spark):
    docs = spark.createDataFrame([("k", 1, "a b", 1)], DOCS)
    none, nothing = spark.createDataFrame([], ITEMS), spark.createDataFrame([], DOCS)
    assert [tuple(r) for r in decontamination.find_contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert decontamination.find_contamination(nothing, none).count() == 0
    assert decontamination.decontaminate(docs, none).collect() == docs.collect()
