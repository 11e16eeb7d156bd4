from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from samples import ODD_TEXTS
from shopflake.llm import language
from shopflake.llm.frames import read

WORDS = {
    "one": "the and of that with house green river", "two": "der und von das mit haus grün fluss",
    "three": "les et une que avec maison vert fleuve", "four": "los y una que con casa verde río",
    "five": "och att en som med hus grön flod", "six": "и в не на что дом река зелёный",
    "seven": "ja on ei että kanssa talo vihreä joki", "eight": "ve bir bu için ile ev yeşil nehir",
}
SCHEMA = "doc_id long, text string, lang string"


def _texts(languages, count, seed):
    """Made-up sentences of a few words of each language."""
    rng = random.Random(seed)
    return [(k, " ".join(rng.choices(WORDS[lang].split(), k=12)), lang)
            for k in range(count) for lang in languages]


def test_codewords_differ_in_many_bits():
    for n in range(2, 40):
        code = language.codewords(n).astype(int)
        away = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
        assert min(away) >= (code.shape[1] + 1) // 4 + (n <= 6)


def test_held_out_texts_get_their_language(spark):
    for languages in (list(WORDS), list(WORDS)[:4]):
        model = language.learn(spark.createDataFrame(_texts(languages, 40, 1), SCHEMA))
        assert all(model.predict(t)[0] == lang for _, t, lang in _texts(languages, 20, 2))


def test_a_wrong_bit_is_corrected(spark):
    model = language.learn(spark.createDataFrame(_texts(list(WORDS)[:4], 40, 1), SCHEMA))
    for bit in range(model.weights.shape[1]):
        weights = model.weights.copy()
        model.weights[:, bit] *= -0.5
        assert all(model.predict(t)[0] == lang for _, t, lang in _texts(list(WORDS)[:4], 5, 3))
        model.weights = weights


def test_accuracy_on_documents_that_were_held_back(spark, sf001):
    docs = read(spark, sf001, "documents").where("lang is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.learn(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).join(docs, "doc_id")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_texts_are_flagged_and_odd_rows_defined(spark):
    model = language.learn(spark.createDataFrame(
        [*_texts(["one", "two"], 40, 1), (1, None, "one"), (2, "x", None)], SCHEMA))
    assert not model.predict("the house and the river")[2]
    scores = [model.predict("the house of " * a + "das haus von " * (150 - a)) for a in range(151)]
    assert any(s[2] for s in scores)
    docs = spark.createDataFrame(
        [(i if i else None, t, None) for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    got = language.identify(docs, model).collect()
    assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)
    for r, text in zip(got, ODD_TEXTS, strict=True):
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
    kept = language.keep_identified(docs, model).collect()
    assert len(kept) == sum(r.lang_pred != "und" for r in got) and all(r.lang for r in kept)


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, None)], SCHEMA)
    model = language.learn(docs)
    assert language.keep_identified(docs, model).count() == 2
    assert [r.lang_pred for r in language.identify(docs, model).collect()] == ["und", "und"]
    assert np.shape(model.code) == (0, 0)
    assert language.identify(docs.limit(0), model).count() == 0
