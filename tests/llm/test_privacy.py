"""Addresses, cards and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from samples import DOCS, ODD_TEXTS
from shopflake.llm import privacy

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        twice = [d * 2 - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return True


def _expected(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items()
            for m in re.finditer(p, text or "") if _valid(k, m[0])]


def test_spans_match_the_plain_patterns(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "a@b.c_d@e.f.g", "x@y", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "é 1.2.3.4.5.6.7.8 999.1.1.1 0001.002.3.4", "+1 (555) 010-0000. +49 30 1234567",
             "a." * 3000 + "@", "a@b" + ".c" * 6000, "1" * 9000, "1 " * 9000, "+" * 5000 + "1"]
    texts += ["".join(rng.choices("ab1234567890@.+- ()é\n", k=rng.randint(1, 300)))
              for _ in range(1500)]
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS)
    got = docs.select("doc_id", privacy.personal_data(F.col("text")).alias("s")).collect()
    for r in got:
        assert [(s.kind, s.start, s.stop) for s in r.s] == _expected(texts[r.doc_id])


def _corpus():
    rng = random.Random(2)
    words = ["".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(400)]
    for k in range(0, 60, 2):
        texts[k] += f" Quentavio {words[k]} wrote from quen.tavio@example.com {words[k + 1]} today"
    texts[399] = "Nobody but QUENTAVIO knows, quentavios aside."
    return texts


def test_words_used_only_near_an_address_are_found_everywhere(spark):
    texts = _corpus()
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in privacy.find_private(docs, spans_col="found").collect()}
    assert len(got) == len(texts) and got[5].length == 1
    last = [(s.kind, s.value) for s in got[399].found]
    assert last == [("removed", "QUENTAVIO")]
    assert [(s.kind, s.start, s.stop) for s in got[0].found][:1] == _expected(texts[0])
    assert not got[101].found
    masked = {r.doc_id: r.text for r in privacy.mask_private(docs).collect()}
    assert masked[399] == "Nobody but  knows, quentavios aside."
    assert "[EMAIL]" in masked[0] and "example" not in masked[0]
    assert masked[101] == texts[101]


def _masked_beside_address(spark, *lines):
    """The text "Ask (name)", masked, where ``lines`` tell how the name stands elsewhere."""
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(400)]
    name, *forms = lines
    for k in range(30):
        texts[k] = forms[k % len(forms)].format(name=name, text=texts[k])
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate([*texts, f"Ask ({name})"])],
                                 DOCS)
    return privacy.mask_private(docs).where(F.col("doc_id") == len(texts)).first().text


def test_names_that_open_or_end_a_text_are_found(spark):
    assert _masked_beside_address(spark, "Quentavio", "{name}: q@example.com {text}",
                                  "{text} q@example.com {name}") == "Ask ()"


def test_short_names_are_found(spark):
    for name in ("Kim", "李雷"):
        assert _masked_beside_address(spark, name, "Hi, {name} <k@example.com> {text}") == "Ask ()"


def test_a_name_near_an_address_in_thousands_of_documents_is_found(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=7)) for _ in range(20_000)]
    weights = [1 / k for k in range(1, len(words) + 1)]
    texts = [" ".join(rng.choices(words, weights, k=20)) for _ in range(8000)]
    for k in range(0, len(texts), 2):
        texts[k] = f"{texts[k][:80]} Quentavio q@example.com {texts[k][80:]}"
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS)
    masked = privacy.mask_private(docs).where(F.col("text").contains("Quentavio"))
    assert masked.count() == 0


def test_words_used_mostly_elsewhere_stay_however_many_documents_there_are(spark):
    rng = random.Random(7)

    def some():
        return " ".join("".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(10))

    texts = [f"{some()} Harbourline h@example.com {some()}" for _ in range(3)]
    texts.append(" ".join(f"{some()} Tidewater t@example.com {some()}" for _ in range(30)))
    clean = [f"{some()} Harbourline and Tidewater" for _ in range(12)]
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(
        texts + clean + ["unrelated"] * 20_000)], DOCS)
    masked = privacy.mask_private(docs).where(F.col("doc_id").between(4, 15)).orderBy("doc_id")
    assert [r.text for r in masked.collect()] == clean


def test_copies_of_one_passage_do_not_condemn_its_words(spark):
    texts = [f"plain text number {i}" for i in range(300)] + ["Ask Brandolyn, b@example.org now"] * 9
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS)
    kinds = {s.kind for r in privacy.find_private(docs).collect() for s in r.spans}
    assert kinds == {"email"}


def test_masks_overlaps_once_and_keeps_null_and_empty_tables(spark):
    rows = [("k", 1, "call +1 555 010 0000 1", 1), ("k", 2, None, 1), ("k", 3, "", 1)]
    got = privacy.mask_private(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert got[0].text.startswith("call [PHONE]") and [r.text for r in got[1:]] == [None, ""]
    assert privacy.mask_private(spark.createDataFrame([], DOCS)).count() == 0


def test_long_texts_with_many_matches(spark):
    """Tables of numbers and lists of addresses, about 1 MB each; the work must not grow with their square."""
    texts = ["12, " * 250_000, " ".join(f"u{i}@example.com" for i in range(50_000)),
             "é4111 1111 1111 1111; " * 20_000]
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS)
    begun = time.monotonic()
    got = {r.doc_id: r for r in docs.select("doc_id", privacy.personal_data(F.col("text")).alias("s")).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.stop) for s in got[i].s] == _expected(text)
    masked = [r.text for r in privacy.mask_private(docs).orderBy("doc_id").collect()]
    assert masked == [texts[0], " ".join(["[EMAIL]"] * 50_000), "é[CARD]; " * 20_000]
    assert time.monotonic() - begun < 120


def test_an_entity_in_many_documents_counts_by_documents(spark):
    """An address in 5 % of documents: a word with 30 % of its uses near it stays."""
    rng = random.Random(8)

    def some():
        return " ".join("".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(12))

    texts = [some() for _ in range(4000)]
    for k in range(200):
        texts[k] = f"{some()} q@example.com {some()}"
    for k in range(6):
        texts[k] = f"{some()} Harbourline q@example.com {some()}"
    for k in range(300, 314):
        texts[k] += " Harbourline"
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], DOCS)
    masked = privacy.mask_private(docs).where(F.col("text").contains("Harbourline"))
    assert masked.count() == 20
