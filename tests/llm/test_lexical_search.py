from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from samples import DOCS, documents
from shopflake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "note string, item_id long, text string"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(texts, items, k):
    """The best documents of each item by scoring every document."""
    docs = {i: Counter(_terms(t)) for i, t in texts.items() if _terms(t)}
    count, length = len(docs), sum(sum(d.values()) for d in docs.values())
    holders = Counter(t for d in docs.values() for t in d)
    found = []
    for item in {i for i, _ in items if i is not None}:
        scored = []
        for i, d in docs.items():
            m = 50 + 50 * sum(d.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1)))
                        * (10**9 * d[t] // (1000 * d[t] + 20 * m))
                        for t in {t for j, text in items if j == item for t in _terms(text)} if t in d)
            if score:
                scored.append((-score, i))
        found += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("at_once", "block", "first"), [(20_000, 512, 32), (60, 16, 2)])
def test_ranks_as_scoring_all_documents_does(spark, monkeypatch, at_once, block, first):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "FIRST_BLOCKS", first)
    docs, texts = documents(spark, 200)
    ids = sorted(texts)
    items = [(k, (texts[i] or "")[:200]) for k, i in enumerate(ids[::17])]
    items += [(2, "Word A x"), (500, None), (501, ""), (502, "nobody-uses-this"), (None, "a b c"), (503, "word")]
    found = lexical_search.search(docs, spark.createDataFrame([("n", *i) for i in items], ITEMS), k=7)
    assert sorted(tuple(r) for r in found.collect()) == _expected(texts, items, 7)


def test_repeated_rows_rank_each_and_ties_go_to_the_smaller_id(spark):
    rows = [("a", i, "red fox", 0) for i in (5, 3, 3, 9)] + [("b", None, "red fox", 0), ("c", 1, "other text", 0)]
    items = spark.createDataFrame([("n", 1, "fox")], ITEMS)
    found = lexical_search.search(spark.createDataFrame(rows, DOCS), items, k=3).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 3), (2, 3), (3, 5)]
    assert len({r.score for r in found}) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([("k", 1, "a b", 1)], DOCS)
    items = spark.createDataFrame([("n", 1, "a")], ITEMS)
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_workers_get_the_index_in_small_batches(spark, monkeypatch):
    frame = type(spark.range(0))
    plain, most = frame.mapInArrow, 3 * lexical_search.INDEX_BYTES

    def watched(self, run, schema):
        def checked(batches):
            for batch in batches:
                assert "hashes" not in batch.schema.names or batch.nbytes < most, batch.nbytes
                yield batch

        return plain(self, lambda batches: run(checked(batches)), schema)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    words = F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda n: (n * 7 + F.col("doc_id")).cast("string"))
    docs = spark.range(0, 600, 1, 1).select(F.col("id").alias("doc_id")).withColumn("text", F.array_join(words, " "))
    items = spark.createDataFrame([("n", 1, "7"), ("n", 2, "21007 21599")], ITEMS)
    found = lexical_search.search(docs, items, k=2).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r.doc_id) for r in found] == [(1, 0), (2, 599), (2, 7)]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
