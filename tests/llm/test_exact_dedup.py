from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import Row

from shopflake.llm import bloom, exact_dedup

SCHEMA = "kept string, doc_id long, text string, slot int"


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append(doc_id)
    return sorted((d, min(ids), len(ids), d == min(ids), h)
                  for h, ids in groups.items() for d in ids)


def test_groups_match_a_plain_grouping(spark):
    texts = ["a b", "a  b", "a\tb", "a b ", "", None, " ", "é", "é", "A b", "x" * 200_000]
    rows = [(i, texts[i % len(texts)] if i % 3 else f"unique {i}") for i in range(2000)]
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in rows], SCHEMA).repartition(7)
    got = sorted(tuple(r) for r in exact_dedup.duplicate_groups(docs).collect())
    assert got == _expected(rows)


def test_a_full_filter_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(bloom, "BITS_PER_ROW", 0)
    monkeypatch.setattr(bloom, "_BITMAP_BITS", 32768)
    rows = [(i, str(i // 2 if i % 5 == 0 else i)) for i in range(40_000)]
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in rows], SCHEMA)
    got = sorted(tuple(r) for r in exact_dedup.duplicate_groups(docs).collect())
    assert got == _expected(rows)


def test_unique_rows_pass_the_filter(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "cast(id as string) as text")
    hashes = docs.select(exact_dedup.text_hash(docs.text).alias("h"))
    bits = bloom.filter_bits(5000)
    flagged = bloom.flag_hits(hashes, bloom.hit_slots(hashes, "h", bits, 2), "h", bits, "again")
    assert flagged.where("again").count() < 500


def test_drop_keeps_one_row_per_text_with_all_columns(spark):
    rows = [("a", 3, "x y", 1), ("b", 1, "x  y", 2), ("c", None, "x y", 3), ("d", 7, None, 4),
            ("e", 7, "", 5), ("f", 9, "z", 6), ("f", 9, "z", 6)]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["kept", "doc_id", "text", "slot"]
    got = sorted(kept.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == [1, 7, 9]
    assert got[0] == Row("b", 1, "x  y", 2) and got[2] == Row("f", 9, "z", 6)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert exact_dedup.drop_duplicates(empty).count() == 0
