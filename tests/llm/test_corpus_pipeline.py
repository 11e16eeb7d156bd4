from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from samples import ODD_TEXTS
from shopflake.llm.frames import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark):
    """Made-up documents: clean ones, copies, light edits, an address and odd texts."""
    clean = [" ".join(f"w{'abcdefghij'[(k * j) % 10]}{'klmnopq'[j % 7]}{k}x{j}" for j in range(60))
             for k in range(20)]
    texts = [*clean, clean[3], clean[4].replace(" ", "  "), clean[5] + " end",
             clean[6].replace("x30", "y30") + " write to someone@example.com", *ODD_TEXTS]
    return spark.createDataFrame(
        [(i, t, "en" if i % 2 else None, "made up", len(t or "")) for i, t in enumerate(texts)],
        SCHEMA), len(clean)


def test_each_stage_keeps_clean_documents_and_columns(spark):
    docs, clean = _documents(spark)
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = saved(stage(spark, docs, ""), "stage")
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids[name] >= set(range(clean)), name
        assert name == "packing" or docs.columns == columns
    assert ids["exact_duplicates"].isdisjoint({20, 21})
    assert ids["near_duplicates"].isdisjoint({22, 23})
    assert ids["packing"] == ids["personal_data"] == ids["near_duplicates"]
    lengths = defaultdict(int)
    for r in docs.collect():
        lengths[r.doc_id] += r.length
        assert r.length > 0
    assert all(r.doc_tokens == lengths[r.doc_id] for r in docs.collect())


def test_runs_on_a_folder_and_on_no_rows(spark, scratch_dir):
    docs, clean = _documents(spark)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().count() >= clean
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
