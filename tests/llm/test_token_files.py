from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from samples import DOCS, ODD_TEXTS, documents
from shopflake.llm import token_files, word_ids
from shopflake.llm.word_ids import TextEncoder, read_tokenizer

NAME = "word_bpe_49k.json"


def test_documents_come_back_in_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 5000)
    docs, texts = documents(spark)
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(docs, read_tokenizer(None, NAME), 2, path)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    assert got.keys() == texts.keys()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    start = 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        row = got[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_a_shard_gives_any_range_and_shrinks_repeats():
    rng = random.Random(3)
    phrases = [[rng.randrange(49_000) for _ in range(9)] for _ in range(40)]
    docs = []
    for k in range(200):
        ids = [i for _ in range(rng.randint(0, 30)) for i in rng.choice(phrases)] + [7] * (k % 50)
        docs.append((k, np.array([*ids, 2], "<u4").tobytes()))
    row = token_files._shard(0, 0, 0, docs)
    whole = b"".join(ids for _, ids in docs)
    shard = token_files.Shard(row)
    assert [shard.document(k) for k in range(len(docs))] == [ids for _, ids in docs]
    for _ in range(300):
        a, b = sorted(rng.choices(range(len(whole) // 4 + 1), k=2))
        assert shard.ids(a, b) == whole[4 * a:4 * b]
    assert len(row["symbols"]) < len(whole) / 8


def test_null_rows_and_an_empty_table(spark, scratch_dir):
    spec = read_tokenizer(None, NAME)
    for k, rows in enumerate(([("k", None, None, 1), ("k", 5, "", 1)], [])):
        path = os.path.join(scratch_dir, str(k))
        token_files.write_token_files(spark.createDataFrame(rows, DOCS), spec, 2, path)
        got = token_files.read_token_files(spark, path).collect()
        assert sorted((r.start, r.doc_id, r.n_tokens) for r in got) == [
            (i, r[1], 1) for i, r in enumerate(rows)]


def test_hashed_counts_keep_every_frequent_pair():
    pairs = np.random.default_rng(3).zipf(1.3, 50_000).astype(np.uint64)
    for typed in (pairs, pairs.astype(np.uint32)):
        kinds, seen = np.unique(typed, return_counts=True)
        places = token_files._maybe_often(typed)
        assert set(kinds[seen >= token_files.MIN_USES]) <= set(typed[places])
        assert len(places) < len(typed)


def test_texts_encoded_together_look_up_a_word_once(monkeypatch):
    spec = read_tokenizer(None, NAME)
    encoder, seen = TextEncoder(spec), []
    look_up = encoder._lower_word
    monkeypatch.setattr(encoder, "_lower_word", lambda word: seen.append(word) or look_up(word))
    texts = ["Wording, wording. WORDING", "a wording", None, "wording, ", "wording.\twording"] * 20
    library = Tokenizer.from_str(spec)
    wanted = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == wanted
    assert seen.count("wording") == 1 and len(seen) == len(set(seen))


def test_texts_encoded_together_have_the_ids_of_the_library(monkeypatch):
    monkeypatch.setattr(word_ids, "_TOGETHER", 2000)
    rng, spec = random.Random(5), read_tokenizer(None, NAME)
    parts = ["the", "Ing", " ", "  ", ", ", ". ", "_, ", "'s", "'", ".,", "\n", "Über", "日本", "7", "ção", "²", "<|endoftext|>"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000))]
    texts += ["".join(rng.choices(parts[:12], k=rng.randint(1, 40))) for _ in range(3000)]
    library, found = Tokenizer.from_str(spec), TextEncoder(spec, words=60).encode_all(texts)
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_a_full_memory_keeps_what_was_used_lately():
    computed = []
    memo = word_ids.Memo(lambda key: computed.append(key) or key, 100)
    for k in range(1000):
        assert memo[f"new {k}"] == f"new {k}" and memo["often"] == "often"
    assert computed.count("often") == 1 and len(memo) + len(memo._older) <= 100
