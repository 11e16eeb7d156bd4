from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from samples import DOCS, documents
from shopflake.llm import token_alignment
from shopflake.llm.pair_hash import PerfectHash, build_shard


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        spec = a.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return spec, b.read()


def _tokens(files):
    """Whole texts through both libraries: ids and byte ends, or nothing if bytes are lost."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    both = token_alignment.TwoTokenizers(*files)

    def run(text):
        if not text:
            return [], []
        out = []
        for ids, table in ((a.encode(" " + text, add_special_tokens=False).ids, both.a_bytes),
                           (b.encode(text), both.b_bytes)):
            if b"".join(table[i] for i in ids) != (" " + text).encode():
                return [], []
            out.append(list(zip(ids, accumulate(len(table[i]) for i in ids), strict=True)))
        return out
    return run


def _expected(texts, files):
    tokens, made, counts = _tokens(files), {}, Counter()
    for i, text in texts.items():
        a, b = tokens(text)
        groups, links, start, k = [], [], 0, 0
        a_left, b_left, b_ends = [], [], {end for _, end in b}
        for number, end in a:
            a_left.append(number)
            while k < len(b) and b[k][1] <= start:
                k += 1
            j = k
            while True:
                links.append((number, b[j][0]))
                if b[j][1] >= end:
                    break
                j += 1
            start = end
            if end in b_ends:
                groups.append((a_left, end))
                a_left = []
        listed, at = [], 0
        for ids, end in groups:
            b_left = []
            while at < len(b) and b[at][1] <= end:
                b_left.append(b[at][0])
                at += 1
            listed.append(",".join(map(str, ids)) + "|" + ",".join(map(str, b_left)))
        made[i] = (len(a), len(b), len(listed), links, ";".join(listed))
        counts.update(set(links))
    best = Counter()
    for (number, _), count in counts.items():
        best[number] = max(best[number], count)
    return {i: (n_a, n_b, n, len(links), listed, sum(counts[p] == best[p[0]] for p in links),
                sum(counts[p] for p in links)) for i, (n_a, n_b, n, links, listed) in made.items()}


@pytest.mark.parametrize("at_once", [8_000_000, 900])
def test_matches_aligning_whole_texts(spark, monkeypatch, files, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    docs, texts = documents(spark, 60)
    more = ["<|endoftext|> <s> <0x0A>", "a▁b", "  two  spaces \n next  x", "don't we'll", " x", "x ", "\ta \n b"]
    texts |= {200_000 + k: t for k, t in enumerate(more)}
    docs = docs.unionByName(spark.createDataFrame([("m", 200_000 + k, t, 0) for k, t in enumerate(more)], DOCS))
    found = token_alignment.align_documents(docs, *files)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _expected(texts, files)


def test_empty_table_and_tables_without_tokens(spark, files):
    none = spark.createDataFrame([], DOCS)
    assert token_alignment.align_documents(none, *files).count() == 0
    odd = spark.createDataFrame([("k", None, None, 1), ("k", 4, "", 1)], DOCS)
    assert {tuple(r)[1:] for r in token_alignment.align_documents(odd, *files).collect()} == {(0, 0, 0, 0, "", 0, 0)}


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(3).choice(1 << 40, 20_000, replace=False).astype(np.uint64)
    shards = (keys % np.uint64(7)).astype(np.int64)
    function = PerfectHash([build_shard(keys[shards == s]) for s in range(8)])
    assert sorted(function.numbers(keys, shards)) == list(range(len(keys)))
    others = keys + np.uint64(1 << 41)
    assert set(function.numbers(others, (others % np.uint64(7)).astype(np.int64))) == {-1}


def test_ids_take_two_bytes_where_they_fit(files):
    both = token_alignment.TwoTokenizers(*files)
    (a, b), = both.encode(["word " * 500 + "end"])
    assert len(a) <= 2 * 1001 and len(b) <= 2 * 1001
    assert [token_alignment.id_kind(n).itemsize for n in (1 << 16, 1 + (1 << 16))] == [2, 4]


def test_many_words_are_encoded_once(monkeypatch, files):
    both, seen = token_alignment.TwoTokenizers(*files), []
    encoded = both._encoded
    monkeypatch.setattr(both, "_encoded", lambda words: seen.extend(words) or encoded(words))
    texts = [" ".join(f"w{i}" for i in range(k, k + 500)) for k in range(0, 150_000, 500)]
    first = both.encode(texts)
    assert len(seen) == len(set(seen)) == 150_000
    assert both.encode(texts) == first and len(seen) == 150_000


def test_few_remembered_words_and_small_portions_give_the_same_ids(monkeypatch, files):
    texts = [None, "", " ", "one two  three ", "two\n", "a▁b two", "\ttwo one", "one " * 40 + "x" * 100] * 3
    whole = token_alignment.TwoTokenizers(*files).encode(texts)
    few = token_alignment.TwoTokenizers(*files, words=2)
    monkeypatch.setattr(token_alignment, "TEXT_BYTES", 20)
    batch = pa.record_batch([list(range(len(texts))), texts], ["doc_id", "text"])
    parts = [p.column(1).to_pylist() for p in token_alignment._by_size(iter([batch]))]
    assert sum(parts, []) == texts and all(len(p) == 1 or sum(len((t or "").encode()) for t in p) <= 20 for p in parts)
    assert [ids for p in parts for ids in few.encode(p)] == whole
    assert [k for k, ids in enumerate(whole[:8]) if ids == (b"", b"")] == [0, 1, 5]
