from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from samples import DOCS, ODD_TEXTS, documents
from shopflake.llm import jobs, pieces, token_counts


@pytest.fixture(scope="module")
def content():
    return pieces.read_model(None, jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(content):
    return pieces.PieceModel(content)


def _texts():
    rng = random.Random(9)
    parts = ["the", "ing", " ", "  ", "\n", "Über", "日本", "x", "ll", "aaaa", "1999", "..", "ção", "😀"]
    return [t or "" for t in ODD_TEXTS] + [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]


def test_ids_are_those_of_the_library_and_decode_to_the_text(model):
    codec = pieces.PieceCodec(model)
    for text in _texts():
        ids = codec.encode(text)
        assert ids == model.library.encode(text), text
        assert codec.decode(ids) == text.replace("▁", " ")


def test_counts_are_the_lengths_even_with_little_memory(model, monkeypatch):
    texts = [*_texts(), None]
    for words, together in ((10, 50), (token_counts.WORDS, token_counts.TEXTS)):
        monkeypatch.setattr(token_counts, "WORDS", words)
        monkeypatch.setattr(token_counts, "TEXTS", together)
        found = token_counts.WordTrie(model).count(texts)
        assert found == [len(model.library.encode(t or "")) for t in texts]


def test_without_merges_the_best_sum_of_scores_wins(content):
    model = pieces.PieceModel(content, merges=False)
    codec, trie = pieces.PieceCodec(model), token_counts.WordTrie(model)
    for word in ("▁thering", "▁Schule", "▁aaaaaaa", "▁tionable"):
        cuts = [[word[a:b] for a, b in zip((0, *c), (*c, len(word)), strict=True)]
                for n in range(len(word)) for c in combinations(range(1, len(word)), n)]
        best = max(sum(model.scores[p] for p in cut) for cut in cuts
                   if all(p in model.scores for p in cut))
        ids = codec._best_pieces(word)
        found = [model.library.id_to_piece(i) for i in ids]
        assert "".join(found) == word and sum(model.scores[p] for p in found) == best
        assert trie.count_words([word]) == {word: len(ids)}


def test_columns_and_counts_over_a_table(spark, content, model):
    docs, texts = documents(spark, 60)
    ids = docs.select("doc_id", pieces.encode_pieces(spark, content, F.col("text")).alias("ids"))
    back = ids.select("doc_id", "ids", pieces.decode_pieces(spark, content, F.col("ids")).alias("t"))
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, content).collect()}
    coded = {r.doc_id: r for r in pieces.code_documents(docs, content).collect()}
    for r in back.collect():
        assert coded[r.doc_id].ids == r.ids and coded[r.doc_id].restored
        assert r.ids == model.library.encode(texts[r.doc_id] or "")
        assert r.t == (texts[r.doc_id] or "") and counts[r.doc_id] == len(r.ids)
    assert token_counts.count_tokens(spark.createDataFrame([], DOCS), content).count() == 0


def test_a_word_is_encoded_once_whatever_signs_follow(model, monkeypatch):
    codec, seen = pieces.PieceCodec(model), []
    best = codec._best_pieces
    monkeypatch.setattr(codec, "_best_pieces", lambda word: seen.append(word) or best(word))
    for text in ("wording", "wording,", "wording;", "wording!?"):
        assert codec.encode(text) == model.library.encode(text)
    assert sum("wording" in word for word in seen) == 1


def test_texts_coded_together_look_up_a_word_once(model, monkeypatch):
    codec, seen = pieces.PieceCodec(model), []
    encode = codec._encode_word
    monkeypatch.setattr(codec, "_encode_word", lambda word: seen.append(word) or encode(word))
    texts = ["wording wording", "a wording", None, "", " wording  wording "] * 20
    ids = codec.encode_all(texts)
    assert ids.to_pylist() == [model.library.encode(t or "") for t in texts]
    assert codec.decode_all(ids) == [t or "" for t in texts]
    assert seen.count("▁wording") == 1 and len(seen) == len(set(seen))


def test_texts_coded_together_have_the_ids_of_the_library(model, monkeypatch):
    monkeypatch.setattr(pieces, "_TOGETHER", 2000)
    codec, texts = pieces.PieceCodec(model), [*_texts(), "▁a▁▁ b▁", "x\0y z"]
    parts = list(pieces._by_size(texts))
    assert [t for part in parts for t in texts[part]] == texts and len(parts) > 10
    for part in parts:
        ids = codec.encode_all(texts[part])
        assert ids.to_pylist() == [model.library.encode(t) for t in texts[part]]
        assert codec.decode_all(ids) == [t.replace("▁", " ") for t in texts[part]]
