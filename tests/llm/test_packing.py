from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopflake.llm.packing import pack_documents
from shopflake.llm.word_ids import TextEncoder, read_tokenizer
from samples import DOCS, ODD_TEXTS, documents

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))


def _ids(library, text, end):
    ids = library.encode(text or "", add_special_tokens=False).ids + [end]
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [NAME, "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_library(name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = TextEncoder(read_tokenizer(None, name), words=3)
    for text in ODD_TEXTS:
        assert encoder.encode(text) + b"\1\0\0\0" == _ids(library, text, 1), text


def test_every_id_lies_in_one_piece_of_a_full_sequence(spark, library):
    docs, texts = documents(spark)
    pieces = pack_documents(docs.repartition(3), read_tokenizer(None, NAME), end_id=1,
                            stock=30_000, step_tokens=8192).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        ids, at = _ids(library, texts[doc_id], 1), 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) // 4
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * at])
        assert at == len(ids) // 4
    steps = defaultdict(set)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at == own[0].context and at & (at - 1) == 0 and at <= 2048
        steps[own[0].step_id].add(own[0].sequence_id)
        assert len({(p.context, p.step_id) for p in own}) == 1
    context = {p.step_id: p.context for p in pieces}
    assert all(len(s) * context[k] <= 8192 for k, s in steps.items())


def test_only_the_last_step_group_of_each_size_is_short(spark):
    docs, _ = documents(spark)
    pieces = pack_documents(docs.repartition(16), read_tokenizer(None, NAME), end_id=1,
                            step_tokens=8192).collect()
    groups = defaultdict(lambda: defaultdict(set))
    for p in pieces:
        groups[p.context][p.step_id].add(p.sequence_id)
    assert len(groups[1024]) > 1
    for context, steps in groups.items():
        *full, last = [len(steps[s]) for s in sorted(steps)]
        assert all(n == 8192 // context for n in full) and last <= 8192 // context


def test_null_ids_and_an_empty_table(spark):
    spec = read_tokenizer(None, NAME)
    one = pack_documents(spark.createDataFrame([("k", None, None, 1)], DOCS), spec, 1).collect()
    assert [(p.doc_id, p.length, p.doc_tokens) for p in one] == [(None, 1, 1)]
    assert pack_documents(spark.createDataFrame([], DOCS), spec, 1).count() == 0
