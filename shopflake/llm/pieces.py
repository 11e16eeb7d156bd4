"""SentencePiece encoding and decoding of whole texts by an automaton over the pieces.

An Aho-Corasick automaton runs over a word once and names, at every position,
the pieces that end there: the longest first, the others by output links. A
Viterbi pass keeps the best way to reach each position. For a unigram model the
best way has the highest sum of piece scores. A merge (BPE) model has no such
sum: there a piece may follow another only if merging the two side by side, by
rank, would leave both as they are. Exactly one way stays open then, and the ids
are those of the ``sentencepiece`` library.

Pieces never span a space inside, so words are encoded once and remembered. Where two
neighbouring characters of a word stand together in no piece, as a letter and a comma,
the word is cut, so that it is found again whatever signs are beside it. Each distinct word of
many texts is looked up once; Arrow puts its ids, and the bytes behind them, in their places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflake.llm.word_ids import Memo

_SPACE = "▁"
#: Spaces and the word behind them, as the pieces see them.
split_words = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+").findall
#: Parts of words and pairs of pieces that a worker remembers.
_WORDS = 600_000
_PAIRS = 300_000
#: Characters of texts that are coded together.
_TOGETHER = 6_000_000
#: Stands between words that are looked up together.
_CUT = "\0"


def read_model(folder: str | None, name: str) -> bytes:
    """Content of model file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class MergeRule:
    """Whether two pieces of a merge model can stand side by side.

    Each piece grows out of its characters by merges. What lies at its edge changes on the way,
    at certain ranks; two pieces can't be neighbours if, at some moment, what lies on both sides
    of their border would itself merge.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._edges = Memo(self._grow, len(scores) + 1)
        #: Whether the pieces of a pair can be neighbours.
        self.fits = Memo(self._compare, _PAIRS).__getitem__

    def _grow(self, piece: str) -> tuple[list, list]:
        """What lies at the left and right edge over time, each with the lowest score so far."""
        parts, level = list(piece), float("inf")
        left, right = [(level, parts[0])], [(level, parts[-1])]
        while len(parts) > 1:
            joined = [self._scores.get(a + b, float("-inf"))
                      for a, b in zip(parts, parts[1:], strict=False)]
            at = max(range(len(joined)), key=joined.__getitem__)
            if joined[at] == float("-inf"):
                return [], []
            level = min(level, joined[at])
            parts[at:at + 2] = ["".join(parts[at:at + 2])]
            if at == 0:
                left.append((level, parts[0]))
            if at == len(parts) - 1:
                right.append((level, parts[-1]))
        return left, right

    def can_form(self, piece: str) -> bool:
        return bool(self._edges[piece][0])

    def _compare(self, pair: tuple[str, str]) -> bool:
        first, second = pair
        before, after = self._edges[first][1], self._edges[second][0]
        i = j = 0
        while True:
            joined = self._scores.get(before[i][1] + after[j][1])
            next_before = before[i + 1][0] if i + 1 < len(before) else float("-inf")
            next_after = after[j + 1][0] if j + 1 < len(after) else float("-inf")
            if joined is not None and joined > next_before and joined >= next_after:
                return False
            if i + 1 == len(before) and j + 1 == len(after):
                return True
            if next_before >= next_after:
                i += 1
            else:
                j += 1


class PieceModel:
    """Pieces, scores and text rules of a ``sentencepiece`` model file, given as bytes."""

    def __init__(self, model: bytes, merges: bool = True) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        usual = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i)
                                        or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in usual}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.alphabet = {p for p in self.ids if len(p) == 1}
        self.texts = {i: p.replace(_SPACE, " ").encode() for p, i in self.ids.items()}
        self.texts |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.rule = MergeRule(self.scores) if merges else None
        if self.rule:
            self.usable = [p for p in self.ids if self.rule.can_form(p)]
        else:
            self.usable = list(self.ids)

    def words(self, text: str | None) -> list[str]:
        """``text`` normalised as the model wants it and cut before its spaces."""
        return split_words(self.library.normalize(text)) if text else []

    def spelled(self, character: str) -> list[int]:
        """Ids of a character without a piece: its UTF-8 bytes."""
        return [self.bytes[b] for b in character.encode("utf-8", "replace")]


class PieceCodec:
    """Turns texts into ids and back."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._pieces = ahocorasick.Automaton()
        for piece in model.usable:
            self._pieces.add_word(piece, (len(piece), piece, model.ids[piece], model.scores[piece]))
        self._pieces.make_automaton()
        self._together = {p[i:i + 2] for p in model.ids for i in range(len(p) - 1)}
        self._spelled = pa.array([model.texts.get(i, b"") for i in range(model.library.get_piece_size())],
                                 pa.binary())
        self._part = Memo(self._encode_part, _WORDS).__getitem__

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a word, put together from those of parts that no piece spans."""
        together, ids, start = self._together, [], 0
        letters = word.lstrip(_SPACE)
        if letters.isascii():  # most words, which need no search for places to cut
            if letters.isalpha():
                return self._part(word)
            if letters[:-1].isalpha() and word[-2:] not in together:
                return self._part(word[:-1]) + self._part(word[-1])
        for at in range(1, len(word)):
            if word[at - 1:at + 1] not in together:
                ids += self._part(word[start:at])
                start = at
        return ids + self._part(word[start:]) if start else self._part(word)

    def _encode_part(self, word: str) -> list[int]:
        if self._model.alphabet.issuperset(word):
            return self._best_pieces(word)
        ids = []
        for known, run in groupby(word, self._model.alphabet.__contains__):
            if known:
                ids += self._best_pieces("".join(run))
            else:
                ids += [b for character in run for b in self._model.spelled(character)]
        return ids

    def _best_pieces(self, word: str) -> list[int]:
        """Viterbi pass over the automaton's matches in ``word``."""
        # per position: the piece that ends there on the best way, its id and where it begins
        best: list[tuple | None] = [("", 0, 0)] + [None] * len(word)
        if self._model.rule:
            fits = self._model.rule.fits
            for end, (size, piece, number, _) in self._pieces.iter(word):
                start = end + 1 - size
                if best[end + 1] is None and (way := best[start]) and (
                        not start or fits((way[0], piece))):
                    best[end + 1] = piece, number, start
        else:
            total = [0.0] + [float("-inf")] * len(word)
            for end, (size, piece, number, score) in self._pieces.iter(word):
                start = end + 1 - size
                if total[start] + score > total[end + 1]:
                    total[end + 1], best[end + 1] = total[start] + score, (piece, number, start)
        ids, at = [], len(word)
        while at:
            _, number, at = best[at]
            ids.append(number)
        return ids[::-1]

    def encode(self, text: str | None) -> list[int]:
        return [i for word in self._model.words(text) for i in self._encode_word(word)]

    def _cut(self, text: str) -> str:
        """``text`` normalised, with a sign between its words."""
        text = self._model.library.normalize(text).replace(_SPACE, _CUT + _SPACE)
        return text.replace(_SPACE + _CUT, _SPACE)

    def encode_all(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text."""
        if any(_CUT in t for t in texts if t):
            return pa.array([self.encode(t) for t in texts], pa.list_(pa.int32()))
        words = pc.split_pattern(pa.array([self._cut(t) if t else "" for t in texts], pa.string()), _CUT)
        coded = words.flatten().dictionary_encode()
        known = [self._encode_word(w) if w else [] for w in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        ids = pa.array(known, pa.list_(pa.int32())).take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode_all(self, ids: pa.ListArray) -> list[str]:
        """The text behind each list of the model's ids; see ``decode``."""
        parts = pa.ListArray.from_arrays(ids.offsets, self._spelled.take(ids.values))
        return [t.decode("utf-8", "replace").removeprefix(" ")
                for t in pc.binary_join(parts, b"").to_numpy(zero_copy_only=False).tolist()]

    def decode(self, ids: list[int] | None) -> str | None:
        """The text behind ``ids``; the space that the model puts in front is taken off."""
        if ids is None:
            return None
        text = b"".join([self._model.texts.get(i, b"") for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _by_size(texts: list[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``_TOGETHER`` characters."""
    start = size = 0
    for at, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= _TOGETHER or at == len(texts):
            yield slice(start, at)
            start, size = at, 0


_MODELS: dict[int, object] = {}


def per_worker(spark: SparkSession, model: bytes, build: Callable[[PieceModel], object]
               ) -> Callable[[], object]:
    """Send a model file to the executors once; each worker process builds one object from it."""
    sent, key = spark.sparkContext.broadcast(model), hash((model, build.__qualname__))

    def get() -> object:
        if key not in _MODELS:
            _MODELS[key] = build(PieceModel(sent.value))
        return _MODELS[key]

    return get


def code_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, ids, restored`` for each row: its ids, and whether they decode to its text.

    A null or empty text has no ids and counts as restored; so does a text whose only loss is that
    the model reads its space sign as a space. Repeated rows are coded each.
    """
    codec = per_worker(docs.sparkSession, model, PieceCodec)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())),
                        ("restored", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec()
        for batch in batches:
            doc_ids, column = batch.columns
            texts = column.to_numpy(zero_copy_only=False).tolist()
            for part in _by_size(texts):
                ids = coder.encode_all(texts[part])
                same = [back == (t or "").replace(_SPACE, " ")
                        for back, t in zip(coder.decode_all(ids), texts[part], strict=True)]
                yield pa.record_batch([doc_ids[part], ids, pa.array(same, pa.bool_())], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
                       ).mapInArrow(run, "doc_id long, ids array<int>, restored boolean")


def encode_pieces(spark: SparkSession, model: bytes, text: Column) -> Column:
    """Ids of each text as ``array<int>``; a null or empty text has none."""
    codec = per_worker(spark, model, PieceCodec)

    def run(column: pa.Array) -> pa.Array:
        texts, encode = column.to_pylist(), codec().encode_all
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())),
                                 *(encode(texts[part]) for part in _by_size(texts))])

    return F.arrow_udf(run, "array<int>")(text)


def decode_pieces(spark: SparkSession, model: bytes, ids: Column) -> Column:
    """The text of each array of ids; null stays null and unknown ids are left out."""
    codec = per_worker(spark, model, PieceCodec)

    def run(rows: pa.Array) -> pa.Array:
        decode = codec().decode
        return pa.array([decode(r) for r in rows.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(ids)
