"""Token ids of whole texts from a file of the ``tokenizers`` library.

Running the library's whole pipeline over every text costs far more than the
text's distinct words do. Where a tokenizer drops white space, the ids of a
text are the ids of its words in a row, so each worker encodes a word once and
looks it up afterwards; most texts can be put in lower case as a whole before. Tokenizers that treat white space in another way encode
whole texts.

Texts that are encoded together share their words: each distinct one is looked up once, and
Arrow puts the ids in their places.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Letters that need no Unicode normalisation and whose lower case is one character for one,
#: and the words of only such letters, ASCII digits and signs.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"[!-~{_LETTERS}]+")
_PLAIN_TEXT = re.compile(f"[ -~{_LETTERS}]+")
_LONG = 64
#: A comma or full stop between a letter or digit and a space. No other sign belongs to it.
_COMMA, _STOP = (re.compile(rf"{s}(?<=[^\W_]{s})(?= )").sub for s in (",", r"\."))
#: Characters of texts whose words are looked up together.
_TOGETHER = 8_000_000


def read_tokenizer(folder: str | None, name: str) -> str:
    """JSON text of tokenizer ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Memo(dict):
    """A bounded cache of ``compute(key)``; when it is full, keys that weren't used lately go."""

    def __init__(self, compute: Callable, limit: int) -> None:
        super().__init__()
        self._compute, self._limit, self._older = compute, -(-limit // 2), {}

    def __missing__(self, key: str):
        value = self._older.pop(key, None)
        if value is None:
            value = self._compute(key)
        if len(key) <= _LONG:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, spec: str, words: int = 400_000) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(spec)
        fields = json.loads(spec)
        self._by_word = self._drops_space(fields)
        if self._by_word:
            self._model = self._tokenizer.model
            split = fields["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            for group, plain in ((r"\p{L}", _LETTERS), (r"\p{N}", "0-9")):
                split = split.replace(group, plain)
            self._split = re.compile(split).findall
            self._special = [t["content"] for t in fields["added_tokens"]]
            bytes_of = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self._alphabet = {c: bytes_of.pre_tokenize_str(chr(c))[0][0]
                              for c in range(128, 256) if _PLAIN.fullmatch(chr(c))}
            self._bytes = [i.to_bytes(4, "little")
                           for i in range(self._tokenizer.get_vocab_size())]
            self._word = Memo(self._encode_word, words // 6).__getitem__
            self._lower_word = Memo(self._encode_lower, words).__getitem__
            self._signs_apart = self._split("a, 1, a. 1.") == ["a", ",", "1", ",", "a", ".", "1", "."]

    @staticmethod
    def _drops_space(fields: dict) -> bool:
        """Whether white space only separates words and the steps are the ones known here."""
        normal = (fields.get("normalizer") or {}).get("normalizers", [])
        steps = (fields.get("pre_tokenizer") or {}).get("pretokenizers", [])
        return (
            [n["type"] for n in normal] == ["NFC", "Replace", "Lowercase"]
            and normal[1]["pattern"] == {"Regex": r"\s+"} and normal[1]["content"] == " "
            and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
            and not any(t["content"].isalpha() or t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]
                        for t in fields["added_tokens"])
            and not fields.get("post_processor") and not fields.get("truncation"))

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word, put together from those of its lower-case parts."""
        if word.isalpha() and (word.isascii() or _PLAIN.fullmatch(word)):
            return self._lower_word(word.lower())
        if not word:
            return b""
        if (not _PLAIN.fullmatch(word) or any(s in word for s in self._special)):
            return self._encode_whole(word)
        return self._lower_word(word.lower())

    def _encode_lower(self, word: str) -> bytes:
        """Ids of a word of plain lower-case letters, digits and signs, without special tokens."""
        if word.isalpha():
            tokens = self._model.tokenize(word if word.isascii() else word.translate(self._alphabet))
            return b"".join([self._bytes[t.id] for t in tokens])
        parts = self._split(word)
        return b"".join(map(self._lower_word, parts)) if parts != [word] else self._encode_whole(word)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids,
                        "<u4").tobytes()

    def _spaced(self, text: str) -> tuple[str, bool]:
        """``text`` with spaces only, and in lower case if all of it is plain."""
        for space in "\t\n\v\f\r":
            if space in text:
                text = text.replace(space, " ")
        plain = bool(_PLAIN_TEXT.fullmatch(text)) and not any(s in text for s in self._special)
        return text.lower() if plain else text, plain

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self._by_word:
            return self._encode_whole(text)
        text, plain = self._spaced(text)
        return b"".join(map(self._lower_word if plain else self._word, text.split(" ")))

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if not self._by_word:
            yield from map(self.encode, texts)
            return
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= _TOGETHER:
                yield from self._encode_together(held)
                held, size = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        spaced, plain = [], []
        for text in texts:
            text, lower = self._spaced(text)
            if lower and self._signs_apart:
                text = _STOP(" .", _COMMA(" ,", text))
            plain.append(lower)
            spaced.append(text if lower else "")
        words = pc.split_pattern(pa.array(spaced, pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        known = map(self._lower_word, coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(list(known), pa.binary()).take(coded.indices)
        found = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")
        return [i if lower else self.encode(text) for i, lower, text in zip(
            found.to_numpy(zero_copy_only=False).tolist(), plain, texts, strict=True)]


_ENCODERS: dict[int, TextEncoder] = {}


def shared_encoder(spark: SparkSession, spec: str) -> Callable[[], TextEncoder]:
    """Send ``spec`` to the executors once; each worker process builds one encoder from it."""
    sent = spark.sparkContext.broadcast(spec)
    key = hash(spec)

    def get() -> TextEncoder:
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = TextEncoder(sent.value)
        return _ENCODERS[key]

    return get
