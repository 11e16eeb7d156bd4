"""Number of tokens of each text, counted on a trie of its words.

How a word is best cut into pieces up to some letter depends on nothing that
follows, so words that begin alike share that work. The distinct words of many
texts form a trie, which is walked depth first, that is, in sorted order. Only
the path to the current word is held: for each prefix the forward score, the last
piece of the best cut and the number of tokens. A word costs only the letters by
which it differs from the one before, and its count is read off at its end.

Counts equal the lengths of the ids that ``pieces`` gives, and so those of the
``sentencepiece`` library.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflake.llm.pieces import PieceModel, per_worker

#: Words whose count a worker remembers, and texts whose words form one trie.
WORDS = 600_000
TEXTS = 2000


class WordTrie:
    """Counts the tokens of words and texts."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._known = model, {}
        self._scores = {p: model.scores[p] for p in model.usable}
        self._longest = max(map(len, self._scores), default=0)

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct word."""
        found, before = {}, ""
        path = [(0.0, "", 0)]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for at in range(shared + 1, len(word) + 1):
                path.append(self._forward(word, at, path))
            found[word], before = path[-1][2], word
        return found

    def count(self, texts: list[str | None]) -> list[int]:
        counts = []
        for at in range(0, len(texts), TEXTS):
            cut = [self._model.words(t) for t in texts[at:at + TEXTS]]
            words = set().union(*cut)
            if len(self._known) > WORDS:
                self._known = {}
            self._known |= self.count_words(words - self._known.keys())
            counts += [sum(map(self._known.__getitem__, c)) for c in cut]
        return counts

    def _forward(self, word: str, at: int, path: list[tuple]) -> tuple[float, str, int]:
        """The best cut of ``word[:at]``; ``path`` has those of its prefixes."""
        rule, best = self._model.rule, None
        for start in range(at - 1, max(0, at - self._longest) - 1, -1):
            piece = word[start:at]
            score = self._scores.get(piece)
            if score is None:
                continue
            total, before, tokens = path[start]
            if before and rule and not rule.fits((before, piece)):
                continue
            if best is None or total + score > best[0]:
                best = (total + score, piece, tokens + 1)
            if rule:
                break
        if best is None:  # a character without a piece is spelled in bytes
            total, _, tokens = path[at - 1]
            best = (total, "", tokens + len(self._model.spelled(word[at - 1])))
        return best


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` for each row of ``docs``; ``model`` is a model file's content.

    A null or empty text has no tokens, repeated rows are counted each, and an empty
    table gives an empty result.
    """
    trie = per_worker(docs.sparkSession, model, WordTrie)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = trie().count
        for batch in batches:
            found = pa.array(count(batch.column(1).to_pylist()), pa.int64())
            yield pa.record_batch([batch.column(0), found], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, n_tokens long")
