"""Licence texts inside documents, by Dice coefficient over word bigrams.

Case, punctuation and line breaks don't count. Every template is compared with
windows of its own length anywhere in a document, so a notice is found in the
middle of a long text. With ``a`` and ``b`` bigrams on either side and ``s`` in
common the coefficient is ``2 s / (a + b)``; a template is therefore left out at
once if the document is too short to reach the threshold with it, or holds too
few of its bigrams. Where windows of several templates overlap, the closest match
stays: the one with the most bigrams in common, less those that differ. A licence
with a few changed words thus wins over a shorter one that it contains unchanged; of
equally close ones the higher coefficient, the longer window, the earlier one, then the
name decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopflake.llm.license_templates import RESERVED, TEMPLATES

THRESHOLD = 0.8
#: Words between a copyright line that reserves all rights and the licence that grants some.
RESERVED_WORDS = 60
SCHEMA = "doc_id long, license string, score double, first_word long, n_words long"
_OTHER = re.compile(rb"[^a-z0-9\x80-\xff]+")
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def bigrams(text: str | None) -> np.ndarray:
    """Hashes of all pairs of neighbouring words, in order."""
    words = _OTHER.sub(b" ", (text or "").encode("utf-8", "replace").lower()).split()
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return (hashed[:-1] * _PRIME) ^ hashed[1:]


def _without_reserved(found: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """``found``, in order, without rights reserved in a copyright line above another licence."""
    kept, licence = [], None
    for name, score, start, words in reversed(found):
        if name != RESERVED:
            licence = start
        elif licence is not None and licence - start <= RESERVED_WORDS:
            licence = start
            continue
        kept.append((name, score, start, words))
    return kept[::-1]


class Scanner:
    """Finds the licences of ``templates``, pairs of name and text."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        self._threshold = threshold
        self._templates = [(name, grams) for name, text in templates
                           if len(grams := bigrams(text))]
        self._any = np.unique(np.concatenate([g for _, g in self._templates] or [bigrams("")]))
        self._has = np.array([np.isin(self._any, g) for _, g in self._templates])

    def _windows(self, grams: np.ndarray, template: np.ndarray, places: np.ndarray
                 ) -> Iterator[tuple[float, int, int]]:
        """``(score, start, bigrams)`` of windows that reach the threshold, best first; none overlap.

        ``places`` are those of the template's bigrams in ``grams``. A bigram counts in a window as often
        as the template has it. So with ``c`` copies in the template, a place counts in the windows
        that hold it, but not the place ``c`` copies before it.
        """
        size = min(len(template), len(grams))
        places = places[np.argsort(grams[places], kind="stable")]
        kinds, first, copies = np.unique(grams[places], return_index=True, return_counts=True)
        own, allowed = np.unique(template, return_counts=True)
        earlier = np.arange(len(places)) - np.repeat(allowed[own.searchsorted(kinds)], copies)
        before = np.where(earlier >= np.repeat(first, copies), places[earlier], -1)
        opens = np.maximum(np.maximum(places - size, before) + 1, 0)
        length = len(grams) + 1
        shared = (np.bincount(opens, minlength=length) - np.bincount(places + 1, minlength=length)).cumsum()
        scores = 2 * shared[:length - size] / (size + len(template))
        found = np.flatnonzero(scores >= self._threshold)
        free = np.ones(length, bool)
        for start in found[np.argsort(-scores[found], kind="stable")].tolist():
            if free[start]:
                yield float(scores[start]), start, size
                free[max(0, start - size):start + size] = False

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """``(license, score, first word, words)`` for each licence in ``text``, in order."""
        grams = bigrams(text)
        if not len(grams) or not len(self._any):
            return []
        at = np.minimum(self._any.searchsorted(grams), len(self._any) - 1)
        places = np.flatnonzero(self._any[at] == grams)
        has = self._has[:, at[places]]
        found = []
        for (name, template), own, seen in zip(self._templates, has, has.sum(axis=1), strict=True):
            least = self._threshold * len(template) / (2 - self._threshold)
            if min(len(grams), seen) >= least:
                for score, start, size in self._windows(grams, template, places[own]):
                    closeness = (2 * score - 1) * (size + len(template)) / 2
                    found.append((closeness, score, size, start, name))
        kept: list[tuple[str, float, int, int]] = []
        for _, score, size, start, name in sorted(
                found, key=lambda f: (-f[0], -f[1], -f[2], f[3], f[4])):
            if all(start > s + n - 1 or start + size < s for _, _, s, n in kept):
                kept.append((name, score, start, size + 1))
        return _without_reserved(sorted(kept, key=lambda k: k[2]))


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
                  threshold: float = THRESHOLD, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per licence found in a document: see ``SCHEMA``.

    ``first_word`` counts the document's words from 0. Null and empty texts hold no
    licence; repeated rows are scanned each; an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("score", pa.float64()),
                        ("first_word", pa.int64()), ("n_words", pa.int64())])
    templates = list(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(templates, threshold).scan
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(
                *(c.to_pylist() for c in batch.columns), strict=True) for found in scan(text)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                  schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)
