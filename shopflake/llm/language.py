"""Language of whole texts by error-correcting output codes.

Every language gets a codeword of bits. One binary n-gram classifier per bit
tells the languages with a one from those with a zero, and a text gets the
language whose codeword fits all answers best: each disagreement costs its
logistic loss, so a sure classifier weighs more than an unsure one, and a few
wrong bits still lead to the right word. A text whose two best words lie close
together is flagged as ambiguous.

The classifiers are learned from n-gram counts of all given texts, summed by
Spark; only the counts, at most ``BUCKETS`` for each language, reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Label of texts without a letter.
UNDETERMINED = "und"
#: A text is ambiguous if its best language leads the next by less than this score.
AMBIGUOUS = 0.5
#: Neighbouring n-grams overlap, so ``n`` of them count as the root of ``n``, and as no more than
#: this: a long text in two languages stays ambiguous.
_EVIDENCE = 10
#: Random codes (for more than six languages) take this many bits per doubling of languages.
_BITS = 10
SCHEMA = "doc_id long, lang_pred string, score double, ambiguous boolean"


def grams(text: str) -> np.ndarray:
    """Bucket of each run of three UTF-8 bytes in the lower-case text."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    raw = raw.astype(np.uint32)
    mixed = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.uint16)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; rows differ in as many places as can be."""
    if languages < 2:
        return np.ones((languages, 0), np.int8)
    if languages <= 6:
        bits = [(1, *b) for b in itertools.product((1, -1), repeat=languages - 1)][1:]
        return np.array(bits, np.int8).T
    rng = np.random.default_rng(languages)
    width = int(_BITS * np.ceil(np.log2(languages)))
    tries = [rng.choice(np.array([-1, 1], np.int8), (languages, width)) for _ in range(50)]

    def distance(code: np.ndarray) -> int:
        same = code.astype(int) @ code.T
        return int((width - same[~np.eye(languages, dtype=bool)]).min())

    return max(tries, key=distance)


def count_grams(labelled: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, bucket, n)``: how often n-grams of a bucket occur in texts of a language."""
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.bincount(grams(text), minlength=0)
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))[:len(found)] += found
        for lang, n in counts.items():
            bucket = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(bucket)), pa.array(bucket, pa.int32()),
                                   pa.array(n[bucket])], schema=schema)

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return (rows.where("lang is not null and text is not null")
            .mapInArrow(run, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


class Model:
    """Weights of the binary classifiers and the codewords of ``languages``."""

    def __init__(self, counts: dict[str, np.ndarray]) -> None:
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages))
        rates = [(counts[k] + 0.5) / (counts[k].sum() + BUCKETS / 2) for k in self.languages]
        rates = np.array(rates).reshape(len(rates), BUCKETS)
        self.weights = np.zeros((BUCKETS, self.code.shape[1]), np.float32)
        for bit, ones in enumerate((self.code > 0).T):
            self.weights[:, bit] = np.log(rates[ones].mean(0)) - np.log(rates[~ones].mean(0))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language is almost as likely."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        found = grams(text)
        margins = self.weights[found].mean(0, dtype=np.float64)
        margins *= min(np.sqrt(len(found)), _EVIDENCE)
        loss = np.logaddexp(0, -self.code * margins).sum(1) / max(1, self.code.shape[1])
        score = np.exp(2 * (loss.min() - loss))
        score /= score.sum()
        best = int(np.argmin(loss))
        others = np.delete(score, best)
        ambiguous = len(others) > 0 and score[best] - others.max() < AMBIGUOUS
        return self.languages[best], float(score[best]), bool(ambiguous)


def learn(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Model:
    """Fit the classifiers to all rows with a text and a language."""
    counts: dict[str, np.ndarray] = {}
    for lang, part in count_grams(labelled, lang_col, text_col).toPandas().groupby("lang"):
        counts[lang] = np.zeros(BUCKETS)
        counts[lang][part["bucket"]] = part["n"]
    return Model(counts)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The language of each document: see ``SCHEMA``.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if no language was learned. Repeated rows are answered each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()),
                        ("score", pa.float64()), ("ambiguous", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t) for t in batch.column(1).to_pylist()]
            columns = zip(*found, strict=True) if found else [[], [], []]
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language at all, with all their columns.

    Where ``lang_col`` is null, it gets the language found. If no language was
    learned, nothing is rejected.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    columns, schema = docs.columns, docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if sent.value.languages:
                texts = batch.column(columns.index(text_col)).to_pylist()
                found = pa.array([sent.value.predict(t)[0] for t in texts], pa.string())
                if lang_col in columns:
                    at = columns.index(lang_col)
                    arrays = batch.columns
                    arrays[at] = pc.coalesce(arrays[at], found)
                    batch = pa.record_batch(arrays, names=columns)
                batch = batch.filter(pc.not_equal(found, UNDETERMINED))
            yield batch

    return docs.mapInArrow(run, schema)
