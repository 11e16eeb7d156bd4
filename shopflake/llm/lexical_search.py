"""Ranked word search: the best documents of each query, by an index of bit-sliced signatures.

**Terms** are runs of ASCII letters, ASCII digits and all other non-ASCII characters; only A-Z
count as a-z. With ``N`` documents that hold a term and ``L`` terms in all of them, a document of
``n`` terms gets ``m = 50 + (50 * n * N) div L``. A term in ``df`` documents weighs
``w = floor(1000 * ln((2N + 2) / (2 df + 1)))``, and a document that holds it ``tf`` times gains
``w * (10^9 tf div (1000 tf + 20 m))``.

**Index.** Documents of similar size form blocks. A block is a matrix of bits, one column per
document and one row per slot. Each term sets a few slots of its document, anew for every power of
two that its count reaches. To look a term up, the rows of its slots are combined: the result marks
every document that holds the term so often, and a few that don't.

**Search.** The marks give each document a greatest possible score. Only documents that may reach
the worst score kept so far are scored exactly, from the term counts stored beside the matrix.
Some blocks are searched first, which gives the others a bound to start from. Nothing else is left
out, so the result is that of scoring all documents.

Terms are told apart by 64-bit hashes. Documents without an id or without terms take no part, and
neither do queries without terms; queries that share an id are one. Repeated rows rank each on
their own. Equal scores go to the smaller id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopflake.llm.frames import saved
from shopflake.session import python_batches

#: Documents of a block, slots per entry, and slots that an entry sets.
BLOCK, SLOTS_PER_ENTRY, PROBES = 256, 12, 4
#: Entries of a block, about: long documents form blocks of fewer, but at least 8.
BLOCK_ENTRIES = 1 << 18
#: Bytes of the index that a task reads, and hands to its Python worker, at once.
INDEX_BYTES = 4 << 20
#: Counts from which on a term has an entry more.
LEVELS = (1, 2, 4, 8, 16, 32)
#: Query terms, with repeats between queries, that are looked up in one go.
TERMS_AT_ONCE = 20_000
#: Blocks searched first, about.
FIRST_BLOCKS = 32
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))
_INDEX = ("documents long, terms long, ids array<long>, sizes binary, slots int, marks binary, "
          "ends binary, hashes binary, counts binary")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_KEPT).split()


def _slots(hashes: np.ndarray, level: int, slots: int) -> np.ndarray:
    """The rows of a matrix that the terms set at ``level``: one column per probe."""
    first = (hashes ^ np.uint64(level << 40)) * _MIX
    step = (first >> np.uint64(40)) | np.uint64(1)
    probes = (first >> np.uint64(8))[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (probes & np.uint64(slots - 1)).astype(np.int64)


def _block(docs: list[tuple[int, int, np.ndarray, np.ndarray, int]]) -> tuple:
    """One row of the index for documents ``(id, size, hashes, counts, entries)``."""
    slots = 1 << max(6, (SLOTS_PER_ENTRY * docs[0][4] - 1).bit_length())
    marks = np.zeros((slots, -(-len(docs) // 8)), np.uint8)
    for column, (_, _, hashes, counts, _) in enumerate(docs):
        for level, least in enumerate(LEVELS):
            held = hashes[counts >= least]
            if not len(held):
                break
            marks[_slots(held, level, slots), column >> 3] |= np.uint8(128 >> (column & 7))
    sizes = np.array([d[1] for d in docs])
    return (len(docs), int(sizes.sum()), [d[0] for d in docs], sizes.tobytes(), slots, marks.tobytes(),
            np.cumsum([len(d[2]) for d in docs]).tobytes(), b"".join(d[2].tobytes() for d in docs),
            b"".join(d[3].tobytes() for d in docs))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all documents, one row per block. Save it before searching it."""
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), *[pa.binary()] * 4]
    names = [column.split()[0] for column in _INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * BLOCK):
                held = []
                part = batch.slice(at, 4 * BLOCK)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    terms = terms_of(text.as_py())
                    if not terms:
                        continue
                    seen = Counter(terms)
                    hashes = np.fromiter(map(xxh3_64_intdigest, seen), np.uint64, len(seen))
                    counts = np.fromiter(seen.values(), np.uint32, len(seen))
                    entries = sum(int(np.count_nonzero(counts >= least)) for least in LEVELS)
                    held.append((doc_id, len(terms), hashes, counts, entries))
                held.sort(key=lambda d: -d[4])
                while held:
                    most = min(BLOCK, max(8, BLOCK_ENTRIES // held[0][4]), len(held))
                    end = next((k for k, d in enumerate(held[:most]) if 2 * d[4] < held[0][4] and k >= 8), most)
                    row, held = _block(held[:end]), held[end:]
                    yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, _INDEX)


def _document_counts(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """In how many documents each of the ``wanted`` hashes (ascending) occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for held in batch.column(0):
                hashes = np.frombuffer(held.as_py(), np.uint64)
                at = np.minimum(wanted.searchsorted(hashes), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["term", "df"])

    found = index.select("hashes").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df"))
    return dict(found.collect())  # no more than the wanted terms


class Searcher:
    """Searches blocks for some queries and keeps the ``k`` best documents of each."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, terms: np.ndarray, starts: np.ndarray,
                 floors: np.ndarray, k: int, documents: int, length: int) -> None:
        """Query ``q`` has the ``terms``, places in ``hashes``, from ``starts[q]`` on."""
        self._hashes, self._weights, self._terms, self._starts = hashes, weights, terms, starts
        self._floors, self._documents, self._length = floors.copy(), documents, length
        self.scores = np.zeros((len(starts), k), np.int64)
        self.ids = np.full((len(starts), k), np.iinfo(np.int64).max)

    def _sums(self, gains: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Per query and document, the sum of ``gains`` over the query's terms; ``rows`` has their places."""
        place = np.full(len(self._hashes), -1)
        place[rows] = np.arange(len(rows))
        at = place[self._terms]
        query = np.repeat(np.arange(len(self._starts)), np.diff(self._starts, append=len(self._terms)))[at >= 0]
        sums = np.zeros((len(self._starts), gains.shape[1]), np.int64)
        if len(query):
            first = np.flatnonzero(np.diff(query, prepend=-1))
            sums[query[first]] = np.add.reduceat(gains[at[at >= 0]], first, axis=0)
        return sums

    def _marked(self, marks: np.ndarray, terms: np.ndarray, level: int) -> np.ndarray:
        """The documents, as bits, that may hold each of the ``terms`` as often as ``level`` says."""
        return np.bitwise_and.reduce(marks[_slots(self._hashes[terms], level, len(marks))], axis=1)

    def _bounds(self, marks: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The greatest score that each document may have for each query."""
        there = self._marked(marks, np.arange(len(self._hashes)), 0)
        held = np.flatnonzero(there.any(1))
        there, rows = there[held], np.arange(len(held))
        reached = np.unpackbits(there, axis=1, count=len(sizes))
        for level in range(1, len(LEVELS)):
            there = there & self._marked(marks, held[rows], level)
            some = there.any(1)
            there, rows = there[some], rows[some]
            if not len(rows):
                break
            reached[rows] += np.unpackbits(there, axis=1, count=len(sizes))
        most = [np.zeros_like(sizes), *[np.minimum(sizes, least - 1) for least in LEVELS[1:]], sizes]
        gains = np.stack([10**9 * tf // (1000 * tf + 20 * lengths) for tf in most])
        return self._sums(gains[reached, np.arange(len(sizes))] * self._weights[held, None], held)

    def _exact(self, docs: np.ndarray, lengths: np.ndarray, ends: np.ndarray, hashes: np.ndarray,
               counts: np.ndarray) -> np.ndarray:
        """The score of each query and each of ``docs``."""
        begins = np.concatenate([[0], ends])
        sizes = ends[docs] - begins[docs]
        at = np.repeat(begins[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        column = np.repeat(np.arange(len(docs)), sizes)
        term = np.minimum(self._hashes.searchsorted(hashes[at]), len(self._hashes) - 1)
        hit = self._hashes[term] == hashes[at]
        term, column, tf = term[hit], column[hit], counts[at[hit]].astype(np.int64)
        rows, place = np.unique(term, return_inverse=True)
        gains = np.zeros((len(rows), len(docs)), np.int64)
        gains[place, column] = self._weights[term] * (10**9 * tf // (1000 * tf + 20 * lengths[docs][column]))
        return self._sums(gains, rows)

    def add(self, block: dict) -> None:
        ids, sizes = np.array(block["ids"]), np.frombuffer(block["sizes"], np.int64)
        marks = np.frombuffer(block["marks"], np.uint8).reshape(block["slots"], -1)
        lengths = 50 + 50 * sizes * self._documents // self._length
        bounds = self._bounds(marks, sizes, lengths)
        docs = np.flatnonzero((bounds >= self._floors[:, None]).any(0))
        if not len(docs):
            return
        exact = self._exact(docs, lengths, *(np.frombuffer(block[c], t) for c, t in (
            ("ends", np.int64), ("hashes", np.uint64), ("counts", np.uint32))))
        for query in np.flatnonzero((exact >= self._floors[:, None]).any(1)):
            good = exact[query] >= self._floors[query]
            scores = np.concatenate([self.scores[query], exact[query][good]])
            names = np.concatenate([self.ids[query], ids[docs[good]]])
            best = np.lexsort((names, -scores))[:self.scores.shape[1]]
            self.scores[query], self.ids[query] = scores[best], names[best]
            self._floors[query] = max(self._floors[query], scores[best[-1]])

    def found(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores)
        return pa.record_batch([pa.array(query), pa.array(self.ids[query, place]),
                                pa.array(self.scores[query, place])], ["query", "doc_id", "score"])


def _search(index: DataFrame, k: int, **query) -> DataFrame:
    """``query, doc_id, score``: the best documents of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(k=k, **query)
        for batch in batches:
            for at in range(batch.num_rows):
                searcher.add(batch.slice(at, 1).to_pylist()[0])
        yield searcher.found()

    return index.mapInArrow(run, "query long, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_terms(queries: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item_id, term``: the distinct hashed terms of each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [set(terms_of(t)) for t in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            hashes = np.array([xxh3_64_intdigest(t) for some in terms for t in some], np.uint64)
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(hashes.view(np.int64))],
                                  ["item_id", "term"])

    kind = queries.schema[item_col].dataType.simpleString()
    return queries.where(F.col(item_col).isNotNull()).select(item_col, text_col).mapInArrow(
        run, f"item_id {kind}, term long").distinct()


def _search_some(index: DataFrame, terms: DataFrame, k: int, documents: int, length: int,
                 blocks: int) -> DataFrame:
    """Search for the few queries whose ``terms`` fit into one table."""
    rows = sorted(terms.collect(), key=lambda r: str(r.item_id))  # about TERMS_AT_ONCE at most
    items = {item: number for number, item in enumerate(dict.fromkeys(r.item_id for r in rows))}
    hashes, places = np.unique(np.array([r.term for r in rows], np.int64).view(np.uint64), return_inverse=True)
    counts = _document_counts(index, hashes)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(hashes))])
    starts = np.flatnonzero(np.diff([items[r.item_id] for r in rows], prepend=-1))
    query = {"k": k, "hashes": hashes, "weights": weights, "terms": places, "starts": starts,
             "documents": documents, "length": length}
    floors = np.ones(len(items), np.int64)
    if blocks > 2 * FIRST_BLOCKS:
        first = _best(_search(index.sample(FIRST_BLOCKS / blocks, 1), floors=floors, **query), k)
        for r in first.where(F.col("rank") == k).collect():  # one row per query
            floors[r["query"]] = r["score"]
    names = index.sparkSession.createDataFrame(
        [(number, item) for item, number in items.items()],
        f"query long, item_id {terms.schema['item_id'].dataType.simpleString()}")
    best = saved(_best(_search(index, floors=floors, **query), k), "best-documents")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query with a score above 0."""
    # blocks are large rows, so the writer has to look at its size before the usual hundred rows
    index = saved(build_index(docs, id_col, text_col), "signatures",
                  **{"parquet.block.size": INDEX_BYTES, "parquet.page.size.row.check.min": 1})
    terms = saved(_query_terms(queries, item_col, item_text_col), "query-terms")
    documents, length, blocks = index.agg(F.sum("documents"), F.sum("terms"), F.count(F.lit(1))).first()
    parts = -(-terms.count() // TERMS_AT_ONCE)
    if not blocks or not parts:
        return terms.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    found = None
    for part in range(parts):
        some = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        if parts > 1 and some.isEmpty():
            continue
        with python_batches(index.sparkSession, INDEX_BYTES):
            best = _search_some(index, some, k, documents, length, blocks)
        found = best if found is None else found.unionByName(best)
    return found
