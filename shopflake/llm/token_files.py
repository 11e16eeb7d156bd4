"""Token ids of documents in compressed files, in ascending order of document.

A file is a Parquet table of shards. Each shard holds the ids of about
``SHARD_TOKENS`` tokens of neighbouring documents, compressed by Re-Pair: the
most frequent pairs of neighbouring symbols become new symbols, again and again,
until no pair is frequent. A shard stores

* ``rules``: the two symbols behind each new one, numbered from ``first_rule`` on,
* ``lengths``: how many ids each new symbol stands for,
* ``symbols``: what is left of the ids; no symbol spans two documents,
* ``doc_ids``, ``doc_symbols``, ``doc_tokens``: its documents in order, each with its
  number of symbols and of ids,
* ``part``, ``tokens_before``: the shard's place, and the ids before it in that part.

So one document, or any range of ids, can be read without expanding the rest of
its shard. Symbols take two bytes as long as they fit.

A null text counts as empty and is stored as its end id alone. Documents without
an id come first; repeated rows are stored each. An empty table gives no
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflake.llm.word_ids import shared_encoder

SHARD_TOKENS = 1 << 20
#: A pair gets a rule if that replaces it at least so often.
MIN_USES = 6
#: Compression ends when a pass removes less than this share of the symbols.
MIN_GAIN = 0.01

SHARDS = ("part int, shard int, tokens_before long, n_tokens long, first_rule int, "
          "doc_ids array<long>, doc_symbols array<int>, doc_tokens array<int>, "
          "rules binary, lengths binary, symbols binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _chosen(seen: np.ndarray) -> np.ndarray:
    """Places of pairs that no neighbouring pair beats in frequency; none of them overlap.

    ``seen`` is changed. Of equally frequent neighbours, those at even places win.
    """
    seen *= 2
    seen[::2] += 1
    pick = seen >= 2 * MIN_USES
    above = seen[1:] > seen[:-1]
    pick[1:] &= above
    pick[:-1] &= ~above
    return np.flatnonzero(pick)


def _maybe_often(pairs: np.ndarray) -> np.ndarray:
    """Places of all pairs that occur ``MIN_USES`` times, and of few others: those that share a
    hash with more. Rare pairs are most of the kinds, and telling them apart is slow."""
    slots = (pairs * pairs.dtype.type(0x9E3779B1) >> pairs.dtype.type(8 * pairs.itemsize - 20)).astype(np.int32)
    return np.flatnonzero((np.bincount(slots, minlength=1 << 20) >= MIN_USES)[slots])


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: ``(rules, symbols, ends)`` for ``ids``; ``ends`` marks each document's last id."""
    room = (1 << 16) - first_rule
    room = room if room >= 1 << 12 else 1 << 16
    symbols, ends, rules = ids.astype(np.uint32), ends.copy(), [np.empty((0, 2), np.uint32)]
    count = 0
    while len(symbols) > 1 and count < room:
        if room < 1 << 16:
            pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        else:
            pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        often = _maybe_often(pairs)
        coded = pa.array(pairs[often]).dictionary_encode()
        kinds = len(coded.dictionary)
        code, seen = np.zeros(len(pairs), np.int32), np.zeros(len(pairs), np.int32)
        code[often] = coded.indices.to_numpy()
        seen[often] = np.bincount(code[often], minlength=kinds)[code[often]]
        seen[ends[:-1]] = 0
        pick = _chosen(seen)
        uses = np.bincount(code[pick], minlength=kinds)
        found = np.flatnonzero(uses >= MIN_USES)
        found = found[np.argsort(-uses[found], kind="stable")][:room - count]
        if uses[found].sum() < max(1, MIN_GAIN * len(symbols)):
            break
        number = np.zeros(kinds, np.uint32)
        number[found] = first_rule + count + np.arange(len(found))
        example = np.empty(kinds, np.int64)
        example[code[pick]] = pick
        rules.append(np.stack([symbols[example[found]], symbols[example[found] + 1]], 1))
        count += len(found)
        names = number[code[pick]]
        at = pick[names > 0]
        symbols[at], ends[at] = names[names > 0], ends[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, ends = symbols[stay], ends[stay]
    return np.concatenate(rules), symbols, ends


def _shard(part: int, number: int, before: int, docs: list[tuple[int | None, bytes]]) -> dict:
    sizes = np.array([len(ids) // 4 for _, ids in docs])
    ids = np.frombuffer(b"".join(ids for _, ids in docs), "<u4")
    ends = np.zeros(len(ids), bool)
    ends[np.cumsum(sizes) - 1] = True
    first = int(ids.max()) + 1
    rules, symbols, ends = compress(ids, ends, first)
    lengths = np.ones(first + len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist(), first):
        lengths[k] = lengths.item(left) + lengths.item(right)
    kind = "<u2" if first + len(rules) <= 1 << 16 else "<u4"
    return {
        "part": part, "shard": number, "tokens_before": before, "n_tokens": len(ids),
        "first_rule": first, "doc_ids": [d for d, _ in docs],
        "doc_symbols": np.diff(np.flatnonzero(ends), prepend=-1).tolist(),
        "doc_tokens": sizes.tolist(), "rules": rules.astype(kind).tobytes(),
        "lengths": lengths[first:].astype("<u4").tobytes(),
        "symbols": symbols.astype(kind).tobytes()}


class Shard:
    """Reads documents and ranges of ids from one row of a token file."""

    def __init__(self, row: dict) -> None:
        self._first = row["first_rule"]
        kind = "<u2" if self._first + len(row["lengths"]) // 4 <= 1 << 16 else "<u4"
        self._rules = np.frombuffer(row["rules"], kind).reshape(-1, 2).tolist()
        self._lengths = np.frombuffer(row["lengths"], "<u4")
        self._symbols = np.frombuffer(row["symbols"], kind)
        self._doc_ends = np.cumsum([0, *row["doc_symbols"]])

    @cached_property
    def _expanded(self) -> pa.Array:
        """The ids behind each symbol. A rule only uses symbols before its own."""
        ids = [i.to_bytes(4, "little") for i in range(self._first)]
        for left, right in self._rules:
            ids.append(ids[left] + ids[right])
        return pa.array(ids, pa.large_binary())

    def _ids(self, stops: np.ndarray) -> pa.Array:
        """Ids between every two of the ``stops``, which count symbols."""
        ids = self._expanded.take(pa.array(self._symbols[stops[0]:stops[-1]]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(stops - stops[0], pa.int32()), ids),
                              pa.scalar(b"", pa.large_binary()))

    def documents(self) -> pa.Array:
        """Ids of all the shard's documents, little-endian unsigned 32-bit."""
        return self._ids(self._doc_ends)

    def document(self, k: int) -> bytes:
        """Ids of the shard's document number ``k``."""
        return self._ids(self._doc_ends[k:k + 2])[0].as_py()

    def ids(self, start: int, stop: int) -> bytes:
        """Ids ``start`` to ``stop`` of the shard; only the symbols that cover them are expanded."""
        sizes = np.ones(len(self._symbols), np.int64)
        new = self._symbols >= self._first
        sizes[new] = self._lengths[self._symbols[new] - self._first]
        ends = np.cumsum(sizes)
        low = int(np.searchsorted(ends, start, "right"))
        high = min(int(np.searchsorted(ends, stop, "left")) + 1, len(ends))
        skipped = int(ends[low - 1]) if low else 0
        found = self._ids(np.array([low, max(low, high)]))[0].as_py()
        return found[4 * (start - skipped):4 * (stop - skipped)]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents, each with ``end_id`` behind it, into a new folder ``path``.

    ``tokenizer`` is the JSON text of a tokenizer file. Documents are dealt to
    tasks by ranges of ``id_col``, so the parts of the file follow its order.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("tokens_before", pa.int64()),
        ("n_tokens", pa.int64()), ("first_rule", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_symbols", pa.list_(pa.int32())), ("doc_tokens", pa.list_(pa.int32())),
        ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode_all
        part, number, before = TaskContext.get().partitionId(), 0, 0
        held, size = [], 0

        def ready() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_shard(part, number, before, held)], schema)

        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, ids in zip(doc_ids, encode(texts), strict=True):
                ids += end
                held.append((doc_id, ids))
                size += len(ids) // 4
                if size >= SHARD_TOKENS:
                    yield ready()
                    number, before, held, size = number + 1, before + size, [], 0
        if held:
            yield ready()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, SHARDS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files in ``path``: see ``DOCUMENTS``.

    ``start`` is the number of ids of all documents before this one. Only one
    total per part is gathered to find it.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier),
                                              F.lit(0)).alias("part_start"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                shard, sizes = Shard(row), np.array(row["doc_tokens"], np.int64)
                starts = row["part_start"] + row["tokens_before"] + np.cumsum(sizes) - sizes
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes),
                     shard.documents().cast(pa.binary())],
                    schema=schema)

    return shards.join(F.broadcast(places), "part").mapInArrow(run, DOCUMENTS)
