"""Which tokens of two tokenizers cover the same text, and how often they do so in a corpus.

Tokenizer A is a byte-level model of the ``tokenizers`` library, B a SentencePiece model that puts
a space before a text. Both cut a text, with that space, into tokens whose bytes join to it again.
Places where tokens of both end cut the tokens into **groups**. A token of A and one of B are
**linked** where their bytes overlap. The **count** of a pair of ids is the number of documents in
which it is linked.

1. All texts are encoded once; the ids are written to the shared folder.
2. The ids are aligned, and the distinct pairs get consecutive numbers by a minimal perfect hash
   function, which is built in shards.
3. They are aligned again: each task counts pairs in one dense vector, and the vectors are added up
   in a tree.
4. In the last pass each document looks its pairs up.

Only the function, its keys and the counts are broadcast, for at most about ``PAIRS_AT_ONCE`` pairs.
If a corpus has more, steps 3 and 4 are repeated for one part of the pairs after the other.

A null or empty text, and one that a tokenizer doesn't give back byte for byte, has no tokens.
Every row is a document of its own, repeated ones too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from shopflake.llm.frames import saved
from shopflake.llm.pair_hash import PerfectHash, build_shard

#: Pairs whose counts are held in one table, about 20 bytes each.
PAIRS_AT_ONCE = 8_000_000
SHARDS = 64
#: Documents aligned together.
TEXTS = 250
#: Bytes of text encoded together.
TEXT_BYTES = 1_000_000
_SPACE = "▁"
#: A space behind a character that isn't white space: no token of A or B spans such a place. A
#: space at the end stays with its word, as B makes nothing of an empty text.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
#: Empty texts and those with other spaces, for Arrow's regular expressions.
_SPACES = r"(\A|[\s\v\x1c-\x1f\x{85}\p{Z}])( |\z)"
#: How byte-level models cut a text before they merge.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longest word that is remembered, in bytes, and how many new ones are encoded together.
_LONG, _WORDS = 64, 10_000


def id_kind(kinds: int) -> np.dtype:
    """How ids below ``kinds`` are stored: in two bytes as long as they fit, as whole batches of
    documents are in memory at once."""
    return np.dtype(np.uint16 if kinds <= 1 << 16 else np.uint32)


def _in_a_row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and where those of each list start and end."""
    stops = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int32, stops[-1]), stops


def _joined(parts: pa.Array, stops: Iterable[int]) -> pa.Array:
    """The bytes of ``parts`` between two stops as one value, null if one of them is."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(stops, pa.int32()), parts), b"")


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin-1 bytes stand for
    themselves, the others are numbered from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TwoTokenizers:
    """Encodes texts with both tokenizers, word by word where both allow it.

    Each distinct word of some texts is encoded once, and up to ``words`` of them are remembered for
    the next texts. They are held in Arrow columns, so that no step but the tokenizers' own takes
    Python objects for every word of a text.
    """

    def __init__(self, spec: str, model: bytes, words: int = 200_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(spec)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        self.a_bytes = [b""] * self._a.get_vocab_size()
        for token, number in self._a.get_vocab().items():
            self.a_bytes[number] = (bytes(letters[c] for c in token) if all(c in letters for c in token)
                                    else token.encode())
        self._a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode()
                        for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        fields, proto = json.loads(spec), sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normal, before = proto.normalizer_spec, fields["pre_tokenizer"]
        self._by_word = (
            not fields["normalizer"] and before["type"] == "ByteLevel" and before["use_regex"]
            and not before["add_prefix_space"] and not normal.precompiled_charsmap
            and normal.add_dummy_prefix and not normal.remove_extra_whitespaces
            and not any(_SPACE in p.piece.lstrip(_SPACE) for p in proto.pieces))
        self._ranks = self._ranked(fields) if self._by_word else None
        #: Per token its bytes, and its id as it is stored.
        self._tables = [(pa.array(t, pa.binary()), pa.array(
            [i.to_bytes(id_kind(len(t)).itemsize, "little") for i in range(len(t))], pa.binary()))
            for t in (self.a_bytes, self.b_bytes)]
        self._limit, self._known = words, pa.record_batch(
            [pa.array([], pa.string()), pa.array([], pa.binary()), pa.array([], pa.binary())], ["word", "a", "b"])

    def _ranked(self, fields: dict) -> Encoding | None:
        """A as a table of ranks, which encodes long texts several times faster.

        In a trained model whose ids follow the order of its merges, the lowest id among possible
        merges is always the next merge of the list, so both give the same ids.
        """
        vocabulary = fields["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in fields["model"]["merges"]]
        merged = [vocabulary["".join(p)] for p in pairs]
        if any(one >= two for one, two in pairwise(merged)) or fields["model"].get("ignore_merges"):
            return None
        special = {t["content"] for t in fields["added_tokens"]}
        return Encoding("a", pat_str=_PARTS, special_tokens={}, mergeable_ranks={
            self.a_bytes[i]: i for token, i in vocabulary.items() if token not in special})

    def _words_of(self, texts: list[str | None]) -> pa.ListArray:
        """The words of each text."""
        kind = pa.list_(pa.string())
        if not self._by_word:
            return pa.array([[t] if t else [] for t in texts], kind)
        column = pa.array(texts, pa.string()).fill_null("")
        odd = pc.match_substring_regex(column, _SPACES)
        plain = pc.split_pattern(column.filter(pc.invert(odd)), " ")
        rest = pa.array([_CUT.split(t) if t else [] for t in column.filter(odd).to_pylist()], kind)
        if not len(rest):
            return plain
        odd = odd.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([plain, rest]).take(pa.array(np.where(
            odd, len(plain) + np.cumsum(odd) - 1, np.cumsum(~odd) - 1)))

    def _a_ids(self, spaced: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._ranks is None:
            return _in_a_row([e.ids for e in self._a.encode_batch_fast(spaced, add_special_tokens=False)])
        if spaced[-1][-1].isspace():
            return _in_a_row([self._ranks.encode_ordinary(w) for w in spaced])
        ids = np.array(self._ranks.encode_ordinary("".join(spaced)), np.int32)
        ends = np.cumsum([len(w.encode()) for w in spaced])
        return ids, np.concatenate([[0], np.cumsum(self._a_sizes[ids]).searchsorted(ends) + 1])

    def _encoded(self, words: list[str]) -> pa.RecordBatch:
        """Ids of each word and the space before it; null if its bytes don't come back.

        Words with white space at their end can't stand before others, so they are the last ones.
        """
        spaced = [" " + w for w in words]
        whole, columns, kept = pa.array(spaced, pa.string()).cast(pa.binary()), [], True
        for (ids, stops), (spelled, stored) in zip(
                (self._a_ids(spaced), _in_a_row(self._b.encode(words, num_threads=1))), self._tables, strict=True):
            kept = pc.and_(kept, pc.equal(_joined(spelled.take(pa.array(ids)), stops), whole))
            columns.append(_joined(stored.take(pa.array(ids)), stops))
        return pa.record_batch([pa.array(words, pa.string()), *(
            pc.if_else(kept, c, pa.scalar(None, pa.binary())) for c in columns)], ["word", "a", "b"])

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """The ids of A and of B for each text; see ``id_kind``."""
        cut = self._words_of(texts)
        words = cut.flatten().dictionary_encode()
        new = words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, self._known["word"]))).to_pylist()
        new.sort(key=lambda w: w[-1].isspace())
        held = pa.concat_batches([self._known, *(
            self._encoded(new[at:at + _WORDS]) for at in range(0, len(new), _WORDS))])
        used = held.take(pc.index_in(words.dictionary, held["word"]))
        lately = held if len(held) <= self._limit else used[:self._limit]
        self._known = lately.filter(pc.less_equal(pc.binary_length(lately["word"]), _LONG))
        a, b = (_joined(used[c].take(words.indices), cut.offsets).fill_null(b"").to_pylist() for c in ("a", "b"))
        return list(zip(a, b, strict=True))


_BUILT: dict[int, TwoTokenizers] = {}


def _encoder(spark: SparkSession, spec: str, model: bytes) -> Callable[[], TwoTokenizers]:
    """Send both files to the executors once; each worker process builds its tokenizers once."""
    sent, key = spark.sparkContext.broadcast((spec, model)), hash((spec, model))

    def get() -> TwoTokenizers:
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = TwoTokenizers(*sent.value)
        return _BUILT[key]

    return get


class Aligned:
    """The tokens of some documents in a row, and their links."""

    def __init__(self, batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        a, b = (batch.column(c).to_pylist() for c in ("a", "b"))
        coded = [(a, id_kind(len(a_sizes))), (b, id_kind(len(b_sizes)))]
        self.n_a, self.n_b = (np.array([len(i) // kind.itemsize for i in ids], np.int64) for ids, kind in coded)
        self.a, self.b = (np.frombuffer(b"".join(ids), kind).astype(np.int64) for ids, kind in coded)
        a_bytes, b_bytes = a_sizes[self.a], b_sizes[self.b]
        self._a_ends, self._b_ends = np.cumsum(a_bytes), np.cumsum(b_bytes)
        owner = np.repeat(np.arange(len(self.b)), b_bytes)
        first, last = owner[self._a_ends - a_bytes], owner[self._a_ends - 1]
        links = last - first + 1
        starts = np.cumsum(links) - links
        self.link_a = np.repeat(np.arange(len(self.a)), links)
        self.link_b = np.arange(len(self.link_a)) + np.repeat(first - starts, links)
        self.link_doc = np.repeat(np.repeat(np.arange(len(a)), self.n_a), links)

    def pairs(self, b_kinds: int) -> np.ndarray:
        """The pair of ids behind each link as one number."""
        return (self.a[self.link_a] * b_kinds + self.b[self.link_b]).astype(np.uint64)

    def groups(self, numerals: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """``a1,a2|b1;a3|b2`` for each document, and how many groups it has.

        ``numerals`` holds all ids in decimal, first with a comma, then a bar, then a semicolon.
        """
        kinds = len(numerals) // 3
        ends = np.zeros(self._a_ends[-1] + 1 if len(self.a) else 1, np.uint8)
        ends[self._a_ends] = 1
        ends[self._b_ends] += 1
        a_last, b_last = ends[self._a_ends] == 2, ends[self._b_ends] == 2
        a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        row = np.empty(len(self.a) + len(self.b), np.int64)
        row[np.arange(len(self.a)) + np.concatenate([[0], b_until])[np.cumsum(a_last) - a_last]] = (
            self.a + kinds * a_last)
        row[np.arange(len(self.b)) + a_until[np.cumsum(b_last) - b_last]] = self.b + 2 * kinds * b_last
        stops = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])
        found = pc.binary_slice(_joined(numerals.take(pa.array(row)), stops), 0, -1).cast(pa.string())
        counted = np.concatenate([[0], np.cumsum(a_last)])
        a_stops = np.cumsum(self.n_a)
        return found, counted[a_stops] - counted[a_stops - self.n_a]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with about ``TEXT_BYTES`` of text in the second column, or one row with more."""
    for batch in batches:
        until, at = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64), 0
        while at < batch.num_rows:
            before = until[at - 1] if at else 0
            stop = max(at + 1, int(until.searchsorted(before + TEXT_BYTES, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def _encode(docs: DataFrame, encoder: Callable[[], TwoTokenizers]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(batches):
            a, b = zip(*encoder().encode(batch.column(1).to_pylist()), strict=True)
            yield pa.record_batch([batch.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                  ["doc_id", "a", "b"])

    return docs.mapInArrow(run, "doc_id long, a binary, b binary").select(
        F.monotonically_increasing_id().alias("row"), "*")


def _shard_of(pairs: np.ndarray, b_kinds: int, shards: int) -> np.ndarray:
    """All pairs of one id of A are in one shard."""
    return ((pairs // np.uint64(b_kinds) * np.uint64(0x9E3779B1)) >> np.uint64(8)) % np.uint64(shards)


def _distinct_pairs(ids: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _BUILT.clear()  # the tokenizers aren't needed any more, their memory is
        held = np.empty(0, np.uint64)
        for batch in _slices(batches):
            held = np.union1d(held, Aligned(batch, *sizes).pairs(len(sizes[1])))
            if len(held) > PAIRS_AT_ONCE:
                yield pa.record_batch([pa.array(held.view(np.int64))], ["pair"])
                held = held[:0]
        yield pa.record_batch([pa.array(held.view(np.int64))], ["pair"])

    return ids.select("a", "b").mapInArrow(run, "pair long").distinct()


def _perfect_hash(pairs: DataFrame, b_kinds: int, shards: int, part: int, parts: int) -> PerfectHash:
    """The function for the shards of one part; each shard is built in a task."""
    def build(table: pa.Table) -> pa.Table:
        keys = table.column("pair").to_numpy().view(np.uint64)
        sizes, words, ordered = build_shard(np.sort(keys))
        return pa.table({"shard": table.column("shard")[:1], "sizes": pa.array([sizes], pa.list_(pa.int64())),
                         "words": [words.tobytes()], "keys": [ordered.tobytes()]})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            yield pa.record_batch([pa.array(_shard_of(keys, b_kinds, shards).astype(np.int32)), batch.column(0)],
                                  ["shard", "pair"])

    built = pairs.mapInArrow(deal, "shard int, pair long").where(F.col("shard") % parts == part).groupBy(
        "shard").applyInArrow(build, "shard int, sizes array<long>, words binary, keys binary")
    made = {r.shard: (r.sizes, np.frombuffer(r.words, np.uint64), np.frombuffer(r["keys"], np.uint64))
            for r in built.collect()}  # about PAIRS_AT_ONCE pairs
    return PerfectHash([made.get(s, ([], np.empty(0, np.uint64), np.empty(0, np.uint64))) for s in range(shards)])


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in table.column("counts"))
    return pa.table({"branch": table.column("branch")[:1], "piece": table.column("piece")[:1],
                     "counts": [total.tobytes()]})


def _counts(ids: DataFrame, numbers: Callable, size: int, sizes: tuple) -> np.ndarray:
    """In how many documents each numbered pair is linked: the tasks' vectors, added in a tree."""
    layout = "branch int, piece int, counts binary"
    tasks = 2 * ids.sparkSession.sparkContext.defaultParallelism
    branches, piece = max(1, round(tasks ** 0.5)), 1 << 17

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(size, np.int64)
        for batch in _slices(batches):
            links = Aligned(batch, *sizes)
            found = numbers(links.pairs(len(sizes[1])))
            held = np.sort((links.link_doc * size + found)[found >= 0])
            total += np.bincount(held[np.diff(held, prepend=-1) > 0] % size, minlength=size)
        branch = TaskContext.get().partitionId() % branches
        for k in range(0, size, piece):
            if total[k:k + piece].any():
                yield pa.record_batch([pa.array([branch], pa.int32()), pa.array([k // piece], pa.int32()),
                                       pa.array([total[k:k + piece].tobytes()])], ["branch", "piece", "counts"])

    partial = ids.select("a", "b").coalesce(tasks).mapInArrow(run, layout)
    summed = partial.groupBy("branch", "piece").applyInArrow(_added, layout).groupBy("piece").applyInArrow(
        _added, layout)
    counts = np.zeros(size, np.int64)
    for r in summed.collect():
        found = np.frombuffer(r["counts"], np.int64)
        counts[r.piece * piece:r.piece * piece + len(found)] = found
    return counts


_FOUND = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "n_best long, count_sum long")


def _look_up(ids: DataFrame, numbers: Callable, tables: Callable, sizes: tuple, first: bool) -> DataFrame:
    kinds = max(map(len, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = tables()
        numerals = pa.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(kinds)], pa.binary())
        for batch in _slices(batches):
            links = Aligned(batch, *sizes)
            found = numbers(links.pairs(len(sizes[1])))
            count = np.where(found >= 0, counts[found], 0)
            top = (found >= 0) & (count == best[links.a[links.link_a]])
            groups, n_groups = links.groups(numerals) if first else (
                pa.nulls(batch.num_rows, pa.string()), np.zeros(batch.num_rows, np.int64))
            docs = batch.num_rows
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), pa.array(links.n_a), pa.array(links.n_b),
                pa.array(n_groups), pa.array(np.bincount(links.link_doc, minlength=docs)),
                groups,
                pa.array(np.bincount(links.link_doc[top], minlength=docs)),
                pa.array(_sum_by(links.link_doc, count, docs)),
            ], [c.split()[0] for c in _FOUND.split(", ")])

    return ids.mapInArrow(run, _FOUND)


def _sum_by(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Sums of ``values`` by ``group``, which is ascending, in integers."""
    until = np.concatenate([[0], np.cumsum(values)])
    ends = group.searchsorted(np.arange(groups), side="right")
    starts = group.searchsorted(np.arange(groups), side="left")
    return until[ends] - until[starts]


def align_documents(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document with its ``groups`` and counts over its links.

    ``spec`` is the JSON text of tokenizer A, ``model`` the file of B. ``n_a``, ``n_b``, ``n_groups``
    and ``n_links`` are numbers of tokens, groups and links; ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``. ``n_best`` is the number of links whose pair has the highest count of all
    pairs with that token of A, ``count_sum`` the sum of all links' counts.
    """
    spark = docs.sparkSession
    both = TwoTokenizers(spec, model)
    sizes = tuple(np.array([len(t) for t in table]) for table in (both.a_bytes, both.b_bytes))
    b_kinds = len(sizes[1])
    ids = saved(_encode(docs.select(F.col(id_col).cast("long"), text_col), _encoder(spark, spec, model)),
                "two-token-ids")
    pairs = saved(_distinct_pairs(ids, sizes), "token-pairs")
    parts = max(1, -(-pairs.count() // PAIRS_AT_ONCE))
    shards = SHARDS * parts
    found = []
    for part in range(parts):
        function = _perfect_hash(pairs, b_kinds, shards, part, parts)
        sent = spark.sparkContext.broadcast(function)

        def numbers(keys: np.ndarray, sent=sent) -> np.ndarray:
            return sent.value.numbers(keys, _shard_of(keys, b_kinds, shards).astype(np.int64))

        counts = _counts(ids, numbers, max(1, len(function.keys)), sizes)
        best = np.zeros(len(sizes[0]), np.int64)
        np.maximum.at(best, (function.keys // np.uint64(b_kinds)).astype(np.int64), counts[:len(function.keys)])
        tables = spark.sparkContext.broadcast((counts, best))
        found.append(_look_up(ids, numbers, lambda tables=tables: tables.value, sizes, part == 0))
    if parts == 1:
        return found[0].drop("row")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), *[F.max(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "groups")],
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")).drop("row")
