"""Pack documents into training sequences of several context sizes without padding.

Each document is routed by its length: whole windows of the largest context are
cut off first, and what is left goes to the smallest context size that holds it.
Windows of every size are then filled longest documents first; the gap behind a
document is filled from the shorter sizes, and the document that reaches the
end of the window is cut there, its rest going back to the size it now fits.
Documents are thus rarely cut more than once beyond their full windows. The last
few tokens of a task fill windows of ever smaller powers of two, so no sequence
needs padding.

Sequences of one context size are numbered across all tasks and dealt to step groups
that hold ``step_tokens`` tokens, so steps cost the same whatever their context size.
Only the last group of each size can be short.

Every task packs the documents it reads; only its number of sequences of each size is
shuffled, and no more than ``stock`` tokens of unpacked documents are held at a time. A null text counts
as empty and gives a document of just the end id. Repeated rows are packed each;
an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflake.llm.frames import saved
from shopflake.llm.word_ids import shared_encoder

CONTEXTS = (256, 512, 1024, 2048)
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, context long, step_id long")
#: What tasks write: ``number`` counts a task's sequences of one context size from 0.
_PACKED = SCHEMA.replace("step_id", "number")
_TASK_BITS = 33


@dataclass
class Rest:
    """Ids of a document that are not packed yet, from id ``start`` of its ``total`` on."""

    doc_id: int | None
    ids: bytes
    start: int
    total: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, size: int) -> tuple[Rest, Rest]:
        """The first ``size`` ids, and the others."""
        at = 4 * size
        return (Rest(self.doc_id, self.ids[:at], self.start, self.total),
                Rest(self.doc_id, self.ids[at:], self.start + size, self.total))


@dataclass
class Packer:
    """Packs the documents of one task; ``pieces`` collects finished rows."""

    contexts: tuple[int, ...]
    first_id: int
    shelves: dict[int, list[Rest]] = field(default_factory=lambda: defaultdict(list))
    stocked: int = 0
    sequences: int = 0
    by_context: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    pieces: list[tuple] = field(default_factory=list)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, largest = len(ids) // 4, self.contexts[-1]
        whole = total - total % largest
        for start in range(0, whole, largest):
            window = Rest(doc_id, ids[4 * start:4 * (start + largest)], start, total)
            self._emit([window], largest)
        self._shelve(Rest(doc_id, ids[4 * whole:], whole, total))

    def _shelve(self, rest: Rest) -> None:
        if len(rest):
            self.shelves[next(c for c in self.contexts if c >= len(rest))].append(rest)
            self.stocked += len(rest)

    def _take(self, gap: int | None = None) -> Rest | None:
        """A document from the longest shelf that surely fits ``gap``, else from the shortest."""
        filled = [c for c in self.contexts if self.shelves[c]]
        if not filled:
            return None
        fits = filled if gap is None else [c for c in filled if c <= gap]
        rest = self.shelves[fits[-1] if fits else filled[0]].pop()
        self.stocked -= len(rest)
        return rest

    def pack(self, leave: int) -> None:
        """Fill windows until no more than ``leave`` tokens are in stock."""
        while self.stocked > leave:
            rest = self._take()
            context = next(c for c in self.contexts if c >= len(rest))
            window, gap = [rest], context - len(rest)
            while gap and (rest := self._take(gap)):
                fits, over = rest.cut(gap)
                window.append(fits)
                self._shelve(over)
                gap -= len(fits)
            if gap:
                self._emit_tail(window)
            else:
                self._emit(window, context)

    def _emit_tail(self, window: list[Rest]) -> None:
        """The task's last tokens: one sequence for each power of two in their number."""
        left = sum(map(len, window))
        while left:
            size = 1 << (left.bit_length() - 1)
            part, need = [], size
            while need:
                fits, over = window.pop(0).cut(need)
                part.append(fits)
                need -= len(fits)
                if len(over):
                    window.insert(0, over)
            self._emit(part, size)
            left -= size

    def _emit(self, window: list[Rest], context: int) -> None:
        sequence = self.first_id + self.sequences
        offset = 0
        for r in window:
            self.pieces.append((r.doc_id, r.start, len(r), zlib.crc32(r.ids), r.total,
                                sequence, offset, context, self.by_context[context]))
            offset += len(r)
        self.sequences += 1
        self.by_context[context] += 1


def _deal_steps(packed: DataFrame, step_tokens: int, largest: int) -> DataFrame:
    """``packed`` with ``step_id`` in place of ``number``."""
    task = F.shiftright("sequence_id", _TASK_BITS).alias("task")
    before = Window.partitionBy("context").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = packed.groupBy(task, "context").agg((F.max("number") + 1).alias("sequences"))
    firsts = counts.select("task", "context", F.coalesce(
        F.sum("sequences").over(before), F.lit(0)).alias("first"))
    group = F.expr(f"(first + number) div greatest(1, {step_tokens} div context)")
    return (packed.withColumn("task", task).join(F.broadcast(firsts), ["task", "context"])
            .withColumn("step_id", group * 2 * largest + F.col("context"))
            .select([c.split()[0] for c in SCHEMA.split(", ")]))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = 1 << 17,
                   stock: int = 1 << 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place in a sequence; see ``SCHEMA``.

    ``tokenizer`` is the JSON text of a tokenizer file and ``contexts`` are
    ascending powers of two. ``sequence_id`` is unique over the whole result;
    ``offset`` counts tokens within a sequence without gaps. ``step_id`` is shared
    by the sequences of one step group, which have one ``context``.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([(c.split()[0], pa.int64()) for c in _PACKED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode
        packer = Packer(contexts, TaskContext.get().partitionId() << _TASK_BITS)

        def ready() -> pa.RecordBatch:
            pieces, packer.pieces = packer.pieces, []
            columns = zip(*pieces, strict=True) if pieces else [[]] * len(schema)
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=schema)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packer.add(doc_id, encode(text) + end)
                if packer.stocked > stock:
                    packer.pack(stock // 2)
                if len(packer.pieces) > 50_000:
                    yield ready()
        packer.pack(0)
        yield ready()

    packed = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).alias("text")).mapInArrow(run, _PACKED)
    return _deal_steps(saved(packed, "packed"), step_tokens, contexts[-1])
