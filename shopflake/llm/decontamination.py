"""Benchmark passages inside training documents: find them, cut them out, or drop the documents.

Texts are compared as words, runs of letters, digits and non-ASCII characters in which A-Z count
as a-z. Every run of ``size`` words of a benchmark item is a passage; an item of fewer words is
one passage. The distinct passages are broadcast, keyed by a hash, and each run of words in the
documents is looked up there while the documents are scanned, so that only hits are shuffled. A hit
counts if its words are the passage's words.

At most ``PASSAGES_AT_ONCE`` passages are broadcast. A larger benchmark takes one scan of the
documents for each such part, with the same result.

A null or empty text has no words and is never hit. Rows are judged each on its own, repeated rows
and repeated ids too. Items that share an id count as one; items without an id mark words as hit
but aren't listed. An empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflake.llm.bloom import filter_bits, flag_hits, hit_slots
from shopflake.llm.frames import fresh, saved

#: Passages of one broadcast table, about 250 bytes each.
PASSAGES_AT_ONCE = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters outside words, once A-Z are lower case and before.
_SIGNS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_SIGNS_ANY_CASE = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), f"[{_SIGNS}]++"), "")


def _hash(words: str, at: Column, length: int) -> Column:
    """Hash of ``length`` words from place ``at`` on; places behind the end don't count."""
    return F.xxhash64(*[F.get(F.col(words), at + k) for k in range(length)])


def _passages(benchmark: DataFrame, size: int, item_col: str, text_col: str
              ) -> tuple[DataFrame, DataFrame]:
    """Distinct passages ``(passage, hash, length, words)`` and their items ``(passage, item)``."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             words_of(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    runs = saved(items.select("item", "all", F.explode(starts).alias("at"))
                 .select("item", F.slice("all", F.col("at"), F.lit(size)).alias("words")).distinct(),
                 "benchmark-runs")
    passages = saved(runs.select("words").distinct().select(
        F.monotonically_increasing_id().alias("passage"), _hash("words", F.lit(0), size).alias("hash"),
        F.size("words").alias("length"), "words"), "benchmark-passages")
    return passages, runs.join(passages, "words").select("passage", "item").where("item is not null")


def _hits(rows: DataFrame, passages: DataFrame, size: int) -> DataFrame:
    """``rows(*, words)`` with ``n_words``, once for each hit: ``at``, ``stop`` and ``passage``.

    These are null in one row, at least, of each document without hits.
    """
    lengths = [r.length for r in passages.select("length").distinct().collect()]  # at most ``size``
    parts = max(1, -(-passages.count() // PASSAGES_AT_ONCE))
    others = [c for c in rows.columns if c != "words"]
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))))
    runs = rows.select(*others, F.size("words").alias("n_words"), "words", starts.alias("at"))
    if lengths in ([], [size]):
        runs = runs.withColumn("length", F.lit(size)).withColumn("hash", _hash("words", F.col("at"), size))
    else:
        runs = runs.withColumn("run", F.explode(F.array(*[
            F.struct(F.lit(n).alias("length"), _hash("words", F.col("at"), n).alias("hash"))
            for n in lengths]))).select("*", "run.*").drop("run")
    found = None
    for part in range(parts):
        some = passages.where(F.pmod("hash", F.lit(parts)) == part).select(
            "hash", F.col("length").alias("size"), "passage", F.col("words").alias("wanted"))
        hit = F.col("passage").isNotNull() & (F.slice("words", F.col("at") + 1, F.col("length"))
                                              == F.col("wanted")) & (F.col("size") == F.col("length"))
        looked_up = (runs.join(F.broadcast(some), "hash", "left").withColumn("hit", F.coalesce(hit, F.lit(False)))
                     .where(F.col("hit") | (F.col("at") == 0) if part == 0 else F.col("hit")))
        looked_up = saved(looked_up.select(
            *others, "n_words", F.when(F.col("hit"), F.col("at")).alias("at"),
            F.when(F.col("hit"), F.col("at") + F.col("length")).alias("stop"),
            F.when(F.col("hit"), F.col("passage")).alias("passage")), "benchmark-hits")
        found = looked_up if found is None else found.unionByName(looked_up)
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for each row of ``docs``.

    ``n_hit`` counts the words inside passages, ``items`` lists the items they come from, as text in
    ascending order.
    """
    passages, sources = _passages(benchmark, size, item_col, item_text_col)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       words_of(F.col(text_col)).alias("words"))
    hits = _hits(rows, passages, size)
    before = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("stop") - F.greatest(
        F.col("at"), F.coalesce(F.max("stop").over(before), F.lit(0))))
    counts = hits.withColumn("covered", F.when(F.col("at").isNotNull(), covered).otherwise(0)).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"),
        F.sum("covered").alias("n_hit"))
    items = (hits.where("passage is not null").select("row", "passage").distinct()
             .join(sources, "passage").groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return counts.join(items, "row", "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _spans(hits: DataFrame) -> DataFrame:
    """``key, spans``: the hit words of each key as disjoint spans ``(at, stop)`` in order."""
    order = Window.partitionBy("key").orderBy("at", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("at") <= before, 0).otherwise(1)
    joined = hits.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
    return joined.groupBy("key", "span").agg(F.min("at").alias("at"), F.max("stop").alias("stop")).groupBy(
        "key").agg(F.sort_array(F.collect_list(F.struct("at", "stop"))).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what stands right before each of them."""
    pieces = F.regexp_extract_all(text, F.lit(f"[{_SIGNS_ANY_CASE}]*[^{_SIGNS_ANY_CASE}]+"), F.lit(0))
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    ends = F.concat(F.transform(spans, lambda s: s["at"]), F.array(F.size(pieces)))
    kept = F.zip_with(begins, ends, lambda b, e: F.array_join(F.slice(pieces, b + 1, e - b), ""))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"[{_SIGNS_ANY_CASE}]*$", 0))


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, whole: bool = False,
                  text_col: str = "text", item_text_col: str = "text") -> DataFrame:
    """``docs`` without benchmark passages, or with ``whole`` without the documents that hold any.

    All columns stay. What a text loses depends on the text alone, so equal texts stay equal. Only
    documents with passages are shuffled.
    """
    passages, _ = _passages(benchmark.withColumn("item", F.lit(None)), size, "item", item_text_col)
    key = fresh("key", docs.columns)
    keyed = docs.withColumn(key, F.sha2(text_col, 256))
    hits = _hits(keyed.select(F.col(key).alias("key"), words_of(F.col(text_col)).alias("words")),
                 passages, size).where("passage is not null")
    spans = saved(_spans(hits.select("key", "at", "stop").distinct()), "benchmark-spans")
    flag, cut = fresh("maybe", keyed.columns), fresh("spans", keyed.columns)
    bits = filter_bits(spans.count())
    flagged = flag_hits(keyed, saved(hit_slots(spans, "key", bits), "benchmark-filter"), key, bits, flag)
    found = flagged.where(flag).join(spans.toDF(key, cut), key, "left")
    if whole:
        found = found.where(F.col(cut).isNull())
    else:
        found = found.withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(
            _without(F.col(text_col), F.col(cut))))
    return flagged.where(~F.col(flag)).select(docs.columns).unionByName(found.select(docs.columns))
