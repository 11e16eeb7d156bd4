"""Exact duplicates of texts, found with a Bloom filter in two passes.

Most texts of a corpus occur once, so grouping all of them by hash moves mostly
rows that have no partner. The first pass counts how often each slot of a Bloom
filter is hit and keeps the slots hit at least twice as a bitmap. The second
pass tests every row against that bitmap: a text that occurs twice has hit all
its slots twice, so rows that fail the test are unique for certain and pass
straight through. Only the possibly repeated rows are shuffled and grouped by
their full SHA-256.

The bitmap never exceeds 64 MB, whatever the input size.
A fuller filter lets more unique rows into the shuffle but changes no result.

Two texts are equal when they are identical after each run of ASCII white space
became one space. A null text counts as empty. Of equal texts the row with the
smallest ``doc_id`` stays; null ids rank last. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflake.llm.bloom import filter_bits, flag_hits, hit_slots
from shopflake.llm.frames import fresh, join_by_group, saved


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_hash(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: which text group it belongs to and whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Rows that repeat
    both id and text are each returned, and each counts in ``group_size``.
    """
    rows = saved(docs.select(F.col(id_col).alias("doc_id"),
                             text_hash(F.col(text_col)).alias("text_sha256")), "text-hashes")
    total = rows.count()
    bits = filter_bits(total)
    bitmaps = saved(hit_slots(rows, "text_sha256", bits, hits=2), "repeat-filter")
    flagged = flag_hits(rows, bitmaps, "text_sha256", bits, "maybe_repeated")
    unique = flagged.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    maybe = flagged.where("maybe_repeated").select("doc_id", "text_sha256")
    groups = saved(maybe.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    grouped = join_by_group(maybe, groups, "text_sha256", "group_size", total)
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns and exactly one per text.

    Each task reduces its possibly repeated rows to the best of each text before
    it shuffles them, so a text with a million copies sends one row per task.
    """
    digest, flag = (fresh(c, docs.columns) for c in ("text_digest", "maybe_repeated"))
    rows = docs.withColumn(digest, text_hash(F.col(text_col)))
    hashes = saved(rows.select(digest), "text-hashes")
    bits = filter_bits(hashes.count())
    bitmaps = saved(hit_slots(hashes, digest, bits, hits=2), "repeat-filter")
    flagged = flag_hits(rows, bitmaps, digest, bits, flag)
    unique = flagged.where(~F.col(flag)).select(*docs.columns)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_col))
    best = (flagged.where(F.col(flag)).groupBy(digest)
            .agg(F.min_by(whole, order).alias("row")).select("row.*"))
    return unique.unionByName(best)
