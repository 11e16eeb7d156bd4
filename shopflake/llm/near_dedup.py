"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form a group, of which the one
with the least id stays. The work goes from cheap to exact:

1. Documents with equal sets are one class from then on.
2. Each class gets a MinHash signature, cut into bands. Classes that share a band
   are candidates; chains of candidates form clusters. Most documents are in none
   and are never moved.
3. Only the texts of clusters are brought together. Signatures are compared some
   hashes at a time, and a pair is dropped once the posterior chance that it still
   reaches the threshold falls below ``MISS``. Survivors are compared on their full
   sets. Documents that are already in one group aren't compared again.

Clusters above ``BLOCK`` documents or ``BLOCK_SHINGLES`` are split over many tasks. Some of their
documents visit every block, which joins the blocks' groups; those left outside
the cluster's main group are then compared with all other blocks, so no link is
lost. With the default bands a pair at the threshold of 0.8 is missed with a
chance of 5 in 100 million.

A text with fewer words than a shingle is one shingle. A text without words, a
null text and a row without an id are linked with nothing. Rows that share an id
count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shopflake.llm.bloom import filter_bits, flag_hits, hit_slots
from shopflake.llm.frames import fresh, join_by_group, saved
from shopflake.llm.shingles import HASHES, overlap, shingles, signature
from shopflake.operators.components import components

#: Hashes in a band; all ``HASHES`` are used.
ROWS = 4
#: Hashes compared at a time, and the chance at which a pair is given up.
BATCH = 32
MISS = 1e-6
#: Documents, and shingles, of one cluster that a task holds at most (about), and how many documents
#: of a larger cluster visit all its blocks.
BLOCK = 4000
BLOCK_SHINGLES = 8_000_000
VISITORS = 16


def least_matches(threshold: float) -> list[int]:
    """For each batch, the fewest equal hashes so far with which a pair goes on.

    With ``m`` of ``n`` hashes equal and any similarity equally likely before, the chance that
    the similarity reaches ``t`` is that of at most ``m`` hits in ``n + 1`` draws of chance ``t``.
    """
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        bounds.append(m)
    return bounds


class Linker:
    """Links the documents of one cluster, or of one block of it."""

    def __init__(self, percent: int) -> None:
        self._percent, self._bounds = percent, least_matches(percent / 100)

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = overlap(a, b)
        return 100 * shared >= self._percent * (len(a) + len(b) - shared)

    def groups(self, sets: list[np.ndarray], groups: list[int], new: list[bool]) -> np.ndarray:
        """The group of each document after linking; a group is named by its least id.

        ``groups`` are the ones known before. Documents that are ``new`` here are compared
        with the others, or with each other if there are none.
        """
        known, sizes = np.array(groups), np.array([len(s) for s in sets])
        marks = np.array([signature(s) for s in sets])
        new = np.array(new)
        for i in np.flatnonzero(new):
            seen = np.arange(len(sets)) < i if new.all() else ~new
            few, many = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
            left = np.flatnonzero(seen & (known != known[i]) & (100 * few >= self._percent * many))
            equal = np.zeros(len(left), int)
            for at, bound in zip(range(0, HASHES, BATCH), self._bounds, strict=True):
                if not len(left):
                    break
                equal += (marks[left, at:at + BATCH] == marks[i, at:at + BATCH]).sum(1)
                stay = equal >= bound
                left, equal = left[stay], equal[stay]
            for j in left[np.argsort(-equal, kind="stable")]:
                if known[i] != known[j] and self._similar(sets[i], sets[j]):
                    low, high = sorted((known[i], known[j]))
                    known[known == high] = low
        return known


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)`` for ``docs(doc_id, text)``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def bands(hashes: np.ndarray) -> list[int]:
        marks = signature(hashes)
        return [xxh3_64_intdigest(marks[k:k + ROWS].tobytes(), k) - (1 << 63)
                for k in range(0, HASHES, ROWS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([bands(s) if len(s) else [] for s in sets], schema.field(3).type),
            ], schema=schema)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def clusters(classes: DataFrame) -> DataFrame:
    """``(node, cluster)`` for the classes ``(class_id, bands)`` that share bands in a chain."""
    bands = saved(classes.select("class_id", F.explode("bands").alias("band")), "bands")
    total = bands.count()
    shared = saved(bands.groupBy("band").agg(
        F.min("class_id").alias("leader"), F.count(F.lit(1)).alias("size")).where("size > 1"),
        "shared-bands")
    return components(join_by_group(bands, shared, "band", "size", total)
                      .select("class_id", "leader"))


def _link(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(node, component)`` of ``rows(cluster, block, node, known, new, text)``, block by block."""
    schema = pa.schema([("node", pa.int64()), ("component", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker, key, held = Linker(percent), None, []

        def ready() -> pa.RecordBatch:
            nodes, known, new, sets = zip(*held, strict=True)
            found = linker.groups(list(sets), list(known), list(new))
            return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(found, pa.int64())],
                                   schema=schema)

        for batch in batches:
            for cluster, block, node, known, new, text in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                if key != (cluster, block):
                    if held:
                        yield ready()
                    key, held = (cluster, block), []
                held.append((node, known, new, shingles(text, shingle)))
        if held:
            yield ready()

    return (rows.select("cluster", "block", "node", "known", "new", "text")
            .repartition("cluster", "block").sortWithinPartitions("cluster", "block", "node")
            .mapInArrow(run, "node long, component long"))


def _up_to(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)


def _across_blocks(members: DataFrame, found: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Components of clusters of several blocks, from the groups ``found`` within blocks.

    ``members`` are ``(cluster, home, blocks, node, text)``.
    """
    known = saved(components(found).unionByName(
        found.select("node", F.col("node").alias("component"))).groupBy("node").agg(
        F.min("component").alias("component")), "groups-so-far")
    rows = members.join(known, "node").withColumnRenamed("component", "known")
    sizes = rows.groupBy("cluster", "known").count()
    main = sizes.groupBy("cluster").agg(F.max_by("known", "count").alias("main"),
                                        F.sum("count").alias("all"), F.max("count").alias("most"))
    main = saved(main.where(F.col("all") > F.col("most")), "main-groups")
    rows = rows.join(main, "cluster")
    parts = F.ceil((F.col("all") - F.col("most")) / BLOCK)
    outside = rows.where("known <> main").withColumn("part", F.pmod(F.xxhash64("node"), parts))
    visits = outside.withColumn("at", F.explode(_up_to(F.col("blocks")))).where(
        "at <> home").withColumn("new", F.lit(True))
    homes = rows.withColumn("part", F.explode(_up_to(parts))).withColumn(
        "at", F.col("home")).withColumn("new", F.lit(False))
    both = visits.select(homes.columns).unionByName(homes).withColumn(
        "block", F.col("at") * F.lit(1 << 31) + F.col("part"))
    links = _link(both, shingle, percent)
    return components(links.union(known.select("node", "component")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``percent`` is the least similarity that links two documents, in hundredths.
    ``component_id`` is the least id that can be reached over links.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(sketch(rows, shingle), "sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    classes = saved(usable.groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands"),
        F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("class_size")), "classes")
    found = saved(clusters(classes).toDF("node", "cluster").join(
        classes.select(F.col("class_id").alias("node"), "n_shingles"), "node"), "clusters")
    sizes = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    count = found.count()
    members = saved(join_by_group(found, sizes, "cluster", "size", count), "cluster-members")
    bits = filter_bits(count)
    bitmaps = saved(hit_slots(members, "node", bits), "member-filter")
    texts = (flag_hits(rows.withColumnRenamed("doc_id", "node"), bitmaps, "node", bits, "maybe")
             .where("maybe").drop("maybe").join(members, "node")
             .withColumn("home", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    visitor = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("size")) < VISITORS)
    blocks = F.when(visitor, _up_to(F.col("blocks"))).otherwise(F.array("home"))
    within = saved(_link(
        texts.withColumn("block", F.explode(blocks))
        .withColumns({"known": F.col("node"), "new": F.lit(True)}), shingle, percent), "links-within")
    large = members.where("blocks > 1")
    if large.isEmpty():
        linked = within
    else:
        apart = saved(texts.where("blocks > 1").select("cluster", "home", "blocks", "node", "text"),
                      "large-clusters")
        nodes = large.select("node")
        linked = within.join(nodes, "node", "left_anti").unionByName(_across_blocks(
            apart, within.join(nodes, "node", "left_semi"), shingle, percent))
    linked = saved(linked.groupBy("node").agg(F.min("component").alias("component")), "components")
    named = saved(classes.select("set_key", "class_size", F.col("class_id").alias("node"))
                  .join(linked, "node", "left")
                  .select("set_key", "class_size", F.coalesce("component", "node").alias(
                      "component_id")), "class-components")
    total = sketches.count()
    alone = sketches.where("doc_id is null or n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = join_by_group(usable.drop("bands"), named, "set_key", "class_size", total).select(
        "doc_id", "n_shingles", "component_id")
    return alone.unionByName(grouped).select(
        "*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    found = near_duplicates(docs, shingle, percent, id_col, text_col)
    gone = saved(found.where("not kept").select("doc_id").distinct(), "near-duplicates")
    bits = filter_bits(gone.count())
    node, flag = fresh("node", docs.columns), fresh("maybe", docs.columns)
    bitmaps = saved(hit_slots(gone, "doc_id", bits), "near-duplicate-filter")
    flagged = flag_hits(docs.withColumn(node, F.col(id_col).cast("long")), bitmaps, node, bits, flag)
    return (flagged.where(~F.col(flag)).unionByName(
        flagged.where(flag).join(gone.toDF(node), node, "left_anti")).select(docs.columns))
