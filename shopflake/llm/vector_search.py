"""Exact top-k inner product search by a dual tree of balls.

All vectors, queries included, hang in one tree: a few centres at the top, leaves
of at most ``LEAF`` vectors below them, and small balls inside each leaf. Every
node knows its covering radius. Queries are searched by nodes, not one by one. For
queries around ``q`` with radius ``r`` and a node around ``c`` with radius ``s``, no
product between the two exceeds

    q c + |q| s + |c| r + r s,

so the node is left out if that is below the worst k-th score among the queries.
The first such scores come from one leaf of the queries' own centre; centres and
balls are then pruned in turn, and what remains is multiplied out.

Only the centres, taken from a sample of at most ``SAMPLE`` vectors, reach the
driver; they decide how well nodes are pruned, never the result. Leaves of a
centre that holds many or equal vectors are dealt by hash, so none grows.

A task compares one leaf with up to ``GROUP`` queries. Vectors are stored and
shuffled one to a row, so neither a file nor a task holds more than a leaf at once,
and each vector is copied only once for so many queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflake.llm.frames import saved

SAMPLE = 2000
CENTRES = 32
#: Vectors in a leaf, queries that are searched together, and the components of either.
LEAF = 1 << 16
GROUP = 1 << 16
COMPONENTS = 1 << 22
BALLS = 16
#: Queries and vectors that are multiplied at once.
_ROWS, _COLUMNS = 512, 4096
_FOUND = "query_id long, vec_id long, score long"


def spread(vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of up to ``count`` vectors, each as far as can be from those before it."""
    places, away = [0], np.full(len(vectors), np.inf)
    while len(places) < min(count, len(vectors)):
        away = np.minimum(away, np.linalg.norm(vectors - vectors[places[-1]], axis=1))
        if away.max() == 0:
            break
        places.append(int(away.argmax()))
    return np.array(places)


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances, at most a little too large: the squares are rounded."""
    squares = (vectors**2).sum(1)[:, None] + (centres**2).sum(1)
    return np.sqrt(np.maximum(squares - 2 * (vectors @ centres.T), 0)) + 1e-6 * np.sqrt(squares)


def _exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which all inner products of ``a`` and ``b`` are exact."""
    largest = float(np.linalg.norm(a, axis=1).max()) * float(np.linalg.norm(b, axis=1).max())
    return np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    rank = np.arange(len(order)) - query[order].searchsorted(query[order])
    return order[rank < k]


def _multiply(asked: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray,
              vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of each query's best ``k`` vectors with a score of at least its
    ``floor``, which is raised on the way; ``ids`` are ascending."""
    lowest = np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf
    query, found, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
    for at in range(0, len(ids), _COLUMNS):
        near = ids[at:at + _COLUMNS]
        products = queries @ vectors[at:at + _COLUMNS].T
        own = np.minimum(near.searchsorted(asked), len(near) - 1)
        same = np.flatnonzero(near[own] == asked)
        products[same, own[same]] = lowest
        new = floor == lowest
        if new.any() and len(near) >= k:
            floor[new] = np.partition(products[new], -k, axis=1)[:, -k]
        places = np.flatnonzero(products >= floor[:, None])
        row, column, value = places // len(near), places % len(near), products.ravel()[places]
        # of many vectors right on the floor, only those with the smallest ids can count
        level = value == floor[row]
        counted = np.concatenate([[0], np.cumsum(level)])
        stay = (value > lowest) & (~level | (counted[1:] - counted[row.searchsorted(row)] <= k))
        query, found, score = (np.concatenate(c) for c in (
            (query, row[stay]), (found, near[column[stay]]), (score, value[stay])))
        best = _best(query, found, score, k)
        query, found, score = query[best], found[best], score[best]
        full = np.flatnonzero(np.bincount(query, minlength=len(asked)) == k)
        floor[full] = np.maximum(floor[full], score[query.searchsorted(full, "right") - 1])
    return asked[query], found, score.astype(np.int64)


def _bound(q: np.ndarray, r: float, nodes: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """What no product of a vector within ``r`` of ``q`` with one in each node exceeds; a little
    more, for rounding."""
    bound = nodes @ q + np.linalg.norm(q) * radii + np.linalg.norm(nodes, axis=1) * r + r * radii
    return bound + 1e-9 * np.abs(bound) + 1


def _group_bound(queries: np.ndarray, nodes: np.ndarray, radii: np.ndarray) -> np.ndarray:
    q = queries.mean(0)
    return _bound(q, np.linalg.norm(queries - q, axis=1).max(), nodes, radii)


def _placed(points: DataFrame, centres: np.ndarray, kind: type) -> DataFrame:
    """Each vector as bytes of ``kind``, with its nearest centre and the distance to it."""
    dim = centres.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, dim)
            away = _distances(vectors.astype(np.float64), centres)
            nearest = away.argmin(1)
            packed = [v.tobytes() for v in vectors.astype(kind)]
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("asked"), pa.array(packed, pa.binary()),
                 pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])],
                ["vec_id", "asked", "vector", "centre", "away"])

    return saved(points.select("vec_id", "asked", "vector").mapInArrow(
        run, "vec_id long, asked boolean, vector binary, centre int, away double"), "placed-vectors")


def _deal(counts: dict[int, int], size: int) -> dict[int, tuple[int, int]]:
    """``{centre: (first group, number of groups)}`` for its queries; centres with few share one."""
    dealt, group, filled = {}, 0, 0
    for centre, count in sorted(counts.items()):
        if filled and filled + count > size:
            group, filled = group + 1, 0
        groups = max(1, -(-count // size))
        dealt[centre] = group, groups
        group, filled = group + groups - 1, filled + count
    return dealt


def _search(queries: DataFrame, leaves: DataFrame, pairs: list[tuple], k: int, dim: int,
            kind: type) -> DataFrame:
    """The best ``k`` vectors of a leaf for each query; see ``_FOUND``.

    ``pairs`` are ``(home, group, centre, first, last)``: the queries of a group whose own centre
    is ``home`` are compared with the leaves ``first`` to ``last`` of ``centre``.
    """
    schema = pa.schema([(c.split()[0], pa.int64()) for c in _FOUND.split(", ")])

    def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id")
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(-1, dim)
        return table["vec_id"].to_numpy(), vectors

    def run(asking: pa.Table, leaf: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        if not (asking.num_rows and leaf.num_rows):
            return found[0]
        ids, vectors = unpacked(leaf)
        exact = vectors.astype(np.float64)
        middles = exact[spread(exact[::max(1, len(exact) // SAMPLE)], BALLS)]
        away = _distances(exact, middles)
        ball = away.argmin(1)
        radii = np.zeros(len(middles))
        np.maximum.at(radii, ball, away[np.arange(len(ball)), ball])
        for home in asking["home"].unique():
            near = asking.filter(pa.compute.equal(asking["home"], home)).sort_by("vec_id")
            asked, queries = unpacked(near)
            floors = near["floor"].to_pylist()
            fast = _exact_kind(queries.astype(np.float64), exact)
            lowest = np.iinfo(np.int64).min if fast == np.int64 else -np.inf
            floor = np.array([lowest if f is None else f for f in floors], fast)
            typed = vectors.astype(fast)
            for at in range(0, len(asked), _ROWS):
                part = slice(at, at + _ROWS)
                bound = _group_bound(queries[part].astype(np.float64), middles, radii)
                stay = (bound >= floor[part].min())[ball]
                some = (ids, typed) if stay.all() else (ids[stay], typed[stay])
                found.append(pa.table([pa.array(c) for c in _multiply(
                    asked[part], queries[part].astype(fast), floor[part], *some, k)], schema=schema))
        return pa.concat_tables(found)

    wanted = F.broadcast(queries.sparkSession.createDataFrame(
        pairs, "home int, group int, centre int, first int, last int").where("first <= last").select(
        "home", "group", "centre", F.explode(F.sequence("first", "last")).alias("part")))
    key = ["group", "centre", "part"]
    asking = queries.join(wanted, ["home", "group"]).select(*key, "home", "vec_id", "vector", "floor")
    others = leaves.join(F.broadcast(wanted.select(key).distinct()), ["centre", "part"]).select(
        *key, "vec_id", "vector").toDF(*key, "vec_id", "vector")
    return asking.groupBy(key).cogroup(others.groupBy(key)).applyInArrow(run, _FOUND)


def top_k(points: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest products of each query.

    ``points`` has ``vec_id`` and ``vector``, an array of integers; ``is_query`` picks the
    queries among them. A query isn't compared with its own id; equal scores go to the
    smaller id. Rows without an id or a vector take no part, nor do vectors of another
    length than most have. Rows that share an id count once, with the least of their vectors.
    """
    points = saved(points.where("vec_id is not null and size(vector) > 0").groupBy("vec_id").agg(
        F.min("vector").alias("vector")), "vectors")
    usual = points.groupBy(F.size("vector").alias("dim")).agg(
        F.count(F.lit(1)).alias("count"), F.min(F.array_min("vector")).alias("low"),
        F.max(F.array_max("vector")).alias("high")).orderBy(F.desc("count"), "dim").first()
    if usual is None:
        return points.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "vec_id as score")
    dim = usual["dim"]
    kind = next(t for t in (np.int16, np.int32, np.int64)
                if np.iinfo(t).min <= usual["low"] and usual["high"] <= np.iinfo(t).max)
    points = points.where(F.size("vector") == dim)
    sample = np.array([r.vector for r in points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()])
    centres = sample[spread(sample, CENTRES)].astype(np.float64)
    placed = _placed(points.withColumn("asked", F.coalesce(is_query, F.lit(False))), centres, kind)
    tops = {r.centre: r for r in placed.groupBy("centre").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("asked").alias("queries"),
        F.max("away").alias("radius")).collect()}
    most = max(1, COMPONENTS // dim)
    leaves_of = {c: -(-r["size"] // min(LEAF, most)) for c, r in tops.items()}
    groups_of = _deal({c: r.queries for c, r in tops.items()}, min(GROUP, most))
    nodes = F.broadcast(points.sparkSession.createDataFrame(
        [(c, leaves_of[c], *groups_of[c]) for c in tops],
        "centre int, leaves int, first_group int, groups int"))
    dealt, number = placed.join(nodes, "centre"), F.xxhash64("vec_id")
    leaves = dealt.select("centre", F.pmod(number, "leaves").cast("int").alias("part"), "vec_id", "vector")
    queries = dealt.where("asked").select(
        F.col("centre").alias("home"), (F.col("first_group") + F.pmod(number, "groups")).cast("int").alias("group"),
        "vec_id", "vector")
    homes = [(c, group) for c, (first, count) in groups_of.items() for group in range(first, first + count)]
    first = saved(_search(queries.withColumn("floor", F.lit(None).cast("long")), leaves,
                          [(c, group, c, 0, 0) for c, group in homes], k, dim, kind), "first-scores")
    worst = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
    queries = saved(queries.join(worst, "vec_id", "left"), "queries")
    floors = {(r.home, r.group): r.floor for r in queries.groupBy("home", "group").agg(
        F.when(F.count("floor") == F.count(F.lit(1)), F.min("floor")).alias("floor")).collect()}
    numbers = sorted(tops)
    radii = np.array([tops[c].radius for c in numbers])
    pairs = []
    for (home, group), floor in floors.items():
        bound = _bound(centres[home], tops[home].radius, centres[numbers], radii)
        pairs += [(home, group, c, int(c == home), leaves_of[c] - 1)
                  for c, most in zip(numbers, bound, strict=True) if floor is None or most >= floor]
    found = first.unionByName(_search(queries, leaves, pairs, k, dim, kind))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def quantised(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of each component; null if one is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))
