"""Resolve natural keys to surrogate ids with left joins.

Lookups use plain equality, never null-safe equality: a natural key with a
NULL part matches nothing and resolves to a NULL id. Such rows can never
match, yet a hash join would still send all of them to the one reducer that
owns the NULL hash. :func:`resolve` therefore adds a salt to the join key of
incomplete keys so they spread over all reducers. AQE still broadcasts the
lookup side when its measured size is under the broadcast threshold, and
falls back to a (skew-aware) sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflake.operators.keys import materialise

_SALT = "__salt"
SALT_BUCKETS = 256


def resolve(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[tuple[str, str]],
    take: Sequence[str],
    salt_from: Column | None = None,
) -> DataFrame:
    """Left-join ``lookup`` on ``df[a] == lookup[b]`` for each ``(a, b)`` in ``on``.

    Adds the ``take`` columns of ``lookup`` (NULL when no row matches).
    ``lookup`` must be unique on its ``b`` columns so no row is multiplied.
    ``salt_from`` is a deterministic per-row value (for example a row id)
    used to spread rows whose key has a NULL part; without it all such rows
    share one salt.
    """
    left_cols = [a for a, _ in on]
    complete = F.lit(True)
    for a in left_cols:
        complete = complete & F.col(a).isNotNull()
    spread = (F.pmod(F.xxhash64(salt_from), F.lit(SALT_BUCKETS)) + 1
              if salt_from is not None else F.lit(1))
    left = df.withColumn(_SALT, F.when(complete, F.lit(0)).otherwise(spread).cast("int"))
    right_names = {b: f"__lk_{i}" for i, (_, b) in enumerate(on)}
    # Not a literal, so the optimiser keeps the salt as a join key; the key
    # equality alone already stops salted (incomplete) rows from matching.
    first = right_names[on[0][1]]
    right = lookup.select(
        *[F.col(b).alias(right_names[b]) for _, b in on],
        *[F.col(t) for t in take],
    ).withColumn(_SALT, F.when(F.col(first).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    cond = [left[a] == right[right_names[b]] for a, b in on] + [left[_SALT] == right[_SALT]]
    joined = left.join(right, cond, "left")
    return joined.drop(_SALT, *right_names.values())


def attach(df: DataFrame, dim: DataFrame, key: str, take: Sequence[str],
           dim_key: str | None = None) -> DataFrame:
    """Left-join dimension attributes onto rows that hold one id column.

    Meant for already aggregated rows (one per id), where a NULL id is at
    most one row, so no salting is needed.
    """
    dim_key = dim_key or key
    right = dim.select(F.col(dim_key).alias("__dim_key"), *[F.col(t) for t in take])
    return df.join(right, df[key] == right["__dim_key"], "left").drop("__dim_key")


def attach_to_few(few: DataFrame, dim: DataFrame, key: str, take: Sequence[str]) -> DataFrame:
    """:func:`attach` for a result of a few rows (a top-k cut).

    ``few`` is checkpointed first (so the aggregation
    behind it runs once), then the dimension is reduced to the matching ids
    by a semi-join that broadcasts only those ids. A dimension that grows
    with the data is thus never shuffled or broadcast whole for a handful of
    rows, and the fact is not scanned twice.
    """
    few = materialise(few)
    ids = F.broadcast(few.select(F.col(key).alias("__few_key")).where(
        F.col("__few_key").isNotNull()))
    reduced = dim.join(ids, dim[key] == ids["__few_key"], "left_semi")
    return attach(few, reduced, key, take)
