"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflake.session import saved, table_path

__all__ = ["HEAVY_SHARE", "fresh", "join_by_group", "read", "saved"]

#: A key counts as heavy from this share of all rows on, so at most 1 / share keys are heavy.
HEAVY_SHARE = 1 / 2000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fresh(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores in front until no column of ``taken`` is called so."""
    lowered = {c.lower() for c in taken}
    while name.lower() in lowered:
        name = "_" + name
    return name


def join_by_group(rows: DataFrame, groups: DataFrame, key: str, size: str,
                  total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per ``key``) that a hot key can't slow.

    ``size`` is the column of ``groups`` with the number of rows of its key and
    ``total`` the number of all rows. Keys that hold at least ``HEAVY_SHARE`` of
    the rows are few by definition, so they are broadcast and their rows stay
    where they are; all others go through an ordinary shuffled join.
    """
    bound = max(1000, int(total * HEAVY_SHARE))
    heavy = groups.where(F.col(size) >= bound)
    light = groups.where(F.col(size) < bound)
    return (rows.join(F.broadcast(heavy), key)
            .unionByName(rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
                         .join(light, key)))
