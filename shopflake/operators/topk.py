"""Top-k rows overall and per group.

Overall top-k is ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so nothing is sorted globally.

Per-group top-k with shared ranks filters ``rank() <= k``; Spark then inserts
a partial ``WindowGroupLimit`` before the shuffle, so even a group holding a
third of all rows sends at most k rows (plus ties) per task to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, NULL measures last.

    Ties at the cut-off are broken by ``tie_break`` ascending (NULLs last), so
    the choice is repeatable.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], measure: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties sharing a rank.

    Rank is 1 plus the number of rows in the group with a strictly greater
    measure; rows with a NULL measure rank after all others.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
