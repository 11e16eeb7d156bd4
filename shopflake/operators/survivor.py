"""Pick one whole surviving row per key.

A dimension member is built from many raw lines that disagree on its
attributes. The survivor is the line with the greatest value of a ranking
column (an email or a name) in binary, code-point order, where any non-null
value beats NULL. Remaining ties are broken by the other carried columns, so
the choice is repeatable, and all attributes come from that one line.

The pick is an aggregate, ``max(struct(rank, attrs...))``, not a window: Spark
combines it map-side, so a key that holds a third of all lines (a house
account, say) is reduced in every map task before the shuffle instead of being
sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANK = "__survivor_rank"
_BEST = "__survivor"


def keep_best(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: str,
    carry: Sequence[str],
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the carried columns of the best line.

    ``rank_by`` orders the lines (greatest wins, NULL loses); ``carry`` lists
    the columns to return besides the keys, optionally renamed via ``rename``.
    NULL key values form their own group; filter them out beforehand if they
    should not survive.
    """
    rename = rename or {}
    tie_breakers = [c for c in carry if c != rank_by]
    packed = F.struct(
        F.col(rank_by).alias(_RANK),
        *[F.col(c) for c in tie_breakers],
        *([F.col(rank_by)] if rank_by in carry else []),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias(_BEST))
    out: list[Column] = [F.col(k) for k in keys]
    out += [F.col(f"{_BEST}.{c}").alias(rename.get(c, c)) for c in carry]
    return best.select(*out)
