"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window numbers rows in one task, which
only suits bounded tables. Here every partition is numbered locally and
shifted by the number of rows in the partitions before it, which is how
``zipWithIndex`` works, expressed with DataFrame operations:

1. tag each row with its partition id and ``monotonically_increasing_id``
   (partition id in the upper 31 bits, position in the lower 33);
2. count rows per partition (one small row per partition) and turn the counts
   into running offsets; that table is bounded by the partition count, so it
   is safe to broadcast;
3. id = start + offset of the partition + position in the partition.

The input is evaluated twice (once to count, once to number), so both passes
must see the same partitions in the same order. A shuffle output does not
guarantee that (adaptive execution may coalesce partitions differently, and
fetch order varies), so by default the input is first checkpointed to the
session's shared checkpoint folder; the checkpoint also cuts the lineage and
makes the ids survive a lost executor. A plain file scan has fixed splits and
may skip the checkpoint (``materialise=False``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflake.session import shared_dir

_PID = "__part"
_POS = "__pos"
_BASE = "__base"
_POSITION_BITS = 33


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result has fixed partitions and no lineage above the checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, id_col: str, start: int | Column = 1,
                materialise_input: bool = True) -> DataFrame:
    """Append ``id_col``: distinct consecutive integers from ``start``.

    ``start`` may be a literal or a column expression of a one-row value known
    to the caller (for example a previous maximum id + 1). Pass
    ``materialise_input=False`` only for inputs with fixed partitions, such as
    a direct Parquet scan.
    """
    if materialise_input:
        df = materialise(df)
    tagged = df.withColumns({
        _PID: F.spark_partition_id(),
        _POS: F.monotonically_increasing_id(),
    })
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_BASE))
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), _POSITION_BITS)
    numbered = tagged.join(F.broadcast(offsets), _PID, "inner")
    return numbered.withColumn(id_col, (start_col + F.col(_BASE) + local).cast("long")).drop(
        _PID, _POS, _BASE)


def sorted_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows unique on ``keys`` and sort each partition by them.

    Gives the same layout for the same rows on every run, so ids assigned
    after it are repeatable. The partition count is left to adaptive
    execution, which merges the small partitions of a small table.
    """
    cols = [F.col(k) for k in keys]
    return df.repartition(*cols).sortWithinPartitions(*[c.asc_nulls_last() for c in cols])


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` rows, deduplicated map-side first, laid out by key.

    The map-side combine means a key held by a third of all rows costs one
    row per map task before the shuffle.
    """
    return sorted_by_key(df.select(*keys).distinct(), keys)


def assign_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Distinct ``keys`` of ``df`` with a dense id column in front, from 1."""
    numbered = number_rows(distinct_keys(df, keys), id_col)
    return numbered.select(id_col, *keys)
