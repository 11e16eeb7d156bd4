"""Running totals over a whole table without sorting it in one task.

The rows are sorted into ranges, one per partition, and saved. Each partition
then works out its own running values, and the totals of the partitions before
it, one small row each, are added on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflake.operators.keys import materialise


def _before(how: str, column: str, over) -> Column:
    return (F.sum if how == "sum" else F.max)(column).over(
        over.rowsBetween(Window.unboundedPreceding, -1))


def running(df: DataFrame, order: list[Column], values: dict[str, tuple[str, str]]) -> DataFrame:
    """Add columns over all rows that come before a row in ``order``.

    ``values`` maps each new column to ``("sum" or "max", column)``. The result is NULL where
    no earlier row has a value. ``order`` should leave no ties.
    """
    rows = materialise(df.orderBy(*order)).withColumns(
        {"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
    totals = rows.groupBy("__part").agg(*[
        (F.sum if how == "sum" else F.max)(column).alias(f"__{new}")
        for new, (how, column) in values.items()])
    earlier = totals.select("__part", *[
        _before(how, f"__{new}", Window.orderBy("__part")).alias(f"__{new}")
        for new, (how, _) in values.items()])
    joined = rows.join(F.broadcast(earlier), "__part")
    inside = Window.partitionBy("__part").orderBy("__at")
    for new, (how, column) in values.items():
        here, carried = _before(how, column, inside), F.col(f"__{new}")
        both = here + carried if how == "sum" else F.greatest(here, carried)
        joined = joined.withColumn(new, F.coalesce(both, here, carried))
    return joined.select(*df.columns, *values)
