"""Global competition rank (``rank()`` over the whole table) without one task.

``rank().over(Window.orderBy(m))`` sorts every row in a single partition.
Here the rank of a value v is computed as 1 + the number of rows with a
strictly greater value, in a distributed way:

1. count rows per distinct value (map-side combined);
2. split the value range into buckets at approximate quantiles (a scalar
   subquery: one small array, evaluated once);
3. per bucket, total the counts (one row per bucket) and turn them into
   running offsets, a window over at most ``buckets`` rows;
4. within each bucket, a window partitioned by bucket gives the count of
   strictly greater values; the bucket holds about 1/buckets of the values;
5. join the rank of each value back to the rows.

Rows with a NULL value rank after all others: 1 + the number of non-null rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank_desc(df: DataFrame, measure: str, rank_col: str = "rank",
                     buckets: int = 512) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + rows with a strictly greater ``measure``."""
    values = df.where(F.col(measure).isNotNull()).groupBy(measure).agg(
        F.count(F.lit(1)).alias("__n"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = values.select(F.percentile_approx(measure, fractions, 10000)).scalar()
    # bucket 0 holds the largest values: count the boundaries strictly above v
    bucketed = values.withColumn("__bounds", bounds).withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda b: b > F.col(measure)))).drop("__bounds")
    totals = bucketed.groupBy("__bucket").agg(F.sum("__n").alias("__bucket_n"))
    before_bucket = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__bucket_n").over(before_bucket),
                                                   F.lit(0)).alias("__offset"))
    in_bucket = Window.partitionBy("__bucket").orderBy(F.col(measure).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("__above", F.coalesce(F.sum("__n").over(in_bucket), F.lit(0)))
    ranked = ranked.join(F.broadcast(offsets), "__bucket").select(
        F.col(measure).alias("__value"),
        (F.col("__offset") + F.col("__above") + 1).cast("int").alias(rank_col))
    non_null = df.where(F.col(measure).isNotNull()).select(F.count(F.lit(1))).scalar()
    joined = df.join(ranked, df[measure] == ranked["__value"], "left").drop("__value")
    return joined.withColumn(rank_col, F.coalesce(F.col(rank_col), (non_null + 1).cast("int")))
