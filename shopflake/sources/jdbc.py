"""Read and write warehouse tables over JDBC.

Reads are split into parallel range queries on a numeric column (usually
the table's id); without a split column a table is read by a single task,
which only suits small dimensions. Writes go through Spark's JDBC writer with
batched inserts, one connection per task. The driver class must be on the
cluster's classpath; credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              split_column: str | None = None, partitions: int = 64,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table, split into ``partitions`` range queries on ``split_column``.

    ``bounds`` (lowest, highest value) are fetched with one ``min``/``max``
    query when not given; they only shape the split, every row is read.
    """
    if split_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if bounds is None:
        query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, query, properties=properties).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=properties)
        bounds = (int(row["lo"]), int(row["hi"]))
    return spark.read.jdbc(url, table, column=split_column, lowerBound=bounds[0],
                           upperBound=bounds[1] + 1, numPartitions=partitions,
                           properties=properties)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 10000,
               max_connections: int | None = None) -> None:
    """Write ``df`` into ``table``; ``max_connections`` caps parallel inserts."""
    props = {**properties, "batchsize": str(batch_size)}
    if max_connections is not None:
        props["numPartitions"] = str(max_connections)
    df.write.jdbc(url, table, mode=mode, properties=props)
