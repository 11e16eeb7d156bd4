"""Read warehouse and staging tables stored as Parquet.

Tables are read with their declared column types (a cast of an already
matching column is free), so jobs see the same schema whether a table came
from this library's writer or from elsewhere. Column pruning and filters
still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.session import table_path

RAW_CSV_LINES = [("file_name", "string"), ("line_no", "bigint"), ("line", "string")]

DECLARED: dict[str, list[tuple[str, str]]] = {
    "mock_data": [(c, t) for c, t, _ in schemas.RAW_COLUMNS],
    "raw_csv_lines": RAW_CSV_LINES,
    **schemas.SNOWFLAKE,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, conformed to its declared types."""
    df = spark.read.parquet(table_path(folder, name))
    declared = DECLARED.get(name)
    if declared is None:
        return df
    present = set(df.columns)
    return df.select(*[
        (F.col(c).cast(t) if c in present else F.lit(None).cast(t)).alias(c)
        for c, t in declared
    ])


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def read_snowflake(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All ten snowflake tables of ``folder`` by name."""
    return read_tables(spark, folder, schemas.SNOWFLAKE_ORDER)
