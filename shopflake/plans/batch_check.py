"""Check a batch of snowflake rows before it joins the warehouse, and add it if it fits.

Only the batch is checked. Its keys are looked up in the warehouse, of which no more than the key
columns is read; tables are stored in the order of their keys, so for new ids most files are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.plans.batch_log import BatchLog

#: Ranges that are drawn around a batch's keys to skip the rest of a table.
RANGES = 32
FAULTS = "table_name string, row_id bigint, column_name string, reason string"


def within_reach(table: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``key`` lies in one of a few ranges that hold all ``wanted`` keys."""
    cuts = wanted.approxQuantile(key, [k / RANGES for k in range(1, RANGES)], 0.01)
    part = reduce(lambda a, c: a + (F.col(key) > c).cast("int"), sorted(set(cuts)), F.lit(0))
    ranges = wanted.where(F.col(key).isNotNull()).groupBy(part.alias("part")).agg(
        F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return table.where(reduce(lambda a, r: a | F.col(key).between(r.low, r.high), ranges, F.lit(False)))


def _faults(rows: DataFrame, table: str, columns: list[str], reason: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col(schemas.primary_key(table)).alias("row_id"),
                       F.lit(",".join(columns)).alias("column_name"), F.lit(reason).alias("reason"))


def batch_faults(batch: dict[str, DataFrame], warehouse: dict[str, DataFrame]) -> DataFrame:
    """``FAULTS``: one row for each row of ``batch`` and each of its faults.

    * ``key_taken``: the warehouse holds the row's primary key, or its values of a unique rule;
    * ``key_repeated``: another row of the batch holds them;
    * ``missing_value``: a column that must be filled is NULL;
    * ``missing_reference``: a reference matches no row of the warehouse or the batch. NULL passes.
    """
    found = []
    for table, rows in batch.items():
        key = schemas.primary_key(table)
        for columns in [[key], *schemas.UNIQUE_RULES.get(table, [])]:
            filled, held = rows.dropna(subset=columns), warehouse[table]
            if columns == [key]:
                held = within_reach(held, key, filled.select(key))
            found.append(_faults(filled.join(held.select(columns), columns, "left_semi"), table, columns, "key_taken"))
            repeated = filled.groupBy(columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
            found.append(_faults(filled.join(repeated, columns, "left_semi"), table, columns, "key_repeated"))
        for column in [key, *schemas.NOT_NULL_RULES.get(table, [])]:
            found.append(_faults(rows.where(F.col(column).isNull()), table, [column], "missing_value"))
        for child, column, parent in schemas.REFERENCES:
            if child == table:
                parents = [t[parent].select(F.col(schemas.primary_key(parent)).alias(column))
                           for t in (warehouse, batch) if parent in t]
                # each value is looked up once, however many rows hold it
                missing = rows.select(column).dropna().distinct().join(
                    reduce(DataFrame.unionByName, parents), column, "left_anti")
                found.append(_faults(rows.join(missing, column, "left_semi"), table, [column], "missing_reference"))
    return reduce(DataFrame.unionByName, found).distinct()


class GrowingWarehouse:
    """Snowflake tables under ``root`` that grow by whole batches."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._log = spark, BatchLog(spark, root)

    def tables(self) -> dict[str, DataFrame]:
        """All ten tables, with the rows of every batch added so far."""
        paths = self._log.paths()
        return {t: self._spark.read.schema(schemas.struct(schemas.SNOWFLAKE[t])).parquet(*paths[t])
                if t in paths else self._spark.createDataFrame([], schemas.struct(schemas.SNOWFLAKE[t]))
                for t in schemas.SNOWFLAKE_ORDER}

    def add(self, name: str, batch: dict[str, DataFrame]) -> None:
        """Add ``batch`` unchecked, such as the tables of a warehouse that was checked when built.

        Tables are written after those that they refer to, customers before sales.
        """
        if self._log.find(name) is None:
            run, tables = self._log.begin(name), [t for t in schemas.SNOWFLAKE_ORDER if t in batch]
            for table in tables:
                if run.finished(table) is None:
                    run.write(table, batch[table], sort_by=[schemas.primary_key(table)])
            self._log.add(run, tables)

    def append(self, name: str, batch: dict[str, DataFrame]) -> DataFrame:
        """Add ``batch`` if it has no fault; returns its faults, see :func:`batch_faults`.

        With a fault the warehouse stays as it is, and the corrected batch may come under the same name.
        A batch that was added already has none.
        """
        if self._log.find(name):
            return self._spark.createDataFrame([], FAULTS)
        count, path = self._log.begin(name).report("faults", batch_faults(batch, self.tables()))
        if not count:
            self.add(name, batch)
        return self._spark.read.schema(FAULTS).parquet(path)
