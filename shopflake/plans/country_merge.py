"""Merge countries that are one country written in several ways, and all that refers to them.

Names are variants if they agree without accents, case and surplus white space. Of the variants the one
with the least id stays, its name unchanged. Cities, customers and sellers move to it. Cities that thereby
share name and country merge in the same way, and stores and suppliers move to the one that stays.

The cleaned tables go into a new run, which replaces the old one only after its keys and references were
checked.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflake import schemas
from shopflake.operators.checks import duplicate_keys, orphan_references
from shopflake.plans.parallel import in_parallel
from shopflake.plans.pipeline import IntegrityError, Run

TABLES = ["dim_country", "dim_city", "dim_customer", "dim_seller", "dim_store", "dim_supplier"]
MOVES = "table_name string, old_id bigint, new_id bigint, moved bigint"
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str) -> str:
    """``name`` without combining marks, in lower case, with single spaces inside and none around."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return _SPACE.sub(" ", "".join(letters).lower()).strip(" ")


def _plain(name: Column) -> Column:
    """Spark has no function that takes accents off, so the few distinct names go through Python."""
    def run(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else plain_name(n) for n in names.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(name)


def _survivors(rows: DataFrame, key: str, same: list[str]) -> DataFrame:
    """``old_id, new_id`` for each row that isn't the first, by ``key``, of those alike in ``same``."""
    first = F.min(key).over(Window.partitionBy(*same))
    return rows.select(F.col(key).alias("old_id"), first.alias("new_id")).where("old_id <> new_id")


def _move(table: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``table`` with the references in ``column`` moved to the ids that stay."""
    joined = table.join(moves.select("old_id", "new_id"), table[column] == moves["old_id"], "left")
    return joined.withColumn(column, F.coalesce("new_id", column)).select(table.columns)


def _moved(table_name: str, moves: DataFrame, referring: list[tuple[DataFrame, str]]) -> DataFrame:
    """The report on ``moves``, with the number of rows that held each id before."""
    held = reduce(DataFrame.unionByName, [t.select(F.col(c).alias("old_id")) for t, c in referring]).groupBy(
        "old_id").agg(F.count(F.lit(1)).alias("moved"))
    return moves.join(held, "old_id", "left").select(
        F.lit(table_name).alias("table_name"), "old_id", "new_id", F.coalesce("moved", F.lit(0)).alias("moved"))


def _violations(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys in the cleaned tables, and references that had a target before and have none now."""
    problems = []
    for name in TABLES:
        for columns in [[schemas.primary_key(name)], *schemas.UNIQUE_RULES.get(name, [])]:
            problems.append(duplicate_keys(after[name], columns, name).select(
                "table_name", "key_columns", "key_value"))
    for child, column, parent in schemas.REFERENCES:
        if child in TABLES and parent in TABLES:
            lost, missing = (orphan_references(tables[child], column, tables[parent], schemas.primary_key(parent), child)
                             for tables in (after, before))
            problems.append(lost.join(missing, "missing_id", "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(column).alias("key_columns"),
                F.col("missing_id").cast("string").alias("key_value")))
    return reduce(DataFrame.unionByName, problems)


def merge_country_variants(tables: dict[str, DataFrame], run: Run) -> DataFrame:
    """Write the six cleaned dimensions into ``run`` and publish it; returns what was merged away.

    ``table_name, old_id, new_id, moved`` for each country and city that is gone; ``moved`` counts the rows
    that referred to it. If a check fails, :class:`IntegrityError` is raised and the old tables stay.
    """
    t = tables
    # distinct names first, so that Python sees each once
    names = t["dim_country"].select("country_name").distinct().withColumn("plain", _plain(F.col("country_name")))
    countries = t["dim_country"].join(names, "country_name")
    run.write("country_moves", _survivors(countries, "country_id", ["plain"]))
    country_moves = run.read("country_moves")
    run.write("dim_city_moved", _move(t["dim_city"], "country_id", country_moves))
    cities = run.read("dim_city_moved")
    run.write("city_moves", _survivors(cities.where("country_id is not null and city_name is not null"), "city_id",
                                       ["city_name", "country_id"]))
    city_moves = run.read("city_moves")
    cleaned = {
        "dim_country": t["dim_country"].join(
            country_moves, t["dim_country"]["country_id"] == country_moves["old_id"], "left_anti"),
        "dim_city": cities.join(city_moves, cities["city_id"] == city_moves["old_id"], "left_anti"),
        **{name: _move(t[name], "country_id", country_moves) for name in ("dim_customer", "dim_seller")},
        **{name: _move(t[name], "city_id", city_moves) for name in ("dim_store", "dim_supplier")},
    }
    in_parallel({name: lambda name=name: run.write(name, cleaned[name]) for name in TABLES})
    count, path = run.report("violations", _violations(t, {name: run.read(name) for name in TABLES}))
    if count:
        raise IntegrityError(f"{count} violations, listed in {path}")
    run.write("merged", _moved("dim_country", country_moves, [
        (t[n], "country_id") for n in ("dim_city", "dim_customer", "dim_seller")]).unionByName(
        _moved("dim_city", city_moves, [(t[n], "city_id") for n in ("dim_store", "dim_supplier")])))
    run.publish()
    return run.read("merged")
