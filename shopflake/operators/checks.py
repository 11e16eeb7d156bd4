"""Integrity rules that a database would enforce on insert, as queries.

Each check returns its violations as a DataFrame (empty when the rule holds),
so a pipeline can refuse to publish and a person can see what broke. All are
aggregations or anti-joins that Spark distributes; none collects a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Key values held by more than one row; a value with a NULL part never collides.

    Returns ``table_name, key_columns, key_value, rows`` where ``key_value``
    is the values as text joined by ``'|'``.
    """
    filled = df.select(*cols).dropna(how="any", subset=list(cols))
    counted = filled.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(cols)).alias("key_columns"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def null_counts(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Columns among ``cols`` that hold NULLs, with how many rows are NULL.

    One pass over the table computes all counts; the result is unpivoted to
    ``table_name, column_name, rows`` and filtered to non-zero counts.
    """
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("rows"))
        for c in cols])).alias("v"))
    return stacked.select(F.lit(table).alias("table_name"), "v.column_name", "v.rows").where(
        F.col("rows") > 0)


def orphan_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                      child_table: str) -> DataFrame:
    """Non-null reference values with no parent row, with how many rows hold them.

    Child values are counted per value first (map-side combined), so the
    anti-join sees one row per distinct value, not one per referencing row.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_key).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    missing = values.join(keys, values[column] == keys["__parent_key"], "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
        F.col(column).cast("bigint").alias("missing_id"), F.col("rows").cast("bigint"))


def type_violations(df: DataFrame, columns: Sequence[tuple[str, str, int | None]],
                    table: str) -> DataFrame:
    """Values that do not fit their declared staging type, counted per column.

    ``columns`` is ``[(name, type, max_len)]``: strings longer than
    ``max_len`` characters and numbers outside a narrower decimal type are
    counted. One pass over the table; returns ``table_name, column_name,
    reason, rows`` for columns with at least one violation.
    """
    checks = []
    for name, typ, limit in columns:
        if name not in df.columns:
            continue
        if typ == "string" and limit:
            checks.append((name, "too_long", F.char_length(name) > limit))
        elif typ.startswith("decimal"):
            checks.append((name, "overflow",
                           F.col(name).isNotNull() & F.col(name).try_cast(typ).isNull()))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, reason string, rows bigint")
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"c{i}")
                      for i, (_, _, cond) in enumerate(checks)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason"),
                 F.col(f"c{i}").cast("bigint").alias("rows"))
        for i, (name, reason, _) in enumerate(checks)])).alias("v"))
    return stacked.select(F.lit(table).alias("table_name"), "v.column_name", "v.reason",
                          "v.rows").where(F.col("rows") > 0)


def values_out_of_range(df: DataFrame, columns: Sequence[tuple[str, str, int | None]],
                        key: str) -> DataFrame:
    """``key, column_name, reason`` for each value that doesn't fit its declared column.

    ``columns`` is ``[(name, type, max_len)]``. A string is ``too_long`` above ``max_len``
    characters and a number is an ``overflow`` outside its type.
    """
    found = []
    for name, typ, limit in columns:
        if typ == "string" and limit:
            bad, reason = F.char_length(name) > limit, "too_long"
        elif typ == "int" or typ.startswith("decimal"):
            bad, reason = F.col(name).isNotNull() & F.col(name).try_cast(typ).isNull(), "overflow"
        else:
            continue
        found.append(F.when(bad, F.struct(F.lit(name).alias("column_name"),
                                          F.lit(reason).alias("reason"))))
    faults = F.explode(F.filter(F.array(*found), lambda f: f.isNotNull()))
    return df.select(key, faults.alias("fault")).select(key, "fault.*")
