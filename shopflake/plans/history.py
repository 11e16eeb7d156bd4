"""Customers over time: what was known about them, and from when to when.

Raw lines repeat a customer's details as they were on the day of the sale. From them comes one
*version* per period in which the details didn't change, so that an old sale can be reported
under the details of its own day. Periods follow each other without gaps, and the last one is open.

Lines are reduced to one row per customer and day before anything is ordered, so a house account
with a tenth of all lines has as many rows as there are days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflake.functions.money import money

#: Details that make up a customer's state, by the column that holds them in raw lines.
DETAILS = {"customer_email": "email", "customer_country": "country", "customer_postal_code": "postal_code"}


def versions(rows: DataFrame, key: str, day: str, details: Sequence[str]) -> DataFrame:
    """``key, version, *details, valid_from, valid_to`` for each period without a change.

    The state of a day is the greatest row of ``details`` on it, compared column by column with
    NULL lowest, so neither the order of the rows nor repeated ones matter. Rows without a key or a
    day are ignored. A state that comes back later is a new version. ``valid_to`` is the day before
    the next version, NULL for the last.
    """
    daily = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull()).groupBy(key, day).agg(
        F.max(F.struct(*details)).alias("state"))
    order = Window.partitionBy(key).orderBy(day)
    changed = daily.withColumns({"before": F.lag("state").over(order), "place": F.row_number().over(order)}).where(
        (F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        key, F.row_number().over(order).alias("version"), *[F.col(f"state.{d}").alias(d) for d in details],
        F.col(day).alias("valid_from"), F.date_sub(F.lead(day).over(order), 1).alias("valid_to"))


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of each customer's email, country and postal code."""
    found = versions(raw, "sale_customer_id", "sale_date", list(DETAILS))
    return found.withColumnsRenamed({"sale_customer_id": "customer_id", **DETAILS})


def at_date(rows: DataFrame, history: DataFrame, key: str, day: str, take: Sequence[str]) -> DataFrame:
    """``rows`` with the ``take`` columns of the version of ``history`` that was valid on ``day``.

    ``history`` has ``key``, ``valid_from`` and one row per version. The columns are NULL before the
    first version, and for rows without a key or a day. Only the distinct days of each key are matched
    with its versions; the rows then join on key and day, which spreads a frequent key over its days.
    """
    found = F.struct(*[F.col(c) for c in take])
    days = rows.select(F.col(key).alias("k"), F.col(day).alias("d")).dropna().distinct().withColumn(
        "state", F.lit(None).cast(history.select(found.alias("s")).schema["s"].dataType))
    starts = history.select(F.col(key).alias("k"), F.col("valid_from").alias("d"), found.alias("state"))
    order = Window.partitionBy("k").orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.withColumn("asked", F.lit(True)).unionByName(starts.withColumn("asked", F.lit(False))).withColumn(
        "valid", F.last("state", ignorenulls=True).over(order)).where("asked").select("k", "d", "valid")
    return rows.join(known, (rows[key] == known["k"]) & (rows[day] == known["d"]), "left").select(
        *[rows[c] for c in rows.columns], *[F.col(f"valid.{c}").alias(c) for c in take])


def revenue_by_country_then_and_now(raw: DataFrame) -> DataFrame:
    """Revenue per country where customers lived when they bought, and where they live now.

    ``country, revenue_then, revenue_now`` for each country that any version holds; NULL is one too.
    """
    history = customer_history(raw)
    sales = raw.where("sale_customer_id is not null and sale_date is not null").groupBy(
        F.col("sale_customer_id").alias("customer_id"), "sale_date").agg(F.sum("sale_total_price").alias("revenue"))
    then = at_date(sales, history, "customer_id", "sale_date", ["country"]).groupBy("country").agg(
        F.sum("revenue").alias("revenue_then"))
    latest = history.where("valid_to is null").select("customer_id", "country")
    now = sales.groupBy("customer_id").agg(F.sum("revenue").alias("revenue")).join(latest, "customer_id").groupBy(
        "country").agg(F.sum("revenue").alias("revenue_now"))
    zero = F.lit(None).cast("decimal(38,2)")
    parts = then.withColumn("revenue_now", zero).unionByName(now.withColumn("revenue_then", zero)).unionByName(
        history.select("country").distinct().withColumns({"revenue_then": zero, "revenue_now": zero}))
    return parts.groupBy("country").agg(*[
        money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("revenue_then", "revenue_now")])
