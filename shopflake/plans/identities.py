"""The people behind customer ids.

One customer id may stand for several people, and one person may have bought under several ids, so
people are told by *clues* in the raw lines: the e-mail address, and the full name together with the
postal code. Clues are compared without regard to case and surrounding white space. Lines that share a
clue belong to one person, and so do lines linked by a chain of shared clues of any length.

The graph has clues as nodes, not lines: a line with both clues links them. A clue that a tenth of all
lines carry is thus one node, and lines are reduced to one row per clue pair before any of them move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflake.functions.money import money
from shopflake.operators.components import components
from shopflake.operators.keys import assign_ids
from shopflake.session import saved

_SPACE = r"[\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
NAME_CLUE = ["customer_first_name", "customer_last_name", "customer_postal_code"]
_NAME = ["first", "last", "postal"]
#: Columns that say who a customer is.
PERSONAL = [*NAME_CLUE, "customer_email", "customer_pet_name"]


def cleaned(text: str) -> Column:
    """Lower case without white space at the ends; NULL if nothing is left."""
    bare = F.regexp_replace(F.lower(text), f"^{_SPACE}|{_SPACE}$", "")
    return F.when(bare != "", bare)


def with_clues(raw: DataFrame) -> DataFrame:
    """``raw`` with its clues: ``email``, and ``first, last, postal``, which are NULL unless all are there."""
    parts = [cleaned(c) for c in NAME_CLUE]
    whole = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return raw.withColumns({"email": cleaned("customer_email"),
                            **{n: F.when(whole, p) for n, p in zip(_NAME, parts, strict=True)}})


def people(clues: DataFrame) -> DataFrame:
    """``email, first, last, postal, person_id`` for each distinct combination of clues in ``clues``.

    ``person_id`` is a positive integer; rows without any clue aren't listed.
    """
    pairs = saved(clues.select("email", *_NAME).distinct().where("email is not null or first is not null"), "clues")
    emails = saved(assign_ids(pairs.where("email is not null"), ["email"], "email_node"), "email-clues")
    names = saved(assign_ids(pairs.where("first is not null"), _NAME, "name_node"), "name-clues")
    # e-mail addresses have even nodes and names odd ones
    nodes = saved(pairs.join(emails, "email", "left").join(names, _NAME, "left").select(
        "email", *_NAME, (F.col("email_node") * 2).alias("one"), (F.col("name_node") * 2 + 1).alias("other")),
        "clue-nodes")
    found = saved(components(nodes.where("one is not null and other is not null").select("one", "other")), "people")
    node = F.coalesce("one", "other")
    return nodes.withColumn("node", node).join(found, "node", "left").select(
        "email", *_NAME, F.coalesce("component", "node").alias("person_id"))


def resolve_people(raw: DataFrame) -> DataFrame:
    """One row per person: ``person_id, email, emails, customer_ids, lines, total_spent``.

    ``email`` is the least of the person's addresses and ``emails`` counts them. All lines without a
    clue form one more row, with NULL as ``person_id``.
    """
    keys = ["email", *_NAME]
    lines = saved(with_clues(raw).groupBy(*keys, "sale_customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_total_price").alias("spent")), "lines-by-clue")
    known = people(lines)
    same = [lines[k].eqNullSafe(known[k]) for k in keys]
    named = saved(lines.join(known, same, "left").select(
        "person_id", lines["email"], "sale_customer_id", "lines", "spent"), "lines-by-person")
    totals = named.groupBy("person_id").agg(F.min("email").alias("email"), F.sum("lines").alias("lines"),
                                            money(F.sum("spent")).alias("total_spent"))

    def distinct(column: str, name: str) -> DataFrame:
        """Distinct values are counted after they are spread over tasks, however many one person has."""
        return named.where(F.col(column).isNotNull()).select("person_id", column).distinct().groupBy(
            F.col("person_id").alias("person")).agg(F.count(F.lit(1)).alias(name))

    for column, name in (("email", "emails"), ("sale_customer_id", "customer_ids")):
        counted = distinct(column, name)
        totals = totals.join(counted, totals["person_id"].eqNullSafe(counted["person"]), "left").drop("person")
    return totals.select("person_id", "email", F.coalesce("emails", F.lit(0)).alias("emails"),
                         F.coalesce("customer_ids", F.lit(0)).alias("customer_ids"), "lines", "total_spent")


def erase_lapsed(raw: DataFrame, since: str) -> DataFrame:
    """``raw`` without personal data in the lines of people who haven't bought since the date ``since``.

    Names, e-mail address, postal code and pet name become NULL in all lines of such a person; everything
    else stays. A line without any clue is a person of its own. People without any sale date are kept.
    """
    keys = ["email", *_NAME]
    dated = saved(with_clues(raw).groupBy(*keys).agg(F.max("sale_date").alias("latest")), "latest-by-clue")
    known = people(dated)
    same = [dated[k].eqNullSafe(known[k]) for k in keys]
    lapsed = dated.join(known, same).groupBy("person_id").agg(F.max("latest").alias("latest")).where(
        F.col("latest") < F.lit(since).cast("date")).select("person_id")
    gone = saved(known.join(lapsed, "person_id", "left_semi").select(*[F.col(k).alias(f"gone_{k}") for k in keys]),
                 "lapsed-clues")
    lines = with_clues(raw)
    marked = lines.join(gone, [lines[k].eqNullSafe(gone[f"gone_{k}"]) for k in keys], "left")
    clueless = F.col("email").isNull() & F.col("first").isNull()
    lapse = F.when(clueless, F.coalesce(F.col("sale_date") < F.lit(since).cast("date"), F.lit(False))).otherwise(
        F.coalesce("gone_email", "gone_first").isNotNull())
    return marked.select(*[F.when(~lapse, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in raw.columns])
