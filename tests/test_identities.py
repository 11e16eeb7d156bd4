from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflake import schemas
from shopflake.plans import identities, pipeline
from shopflake.sources.tables import read_table

COLUMNS = ["customer_email", "customer_first_name", "customer_last_name", "customer_postal_code",
           "sale_customer_id", "sale_total_price", "sale_date", "customer_pet_name"]


def _lines(spark, rows):
    present = dict.fromkeys(schemas.RAW_COLUMN_NAMES)
    return spark.createDataFrame([tuple({**present, **dict(zip(COLUMNS, r, strict=True))}.values()) for r in rows],
                                 schemas.RAW_SCHEMA)


def _clues(row):
    email, *name = [(v or "").lower().strip() for v in row[:4]]
    return [c for c in (("email", email) if email else None, ("name", *name) if all(name) else None) if c]


def _people(rows):
    """Lines by person, by joining sets of clues until nothing changes; clueless lines under None."""
    root = {}

    def find(c):
        while root.setdefault(c, c) != c:
            c = root[c]
        return c

    for row in rows:
        clues = _clues(row)
        for c in clues:
            root[find(c)] = find(clues[0])
    found = {}
    for row in rows:
        clues = _clues(row)
        found.setdefault(find(clues[0]) if clues else None, []).append(row)
    return found


def _made_up():
    """Made-up people who change addresses and ids, a chain of 50 lines, and a busy shared address."""
    rng = random.Random(2)

    def pick(*values):
        return rng.choice([None, "", *values])

    rows = [(pick("a@x", "A@X ", "b@x", "c@x"), pick("Ann", "ann ", "Bo"), pick("Lee", "\u3000lee"), pick("1", "2"),
             rng.choice([None, 1, 2, 3]), rng.choice([None, Decimal("1.50")]), rng.choice([None, date(2024, 1, 1)]), "Rex")
            for _ in range(60)]
    for k in range(50):
        rows.append((f"chain{k // 2}@x", "Cy", f"Link{(k + 1) // 2}", "9", 100 + k, Decimal("2.00"),
                     date(2019, 1, 1 + k % 28), "Max"))
    rows += [("info@shop", f"N{k}", "Z", "5", k, None, date(2020, 1, 1), None) for k in range(40)]
    return rows + [(None, None, None, None, 5, Decimal("3.00"), date(2018, 1, 1), "Tom"),
                   (" ", "Only", None, "7", None, None, None, "Tim")]


def test_people_equal_joined_sets_of_clues(spark):
    rows = _made_up()
    expected = []
    for person, lines in _people(rows).items():
        emails = {c[1] for r in lines for c in _clues(r) if c[0] == "email"}
        spent = [r[5] for r in lines if r[5] is not None]
        expected.append((person is None, min(emails, default=None), len(emails),
                         len({r[4] for r in lines} - {None}), len(lines), sum(spent) if spent else None))
    found = identities.resolve_people(_lines(spark, rows)).collect()
    assert sorted([(r.person_id is None, *r[1:]) for r in found], key=str) == sorted(expected, key=str)
    ids = [r.person_id for r in found if r.person_id is not None]
    assert len(set(ids)) == len(ids) and min(ids) > 0
    assert any(r.lines == 50 for r in found)


def test_erasing_lapsed_people(spark):
    rows = _made_up()
    expected = []
    for person, lines in _people(rows).items():
        for group in ([[r] for r in lines] if person is None else [lines]):
            latest = max((r[6] for r in group if r[6]), default=None)
            gone = latest is not None and latest < date(2020, 1, 1)
            expected += [(None,) * 4 + r[4:7] + (None,) if gone else r for r in group]
    erased = identities.erase_lapsed(_lines(spark, rows), "2020-01-01")
    assert erased.columns == schemas.RAW_COLUMN_NAMES
    once = sorted(map(str, (tuple(r) for r in erased.select(*COLUMNS).collect())))
    assert once == sorted(map(str, expected))
    again = identities.erase_lapsed(erased, "2020-01-01").select(*COLUMNS).collect()
    assert sorted(map(str, (tuple(r) for r in again))) == once


def test_erased_data_is_gone_from_the_customer_dimension(spark, scratch_dir):
    run = pipeline.erase_lapsed_people(_lines(spark, _made_up()), "2020-01-01", scratch_dir)
    assert run.read("mock_data").where("customer_email like 'chain%'").isEmpty()
    customers = {r.customer_id: r.email for r in run.read("dim_customer").collect()}
    assert customers[100] is None and customers[39] == "info@shop"
    assert pipeline.current_run(spark, scratch_dir).run_id == run.run_id


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lines_add_up(spark, scale):
    raw = read_table(spark, data_dir(scale), "mock_data")
    found = identities.resolve_people(raw)
    assert found.agg(F.sum("lines")).first()[0] == raw.count()
    assert identities.resolve_people(raw.where("false")).count() == 0
