from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from shopflake import schemas
from shopflake.plans import history

COLUMNS = ["sale_customer_id", "sale_date", "customer_email", "customer_country", "customer_postal_code",
           "sale_total_price"]


def _lines(spark, rows):
    present = dict.fromkeys(schemas.RAW_COLUMN_NAMES)
    return spark.createDataFrame([tuple({**present, **dict(zip(COLUMNS, r, strict=True))}.values()) for r in rows],
                                 schemas.RAW_SCHEMA)


def _made_up(seed=4):
    """Made-up lines of 30 customers whose details change, come back and go missing."""
    rng, rows = random.Random(seed), []
    for customer in [*range(30), None]:
        for _ in range(rng.randint(1, 25)):
            day = None if rng.random() < 0.05 else date(2020, 1, 1) + timedelta(days=rng.randint(0, 40))
            rows.append((customer, day, rng.choice([None, "a@x", "A@x", "b@x"]),
                         rng.choice([None, "Peru", "Chile", "Peru "]), rng.choice([None, "1"]),
                         rng.choice([None, Decimal("2.50"), Decimal("10.00")])))
    return rows + rows[:40]


def _plain(rows):
    """The versions by a loop over each customer's days."""
    states = {}
    for customer, day, *details, _ in rows:
        if customer is not None and day is not None:
            key = [(d is not None, d or "") for d in details]
            best = states.setdefault(customer, {}).get(day)
            if best is None or key > best[0]:
                states[customer][day] = (key, tuple(details))
    found = []
    for customer, days in states.items():
        kept = []
        for day in sorted(days):
            if not kept or kept[-1][1] != days[day][1]:
                kept.append((day, days[day][1]))
        for k, (day, details) in enumerate(kept):
            end = kept[k + 1][0] - timedelta(days=1) if k + 1 < len(kept) else None
            found.append((customer, k + 1, *details, day, end))
    return found


def test_versions_equal_a_loop_over_the_days(spark):
    rows = _made_up()
    found = history.customer_history(_lines(spark, rows))
    assert found.columns == ["customer_id", "version", "email", "country", "postal_code", "valid_from", "valid_to"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_plain(rows), key=str)


def test_a_state_that_comes_back_is_a_new_version(spark):
    days = [date(2020, 1, d) for d in (1, 2, 3, 9)]
    rows = [(7, day, email, None, None, None) for day, email in zip(days, ["a", "b", "a", "a"], strict=True)]
    found = history.customer_history(_lines(spark, rows)).orderBy("version").collect()
    assert [(r.email, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("a", 1, 1), ("b", 2, 2), ("a", 3, None)]


def test_revenue_then_and_now(spark):
    rows = _made_up(9)
    plain, then, now = _plain(rows), {}, {}
    for r in plain:
        then.setdefault(r[3], Decimal(0)), now.setdefault(r[3], Decimal(0))
    for customer, day, *_, total in rows:
        if customer is not None and day is not None and total is not None:
            mine = [r for r in plain if r[0] == customer]
            valid = [r for r in mine if r[5] <= day and (r[6] is None or day <= r[6])]
            assert len(valid) == 1
            then[valid[0][3]] += total
            now[mine[-1][3]] += total
    found = history.revenue_by_country_then_and_now(_lines(spark, rows)).collect()
    assert {r.country: (r.revenue_then, r.revenue_now) for r in found} == {c: (then[c], now[c]) for c in then}
    assert len(found) == len(then)


def test_details_are_unknown_before_the_first_version(spark):
    known = history.customer_history(_lines(spark, [(1, date(2020, 5, 5), "a", None, None, None)]))
    asked = spark.createDataFrame([(1, date(2020, 5, 4)), (1, date(2020, 6, 1)), (2, date(2020, 6, 1)), (None, None)],
                                  "customer_id long, day date")
    found = history.at_date(asked, known, "customer_id", "day", ["email"]).collect()
    assert sorted(map(str, found)) == sorted(map(str, [
        r for r in spark.createDataFrame([(1, date(2020, 5, 4), None), (1, date(2020, 6, 1), "a"),
                                          (2, date(2020, 6, 1), None), (None, None, None)],
                                         "customer_id long, day date, email string").collect()]))
    assert history.customer_history(_lines(spark, [])).count() == 0
