from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflake import schemas
from shopflake.plans import deliveries
from shopflake.sources import csv_text
from shopflake.sources.tables import read_table

LINES = "file_name string, delivery bigint, line_no bigint, line string"


def _delivery(name, number, firsts):
    """A made-up delivery: its records differ in the id and the first name."""
    lines = [",".join(schemas.RAW_COLUMN_NAMES)] + [f"{i},{first}" + "," * 48 for i, first in firsts]
    return [(name, number, k + 1, line) for k, line in enumerate(lines)]


MADE_UP = [
    _delivery("a.csv", 1, [(1, "Ann"), (2, "Bo"), (2, "Bo")]),
    _delivery("a.csv", 2, [(1, "Anna"), (2, "Bo"), (3, "")]),
    _delivery("a.csv", 3, [("x", "not a number")]),
    _delivery("b.csv", 1, [(7, "Cy")]),
    _delivery("b.csv", 4, []),
    _delivery("c.csv", 1, [(8, '"unclosed')]),
]
CURRENT = [("a.csv", 2, 1, "Anna"), ("a.csv", 2, 2, "Bo"), ("a.csv", 2, 3, None)]


def _current(store):
    found = store.current()
    assert found.columns == ["file_name", "delivery", *schemas.RAW_COLUMN_NAMES]
    return sorted(map(tuple, found.select("file_name", "delivery", "id", "customer_first_name").collect()), key=str)


@pytest.mark.parametrize("order", [list(range(6)), [5, 4, 3, 2, 1, 0], [1, 0, 4, 1, 3]])
def test_any_order_and_repeats_give_the_same_table(spark, scratch_dir, order):
    store = deliveries.RawStore(spark, scratch_dir)
    assert _current(store) == []
    for k in order:
        store.load(spark.createDataFrame(MADE_UP[k], LINES))
    assert _current(store) == CURRENT


def test_one_load_of_all_reports_the_rejected_ones(spark, scratch_dir):
    store = deliveries.RawStore(spark, scratch_dir)
    rejected = store.load(spark.createDataFrame(sum(MADE_UP, []), LINES))
    assert {(r.file_name, r.delivery, r.first_reason) for r in rejected.collect()} == {
        ("a.csv", 3, "not_a_number"), ("c.csv", 1, "unclosed_quote")}
    assert _current(store) == CURRENT


def test_rows_equal_loading_the_counting_deliveries_alone(spark, scratch_dir):
    lines = read_table(spark, data_dir("odd"), "csv_deliveries")
    store = deliveries.RawStore(spark, scratch_dir)
    store.load(lines)
    found = store.current()
    counting = {(r.file_name, r.delivery) for r in found.select("file_name", "delivery").distinct().collect()}
    assert counting and len({name for name, _ in counting}) == len(counting)
    for name, number in counting:
        one = lines.where((F.col("file_name") == name) & (F.col("delivery") == number))
        expected = csv_text.load_raw_lines(one.drop("delivery"))
        got = found.where(F.col("file_name") == name).select(*schemas.RAW_COLUMN_NAMES)
        assert Counter(map(str, got.collect())) == Counter(map(str, expected.collect()))


def test_changes_between_deliveries(spark):
    found = deliveries.record_changes(spark.createDataFrame(sum(MADE_UP, []), LINES))
    assert sorted((r.file_name, r.delivery, r.previous_delivery, r.copies_before, r.copies_after, r.id)
                  for r in found.collect()) == [
        ("a.csv", 2, 1, 0, 1, 1), ("a.csv", 2, 1, 0, 1, 3), ("a.csv", 2, 1, 1, 0, 1), ("a.csv", 2, 1, 2, 1, 2),
        ("b.csv", 4, 1, 1, 0, 7)]
