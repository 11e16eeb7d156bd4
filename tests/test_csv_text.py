"""CSV export text: record assembly, field rules, schema faults and file rejection."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopflake import schemas
from shopflake.sources import csv_text
from shopflake.sources.tables import read_table


def brute_force_records(lines: list[tuple[int, str]]) -> list[tuple[int, list]]:
    """Character-by-character CSV parse of one file: (first line, fields).

    A field is ``None`` when unquoted and empty, otherwise its text.
    """
    text = "\n".join(line[:-1] if line.endswith("\r") else line
                     for _, line in sorted(lines))
    numbers = [n for n, _ in sorted(lines)]
    records, fields, buf = [], [], []
    quoted = in_quotes = False
    line_index, start_line = 0, numbers[0]
    i = 0
    while i <= len(text):
        c = text[i] if i < len(text) else "\n"
        if in_quotes:
            if c == '"' and i + 1 < len(text) and text[i + 1] == '"':
                buf.append('"')
                i += 1
            elif c == '"':
                in_quotes = False
            else:
                if c == "\n":
                    line_index += 1
                buf.append(c)
        elif c == '"' and not buf:
            in_quotes = quoted = True
        elif c == ",":
            fields.append("".join(buf) if buf or quoted else None)
            buf, quoted = [], False
        elif c == "\n":
            fields.append("".join(buf) if buf or quoted else None)
            records.append((start_line, fields))
            fields, buf, quoted = [], [], False
            line_index += 1
            if line_index < len(numbers):
                start_line = numbers[line_index]
        else:
            buf.append(c)
        i += 1
    return records


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, data_dir("sf0.01"), "raw_csv_lines")


def test_records_and_fields_match_a_brute_force_parse(spark, lines):
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected = {(f, start): fields for f, ls in by_file.items()
                for start, fields in brute_force_records(ls)}
    tokens = csv_text.split_fields(csv_text.assemble_records(lines)).select(
        "file_name", "line_no",
        F.expr(f"transform(tokens, t -> {csv_text._unquote_sql('t')})").alias("vals"))
    got = {(r.file_name, r.line_no): list(r.vals) for r in tokens.collect()}
    assert got.keys() == expected.keys()
    assert got == expected


def test_schema_violations_are_the_planted_faults(spark, lines):
    got = sorted(tuple(r) for r in csv_text.schema_violations(lines).collect())
    assert {r[3] for r in got} == {"overflow", "missing_column", "not_a_number", "too_long",
                                   "bad_date"}
    assert len({r[0] for r in got}) == 3
    assert all(r[2] in schemas.RAW_COLUMN_NAMES for r in got)


def test_accepted_rows_are_every_record_of_clean_files(spark, lines):
    checked = csv_text.typed_records(lines)
    bad = {r.file_name for r in csv_text.rejected_files(checked).collect()}
    rows = csv_text.load_raw_lines(lines)
    assert rows.columns == schemas.RAW_COLUMN_NAMES
    assert [f.dataType for f in rows.schema.fields] == [f.dataType for f in schemas.RAW_SCHEMA]
    records = checked.where(~F.col("file_name").isin(list(bad))).count()
    assert rows.count() == records
    assert rows.where(F.col("id").isNull()).count() == 0


def test_quoting_rules_on_made_up_lines(spark):
    # made-up file contents for the test: a quoted comma, a quoted line break,
    # doubled quotes, an empty quoted field and an unquoted empty field
    header = ",".join(schemas.RAW_COLUMN_NAMES)
    fields = ["1"] + [""] * 49
    fields[1] = '"Smith, Ann"'
    fields[2] = '""'
    fields[38] = '"first line\nsecond ""quoted"" line"'
    record = ",".join(fields).split("\n")
    rows = [("f.csv", 1, header)] + [("f.csv", i + 2, part) for i, part in enumerate(record)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    out = csv_text.load_raw_lines(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.customer_first_name == "Smith, Ann"
    assert r.customer_last_name == ""
    assert r.customer_age is None
    assert r.product_description == 'first line\nsecond "quoted" line'


def test_reading_files_gives_the_same_lines(spark, lines, scratch_dir):
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, ls in by_file.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(ls)))
    read = csv_text.read_text_lines(spark, scratch_dir).withColumn(
        "file_name", F.element_at(F.split("file_name", "/"), -1))
    strip = F.regexp_replace("line", "\r$", "")
    want = lines.select("file_name", "line_no", strip.alias("line"))
    got = read.select("file_name", "line_no", strip.alias("line"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_copies_of_a_physical_line_count_once(spark, lines):
    copied = lines.unionByName(lines.where(F.col("line_no").isin(1, 8, 9, 10)))
    once = sorted(str(tuple(r)) for r in csv_text.load_raw_lines(lines).collect())
    twice = sorted(str(tuple(r)) for r in csv_text.load_raw_lines(copied).collect())
    assert once == twice


def test_records_spanning_blocks_match_the_brute_force_parse(spark, lines, monkeypatch):
    # three-line blocks force record starts and quote parity to carry across blocks
    monkeypatch.setattr(csv_text, "BLOCK_LINES", 3)
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected = {(f, start): fields for f, ls in by_file.items()
                for start, fields in brute_force_records(ls)}
    tokens = csv_text.split_fields(csv_text.assemble_records(lines)).select(
        "file_name", "line_no",
        F.expr(f"transform(tokens, t -> {csv_text._unquote_sql('t')})").alias("vals"))
    got = {(r.file_name, r.line_no): list(r.vals) for r in tokens.collect()}
    assert got == expected


def _file(name, records):
    """Lines of a made-up file with the given first names, the rest of each record empty."""
    lines = [",".join(schemas.RAW_COLUMN_NAMES)] + [f"{k},{first}" + "," * 48 for k, first in enumerate(records)]
    return [(name, k + 1, line) for k, line in enumerate(lines)]


@pytest.mark.parametrize("block", [3, 4096])
def test_files_with_an_unclosed_quote_are_rejected(spark, monkeypatch, block):
    monkeypatch.setattr(csv_text, "BLOCK_LINES", block)
    rows = (_file("last.csv", ["Bo", '"Anna']) + _file("early.csv", ['"Anna'] + ["Bo"] * 40)
            + _file("good.csv", ["Cy", '"D', 'E"', '""']))
    checked = csv_text.typed_records(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    rejected = {r.file_name: (r.first_line, r.first_reason) for r in csv_text.rejected_files(checked).collect()}
    assert rejected == {"last.csv": (3, "unclosed_quote"), "early.csv": (2, "unclosed_quote")}
    accepted = csv_text.accepted_rows(checked).select("id", "customer_first_name").collect()
    assert sorted(map(tuple, accepted)) == [(0, "Cy"), (1, "D" + "," * 48 + "\n2,E"), (3, "")]
