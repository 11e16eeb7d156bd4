"""Parse CSV export text into typed raw sale lines, judging each file whole.

Input is a table of physical lines ``(file_name, line_no, line)`` (see
:func:`read_text_lines` to get one from files). The steps are all DataFrame
expressions, so they run JVM-side and scale with the number of lines:

1. **Records.** A quoted field may hold line breaks, so a record can span
   lines. A line continues the previous record exactly when the number of
   quote characters before it in its file is odd. Blocks of lines work out
   their records for both cases, and a scan over block totals tells which
   holds, so lines are shuffled once and no window ever holds a whole file.
2. **Fields.** One regular expression splits a record into raw tokens
   (quoted or not). An unquoted empty token is NULL; a quoted one is the
   text inside with doubled quotes undone, so ``""`` is an empty string.
3. **Types.** Each token is checked against its staging column: field count,
   numbers, decimal range, real calendar dates (``yyyy-MM-dd`` or
   ``M/d/yyyy``) and string length in characters.
4. **Files.** A file with any faulty record, or with a quote that is never
   closed, is rejected whole; every record
   of the other files becomes one typed row, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflake import schemas

BLOCK_LINES = 4096
N_COLUMNS = len(schemas.RAW_COLUMNS)

# A field: a quoted run (doubled quotes inside) or an unquoted run without commas.
# Every field is preceded by a comma, so each record gets one prepended.
# Text between a closing quote and the next comma still belongs to the field.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


# --- physical lines from files ---------------------------------------------------------

def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` for every physical line of text files.

    ``file_name`` is the file's whole path, as folders may hold files of one name.
    Files are read split by split. Each split is one task that reads its
    lines in order; the line number is the position inside the split plus
    the number of lines in the earlier splits of the same file (a running
    sum over one row per split).
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"))
    in_split = Window.partitionBy("file_name", "block_start").orderBy("pos")
    local = raw.withColumn("local_no", F.row_number().over(in_split))
    sizes = local.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "block_start",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return local.join(offsets, ["file_name", "block_start"]).select(
        "file_name", (F.col("offset") + F.col("local_no")).cast("bigint").alias("line_no"), "line")


# --- 1. records -------------------------------------------------------------------------

def _exclusive_prefix(df: DataFrame, pos: str, value: str, out: str, combine: str,
                      levels: int = 2) -> DataFrame:
    """Per file, ``combine`` ('sum' or 'max') of ``value`` over rows with a smaller ``pos``.

    ``pos`` is a 0-based position within the file. Rows are cut into blocks
    of :data:`BLOCK_LINES`; a window inside each block gives the prefix
    within the block, and the prefix of the block totals gives the carry from
    earlier blocks. The block totals are scanned the same way, ``levels``
    deep, so no window holds more than ``BLOCK_LINES`` rows plus one row per
    ``BLOCK_LINES ** (levels + 1)`` lines of a file.
    """
    agg = F.sum if combine == "sum" else F.max
    if levels == 0:
        before = Window.partitionBy("file_name").orderBy(pos).rowsBetween(
            Window.unboundedPreceding, -1)
        return df.withColumn(out, agg(value).over(before))
    block = f"__block{levels}"
    tagged = df.withColumn(block, F.floor(F.col(pos) / BLOCK_LINES))
    totals = tagged.groupBy("file_name", block).agg(agg(value).alias(f"__total{levels}"))
    carried = _exclusive_prefix(totals, block, f"__total{levels}", f"__carry{levels}", combine,
                                levels - 1).drop(f"__total{levels}")
    before_in_block = Window.partitionBy("file_name", block).orderBy(pos).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = tagged.withColumn(f"__inner{levels}", agg(value).over(before_in_block))
    joined = inner.join(carried, ["file_name", block], "left")
    carry, within = F.col(f"__carry{levels}"), F.col(f"__inner{levels}")
    if combine == "sum":
        total = F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    else:
        total = F.greatest(carry, within)
    return joined.withColumn(out, total).drop(block, f"__carry{levels}", f"__inner{levels}")


def _in_blocks(lines: DataFrame) -> DataFrame:
    """``lines``, each once, with what their own block of :data:`BLOCK_LINES` lines tells.

    ``odd`` is 1 if a line holds an odd number of quotes. Whether the block begins inside quotes isn't
    known yet, so there are two answers to where the record of a line starts: ``start_0`` if the block
    begins outside and ``start_1`` if it begins inside, NULL if that is in an earlier block.
    """
    text = F.regexp_replace("line", "\r$", "")
    quotes = F.length(text) - F.length(F.regexp_replace(text, '"', ""))
    tagged = lines.select("file_name", "line_no", text.alias("line"), (quotes % 2).alias("odd"),
                          F.floor((F.col("line_no") - 1) / BLOCK_LINES).alias("block"))
    # one shuffle brings the lines of a block together, for removing copies as well as for the windows
    tagged = tagged.repartition("file_name", "block").dropDuplicates(["file_name", "block", "line_no"])
    order = Window.partitionBy("file_name", "block").orderBy("line_no")
    before = F.coalesce(F.sum("odd").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.withColumn("inside", before).withColumns({
        f"start_{side}": F.max(F.when(F.col("inside") == side, F.col("line_no"))).over(so_far) for side in (0, 1)})


def _blocks(tagged: DataFrame) -> DataFrame:
    """One row per block: ``begins`` (1 inside quotes), ``carry`` (the record start before it), ``last_odd``,
    and ``unclosed``, whether the file's last quote is never closed."""
    totals = tagged.groupBy("file_name", "block").agg(
        F.sum("odd").alias("odd"), F.max("start_0").alias("last_0"), F.max("start_1").alias("last_1"),
        F.max(F.when(F.col("odd") == 1, F.col("line_no"))).alias("last_odd"))
    entered = _exclusive_prefix(totals, "block", "odd", "before", "sum", 1).withColumn(
        "begins", F.coalesce("before", F.lit(0)) % 2)
    started = entered.withColumn("last", F.when(F.col("begins") == 0, F.col("last_0")).otherwise(F.col("last_1")))
    files = totals.groupBy("file_name").agg((F.sum("odd") % 2 == 1).alias("unclosed"))
    return _exclusive_prefix(started, "block", "last", "carry", "max", 1).join(files, "file_name").select(
        "file_name", "block", "begins", "carry", "last_odd", "unclosed")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records.

    Returns ``file_name, line_no`` (first physical line of the record) and
    ``record`` (its lines joined by ``\\n``), header lines included. Rows
    repeating a (file, line number) are copies of one physical line and
    count once. Files whose last quote is never closed are left out (see
    :func:`unclosed_files`), so no stray quote gathers the rest of a file.
    """
    tagged = _in_blocks(lines)
    blocks = _blocks(tagged).where(~F.col("unclosed"))
    # the record of a line starts at the latest record start at or before it
    start = F.coalesce(F.when(F.col("begins") == 0, F.col("start_0")).otherwise(F.col("start_1")), "carry")
    owned = tagged.join(blocks, ["file_name", "block"]).withColumn("record_start", start)
    grouped = owned.groupBy("file_name", "record_start").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    return grouped.select(
        "file_name", F.col("record_start").alias("line_no"),
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"))


def unclosed_files(lines: DataFrame) -> DataFrame:
    """``file_name, line_no`` of files with an odd number of quotes, and the last line that has one."""
    return _blocks(_in_blocks(lines)).where("unclosed").groupBy("file_name").agg(F.max("last_odd").alias("line_no"))


# --- 2. fields ----------------------------------------------------------------------------

def split_fields(records: DataFrame) -> DataFrame:
    """Add ``tokens``: the raw field texts of each record, quotes still on."""
    return records.withColumn(
        "tokens", F.regexp_extract_all(F.concat(F.lit(","), F.col("record")),
                                       F.lit(FIELD_PATTERN), 1))


def _unquote_sql(token: str) -> str:
    """SQL for a token's value: NULL if unquoted empty, without its outer quotes if quoted."""
    parts = '(?s)^"((?:[^"]++|"")*+)"(.*)$'
    return (f"CASE WHEN {token} IS NULL OR {token} = '' THEN CAST(NULL AS STRING) "
            f"WHEN startswith({token}, '\"') THEN "
            f"concat(replace(regexp_extract({token}, '{parts}', 1), '\"\"', '\"'), "
            f"regexp_extract({token}, '{parts}', 2)) ELSE {token} END")


# --- 3. types -----------------------------------------------------------------------------

def _date_sql(v: str) -> str:
    return f"coalesce(try_to_date({v}, 'yyyy-MM-dd'), try_to_date({v}, 'M/d/yyyy'))"


def _fault_sql(v: str, spec: str) -> str:
    """SQL for the reason value ``v`` breaks the column described by ``spec``.

    ``spec`` is a struct ``(name, type, max_len)``; NULL when the value fits.
    """
    integer, number = INTEGER_PATTERN.replace("\\", "\\\\"), NUMBER_PATTERN.replace(
        "\\", "\\\\")
    decimal_types = sorted({t for _, t, _ in schemas.RAW_COLUMNS if t.startswith("decimal")})
    decimal_cases = " ".join(
        f"WHEN {spec}.type = '{t}' THEN IF(try_cast({v} AS {t}) IS NULL, 'overflow', NULL)"
        for t in decimal_types)
    return (
        f"CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN {spec}.type = 'string' THEN "
        f"  IF({spec}.max_len IS NOT NULL AND char_length({v}) > {spec}.max_len, 'too_long', NULL) "
        f"WHEN {spec}.type = 'date' THEN IF({_date_sql(v)} IS NULL, 'bad_date', NULL) "
        f"WHEN {spec}.type IN ('int', 'bigint') AND NOT {v} RLIKE '{integer}' THEN 'not_a_number' "
        f"WHEN {spec}.type = 'int' THEN IF(try_cast({v} AS int) IS NULL, 'overflow', NULL) "
        f"WHEN {spec}.type = 'bigint' THEN IF(try_cast({v} AS bigint) IS NULL, 'overflow', NULL) "
        f"WHEN NOT {v} RLIKE '{number}' THEN 'not_a_number' "
        f"{decimal_cases} END")


def _specs() -> Column:
    """The staging columns as an array of ``(name, type, max_len)`` structs."""
    return F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(typ).alias("type"),
                 F.lit(limit).cast("int").alias("max_len"))
        for name, typ, limit in schemas.RAW_COLUMNS])


def typed_records(lines: DataFrame) -> DataFrame:
    """Records after the header with ``n_fields``, ``faults`` and the 50 typed columns.

    ``faults`` is an array of ``(column_name, reason)`` structs, empty when the
    record fits the staging schema; a file with an unclosed quote has one row with that fault.
    Each typed column is NULL when its field
    is absent, empty-unquoted or faulty. The checks are one lambda applied to
    the zipped (value, column spec) arrays, which keeps the generated code
    small however many columns there are.
    """
    records = split_fields(assemble_records(lines)).where(F.col("line_no") > 1)
    values = records.select(
        "file_name", "line_no", F.size("tokens").alias("n_fields"),
        F.expr(f"transform(tokens, t -> {_unquote_sql('t')})").alias("vals"))
    checks = (
        "filter(transform(arrays_zip(fv, spec), z -> IF(z.spec IS NULL, NULL, "
        f"named_struct('column_name', z.spec.name, 'reason', {_fault_sql('z.fv', 'z.spec')}))), "
        "f -> f IS NOT NULL AND f.reason IS NOT NULL)")
    values = values.withColumns({"fv": F.slice("vals", 1, N_COLUMNS), "spec": _specs()})
    field_faults = F.expr(checks)
    count_fault = (
        F.when(F.col("n_fields") < N_COLUMNS, F.array(F.struct(
            F.element_at(F.array(*[F.lit(c) for c in schemas.RAW_COLUMN_NAMES]),
                         (F.col("n_fields") + 1).cast("int")).alias("column_name"),
            F.lit("missing_column").alias("reason"))))
        .when(F.col("n_fields") > N_COLUMNS, F.array(F.struct(
            F.lit(None).cast("string").alias("column_name"),
            F.lit("extra_column").alias("reason"))))
        .otherwise(F.array().cast("array<struct<column_name:string,reason:string>>")))
    typed = []
    for i, (name, typ, _) in enumerate(schemas.RAW_COLUMNS):
        v = F.get(F.col("vals"), i)
        if typ == "date":
            typed.append(F.coalesce(F.try_to_date(v, "yyyy-MM-dd"),
                                    F.try_to_date(v, "M/d/yyyy")).alias(name))
        elif typ == "string":
            typed.append(v.alias(name))
        else:
            typed.append(v.try_cast(typ).alias(name))
    checked = values.select(
        "file_name", "line_no", "n_fields",
        F.concat(count_fault, field_faults).alias("faults"), *typed)
    unclosed = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                F.lit("unclosed_quote").alias("reason")))
    return checked.unionByName(unclosed_files(lines).withColumn("faults", unclosed), allowMissingColumns=True)


# --- 4. files ----------------------------------------------------------------------------

def schema_violations(lines: DataFrame) -> DataFrame:
    """Every faulty field: ``file_name, line_no, column_name, reason``."""
    checked = typed_records(lines)
    return checked.select("file_name", "line_no", F.explode("faults").alias("f")).select(
        "file_name", F.col("line_no").cast("bigint"), "f.column_name", "f.reason")


def rejected_files(checked: DataFrame) -> DataFrame:
    """Files with at least one faulty record and their first fault.

    ``checked`` is :func:`typed_records` output. One row per rejected file:
    ``file_name, faulty_records, first_line, first_column, first_reason``.
    """
    faulty = checked.where(F.size("faults") > 0).select(
        "file_name", "line_no", F.col("faults")[0].alias("f"))
    return faulty.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("faulty_records"),
        F.min(F.struct("line_no", "f")).alias("first")).select(
        "file_name", "faulty_records", F.col("first.line_no").alias("first_line"),
        F.col("first.f.column_name").alias("first_column"),
        F.col("first.f.reason").alias("first_reason"))


def accepted_rows(checked: DataFrame, rejected: DataFrame | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed 50-column rows of every record of files without faults.

    ``keep`` names extra columns of ``checked`` to carry along, such as
    ``file_name`` and ``line_no``.
    """
    rejected = rejected if rejected is not None else rejected_files(checked)
    good = checked.join(rejected.select("file_name"), "file_name", "left_anti")
    return good.select(*keep, *schemas.RAW_COLUMN_NAMES)


def load_raw_lines(lines: DataFrame) -> DataFrame:
    """Accepted raw sale lines of ``lines`` (see module docstring)."""
    return accepted_rows(typed_records(lines))
