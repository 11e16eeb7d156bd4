"""Write pipelines: load CSV text, normalise into the snowflake, publish marts.

Storage layout under a warehouse root folder::

    root/runs/<run>/_run.json              input fingerprint of the run
    root/runs/<run>/_progress/<table>      one marker per finished table
    root/runs/<run>/<table>/<attempt>/     the table's Parquet files
    root/runs/<run>/_published             written after all checks passed
    root/published/<time>-<run>            pointer; the latest one is current

Every table is written into a fresh attempt folder and only counts once its
progress marker exists, so a run stopped in the middle of a table leaves an
unmarked folder that is never read. A restarted run with the same input
fingerprint reuses the finished tables and redoes the rest; readers only
follow published runs, so they never see tables of two runs mixed. Nothing
is deleted: abandoned attempts stay where they are for inspection.

Tables are written in dependency order and each later step reads the tables
it needs back from storage, which cuts the lineage and keeps the generated
ids of one run consistent everywhere.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflake import schemas
from shopflake.operators.checks import values_out_of_range
from shopflake.operators.keys import materialise
from shopflake.plans import audits, identities, marts, warehouse
from shopflake.plans.parallel import in_parallel
from shopflake.plans.rollups import Rollups
from shopflake.session import new_run_dir
from shopflake.sources import csv_text, storage

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "table_name string, row_count bigint"


class IntegrityError(RuntimeError):
    """The written tables break a key, NULL or reference rule; nothing is published."""


def _new_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


# Snowflake tables in dependency levels: a table only reads tables of earlier levels.
SNOWFLAKE_LEVELS = [
    ["dim_country", "dim_pet_type", "dim_category"],
    ["dim_city", "dim_customer", "dim_seller", "dim_product"],
    ["dim_supplier", "dim_store"],
    ["sales_fact"],
]


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None,
                split_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet to a new folder; returns its row count.

    ``sort_by`` orders the rows, ``split_by`` gives each value a folder of its own.

    The count is observed while writing (the observation is the last step
    before the sink, so a sort's sampling pass is not counted), so no second
    job reads the table back.
    """
    if sort_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])
    observed = Observation()
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.partitionBy(
        *split_by or []).mode("errorifexists").parquet(path)
    return int(observed.get["rows"])


# --- runs -------------------------------------------------------------------------------

class Run:
    """One run folder: finished tables are recorded by progress markers."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark, self.root, self.run_id = spark, root.rstrip("/"), run_id
        self.folder = f"{self.root}/runs/{run_id}"

    @classmethod
    def start(cls, spark: SparkSession, root: str, fingerprint: object,
              resume: bool = False) -> "Run":
        """A new run, or with ``resume`` the latest unpublished run on the same input."""
        if resume:
            for run_id in reversed(storage.list_dirs(spark, f"{root.rstrip('/')}/runs")):
                run = cls(spark, root, run_id)
                meta = storage.read_text(spark, f"{run.folder}/_run.json")
                if meta is None or storage.exists(spark, f"{run.folder}/_published"):
                    continue
                if json.loads(meta).get("fingerprint") == fingerprint:
                    log.info("resuming run %s", run_id)
                    return run
        run = cls(spark, root, _new_id())
        storage.create_text(spark, f"{run.folder}/_run.json",
                            json.dumps({"fingerprint": fingerprint}))
        return run

    def finished(self, table: str) -> dict | None:
        text = storage.read_text(self.spark, f"{self.folder}/_progress/{table}")
        return json.loads(text) if text else None

    def write(self, table: str, df: DataFrame, sort_by: list[str] | None = None,
              split_by: list[str] | None = None) -> dict:
        """Write ``table`` into a fresh attempt folder and mark it finished."""
        path = f"{self.folder}/{table}/attempt-{uuid.uuid4().hex[:8]}"
        rows = write_table(df, path, sort_by, split_by)
        marker = {"table": table, "path": path, "rows": rows, "schema": df.schema.jsonValue()}
        storage.create_text(self.spark, f"{self.folder}/_progress/{table}", json.dumps(marker))
        log.info("%s: %d rows written to %s", table, rows, path)
        return marker

    def report(self, name: str, df: DataFrame) -> tuple[int, str]:
        """Write ``df`` to a new folder of this run; its row count and path.

        Unlike a table it isn't marked as finished, so a resumed run makes it anew.
        """
        path = f"{self.folder}/{name}/attempt-{uuid.uuid4().hex[:8]}"
        return write_table(df, path), path

    def read(self, table: str) -> DataFrame:
        marker = self.finished(table)
        if marker is None:
            raise KeyError(f"{table} is not finished in run {self.run_id}")
        # a table without rows that is split into folders has no file to take the columns from
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(marker["path"])

    def publish(self) -> None:
        storage.create_text(self.spark, f"{self.folder}/_published", self.run_id)
        storage.create_text(self.spark, f"{self.root}/published/{_new_id()}-{self.run_id}",
                            self.run_id)


def current_run(spark: SparkSession, root: str) -> Run:
    """The latest published run under ``root``."""
    pointers = storage.list_files(spark, f"{root.rstrip('/')}/published")
    pointers = [p for p in pointers if not p.endswith(".inprogress")]
    if not pointers:
        raise FileNotFoundError(f"nothing published under {root}")
    run_id = storage.read_text(spark, f"{root.rstrip('/')}/published/{pointers[-1]}")
    return Run(spark, root, run_id)


# --- CSV text to raw lines --------------------------------------------------------------

def load_csv_text(lines: DataFrame, run: Run) -> tuple[dict, DataFrame]:
    """Write accepted raw lines as ``mock_data`` and the faulty files as ``rejected_files``.

    The parsed records are checkpointed once, so rejection and typing read
    the same parse instead of parsing twice.
    """
    checked = materialise(csv_text.typed_records(lines))
    faulty, path = run.report("rejected_files", csv_text.rejected_files(checked))
    rejected = checked.sparkSession.read.parquet(path)
    if faulty:
        log.warning("%d files rejected, listed in %s", faulty, path)
    # rows leave the parse in shuffle order; sorting each partition by file and
    # line makes the written table, and so the sale ids, the same on every run
    accepted = csv_text.accepted_rows(checked, rejected, keep=("file_name", "line_no"))
    ordered = accepted.sortWithinPartitions("file_name", "line_no").select(
        *schemas.RAW_COLUMN_NAMES)
    marker = run.write("mock_data", ordered)
    return marker, rejected


# --- raw lines to snowflake ---------------------------------------------------------------

def _city_lookup(run: Run) -> DataFrame:
    """``city_id, city_name, country_name`` rebuilt from the written tables."""
    city, country = run.read("dim_city"), run.read("dim_country")
    return city.join(country, "country_id", "left").select("city_id", "city_name", "country_name")


def _site_lookup(run: Run, table: str, id_col: str) -> DataFrame:
    """Natural key (name, city, country) and id of stores or suppliers."""
    sites = run.read(table).select(id_col, "name", "city_id")
    return sites.join(_city_lookup(run), "city_id", "left").select(
        F.col("name").alias("key_name"), F.col("city_name").alias("key_city"),
        F.col("country_name").alias("key_country"), id_col)


def _snowflake_steps(raw: DataFrame, run: Run) -> dict[str, Callable[[], DataFrame]]:
    w = warehouse
    return {
        "dim_country": lambda: w.build_dim_country(raw),
        "dim_city": lambda: w.build_dim_city(raw, run.read("dim_country")),
        "dim_pet_type": lambda: w.build_dim_pet_type(raw),
        "dim_customer": lambda: w.build_dim_customer(raw, run.read("dim_country"),
                                                     run.read("dim_pet_type")),
        "dim_seller": lambda: w.build_dim_seller(raw, run.read("dim_country")),
        "dim_supplier": lambda: w.build_dim_supplier(raw, _city_lookup(run)),
        "dim_store": lambda: w.build_dim_store(raw, _city_lookup(run)),
        "dim_category": lambda: w.build_dim_category(raw),
        "dim_product": lambda: w.build_dim_product(raw, run.read("dim_category")),
        "sales_fact": lambda: w.build_sales_fact(
            raw, _site_lookup(run, "dim_store", "store_id"),
            _site_lookup(run, "dim_supplier", "supplier_id")),
    }


def check_snowflake(tables: dict[str, DataFrame], run: Run | None = None) -> None:
    """Raise :class:`IntegrityError` when any key, NULL or reference rule breaks.

    All violations are listed in a table ``violations`` of ``run``, or of a new folder in the
    session's shared folder.
    """
    problems = audits.snowflake_key_violations(tables).select(
        F.concat_ws(" ", F.lit("duplicate"), "table_name", "key_columns", "key_value")
        .alias("problem"))
    problems = problems.unionByName(audits.snowflake_null_violations(tables).select(
        F.concat_ws(" ", F.lit("null"), "table_name", "column_name").alias("problem")))
    problems = problems.unionByName(audits.snowflake_orphan_references(tables).select(
        F.concat_ws(" ", F.lit("orphan"), "child_table", "child_column",
                    F.col("missing_id").cast("string")).alias("problem")))
    if run:
        count, path = run.report("violations", problems)
    else:
        path = new_run_dir(problems.sparkSession, "violations")
        count = write_table(problems, path)
    if count:
        raise IntegrityError(f"{count} violations, listed in {path}")


def normalize(raw: DataFrame, run: Run,
              on_table_written: Callable[[str], None] | None = None) -> list[tuple[str, int]]:
    """Build and write the ten snowflake tables of ``raw`` into ``run``, then check them.

    Tables already finished in ``run`` (a resumed run) are kept. Returns
    ``[(table, rows)]`` in write order. Publishing is left to the caller.
    """
    steps = _snowflake_steps(raw, run)
    markers: dict[str, dict] = {}

    def build(table: str) -> Callable[[], dict]:
        def task() -> dict:
            marker = run.write(table, steps[table]())
            if on_table_written:
                on_table_written(table)
            return marker
        return task

    for level in SNOWFLAKE_LEVELS:
        todo = {}
        for table in level:
            marker = run.finished(table)
            if marker is None:
                todo[table] = build(table)
            else:
                markers[table] = marker
        markers.update(in_parallel(todo))
    check_snowflake({t: run.read(t) for t in schemas.SNOWFLAKE_ORDER}, run)
    return [(t, int(markers[t]["rows"])) for t in schemas.SNOWFLAKE_ORDER]


def stage_typed_lines(lines: DataFrame, key: str, run: Run) -> DataFrame:
    """Sale lines of another system's typed table as raw lines, ready for :func:`normalize`.

    If a value doesn't fit the staging table, all such values are listed in ``type_violations``
    of ``run`` and :class:`IntegrityError` is raised, so that nothing of the table is normalised.
    """
    count, path = run.report("type_violations",
                             values_out_of_range(lines, schemas.RAW_COLUMNS, key))
    if count:
        raise IntegrityError(f"{count} values don't fit, listed in {path}")
    return lines.select(*[F.col(c).cast(t) for c, t, _ in schemas.RAW_COLUMNS])


def normalize_to_snowflake(spark: SparkSession, raw_path: str, root: str,
                           resume: bool = True,
                           on_table_written: Callable[[str], None] | None = None) -> DataFrame:
    """Normalise the raw lines at ``raw_path`` into a published snowflake under ``root``.

    Returns ``table_name, row_count``. With ``resume`` a stopped run on the
    same input is finished instead of started over.
    """
    raw = spark.read.parquet(raw_path)
    raw = raw.select(*[F.col(c).cast(t) for c, t, _ in schemas.RAW_COLUMNS])
    fingerprint = storage.fingerprint(spark, raw.inputFiles())
    run = Run.start(spark, root, fingerprint, resume=resume)
    counts = normalize(raw, run, on_table_written)
    run.publish()
    return _counts_frame(spark, counts)


def erase_lapsed_people(raw: DataFrame, since: str, root: str) -> Run:
    """Publish the raw lines under ``root`` without the personal data of people gone before ``since``.

    The customer dimension is built anew from them in the same run, so that what was erased is gone
    there too. See :func:`shopflake.plans.identities.erase_lapsed`.
    """
    run = Run.start(raw.sparkSession, root, {"erased_before": since, "run": _new_id()})
    run.write("mock_data", identities.erase_lapsed(raw, since))
    lines = run.read("mock_data")
    steps = _snowflake_steps(lines, run)
    in_parallel({t: lambda t=t: run.write(t, steps[t]()) for t in ("dim_country", "dim_pet_type")})
    run.write("dim_customer", steps["dim_customer"]())
    run.publish()
    return run


# --- snowflake to marts -------------------------------------------------------------------

def publish_marts(tables: dict[str, DataFrame], run: Run,
                  preview_rows: int = 5) -> list[tuple[str, int]]:
    """Compute, conform, sort and write the eighteen ``report_`` marts into ``run``.

    The fact is read once: all per-grain aggregates the marts need come from
    one grouping-sets pass, written to the run as ``fact_rollups``. The marts
    are then independent, so their jobs are submitted together.
    """
    if run.finished("fact_rollups") is None:
        run.write("fact_rollups", Rollups.shared(tables["sales_fact"]).shared_table,
                  split_by=["grain_id"])
    rollups = Rollups(tables["sales_fact"], run.read("fact_rollups"))
    def publish(name: str, key: list[str]) -> Callable[[], dict]:
        def task() -> dict:
            table = f"report_{name}"
            marker = run.finished(table) or run.write(
                table, marts.compute_mart(name, tables, rollups), sort_by=key)
            preview = run.read(table).take(preview_rows)
            log.info("%s: %d rows; first rows: %s", table, marker["rows"],
                     [tuple(r) for r in preview])
            return marker
        return task

    markers = in_parallel({name: publish(name, key)
                           for name, (_, key, _, _) in schemas.MARTS.items()})
    return [(f"report_{name}", int(markers[name]["rows"])) for name in schemas.MARTS]


def publish_report_marts(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the marts of the given snowflake tables under ``root``."""
    run = Run.start(spark, root, {"marts_of": sorted(
        f for df in tables.values() for f in df.inputFiles())})
    counts = publish_marts(tables, run)
    run.publish()
    return _counts_frame(spark, counts)


# --- the whole flow -------------------------------------------------------------------------

def warehouse_end_to_end(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """CSV lines -> raw table -> checked snowflake -> marts, all in one new run.

    Every run starts from empty tables (a fresh run folder), rejects bad
    files whole, stops before the marts if an integrity check fails, and
    publishes the run only when everything is written.
    """
    run = Run.start(spark, root, {"end_to_end": _new_id()})
    raw_marker, _ = load_csv_text(lines, run)
    raw = run.read("mock_data").select(*[F.col(c).cast(t) for c, t, _ in schemas.RAW_COLUMNS])
    counts = [("mock_data", int(raw_marker["rows"]))]
    counts += normalize(raw, run)
    tables = {t: run.read(t) for t in schemas.SNOWFLAKE_ORDER}
    counts += publish_marts(tables, run)
    run.publish()
    return _counts_frame(spark, counts)
