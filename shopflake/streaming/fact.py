"""Turn raw sale lines into fact rows as they arrive, upserting members on the way.

Each micro-batch is merged into the member state with
:func:`shopflake.plans.incremental.merge` (survivor rules, ids kept, new
ids above the maximum) and the new state is written as a new version
folder. A commit marker named after the batch id then points at that
version. A replayed batch whose marker exists is skipped, and a version
written without a marker (a crash in between) is never read, so every line
becomes exactly one fact row across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflake.plans import incremental
from shopflake.sources import storage


def _commits(folder: str) -> str:
    return f"{folder.rstrip('/')}/commits"


def latest_state(spark: SparkSession, folder: str) -> incremental.MemberState:
    """Member state after the last committed batch (empty before the first)."""
    markers = [m for m in storage.list_files(spark, _commits(folder))
               if not m.endswith(".inprogress")]
    if not markers:
        return incremental.empty_state(spark)
    version = storage.read_text(spark, f"{_commits(folder)}/{markers[-1]}")
    return incremental.read_state(spark, version)


def merge_batches(spark: SparkSession, folder: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging each batch of raw lines into the state."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = f"{_commits(folder)}/{batch_id:020d}"
        if storage.exists(spark, marker):
            return
        state = latest_state(spark, folder)
        _, version = incremental.write_state(incremental.merge(state, batch),
                                             f"{folder.rstrip('/')}/state")
        storage.create_text(spark, marker, version)
    return apply


def start_lines_to_fact(spark: SparkSession, lines: DataFrame, folder: str,
                        every: str | None = None) -> StreamingQuery:
    """Start merging the ``lines`` stream into the member state under ``folder``.

    With ``every`` (for example ``"5 minutes"``) the query keeps running;
    without it, it processes the lines available now and stops. The current
    snowflake is ``incremental.snowflake_of(latest_state(spark, folder))``.
    """
    writer = (lines.writeStream.foreachBatch(merge_batches(spark, folder))
              .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_lines_to_fact(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Process all available raw lines, then return the current fact table."""
    start_lines_to_fact(spark, lines, folder).awaitTermination()
    return incremental.snowflake_of(latest_state(spark, folder))["sales_fact"]
