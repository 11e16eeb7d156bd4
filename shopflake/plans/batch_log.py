"""Batches that are added to a folder one after another, each once.

A batch has a name and a run folder of its own::

    root/runs/<number>.<name>/     its tables, see :class:`shopflake.plans.pipeline.Run`
    root/added/<number>.<name>     appears last and lists the tables; runs without it don't count

So readers see a batch whole or not at all. A batch that stopped half-way goes on where it was when it
is sent again, and one that was added already changes nothing. One job at a time may add batches.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from shopflake.plans.pipeline import Run
from shopflake.sources import storage


class BatchLog:
    """The batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root.rstrip("/")

    def _added(self) -> list[str]:
        names = storage.list_files(self._spark, f"{self._root}/added")
        return [n for n in names if not n.endswith(".inprogress")]

    def latest(self) -> Run | None:
        added = self._added()
        return Run(self._spark, self._root, added[-1]) if added else None

    def find(self, name: str) -> Run | None:
        """The run of batch ``name`` if it was added."""
        found = [n for n in self._added() if n.partition(".")[2] == name]
        return Run(self._spark, self._root, found[0]) if found else None

    def begin(self, name: str) -> Run:
        """The run in which batch ``name`` is written behind all others."""
        return Run(self._spark, self._root, f"{len(self._added()) + 1:08d}.{name}")

    def add(self, run: Run, tables: list[str]) -> None:
        """Let the batch count from now on, with ``tables`` of its run."""
        paths = {t: run.finished(t)["path"] for t in tables}
        storage.create_text(self._spark, f"{self._root}/added/{run.run_id}", json.dumps(paths))

    def paths(self) -> dict[str, list[str]]:
        """Folders of each table over all batches."""
        found: dict[str, list[str]] = {}
        for name in self._added():
            for table, path in json.loads(storage.read_text(self._spark, f"{self._root}/added/{name}")).items():
                found.setdefault(table, []).append(path)
        return found
