"""Submit independent Spark jobs together.

A job that writes one small table leaves most executor cores idle; several
such jobs submitted from a few driver threads share the cluster, which is
how the pipelines write independent tables. Spark's scheduler interleaves
their tasks; nothing here schedules tasks itself.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

PARALLEL_JOBS = 8


def in_parallel(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run ``tasks`` (each submits Spark jobs) from up to :data:`PARALLEL_JOBS` threads.

    Results are returned by name; a failure is raised once all started tasks
    have ended.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(PARALLEL_JOBS, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
