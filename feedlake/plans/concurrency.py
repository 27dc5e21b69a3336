"""Running independent Spark jobs side by side.

The datasets of a plan never meet, so their jobs can be submitted from driver
threads at once; Spark's scheduler then shares the executors between them
instead of leaving most of the cluster idle while one small job runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: Sequence[Callable[[], T]], max_workers: int | None = None) -> list[T]:
    """Run each task in its own driver thread and return the results in task order.

    The first failure is raised once every task has finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
