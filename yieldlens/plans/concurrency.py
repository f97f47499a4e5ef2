"""Run independent Spark jobs at the same time.

Writes that do not depend on each other are submitted from separate driver
threads; Spark schedules their tasks side by side, so small jobs overlap
instead of queueing.  The first failure is raised after all have finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(*steps: Callable[[], object], max_workers: int = 8) -> list:
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
