"""Running independent Spark actions at the same time.

Writes of different tables in one run do not depend on each other; submitting
them from separate driver threads lets the scheduler run their stages side
by side instead of leaving executors idle between small jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable


def run_all(actions: Iterable[Callable[[], object]], max_workers: int = 8) -> list:
    """Run the callables concurrently; results in input order, first error raised."""
    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
