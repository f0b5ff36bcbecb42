"""Submit independent Spark jobs together.

Writes of separate tables do not depend on each other; submitting them from a
few threads lets the cluster run their stages side by side instead of leaving
cores idle while one small table finishes.  Spark's scheduler shares the
executors between the jobs; errors surface when results are gathered.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(tasks: dict[str, Callable[[], object]], max_jobs: int = 4) -> dict[str, object]:
    """Run each task (a callable that triggers Spark jobs); return results by name."""
    if max_jobs <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_jobs) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
