"""Run a test module's jobs concurrently, since a single job on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_MAX_CONCURRENT_JOBS = 5


def get_selected_cases(
    request: pytest.FixtureRequest, *param_names: str
) -> list[tuple]:
    """Return the values of ``param_names`` for each selected test in the requesting module."""
    tests = (item for item in request.session.items if item.module is request.module)
    return [tuple(test.callspec.params[name] for name in param_names) for test in tests]


@contextmanager
def started(run: Callable, cases: list[tuple]) -> Iterator[dict[tuple, Future]]:
    """Submit ``run`` for each case and yield the futures. Pending jobs are cancelled on exit, e.g. after a failure."""
    executor = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        yield {case: executor.submit(run, *case) for case in cases}
    finally:
        executor.shutdown(cancel_futures=True)
