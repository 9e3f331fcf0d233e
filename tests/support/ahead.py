"""Run a module's test cases concurrently, as single-core Spark planning dominates on small data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marketflow.plans.staging import scratch_scope


def prefetch_results(
    request: pytest.FixtureRequest, run_case: Callable, *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` with each selected test's named parameters. Use in a module fixture."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        tuple(item.callspec.params[name] for name in param_names) for item in selected
    ]

    def run_in_scratch_scope(case: tuple):
        with scratch_scope():
            return run_case(*case)

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_in_scratch_scope, case) for case in dict.fromkeys(cases)
    }
    pool.shutdown(cancel_futures=True)
