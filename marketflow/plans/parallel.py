"""Running independent Spark actions concurrently, so that short ones overlap with long ones."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently, wait for all of them and return their results.

    If any fail, the first error in argument order is raised. The actions inherit the caller's job
    group, so cancelling a job or a stream cancels them too.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run an action in a background thread. On exit, wait for it and propagate any error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
    future.result()
