"""Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_ACTIONS = 8

Submit = Callable[..., Future]


@contextmanager
def parallel_actions(spark: SparkSession) -> Iterator[Submit]:
    """Yield a ``submit(function, *args)`` callable that runs actions in a thread pool.

    On exit, wait for all actions to finish and raise if any failed. Actions inherit the caller's
    job group and scheduler pool.
    """
    futures = []
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:

        def submit(function: Callable, *args: object) -> Future:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(function), *args)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
