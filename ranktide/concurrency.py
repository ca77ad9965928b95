"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run a Spark action for each item in a thread pool, and return the results in input order.

    The threads only submit jobs and wait, so the small final stages of one job overlap with the scans of another.
    Each thread inherits the caller's job group, other local properties, and staging scope.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
