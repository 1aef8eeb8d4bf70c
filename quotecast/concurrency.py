"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS_SETTING = "spark.quotecast.parallelJobs"
DEFAULT_PARALLEL_JOBS = 6


def get_max_parallel_jobs(spark: SparkSession) -> int:
    """Return the maximum number of concurrent jobs per step."""
    return max(
        int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS))), 1
    )


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    jobs_each: int = 1,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    A model fit is a series of short distributed stages with idle time between them, so concurrent
    fits improve executor utilization. Each fit holds its training rows in executor memory, so
    `spark.quotecast.parallelJobs` caps the concurrency per step. If a call runs several jobs
    itself, `jobs_each` is how many it counts towards that limit.
    """
    pool = ThreadPoolExecutor(max(get_max_parallel_jobs(spark) // jobs_each, 1))
    try:
        # Wrap once per item so each call gets its own copy of the job group and local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
