"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run ``job(item)`` for each item in a thread pool and return the results in input order.

    Each job is still distributed. Running them concurrently uses the executors that a single job, such as an
    iterative fit, leaves idle between its stages.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        # Wrap the job separately for each item so that threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently and return their results. A failure is raised after all steps finish."""
    return run_concurrently(spark, lambda step: step(), steps)
