"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run all jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Waits for every job to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
