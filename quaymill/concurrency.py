"""Run independent Spark actions concurrently so the cluster does not sit idle between them."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in order. They inherit the caller's job group."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_bind_current_context(action)))
            for action in actions
        ]
        return [future.result() for future in futures]


def _bind_current_context(action: Callable[[], Any]) -> Callable[[], Any]:
    context = copy_context()
    return lambda: context.run(action)
