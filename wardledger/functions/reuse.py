"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the columns that `build` returns for the lifetime of the Spark application.

    Every step in building an expression is a JVM call, and the JSON parser needs thousands. Columns
    are immutable, so they can be reused across repeated runs of a job.
    """
    cached_build = lru_cache(lambda _spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper
