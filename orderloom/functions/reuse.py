"""Cache column expressions to avoid rebuilding them for every plan and micro-batch."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept a column name, memoizing calls made by name.

    Each operator in an expression takes several JVM calls, which can add up to a second or more
    per plan. Columns are immutable, so plans in the same SparkContext can safely share them.
    """

    @lru_cache(maxsize=64)
    def build_cached(_context: SparkContext, column_name: str, *args) -> Column:
        return build(col(column_name), *args)

    @wraps(build)
    def wrapper(column: Column | str, *args) -> Column:
        if isinstance(column, str):
            return build_cached(SparkContext.getOrCreate(), column, *args)
        return build(column, *args)

    return wrapper
