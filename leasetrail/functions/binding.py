"""Helpers that evaluate an expensive expression only once per row.

Catalyst inlines an expression into every filter and lambda that references it, so a parser would run repeatedly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, get, transform


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return get(transform(array(expr), lambda bound: func(bound)), 0)


def with_bound_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters and projections reuse the result instead of re-evaluating `expr`."""
    return df.withColumn(name, explode_outer(array(expr)))
