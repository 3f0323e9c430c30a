"""Helpers for caching expensive column expressions and evaluating them only once per row."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache a builder's expressions by column names and constants. ``Column`` arguments bypass the cache.

    Every operator in an expression costs a dozen calls into the JVM, and a streaming job builds
    the same expressions for each micro-batch.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        has_column_args = any(
            isinstance(arg, Column) for arg in (*args, *kwargs.values())
        )
        return (build if has_column_args else cached_build)(*args, **kwargs)

    return wrapper


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into top-level columns inside a ``select``.

    With a plain projection, predicate pushdown would copy the struct's expression into every
    downstream filter comparison. Using a generator prevents this.
    """
    return F.inline(F.array(struct))
