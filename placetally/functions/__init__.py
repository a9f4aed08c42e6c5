"""Column expressions. All of them run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in an optimizer barrier so Spark does not inline it into each downstream filter."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
