"""Storage-agnostic DataFrame transformations."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Writes an intermediate result to durable storage and returns it with truncated lineage, e.g. ``Scratch.keep``.
Materialize = Callable[[DataFrame], DataFrame]
