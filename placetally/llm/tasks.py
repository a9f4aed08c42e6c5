"""Shared operator utilities: model broadcasting, Python UDFs over size-limited text batches, and column helpers."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Unpickles as the wrapped object. A plain Spark broadcast would pickle its class by reference, not by value."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    text: Column,
    batch_fn: Callable[[list[bytes]], Sequence | pa.Array],
    result_type: str,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF that returns one value of the given SQL type per text.

    ``batch_fn`` receives whole texts as UTF-8 bytes (empty for null) in chunks of about 1 MB, so its memory usage
    scales with the longest text. Spark's Arrow batch size is also reduced, unless it is already configured.
    """
    if SparkSession.active().conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        SparkSession.active().conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
                // _CHUNK_BYTES
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
            ):
                yield pa.array(batch_fn(texts[start:end].to_pylist()), arrow_type)
        # The worker stays alive during later stages, and Arrow would otherwise hold its peak allocations throughout.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, data_type)(utf8(text))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of downstream projections or filters."""
    fields = inline(array(struct_col))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), fields
    )


def row_key() -> Column:
    """Build a hash key that identifies a document even if ``doc_id`` is null or reused. Duplicate rows share a key."""
    return struct(
        xxhash64("doc_id").alias("id"),
        xxhash64("doc_id", utf8(col("text"))).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def packed(docs: DataFrame) -> Column:
    """Pack a row into a struct with ``text`` blanked, avoiding name collisions with columns that an operator adds."""
    return struct(docs["*"]).withField("text", lit("")).alias("packed")


def unpack_rows(df: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns from the ``packed`` struct, setting ``text`` to the given expression."""
    return df.select(col("packed").withField("text", text).alias("packed")).select(
        "packed.*"
    )
