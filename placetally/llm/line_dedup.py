"""Line-level deduplication across documents, to remove boilerplate such as notices and navigation."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from placetally.functions import let
from placetally.llm.tasks import (
    packed,
    row_key,
    unpack_rows,
    unique_column_name,
    with_struct_fields,
)
from placetally.sources.storage import Scratch

_WHITE_SPACE = " \t\n\v\f\r"
# Salt by document ID to avoid skew, so that no single task receives every copy of a very common line.
_SALT_BUCKETS = 1024


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop common lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then compared
    by 128-bit hash. A normalized line of at least ``min_chars`` code points that occurs in at least ``min_docs``
    documents is removed from all but the one with the largest ``doc_id``. Other lines keep their content and order.

    Null or empty text counts as one empty line and produces an empty string. Rows sharing a ``doc_id`` count as one
    document but are cleaned individually. Rows with a null ID are cleaned too, but do not count toward ``min_docs``.
    """
    key_col = unique_column_name(docs, "row_key")
    positions_col = unique_column_name(docs, "dropped")
    with Scratch(docs.sparkSession) as scratch:
        positions_df = _positions_to_drop(
            scratch.keep(_hash_long_lines(docs, min_chars)), min_docs
        )
        positions_df = (
            Scratch(docs.sparkSession).keep(positions_df).toDF(key_col, positions_col)
        )

    def rebuild_text(lines: Column) -> Column:
        drop_positions = coalesce(col(positions_col), array())
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), drop_positions),
            lambda i: lines[i],
        )
        counts = size(lines).cast("long").alias("n_lines"), size(drop_positions).cast(
            "long"
        ).alias("n_dropped")
        return struct(array_join(retained_lines, "\n").alias("text"), *counts)

    joined_df = docs.join(positions_df, row_key() == col(key_col), "left")
    return with_struct_fields(joined_df, let(_split_lines(), rebuild_text)).drop(
        key_col, positions_col
    )


def drop_common_lines(docs: DataFrame, **thresholds: int) -> DataFrame:
    """Apply ``dedup_lines`` to ``text`` without adding count columns or changing any other column."""
    deduped_df = dedup_lines(docs.select("doc_id", "text", packed(docs)), **thresholds)
    return unpack_rows(deduped_df, col("text"))


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only equivalent for ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _hash_long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per normalized line of at least ``min_chars`` characters, with its hash in place of its text."""
    keyed_df = with_struct_fields(
        docs.select("doc_id", "text"), struct(row_key().alias("row_key"))
    )
    lines_df = keyed_df.select(
        "doc_id", "row_key", posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = btrim("line", lit(_WHITE_SPACE))
    normalized = _lower_ascii(trimmed)
    hashes = xxhash64(normalized).alias("high"), xxhash64(lit(1), normalized).alias(
        "low"
    )
    return lines_df.filter(length(trimmed) >= min_chars).select(
        "doc_id", "row_key", "position", *hashes
    )


def _positions_to_drop(lines_df: DataFrame, min_docs: int) -> DataFrame:
    """Return the line positions to drop per row key. Each document has one salt, so distinct counts can be summed."""
    lines_df = lines_df.withColumn("salt", pmod(xxhash64("doc_id"), lit(_SALT_BUCKETS)))
    salted_keys = ["high", "low", "salt"]
    hash_window = Window.partitionBy("high", "low")
    common_lines_df = (
        lines_df.groupBy(*salted_keys)
        .agg(count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
        .select(
            *salted_keys,
            F.sum("docs").over(hash_window).alias("docs"),
            F.max("keeper").over(hash_window).alias("keeper")
        )
        .filter(col("docs") >= min_docs)
    )
    duplicates_df = lines_df.join(common_lines_df, salted_keys).filter(
        ~col("doc_id").eqNullSafe(col("keeper"))
    )
    return duplicates_df.groupBy("row_key").agg(
        collect_set("position").alias("positions")
    )
