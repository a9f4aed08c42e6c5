"""Helpers for building small synthetic corpora and reading the sample tables without Spark."""

import re
import string
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, table

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "1 2 3",
    "ÉÈ İı ß \U0001f600 漢字",
    "a\x00b \x1c\x85 c",
    "it's we'LL",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate random six-letter words with a low probability of duplicates."""
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)]


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in column_names})


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def assert_matches_corpus_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
