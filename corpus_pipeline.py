"""Corpus pipeline: language filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. Every stage accepts null and empty texts, but the first stage drops them. The third
stage removes duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from placetally.llm.decontamination import decontaminate
from placetally.llm.language import fit_language_model, filter_by_language
from placetally.llm.line_dedup import drop_common_lines
from placetally.llm.queries import default_tokenizer, read_table
from placetally.llm.similarity_join import SimilarityConfig, drop_near_duplicates
from placetally.sources.storage import Scratch


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language ID model on the corpus and drop documents with no letters or no dominant language.

    If ``lang`` is null in every row, there are no training labels and only documents with no letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each line in only one document."""
    return _with_char_count(drop_common_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity on 5-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and remove the overlapping passages from the rest."""
    return _with_char_count(
        decontaminate(docs, read_table(spark, data_dir, "benchmark"))
    )


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents, adding ``token_ids`` and ``n_tokens``."""
    return (
        default_tokenizer(spark)
        .encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in shared storage."""
    docs = read_table(spark, data_dir, "documents")
    previous_scratch = Scratch(spark)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        scratch = Scratch(spark)
        docs = scratch.keep(stage(spark, docs, data_dir))
        previous_scratch.remove()
        previous_scratch = scratch
    return final_stage(spark, docs, data_dir)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
