"""Queries that apply each operator to a full table in a corpus directory, as functions of ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and ``conversations`` as
``<table>.parquet``. Long outputs are reported as SHA-256 digests, so that two runs are cheap to compare.
The ``*_SQL`` constants are DuckDB reference queries that the tests compare with the Spark results.
"""

import hashlib
import os
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from placetally.llm.bpe import Tokenizer, Vocabulary
from placetally.llm.chat import ChatTemplate, normalize_turns, format_conversations
from placetally.llm.decontamination import find_contamination
from placetally.llm.html_text import extract_main_text
from placetally.llm.language import fit_language_model, identify_language
from placetally.llm.licenses import LICENSE_NAMES, scan_licenses
from placetally.llm.line_dedup import dedup_lines
from placetally.llm.neighbours import build_index, search_index
from placetally.llm.quality import fit_quality_model, score_quality
from placetally.llm.similarity_join import SimilarityConfig, jaccard_join
from placetally.llm.tasks import with_struct_fields

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def default_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer from a local folder, defaulting to ``TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        Vocabulary.from_rank_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
        ),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids (little-endian uint32) and decoded bytes."""
    tokenizer = default_tokenizer(spark)

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_digests = [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ]
            text_digests = [
                hashlib.sha256(data).hexdigest()
                for data in tokenizer.decode_batch(batch).to_pylist()
            ]
            columns = {
                "n_tokens": [len(ids) for ids in batch],
                "ids_sha256": id_digests,
                "decoded_sha256": text_digests,
            }
            yield pa.record_batch(columns).to_struct_array()

    # Chaining this UDF directly onto the encoder runs both in the same worker, so the ids never pass through the JVM.
    digest_udf = arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(
        documents, digest_udf(tokenizer.ids_of(col("text")))
    ).drop("text")


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then parse and hash the turns and loss text."""
    records = conversations.select(
        "conv_id", "turn", struct("role", "text").alias("record")
    )
    formatted = format_conversations(normalize_turns(records), template)
    loss_text = array_join(template.read_loss(col("formatted"), col("loss_spans")), "")
    parsed = struct(
        template.read_turns(col("formatted")).alias("turns"), loss_text.alias("loss")
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return with_struct_fields(formatted, parsed).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS} AS words, least(13, len(words)) AS n FROM benchmark),
windows AS (
    SELECT item, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding self-matches, for each embedding id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of frequent lines dropped, and a digest of the remaining text."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER}) AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS goes FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a third of the documents are held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and connected component (minimum id) at 90% Jaccard similarity."""
    joined = jaccard_join(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=90),
    )
    return joined.members.select("doc_id", "n_shingles", "component_id")


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(2, len(words) - 1)) IF len(words) > 0
    ]) AS shingles FROM docs),
tokens AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS token FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM tokens one JOIN tokens other USING (token)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n HAVING 100 * count(*) >= 90 * (one.n + other.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM docs
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license mentions in each document. The base columns cover exact name matches for three common licenses."""
    license_names = [notice.phrase.lower() for notice in LICENSE_NAMES]
    base_matches = F.filter("notices", lambda match: match.phrase.isin(license_names))
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .select(
            *("doc_id", "n_words"),
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            array_join(sort_array(array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out to evaluate accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_language(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
