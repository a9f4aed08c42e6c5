"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple token orderings.

Under any global token ordering, two sets that meet the similarity threshold share a prefix token. Each ordering
therefore gives a filter with no false negatives, and a candidate pair must pass all of them before verification:

1. Tokens in one slice of the hash range that are unique to a document sort first. Most documents have only these
   in their prefix, so they are pruned after shuffling just that slice.
2. For the remaining sets, tokens sort by ascending frequency. Sets are bucketed by prefix token to find candidates.
3. Prefixes under two pseudo-random orderings are checked for overlap, pair by pair.

Large clusters of similar texts have too many pairs to enumerate. Identical sets are therefore deduplicated, as are
twins: sets of equal size that differ only in tokens no other set contains. Each bucket first compares its sets with
two pivots, then checks only the pairs that are not yet in the same component and that pass the parity bitmap filter.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from placetally.llm.tasks import (
    map_texts,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from placetally.llm.words import hash_words, shingle_set
from placetally.operators.components import connected_components
from placetally.operators.joins import null_safe_join, with_group_aggregates
from placetally.sources.storage import Scratch

# Multiplying by an odd number permutes the 64-bit tokens, so each multiplier defines a different global ordering.
_ORDERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Width of the first filter's hash range slice, as a multiple of the ratio of prefix length to set size.
_SLICE_WIDTH = 2
# Number of 64-bit words in a set's parity bitmap. Each bit is the parity of the token count in one hash bucket.
_PARITY_WORDS = 16
_CELL = ("token", "size", "reach", "component")
# Skewed cells are salted into blocks of about this many sets to spread their comparisons across tasks.
_BLOCK_SETS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``shingle_words``-word shingles have at least ``percent``% Jaccard similarity.

    Texts are ASCII-lowercased and split on ASCII whitespace. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        return shingle_set(hash_words(text.lower().split()), self.shingle_words)

    def prefix_length(self, size: int) -> int:
        """Return the maximum number of tokens that a matching set can be missing, plus one."""
        return size * (100 - self.percent) // 100 + 1


@dataclass(frozen=True)
class JoinResult:
    """``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    connected component), ``component_size``, ``row_key`` and ``is_first``, which flags the component's representative.

    ``links`` has verified pairs of distinct sets, at least enough to connect each component: ``doc_id``, ``other_id``
    and their ``jaccard`` similarity. A set is identified by its smallest document ID, ``first_id`` in ``members``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    every_link: bool = False,
) -> JoinResult:
    """Group documents (``doc_id``, ``text``) into the connected components of their similarity graph.

    A text shorter than the shingle width forms a single shingle. Null texts and texts without words match nothing.
    Rows with the same ID are treated as separate documents. Rows with a null ID match normally but never supply the
    component ID. Empty input produces empty output.

    Components are always exact. ``every_link`` also verifies links that are redundant for connectivity and adds each
    member's ``n_links``, including exact duplicates. Its cost grows with the number of links between distinct sets.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    result_scratch = Scratch(spark)
    with Scratch(spark) as scratch, _shuffle_cleanup(spark):
        doc_sets, candidate_keys = _deduplicate_shingle_sets(docs, similarity, scratch)
        texts = null_safe_join(
            docs, candidate_keys, ["row_key"], "inner"
        ).dropDuplicates(["set_id"])
        sets = scratch.keep(
            _build_shingle_sets(texts.select("set_id", "text"), similarity)
        )
        prefixes = scratch.keep(_rare_first_prefixes(sets))
        dedup_keys = ["set_id"] if every_link else ["size", "shared_hash"]
        prefixes = with_group_aggregates(
            prefixes, dedup_keys, F.min("set_id").alias("leader")
        )
        prefix_index = scratch.keep(
            _build_prefix_index(prefixes.filter("set_id = leader"), similarity.percent)
        )

        links = scratch.keep(_verified(_pivot_pairs(prefix_index), sets, similarity))
        known_components = connected_components(links.drop("jaccard"), scratch.keep)
        candidate_pairs = _unconnected_pairs(
            prefix_index,
            known_components.limit(0) if every_link else known_components,
            sets,
            similarity.percent,
        )
        extra_links = scratch.keep(_verified(candidate_pairs, sets, similarity))
        extra_links = extra_links.union(
            scratch.keep(
                _twin_links(prefixes, links.union(extra_links), similarity.percent)
            )
        )
        components = connected_components(
            known_components.union(extra_links.drop("jaccard")), scratch.keep
        )

        members, links = _members(doc_sets, components), (
            extra_links if every_link else links.union(extra_links)
        )
        members = _with_link_counts(members, doc_sets, links) if every_link else members
        return JoinResult(
            result_scratch.keep(members.drop("set_id")),
            result_scratch.keep(_map_links_to_doc_ids(links, doc_sets)),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each ``jaccard_join`` component. Identical rows are deduplicated too."""
    key_col = unique_column_name(docs, "row_key")
    representative_keys = (
        jaccard_join(docs, similarity)
        .members.filter("is_first")
        .select(col("row_key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(representative_keys, key_col, "left_semi")
        .drop(key_col)
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, which is safe because every step is materialized as a table."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a ``set_id`` shared by identical sets, and one row key per set passing the first filter."""
    slice_end = np.uint64(
        (2**64 - 1) * min(100, _SLICE_WIDTH * (100 - similarity.percent)) // 100
    )

    def summarize_text(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        slice_tokens = shingles[shingles <= slice_end].view(np.int64)
        return (
            len(shingles),
            similarity.prefix_length(len(shingles)),
            xxhash.xxh3_128_digest(shingles),
            slice_tokens,
        )

    schema = (
        "n_shingles long, prefix_length long, fingerprint binary, in_slice array<long>"
    )
    summaries = with_struct_fields(
        docs,
        map_texts(col("text"), lambda texts: list(map(summarize_text, texts)), schema),
    )
    with Scratch(docs.sparkSession) as temp_scratch:
        summaries = temp_scratch.keep(
            summaries.drop("text").withColumn("row", monotonically_increasing_id())
        )
        rows_by_token = summaries.select(
            "row", explode("in_slice").alias("token")
        ).groupBy("token")
        singleton_tokens = rows_by_token.agg(
            count("*").alias("rows"), F.max("row").alias("row")
        ).filter("rows = 1")
        singleton_counts = singleton_tokens.groupBy("row").agg(
            count("*").alias("private")
        )
        aggregates = F.min("row").alias("first_row"), F.min("doc_id").alias("first_id")
        doc_sets = scratch.keep(
            with_group_aggregates(
                summaries.drop("in_slice"), ["fingerprint"], *aggregates
            )
            .join(singleton_counts, "row", "left")
            .selectExpr(
                *("doc_id", "row_key", "n_shingles"),
                "if(n_shingles > 0, first_id, doc_id) AS first_id",
                "if(n_shingles > 0, first_row, row) AS set_id",
                "n_shingles > 0 AND row = first_row AND coalesce(private, 0) < prefix_length AS is_open",
            )
        )
    return doc_sets, doc_sets.filter("is_open").select("set_id", "row_key")


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's tokens, parity bitmap and prefix under each pseudo-random ordering."""

    def compute_set_features(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        prefix_length = similarity.prefix_length(len(shingles))
        prefixes = [
            np.sort(shingles * multiplier)[:prefix_length].view(np.int64)
            for multiplier in _ORDERS
        ]
        bucket_counts = np.bincount(
            shingles.view(np.int64) % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS
        )
        return (
            len(shingles),
            prefix_length,
            shingles.view(np.int64),
            prefixes,
            np.packbits(bucket_counts % 2).view(np.int64),
        )

    schema = "size long, prefix_length long, tokens array<long>, prefixes array<array<long>>, parities array<long>"
    return with_struct_fields(
        texts,
        map_texts(
            col("text"), lambda texts: list(map(compute_set_features, texts)), schema
        ),
    ).drop("text")


def _rare_first_prefixes(sets: DataFrame) -> DataFrame:
    """Compute each set's ``prefix`` in ascending token frequency order, keeping only tokens shared with other sets."""
    tokens = sets.select("set_id", explode("tokens").alias("token"))
    shared_tokens = null_safe_join(
        tokens, tokens.groupBy("token").count().filter("count > 1"), ["token"], "inner"
    )
    sorted_tokens = shared_tokens.groupBy("set_id").agg(
        sort_array(collect_list(struct("count", "token"))).alias("shared")
    )
    shared_prefix_length = greatest(
        lit(0), col("prefix_length") - (col("size") - F.size("shared"))
    ).cast("int")
    return (
        sorted_tokens.join(sets.select("set_id", "size", "prefix_length"), "set_id")
        .filter(shared_prefix_length > 0)
        .select(
            *("set_id", "size", F.size("shared").cast("long").alias("n_shared")),
            F.slice("shared.token", 1, shared_prefix_length).alias("prefix"),
            struct(xxhash64("shared.token"), xxhash64("size", "shared.token")).alias(
                "shared_hash"
            ),
        )
    )


def _build_prefix_index(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix token. ``reach`` is the maximum size of a match whose first common token is this one."""
    reach_expr = (
        f"(n_shared - position) * {100 + percent} div {percent} - size AS reach"
    )
    entries = prefixes.select(
        "set_id", "size", "n_shared", posexplode("prefix").alias("position", "token")
    )
    return entries.selectExpr("token", "set_id", "size", reach_expr)


def _twin_links(prefixes: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Link each twin to its ``leader`` if they meet the threshold, otherwise to the leader's best match, if any."""
    directed_links = links.selectExpr(
        "stack(2, set_id, other_set_id, other_set_id, set_id) AS (leader, other)",
        "jaccard",
    )
    best_links = directed_links.groupBy("leader").agg(
        F.max(struct("jaccard", "other")).alias("link")
    )
    intersection_size = col("n_shared")
    union_size = 2 * col("size") - col("n_shared")
    leader_link = struct(
        (intersection_size / union_size).alias("jaccard"), col("leader").alias("other")
    )
    link = when(100 * intersection_size >= percent * union_size, leader_link).otherwise(
        col("link")
    )
    linked_twins = null_safe_join(
        prefixes.filter("set_id != leader"), best_links, ["leader"], "left"
    ).filter(link.isNotNull())
    return linked_twins.select(
        "set_id", link.other.alias("other_set_id"), link.jaccard.alias("jaccard")
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"other_{name}" for name in df.columns)
    )


def _passes_size_filter() -> Column:
    return expr("other_size <= reach AND size <= other_reach")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    ordered_id_exprs = (
        "least(set_id, other_set_id) AS set_id",
        "greatest(set_id, other_set_id) AS other_set_id",
    )
    return (
        candidates.filter("set_id != other_set_id")
        .selectExpr(*ordered_id_exprs)
        .distinct()
    )


def _pivot_pairs(prefix_index: DataFrame) -> DataFrame:
    """Pair each set with two pivots per bucket: the set with the fewest rarer tokens, and a pseudo-random one."""
    entry = struct("set_id", "size", "reach")
    tiebreaker = xxhash64("set_id")
    slack = col("reach") - col("size")
    pivot_entries = array(
        max_by(entry, struct(slack, tiebreaker)),
        max_by(entry, struct(slack >= 0, tiebreaker)),
    )
    pivots = (
        prefix_index.groupBy("token")
        .agg(array_distinct(pivot_entries).alias("pivots"))
        .select("token", inline("pivots"))
    )
    return _distinct_pairs(
        null_safe_join(
            prefix_index, _with_other_prefix(pivots), ["token"], "inner"
        ).filter(_passes_size_filter())
    )


def _unconnected_pairs(
    prefix_index: DataFrame, known_components: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return pairs that share a bucket, pass the size and bitmap filters, and are not known to be connected.

    Index entries are grouped into cells by token, size, reach and component. Only cells that can match are expanded,
    block by block. The Hamming distance between parity bitmaps is a lower bound on the number of differing tokens
    (Sandes et al., 2020), which the join checks before emitting a row.
    """
    labels = known_components.union(
        known_components.select("component", "component").distinct()
    ).toDF("set_id", "component")
    prefix_index = prefix_index.join(labels, "set_id", "left").fillna({"component": -1})
    cells = prefix_index.groupBy(*_CELL).agg(
        ceil(count("*") / _BLOCK_SETS).alias("blocks")
    )
    is_unconnected = expr("component < 0 OR component != other_component")
    cell_pairs = cells.filter("size <= reach").join(_with_other_prefix(cells), "token")
    cell_pairs = cell_pairs.filter(
        _passes_size_filter() & is_unconnected & expr("size <= other_size")
    )
    parities = sets.select("set_id", "parities")
    other_cell_keys = _with_other_prefix(cells.drop("blocks")).columns
    candidate_cells = cell_pairs.select(*other_cell_keys, "other_blocks").distinct()
    smaller_sets = cell_pairs.join(prefix_index, list(_CELL)).join(parities, "set_id")
    smaller_sets = smaller_sets.withColumn(
        "block", explode(sequence(lit(0), col("other_blocks") - 1))
    )
    larger_sets = (
        _with_other_prefix(prefix_index)
        .join(candidate_cells, other_cell_keys)
        .join(_with_other_prefix(parities), "other_set_id")
    )
    larger_sets = larger_sets.withColumn(
        "block", pmod(xxhash64("other_set_id"), "other_blocks")
    )
    is_canonical_order = expr("size < other_size OR set_id < other_set_id")
    hamming_distance = sum(
        expr(f"bit_count(parities[{word}] ^ other_parities[{word}])")
        for word in range(_PARITY_WORDS)
    )
    passes_bitmap_filter = hamming_distance * (100 + percent) <= expr(
        "size + other_size"
    ) * (100 - percent)
    return _distinct_pairs(
        smaller_sets.join(larger_sets, [*other_cell_keys, "block"]).filter(
            is_canonical_order & passes_bitmap_filter
        )
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that meet the threshold. Full token sets are joined only if prefixes overlap in every ordering."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        lookup = sets.select("set_id", column)
        return df.join(lookup, "set_id").join(
            _with_other_prefix(lookup), "other_set_id"
        )

    overlaps = zip_with(
        "prefixes",
        "other_prefixes",
        lambda left, right: F.size(array_intersect(left, right)),
    )
    candidates = (
        join_both_sides(pairs, "prefixes")
        .filter(array_min(overlaps) > 0)
        .select(*pairs.columns)
    )
    pair_stats = with_struct_fields(
        join_both_sides(candidates, "tokens"),
        expr(
            "struct(size(array_intersect(tokens, other_tokens)) AS common, size(tokens) + size(other_tokens) AS n)"
        ),
    )
    intersection_size = col("common").cast("long")
    union_size = col("n").cast("long") - col("common")
    matches = pair_stats.filter(
        100 * intersection_size >= similarity.percent * union_size
    )
    return matches.select(
        *pairs.columns, (intersection_size / union_size).alias("jaccard")
    )


def _members(doc_sets: DataFrame, components: DataFrame) -> DataFrame:
    labeled_docs = doc_sets.join(
        components.toDF("set_id", "component"), "set_id", "left"
    )
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key")).alias(
        "first"
    )
    labeled_docs = labeled_docs.withColumn("component", coalesce("component", "set_id"))
    return with_group_aggregates(
        labeled_docs, ["component"], representative, count("*").alias("component_size")
    ).selectExpr(
        *(
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "component_size",
            "row_key",
        ),
        *("row_key = first.row_key AS is_first", "first_id", "set_id"),
    )


def _with_link_counts(
    members: DataFrame, doc_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links``: the number of rows in linked sets plus the other rows in the same set."""
    rows_per_set = doc_sets.groupBy("set_id").agg(count("*").alias("rows"))
    directed_links = links.selectExpr(
        "stack(2, set_id, other_set_id, other_set_id, set_id) AS (set_id, other_set_id)"
    )
    neighbor_counts = directed_links.join(
        _with_other_prefix(rows_per_set), "other_set_id"
    ).select("set_id", "other_rows")
    link_counts = (
        rows_per_set.union(neighbor_counts)
        .groupBy("set_id")
        .agg((F.sum("rows") - 1).alias("n_links"))
    )
    return null_safe_join(members, link_counts, ["set_id"], "left")


def _map_links_to_doc_ids(links: DataFrame, doc_sets: DataFrame) -> DataFrame:
    id_lookup = doc_sets.filter("is_open").select("set_id", "first_id")
    mapped_links = links.join(id_lookup, "set_id").join(
        _with_other_prefix(id_lookup), "other_set_id"
    )
    return mapped_links.selectExpr(
        "first_id AS doc_id", "other_first_id AS other_id", "jaccard"
    )
