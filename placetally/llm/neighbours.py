"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

A routing tree partitions the vector space into cells. Each cell's rows are hash-partitioned by id into shards of
bounded size, and one forest is built per shard. A query probes its closest cells and traverses the trees of each
forest there with one shared priority queue. The rows in the visited leaves are scored exactly, and the per-shard
top-k results are merged. The number of cells and leaves to visit depends on the data, so both are calibrated against
brute-force search on a sample of the queries.
"""

import heapq
import io
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from placetally.sources.storage import Scratch

log = logging.getLogger(__name__)

# Score candidates in blocks small enough to fit in the CPU cache.
_CACHED_ROWS = 512
_INDEX_SCHEMA = "dimension int, cell int, shard int, forest binary"
_SHARD_KEYS = ("dimension", "cell", "shard")
_ROUTER_CELL = -1
_SHARD_TOP_K_SCHEMA = "query_id long, place long, scores array<double>"
_SEARCH_RESULT_SCHEMA = "query_id long, found array<struct<vec_id long, score double>>"
_NEIGHBOURS_ARROW_TYPE = pa.list_(
    pa.struct([("vec_id", pa.int64()), ("score", pa.float64())])
)


@dataclass(frozen=True)
class _Forest:
    """Balanced trees over a shard's distinct vectors. Node 1 is the root, and node n has children 2n and 2n + 1."""

    vectors: np.ndarray
    ids: np.ndarray  # sorted by vector, then by id
    id_starts: np.ndarray  # each vector's start offset in ids
    directions: np.ndarray  # projection directions, indexed by tree and level
    cuts: np.ndarray  # split thresholds, indexed by tree and node
    members: np.ndarray  # vector indices per tree, in leaf order

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        embeddings: np.ndarray,
        trees: int,
        leaf_size: int,
        seed: int,
    ) -> "_Forest":
        vectors, inverse, counts = np.unique(
            embeddings, axis=0, return_inverse=True, return_counts=True
        )
        n_vectors = len(vectors)
        points = _augment_to_equal_norm(vectors)
        rng = np.random.default_rng(seed)
        depth = max(0, math.ceil(math.log2(n_vectors / leaf_size)))
        pairs = rng.integers(n_vectors, size=(2, trees, depth))
        normals = (
            points[pairs[0]]
            - points[pairs[1]]
            + 1e-6 * rng.normal(size=points.shape[1])
        )
        # Whether norm or direction better predicts the score depends on the data, so alternate trees downweight norm.
        normals[::2, :, -1] *= 0.5
        directions = _l2_normalize(normals)
        cuts = np.zeros((trees, 1 << depth))
        members = np.tile(np.arange(n_vectors, dtype=np.int32), (trees, 1))
        for tree in range(trees):
            for level, projections in enumerate(directions[tree] @ points.T):
                offsets = np.arange((2 << level) + 1) * n_vectors >> level + 1
                node = np.repeat(np.arange(1 << level), np.diff(offsets[::2]))
                # Projections are in [-1, 1], so adding 4 * node sorts members within each node without mixing nodes.
                members[tree] = members[
                    tree, np.argsort(projections[members[tree]] + 4 * node)
                ]
                below = members[tree, offsets[1::2] - 1]
                above = members[tree, offsets[1::2]]
                cuts[tree, 1 << level : 2 << level] = (
                    projections[below] + projections[above]
                ) / 2
        return cls(
            vectors,
            ids[np.lexsort((ids, inverse))],
            np.r_[0, np.cumsum(counts)],
            directions,
            cuts,
            members,
        )

    @cached_property
    def _leaves(self) -> np.ndarray:
        """One row of vector indices per leaf, in tree order. Shorter leaves are padded with their last member."""
        depth = self.directions.shape[1]
        offsets = np.arange((1 << depth) + 1) * len(self.vectors) >> depth
        positions = np.minimum(
            offsets[:-1, None] + np.arange(np.diff(offsets).max()),
            offsets[1:, None] - 1,
        )
        return self.members.take(positions, axis=1).reshape(-1, positions.shape[1])

    @cached_property
    def _rough(self) -> np.ndarray:
        """The vectors as float32, uniformly scaled so that the maximum norm is 1."""
        return _augment_to_equal_norm(self.vectors)[:, :-1].astype(np.float32)

    def candidates(self, query: np.ndarray, budget: int) -> np.ndarray:
        """Return vector indices from the lowest-cost leaves, at least one leaf per tree, up to ``budget`` entries.

        A branch's cost is the sum of squared margins over the splits where the query falls on the opposite side.
        """
        n_vectors, (trees, depth, _) = len(self.vectors), self.directions.shape
        projections = self.directions[:, :, :-1] @ _stable_l2_normalize(query)
        # The leaves containing the query have zero cost and would be popped first, so descend all trees at once.
        tree_ids = np.arange(trees)
        nodes = np.ones(trees, int)
        costs = np.empty((depth, trees))
        branches = np.empty((depth, trees), int)
        for level in range(depth):
            margins = projections[:, level] - self.cuts[tree_ids, nodes]
            nodes = 2 * nodes + (margins > 0)
            costs[level], branches[level] = np.square(margins), nodes ^ 1
        # Each popped branch yields one leaf, so enqueue only as many branches as there are leaves left to visit.
        extra_leaves = max(0, math.ceil((budget << depth) / n_vectors) - trees)
        cheapest = np.argsort(costs, axis=None)[:extra_leaves]
        queue = list(
            zip(
                costs.take(cheapest).tolist(),
                (cheapest % trees).tolist(),
                branches.take(cheapest).tolist(),
            )
        )
        heapq.heapify(queue)
        leaves = (((tree_ids - 1) << depth) + nodes).tolist()
        while queue and len(leaves) < trees + extra_leaves:
            cost, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                margin = projections.item(tree, level) - self.cuts.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaves.append(((tree - 1) << depth) + node)
        is_candidate = np.zeros(n_vectors, bool)
        is_candidate[self._leaves.take(leaves, axis=0).ravel()] = True
        return np.flatnonzero(is_candidate)

    def contenders(self, indices: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """Prune candidate indices to those that could rank in the top ``k``, allowing for float32 rounding error."""
        unit_query = _stable_l2_normalize(query).astype(np.float32)
        blocks = (
            self._rough.take(indices[i : i + _CACHED_ROWS], axis=0)
            for i in range(0, len(indices), _CACHED_ROWS)
        )
        scores = np.concatenate([block @ unit_query for block in blocks])
        error_bound = (len(query) + 2) * np.finfo(np.float32).eps
        return indices[scores >= np.partition(scores, -k)[-k] - 2 * error_bound]

    def exact(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` vector indices by brute force, excluding vectors found only in the query's own row."""
        indices = np.argsort(-(self.vectors @ query))[: k + 1]
        starts = self.id_starts[indices]
        ends = self.id_starts[indices + 1]
        return indices[(ends - starts > 1) | (self.ids[starts] != query_id)][:k]

    def budget_for(
        self, recall: float, query_ids: Sequence[int], queries: np.ndarray, k: int
    ) -> int:
        """Find a search budget at which these queries reach the target recall@k, measured against brute force."""
        trees, depth, _ = self.directions.shape
        truth = [self.exact(*query, k) for query in zip(query_ids, queries)]
        budget = trees * len(self.vectors) >> depth
        while True:
            hits = sum(
                np.isin(top_k, self.candidates(query, budget)).sum()
                for query, top_k in zip(queries, truth)
            )
            if hits >= recall * sum(map(len, truth)):
                return budget
            budget = math.ceil(1.15 * budget)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, budget: int
    ) -> list[tuple[int, float]]:
        """Return the top ``k`` (id, score) pairs, excluding ``query_id``. Double the budget until enough are found."""
        fetch_k = k + np.count_nonzero(self.ids == query_id)
        min_candidates = min(len(self.vectors), fetch_k)
        while len(indices := self.candidates(query, budget)) < min_candidates:
            budget *= 2
        indices = self.contenders(indices, query, min_candidates)
        # Unlike matmul, einsum sums every row in the same order, so identical vectors score the same in all shards.
        scores = np.einsum("ij,j->i", self.vectors[indices], query)
        counts = np.minimum(
            self.id_starts[indices + 1] - self.id_starts[indices], fetch_k
        )
        positions = np.repeat(
            self.id_starts[indices] - (counts.cumsum() - counts), counts
        ) + np.arange(counts.sum())
        ids = self.ids[positions]
        scores = np.repeat(scores, counts)
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != query_id][:k]
        return list(zip(ids[top_k].tolist(), scores[top_k].tolist()))


@dataclass(frozen=True)
class _Router:
    """Routing tree over normalized vectors, with one cell per leaf plus a fallback cell for other dimensions."""

    directions: np.ndarray  # projection direction per level
    cuts: np.ndarray  # split threshold per node
    id_counts: np.ndarray | None = None  # distinct ids per cell
    shard_counts: np.ndarray | None = None  # shards per cell

    @property
    def dimension(self) -> int:
        return self.directions.shape[1]

    def cell_column(self) -> Column:
        """Return a column with the cell assigned to each ``embedding``."""

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            cells = np.full(len(embeddings), len(self.cuts))
            if (
                same_dim := embeddings.value_lengths().to_numpy() == self.dimension
            ).any():
                nodes = np.ones(same_dim.sum(), int)
                # Unlike matmul, einsum gives a row the same projections regardless of batching.
                for projections in np.einsum(
                    "ld,nd->ln",
                    self.directions,
                    _stable_l2_normalize(_to_matrix(embeddings.filter(same_dim))),
                ):
                    nodes = 2 * nodes + (projections > self.cuts[nodes])
                cells[same_dim] = nodes - len(self.cuts)
            return pa.array(cells, pa.int32())

        return arrow_udf(assign_cells, "int")("embedding")

    def cells_by_promise(self, query: np.ndarray) -> np.ndarray:
        """Return cells in probe order: ascending sum of the squared margins by which the query falls outside them."""
        costs = np.zeros(1)
        for level, projection in enumerate(
            self.directions @ _stable_l2_normalize(query)
        ):
            margins = projection - self.cuts[1 << level : 2 << level]
            costs = (
                costs[:, None] + np.square(np.maximum(np.outer(margins, [1, -1]), 0))
            ).ravel()
        return np.argsort(costs, kind="stable")

    def probed_column(self, n_probes: int, k: int) -> Column:
        """Return the ``n_probes`` closest cells per ``embedding``, or more if needed to cover ``k`` other ids."""

        def select_cells(query: np.ndarray) -> np.ndarray:
            cells = (
                self.cells_by_promise(query)
                if len(query) == self.dimension
                else np.array([len(self.cuts)])
            )
            min_probes = (
                np.cumsum(np.maximum(self.id_counts[cells] - 1, 0)).searchsorted(k) + 1
            )
            return cells[: max(n_probes, min_probes)].astype(np.int32)

        def route_batch(queries: pa.Array) -> pa.Array:
            return pa.array(
                [select_cells(row.values.to_numpy().astype(float)) for row in queries],
                pa.list_(pa.int32()),
            )

        return arrow_udf(route_batch, "array<int>")("embedding")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _stable_l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, rescaling first to avoid overflow or underflow when squaring."""
    return _l2_normalize(vectors / np.abs(vectors).max(axis=-1, keepdims=True))


def _augment_to_equal_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a component that equalizes all norms, so maximum inner product corresponds to minimum distance."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to float32 or uint16 if lossless; otherwise return the values unchanged."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32 if values.dtype.kind == "f" else np.uint16)
    return downcast if np.array_equal(downcast, values) else values


def _serialize_arrays(model: _Forest | _Router) -> bytes:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **{
            field.name: _downcast_lossless(getattr(model, field.name))
            for field in fields(model)
        },
    )
    return buffer.getvalue()


def _deserialize_arrays(payload: bytes) -> dict[str, np.ndarray]:
    arrays = np.load(io.BytesIO(payload)).items()
    return {
        name: values.astype(float if values.dtype.kind == "f" else int)
        for name, values in arrays
    }


def _index_shard(shard: pa.Table, trees: int, leaf_size: int, seed: int) -> pa.Table:
    forest = _Forest.grow(
        shard["vec_id"].to_numpy(),
        _to_matrix(shard["embedding"]),
        trees,
        leaf_size,
        seed,
    )
    return shard.select(_SHARD_KEYS)[:1].append_column(
        "forest", pa.array([_serialize_arrays(forest)])
    )


def _search_shard(
    index: pa.Table, queries: pa.Table, k: int, recall: float, sample_size: int
) -> pa.Table:
    neighbours = [[]] * len(queries)
    if len(queries) and len(index):
        forest = _Forest(**_deserialize_arrays(index["forest"][0].as_py()))
        queries = queries.sort_by("lot")
        ids = queries["vec_id"].to_pylist()
        vectors = _to_matrix(queries["embedding"])
        budget = forest.budget_for(recall, ids[:sample_size], vectors[:sample_size], k)
        neighbours = [forest.nearest(*query, k, budget) for query in zip(ids, vectors)]
    return pa.table(
        {
            "query_id": queries["vec_id"],
            "found": pa.array(neighbours, _NEIGHBOURS_ARROW_TYPE),
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.where(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimension"
    )


def _hash_bucket(n_buckets: int | Column) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _lookup_by_cell(counts: np.ndarray) -> Column:
    return lit(counts.astype(np.int32))[col("cell")]


def _fit_router(
    vectors: DataFrame, shard_rows: int, sample_rows: int, seed: int
) -> _Router:
    """Fit cells of at least one shard each on the sample's most common dimension, then count all ids per cell."""
    n_rows = vectors.count()
    sample_df = vectors.where(
        _hash_bucket(math.ceil((n_rows + 1) / sample_rows)) == 0
    ).orderBy(xxhash64("vec_id"))
    sample = sample_df.limit(sample_rows).toArrow()
    directions, cuts = np.zeros((0, 0)), np.zeros(1)
    if len(sample):
        sample = sample.filter(
            pc.field("dimension") == pc.mode(sample["dimension"])[0]["mode"]
        )
        tree = _Forest.grow(
            sample["vec_id"].to_numpy(),
            _stable_l2_normalize(_to_matrix(sample["embedding"])),
            1,
            4,
            seed,
        )
        directions = tree.directions[
            0, : max(1, n_rows // shard_rows).bit_length() - 1, :-1
        ]
        cuts = tree.cuts[0, : 1 << len(directions)]
    router = _Router(directions, cuts)
    id_counts = np.zeros(len(cuts) + 1, int)
    for cell, count in (
        vectors.groupBy(router.cell_column()).agg(count_distinct("vec_id")).collect()
    ):
        id_counts[cell] = count
    return replace(
        router, id_counts=id_counts, shard_counts=-(-id_counts // shard_rows)
    )


def _estimate_probe_count(
    recall: float, router: _Router, forests: DataFrame, query_sample: pa.Table, k: int
) -> int:
    """Estimate how many cells to probe for the target recall, by brute-force search for the sampled queries."""
    if not len(query_sample):
        return len(router.cuts)
    ids = query_sample["vec_id"].to_pylist()
    queries = _to_matrix(query_sample["embedding"])

    def compute_shard_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_ranks = np.argsort([router.cells_by_promise(query) for query in queries])
        for batch in batches:
            for cell, payload in zip(batch["cell"].to_pylist(), batch["forest"]):
                forest = _Forest(**_deserialize_arrays(payload.as_py()))
                scores = [
                    forest.vectors[forest.exact(*query, k)] @ query[1]
                    for query in zip(ids, queries)
                ]
                yield pa.record_batch(
                    {"query_id": ids, "place": cell_ranks[:, cell], "scores": scores}
                )

    top_k = forests.where(col("dimension") == router.dimension).mapInArrow(
        compute_shard_top_k, _SHARD_TOP_K_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "place")
    )
    ranked = top_k.withColumn("score", explode("scores")).select(
        "place", rank.alias("rank")
    )
    cell_ranks = [row.place for row in ranked.where(col("rank") <= k).collect()]
    return 1 + int(np.quantile(cell_ranks or [0], recall, method="higher"))


def _cogroup_shards_with_queries(
    router: _Router, forests: DataFrame, routed: DataFrame, block_rows: int
) -> PandasCogroupedOps:
    """Cogroup each shard with each block of queries routed to its cell. Hot cells get more blocks to limit skew."""
    probes = routed.withColumn("cell", explode("cells")).drop("cells")
    block_counts = np.zeros_like(router.id_counts)
    for cell, count in probes.groupBy("cell").count().collect():
        block_counts[cell] = math.ceil(count / block_rows)

    def explode_range(counts: np.ndarray) -> Column:
        return explode(
            when(
                _lookup_by_cell(counts) > 0,
                sequence(lit(0), _lookup_by_cell(counts) - 1),
            )
        )

    probes = probes.withColumn("shard", explode_range(router.shard_counts)).withColumn(
        "block", _hash_bucket(_lookup_by_cell(block_counts))
    )
    group_keys = *_SHARD_KEYS, "block"
    return (
        forests.withColumn("block", explode_range(block_counts))
        .groupBy(*group_keys)
        .cogroup(probes.groupBy(*group_keys))
    )


def build_index(
    vectors: DataFrame,
    *,
    trees: int = 128,
    leaf_size: int = 64,
    shard_rows: int = 16_384,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``. Persist the result to reuse it across searches.

    The index has one row per shard, plus one for the routing tree, which is fitted on at most ``sample_rows`` rows.
    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Duplicate vectors are distributed across their cell's shards and stored once per shard.
    """
    if trees < 1 or leaf_size < 2:
        raise ValueError("a forest needs a tree, and leaves of at least two rows")
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors)
    router = _fit_router(valid_df, shard_rows, sample_rows, seed)
    sharded = valid_df.withColumn("cell", router.cell_column()).withColumn(
        "shard", _hash_bucket(_lookup_by_cell(router.shard_counts))
    )
    index = sharded.groupBy(*_SHARD_KEYS).applyInArrow(
        lambda shard: _index_shard(shard, trees, leaf_size, seed), _INDEX_SCHEMA
    )
    router_df = spark.range(1, numPartitions=1).select(
        *map(lit, (router.dimension, _ROUTER_CELL, 0, _serialize_arrays(router)))
    )
    return Scratch(spark).keep(index.union(router_df))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.96,
    routing_recall: float = 0.99,
    calibration_queries: int = 100,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Queries also have ``vec_id`` and ``embedding``, and are validated as in ``build_index``. Each is matched against
    rows with the same dimension and a different id, with ties broken by the smaller id. Duplicate index rows can each
    appear in the result; queries are deduplicated by id, keeping the smallest vector. The result is empty if there
    are no queries or no indexed rows.

    The number of cells to probe is calibrated to reach ``routing_recall`` on a hash-based sample of
    ``calibration_queries`` queries. Each task handles one shard and one block of up to roughly ``block_rows`` queries,
    and likewise calibrates how many leaves to visit to reach ``recall``. Expected recall is the product of the two.
    """
    if (
        k < 1
        or calibration_queries < 1
        or not (0 < recall <= 1 and 0 < routing_recall <= 1)
    ):
        raise ValueError(
            "k and the measured queries must be positive, and each recall above 0 and at most 1"
        )
    router = _Router(
        **_deserialize_arrays(index.where(col("cell") == _ROUTER_CELL).first().forest)
    )
    forests = index.where(col("cell") != _ROUTER_CELL)
    deduped = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    deduped = deduped.withColumns(
        {"dimension": size("embedding"), "lot": xxhash64("vec_id")}
    )
    sample = (
        deduped.where(col("dimension") == router.dimension)
        .orderBy("lot")
        .limit(calibration_queries)
        .toArrow()
    )
    n_probes = _estimate_probe_count(routing_recall, router, forests, sample, k)
    log.info("each query goes to %d of %d cells", n_probes, len(router.cuts))
    routed = Scratch(index.sparkSession).keep(
        deduped.withColumn("cells", router.probed_column(n_probes, k))
    )
    results = _cogroup_shards_with_queries(
        router, forests, routed, block_rows
    ).applyInArrow(
        lambda shard, block: _search_shard(
            shard, block, k, recall, calibration_queries
        ),
        _SEARCH_RESULT_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = results.select("query_id", inline("found")).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)
