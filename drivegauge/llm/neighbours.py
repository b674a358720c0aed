"""Approximate nearest neighbours by inner product, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample and sent to the executors, and every vector is assigned to a
leaf. Leaves are packed into blocks of bounded size, with oversized leaves split across several.
Each query traverses the tree in best-bin-first order, is routed to the blocks that hold its leaves
and is scored against those leaves only. The number of leaves probed is increased until a sample of
the queries reaches the target recall.

Hot blocks are replicated and their queries salted (the ``shift`` column), so each task has its own
replica. Shuffle size therefore grows with the number of probes; unprobed leaves are not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.functions.reshape import literal_array
from drivegauge.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    run_offsets,
)
from drivegauge.llm.frames import bounded_sample, deduplicate_by_id
from drivegauge.llm.kmeans_tree import KMeansTree
from drivegauge.llm.tasks import arrow_schema, ship_package
from drivegauge.schema import column
from drivegauge.sources.scratch import materialize, temporary
from drivegauge.sources.tables import create_local_dataframe

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_PROBE_SCHEMA = "block int, id long, vector array<double>, leaves array<int>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf int"
# Each task holds one block and about this many queries, which it scores in small batches.
_QUERIES_PER_TASK = 16_384
_QUERIES_AT_ONCE = 256
# Approximate number of (query, block) rows per output batch. A batch covers at least one query.
_PROBES_AT_ONCE = 1 << 16
# Tolerance relative to the two vectors' norms, well above the rounding error of an inner product.
_ROUNDING_SLACK = 1e-11


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build, calibrate and search an index for each query's approximate ``k`` nearest neighbours.

    The result follows ``RESULT_SCHEMA``. ``score`` is the inner product in double precision. Ranks
    start at 1, ties go to the smaller id, and a query never matches its own id. If there are fewer
    than ``k`` candidates, all are returned.

    Rows are dropped if their id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored. Without valid rows the result is empty.
    """
    index = VectorIndex.build(vectors, id_col=id_col, vector_col=vector_col)
    if index is None:
        return create_local_dataframe(vectors.sparkSession, [], RESULT_SCHEMA)
    prepared_queries = index.prepare(queries, id_col, vector_col)
    return index.search(
        prepared_queries, k, index.calibrate(prepared_queries, k, recall)
    )


@dataclass(frozen=True, eq=False)
class _Layout:
    """Block layout of the index: the vector count, first block and block count of each node."""

    rows: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray

    @classmethod
    def pack(cls, rows: np.ndarray, block_rows: int) -> "_Layout":
        """Pack small leaves into shared blocks in order, then give oversized leaves their own."""
        is_oversized = rows > block_rows
        block_counts = np.ceil(rows / block_rows).astype(np.int64)
        shared_starts = lengths_to_offsets(rows * ~is_oversized) // block_rows
        dedicated_starts = (
            shared_starts[-1] + 1 + lengths_to_offsets(block_counts * is_oversized)
        )
        return cls(
            rows,
            np.where(is_oversized, dedicated_starts[:-1], shared_starts[:-1]),
            block_counts,
        )

    def block_of(self, leaf: Column, key: Column) -> Column:
        """Return a vector's block id by hash-partitioning ``key`` across its leaf's blocks."""
        first_block = _lookup_by_node(self.first_block, leaf)
        num_blocks = _lookup_by_node(self.blocks, leaf)
        return first_block + F.pmod(F.xxhash64(key), num_blocks).cast("int")

    def shifts(self, probe_counts: np.ndarray, queries: int) -> np.ndarray:
        """Return each node's replica count given its block's query load, or 0 if not probed."""
        probe_counts = probe_counts * (self.rows > 0)
        _, block_idx = np.unique(self.first_block, return_inverse=True)
        queries_per_block = np.minimum(np.bincount(block_idx, probe_counts), queries)[
            block_idx
        ]
        return np.ceil(queries_per_block / _QUERIES_PER_TASK).astype(np.int64) * (
            probe_counts > 0
        )

    def by_block(self, leaves: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Group ``leaves`` by block, returning the block ids and the leaves in each block."""
        leaf_offsets = lengths_to_offsets(self.blocks[leaves])
        leaf_idx = offsets_to_row_indices(leaf_offsets)
        block_ids = (
            self.first_block[leaves[leaf_idx]]
            + np.arange(len(leaf_idx))
            - leaf_offsets[leaf_idx]
        )
        order = np.argsort(block_ids)
        block_offsets = run_offsets(block_ids[order])
        return block_ids[order][block_offsets[:-1]].astype(np.int32), to_list_array(
            leaves[leaf_idx][order], block_offsets
        )


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and ``entries``, a materialized table of every valid vector and its leaf."""

    tree: KMeansTree
    entries: DataFrame
    layout: _Layout

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        branching: int = 32,
        leaf_rows: int = 32,
        block_rows: int = 8192,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "VectorIndex | None":
        """Index all valid vectors, or return None if there are none.

        The tree is fitted on at most ``sample_rows`` vectors, with about ``leaf_rows`` of those per
        leaf. A block holds about ``block_rows`` vectors, and never much more than twice that.
        """
        with temporary(
            _filter_valid_vectors(vectors, id_col, vector_col), "vectors"
        ) as valid_vectors:
            norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
            dimension_stats = valid_vectors.groupBy(
                F.size("vector").alias("dimension")
            ).agg(F.count("*").alias("rows"), F.max(norm).alias("radius"))
            most_common = dimension_stats.orderBy(F.desc("rows"), "dimension").first()
            if most_common is None:
                return None
            points = valid_vectors.filter(F.size("vector") == most_common.dimension)
            sample = bounded_sample(points, F.col("id"), sample_rows, seed).toArrow()
            tree = KMeansTree.fit(
                _to_matrix(sample["vector"]),
                most_common.radius,
                branching,
                leaf_rows,
                seed,
            )

            @F.arrow_udf("int")
            def assign_leaves(vector_batch: pa.Array) -> pa.Array:
                return pa.array(tree.leaves_of(_to_matrix(vector_batch)))

            ship_package(vectors.sparkSession)
            entries = materialize(
                points.withColumn("leaf", assign_leaves("vector")), "vector-index"
            )
        return cls(
            tree, entries, _Layout.pack(_count_by_leaf(entries, tree), block_rows)
        )

    def prepare(
        self, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> DataFrame:
        """Materialize the valid queries in the format that ``calibrate`` and ``search`` expect."""
        matches_dimension = F.size("vector") == self.tree.centres.shape[1] - 1
        return materialize(
            _filter_valid_vectors(queries, id_col, vector_col).filter(
                matches_dimension
            ),
            "queries",
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_queries: int = 256,
        seed: int = 0,
    ) -> int:
        """Return the number of leaves to probe per query for mean recall@k to reach ``recall``.

        Exact neighbours are computed for at most ``sample_queries`` queries. A search finds a true
        neighbour if and only if it probes that neighbour's leaf, so the recall for any probe count
        can be derived without running the search.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must lie in (0, 1], not {recall}")
        sample = bounded_sample(queries, F.col("id"), sample_queries, seed).toArrow()
        if not len(sample):
            return 1
        sample_df = queries.sparkSession.createDataFrame(sample, queries.schema)
        ground_truth = self._ranked(
            sample_df, k, visits=len(self.tree.children)
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        required_visits = np.zeros(len(ground_truth), np.int64)
        for query_id, vector in zip(
            sample["id"].to_numpy(), _to_matrix(sample["vector"])
        ):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bins(vector), start=1)
            }
            required_visits[query_ids == query_id] = [
                leaf_ranks[leaf] for leaf in leaves[query_ids == query_id]
            ]
        visits = 1
        while np.count_nonzero(required_visits <= visits) < recall * len(
            required_visits
        ):
            visits = math.ceil(visits * 1.05)
        return visits

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within its top ``visits`` leaves.

        More leaves are probed if those contain too few candidates.
        """
        return self._ranked(queries, k, visits).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _ranked(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        tree, layout = self.tree, self.layout
        probe_schema = arrow_schema(_PROBE_SCHEMA)
        match_schema = arrow_schema(_MATCH_SCHEMA)

        @F.arrow_udf("array<int>")
        def select_probe_leaves(vectors: pa.Array) -> pa.Array:
            leaf_lists = (
                _select_leaves(vector, tree, layout, k, visits)
                for vector in _to_matrix(vectors)
            )
            return pa.array(leaf_lists, pa.list_(pa.int32()))

        def route_to_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = math.ceil(_PROBES_AT_ONCE / layout.blocks.sum())
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    columns = _route_queries(batch.slice(start, chunk_size), layout)
                    yield pa.record_batch(columns, schema=probe_schema)

        def score_probes(probes: pa.Table, block: pa.Table) -> pa.Table:
            matches = _score_block(probes, block, k, tree) if len(block) else ()
            batches = [
                pa.record_batch(columns, schema=match_schema) for columns in matches
            ]
            return pa.Table.from_batches(batches, match_schema)

        query_leaves = materialize(
            queries.withColumn("leaves", select_probe_leaves("vector")), "walks"
        )
        probe_counts = _count_by_leaf(
            query_leaves.select(F.explode("leaves").alias("leaf")), tree
        )
        replica_counts = layout.shifts(probe_counts, query_leaves.count())
        salt = F.pmod(F.hash("id"), _lookup_by_node(replica_counts, F.col("leaves")[0]))
        probes = query_leaves.mapInArrow(route_to_blocks, _PROBE_SCHEMA).withColumn(
            "shift", salt
        )
        num_replicas = _lookup_by_node(replica_counts, F.col("leaf"))
        replicated_blocks = self.entries.filter(num_replicas > 0).select(
            "*",
            layout.block_of(F.col("leaf"), F.col("id")).alias("block"),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("shift"),
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            probes.groupBy("block", "shift")
            .cogroup(replicated_blocks.groupBy("block", "shift"))
            .applyInArrow(score_probes, _MATCH_SCHEMA)
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
        )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return deduplicate_by_id(
        vectors.filter(F.isnotnull("id") & is_finite & is_nonzero), "id", "vector"
    )


def _count_by_leaf(df: DataFrame, tree: KMeansTree) -> np.ndarray:
    """Return the row count per ``leaf``, as an array indexed by tree node."""
    counts = np.zeros(len(tree.children), np.int64)
    for leaf, count in df.groupBy("leaf").count().collect():
        counts[leaf] = count
    return counts


def _lookup_by_node(values: np.ndarray, node: Column) -> Column:
    return F.get(literal_array(values.tolist(), "int"), node)


def _select_leaves(
    query: np.ndarray, tree: KMeansTree, layout: _Layout, k: int, visits: int
) -> np.ndarray:
    """Select a query's top ``visits`` leaves, adding more until they contain over ``k`` vectors."""
    ranked_leaves = tree.best_bins(query)
    leaves = list(islice(ranked_leaves, visits))
    num_candidates = layout.rows[leaves].sum()
    while num_candidates <= k and (leaf := next(ranked_leaves, None)) is not None:
        leaves.append(leaf)
        num_candidates += layout.rows[leaf]
    return np.array(leaves, np.int32)


def _route_queries(query_leaves: pa.RecordBatch, layout: _Layout) -> dict:
    """Explode queries into one row per query and block, with the leaves to probe in that block."""
    blocks, leaves = zip(
        *(
            layout.by_block(leaf_list.values.to_numpy())
            for leaf_list in query_leaves["leaves"]
        )
    )
    exploded = query_leaves.drop_columns("leaves").take(
        offsets_to_row_indices(lengths_to_offsets([*map(len, blocks)]))
    )
    return {
        "block": np.concatenate(blocks),
        "id": exploded["id"],
        "vector": exploded["vector"],
        "leaves": pa.concat_arrays(leaves),
    }


def _score_block(
    probes: pa.Table, block: pa.Table, k: int, tree: KMeansTree
) -> Iterator[dict]:
    """Yield each query's top ``k`` matches among the leaves it probes in this block."""
    block = block.sort_by("leaf")
    ids = block["id"].to_numpy()
    leaves = block["leaf"].to_numpy()
    points = _to_matrix(block["vector"])
    for batch in probes.combine_chunks().to_batches(_QUERIES_AT_ONCE):
        query_ids = batch["id"].to_numpy()
        queries = _to_matrix(batch["vector"])
        is_probed = np.zeros((len(tree.children), len(batch)), bool)
        probe_idx = offsets_to_row_indices(
            lengths_to_offsets(batch["leaves"].value_lengths().to_numpy())
        )
        is_probed[batch["leaves"].flatten().to_numpy(), probe_idx] = True
        approx_scores = np.full((len(batch), len(block)), -np.inf)
        for start, end in pairwise(run_offsets(leaves)):
            leaf_query_idx = np.flatnonzero(is_probed[leaves[start]])
            approx_scores[leaf_query_idx, start:end] = (
                queries[leaf_query_idx] @ points[start:end].T
            )
        approx_scores[query_ids[:, None] == ids] = -np.inf

        # Rounding in a matrix product varies with position. Rescore the top candidates by summing
        # in component order, so that identical vectors tie exactly.
        kth_score = np.partition(approx_scores, -min(k, len(block)), axis=1)[
            :, -min(k, len(block))
        ]
        tolerance = _ROUNDING_SLACK * tree.radius * np.linalg.norm(queries, axis=1)
        query_idx, row_idx = np.nonzero(
            approx_scores > (kth_score - tolerance)[:, None]
        )
        scores = np.zeros(len(query_idx))
        for query_component, component in zip(queries.T, points.T):
            scores += query_component[query_idx] * component[row_idx]
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[row_idx[top_k]],
            "score": scores[top_k],
            "leaf": leaves[row_idx[top_k]],
        }


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-dimension vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
