import math

import numpy as np
import pytest

from drivegauge.llm import neighbours
from drivegauge.llm.neighbours import VectorIndex, nearest_neighbours
from drivegauge.sources.tables import create_local_dataframe
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_embeddings_df(spark, vectors):
    return create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    ).coalesce(2)


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("clusters", [0, 30])
def test_calibrated_recall_holds_on_held_out_queries(spark, clusters):
    rng = np.random.default_rng(clusters)
    vectors = rng.normal(size=(4000, 16)) * rng.uniform(0.5, 1.5, (4000, 1))
    if clusters:
        vectors += (
            4 * rng.normal(size=(clusters, 16))[rng.integers(clusters, size=4000)]
        )
    embeddings_df = make_embeddings_df(spark, vectors)
    index = VectorIndex.build(
        embeddings_df, sample_rows=2000, branching=8, leaf_rows=16, block_rows=1000
    )
    queries_df = index.prepare(embeddings_df.filter("vec_id % 10 = 0"))
    num_probes = index.calibrate(queries_df.filter("id % 20 = 10"), 10, recall=0.95)
    results = index.search(queries_df.filter("id % 20 = 0"), 10, num_probes).collect()

    ground_truth = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, range(0, 4000, 20), 10
        )
    }
    assert index.layout.rows.sum() == 4000
    assert len(results) == len(ground_truth)
    assert sum(
        (row.query_id, row.vec_id, row.score) in ground_truth for row in results
    ) >= 0.9 * len(ground_truth)
    assert num_probes < np.count_nonzero(index.layout.rows) / 2


def test_oversized_leaf_is_split_and_ties_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 20)
    vectors = np.random.default_rng(2).normal(size=(900, 7))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    index = VectorIndex.build(embeddings_df, block_rows=50)
    result_df = index.search(
        index.prepare(embeddings_df.filter("vec_id % 20 = 0")), 20, visits=10**6
    )
    assert index.layout.blocks.max() >= 6
    assert sorted(result_df.collect()) == brute_force_knn(
        vectors, range(0, 900, 20), 20
    )


def test_only_hot_blocks_are_replicated(monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 10)
    # Layout: the root, three leaves in one block, one in the next, and one spanning three blocks.
    layout = neighbours._Layout.pack(
        np.array([0, 40, 40, 20, 100, 250]), block_rows=100
    )
    assert layout.shifts(np.array([0, 8, 7, 0, 1, 90]), queries=95).tolist() == [
        0,
        2,
        2,
        0,
        1,
        9,
    ]
    assert layout.shifts(np.array([0, 9, 9, 9, 0, 0]), queries=9).tolist() == [
        0,
        1,
        1,
        1,
        0,
        0,
    ]


def test_results_are_independent_of_block_size_and_replication(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1200, 8))
    vectors[::3] += 6
    embeddings_df = make_embeddings_df(spark, vectors)

    def search(block_rows):
        index = VectorIndex.build(
            embeddings_df, branching=4, leaf_rows=20, block_rows=block_rows
        )
        return sorted(
            index.search(
                index.prepare(embeddings_df.filter("vec_id % 5 = 0")), 5, 3
            ).collect()
        )

    single_task_results = search(block_rows=10_000)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 8)
    assert search(block_rows=25) == single_task_results
    assert len(single_task_results) == 240 * 5


def test_nearest_neighbours_handles_edge_case_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [-2.0, 0.0]),
        (3, [-5.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA).coalesce(1), "id", "leaf", "score"
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (2, 3)"), k=20
    )
    assert sorted(result_df.collect()) == [(1, 1, 2, 0.0), (1, 2, 3, -2.0)]
    assert (
        nearest_neighbours(embeddings_df, embeddings_df.limit(0), k=20).collect() == []
    )
    empty_result_df = nearest_neighbours(embeddings_df.limit(0), embeddings_df, k=20)
    assert (empty_result_df.collect(), empty_result_df.dtypes) == ([], result_df.dtypes)
