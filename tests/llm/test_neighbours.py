"""Tests for the pruned graph and sharded nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from ranktide.llm.neighbours import GraphSettings, NeighbourIndex, SearchSettings
from ranktide.llm.pruned_graph import (
    beam_search,
    build_graph,
    project_to_sphere,
    project_queries,
    prune_neighbours,
)
from ranktide.llm.queries import nearest_neighbours
from tests.llm.support import make_dataframe, with_conflicting_columns
from tests.support.results import values

MATCH_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_neighbours(vectors, query_ids, k):
    scores = vectors[query_ids].astype(float) @ vectors.astype(float).T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, np.argsort(-scores, kind="stable"))
        for vec_id in row[:k]
    }


def test_pruning_keeps_diverse_edges_and_relaxation_adds_redundant_ones():
    angles = np.radians([0, 10, 12, -30, 70])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, -1]])
    assert prune_neighbours(points, node, candidates, 4, 1.0, 4).tolist() == [
        [1, 3, 0, 0]
    ]
    assert prune_neighbours(points, node, candidates, 4, 1.2, 4).tolist() == [
        [1, 3, 4, 0]
    ]
    assert prune_neighbours(points, node, candidates, 1, 1.2, 4).tolist() == [
        [1, 0, 0, 0]
    ]


def test_narrow_beam_has_high_recall_and_full_beam_reaches_every_node():
    vectors, queries = np.split(
        np.random.default_rng(0).normal(size=(3050, 16)), [3000]
    )
    edges = build_graph(project_to_sphere(vectors), degree=16, width=48, relaxation=1.2)
    neighbours = beam_search(
        project_to_sphere(vectors), edges, project_queries(queries), 40
    )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        edges.shape == (3000, 25)
        and np.mean([np.isin(*rows) for rows in zip(ground_truth, neighbours)]) >= 0.9
    )
    assert sorted(
        beam_search(
            project_to_sphere(vectors), edges, project_queries(queries[:1]), 3000
        )[0]
    ) == list(range(3000))


def test_recall_across_shards_and_blocks_with_varying_norms_and_dense_cluster(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 32)) * rng.lognormal(0, 0.4, (4500, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.01, (1500, 32))
    vectors = vectors.astype(np.float32)
    embeddings = make_dataframe(spark, enumerate(vectors.tolist()), "embeddings")
    NeighbourIndex.build(embeddings, GraphSettings(shard_rows=1500)).save(
        f"{tmp_path}/index"
    )
    index = NeighbourIndex.load(spark, f"{tmp_path}/index")
    queries = embeddings.filter("vec_id % 20 = 0")

    matches = values(
        index.search(queries, 20, SearchSettings(block_rows=100)), *MATCH_COLUMNS
    )
    ground_truth = brute_force_neighbours(vectors, range(0, 4500, 20), 20)
    recall = len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in matches} & ground_truth
    ) / len(ground_truth)
    assert len(matches) == len(ground_truth) and recall >= 0.9
    assert index.recall(queries, 20, SearchSettings(block_rows=100)) == pytest.approx(
        recall
    )
    assert sorted(
        vec_id for ids in values(index.nodes, "vec_ids") for vec_id in ids
    ) == list(range(4500))
    for query_id, _, vec_id, score in matches[:100]:
        assert score == pytest.approx(
            vectors[query_id].astype(float) @ vectors[vec_id].astype(float), rel=1e-12
        )


@pytest.mark.parametrize("crowd, spread", [(1000, 0), (40, 0.001)])
def test_beam_width_is_not_biased_by_easy_queries_with_smallest_ids(
    spark, crowd, spread
):
    rng = np.random.default_rng(2)
    vectors, hard_queries = np.split(
        rng.normal(size=(2300, 48)).astype(np.float32), [2000]
    )
    # The largest-norm vectors are the search entry points, so a query aligned with them converges immediately.
    vectors[:, 0], hard_queries[:, 0] = np.where(np.arange(2000) < 10, 12, 0), 0
    easy_queries = np.eye(48)[0] + rng.normal(0, spread, (crowd, 48))
    index = NeighbourIndex.build(
        make_dataframe(spark, enumerate(vectors.tolist()), "embeddings"),
        GraphSettings(degree=6),
    )
    queries = make_dataframe(
        spark,
        enumerate([*easy_queries.tolist(), *hard_queries.tolist()], 5000 - crowd),
        "embeddings",
    )

    ground_truth = {
        (query_id, vec_id)
        for query_id, row in enumerate(np.argsort(-hard_queries @ vectors.T), 5000)
        for vec_id in row[:10]
    }
    assert (
        len(set(values(index.search(queries, 10), "query_id", "vec_id")) & ground_truth)
        / len(ground_truth)
        >= 0.9
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = np.array(
        values(
            spark.read.parquet(f"{sample_dir}/embeddings.parquet"),
            "embedding",
            order=["vec_id"],
        )
    )
    ground_truth = brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert len(
        set(values(nearest_neighbours(spark, sample_dir), "query_id", "vec_id"))
        & ground_truth
    ) >= 0.95 * len(ground_truth)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    embeddings = make_dataframe(
        spark,
        [(n, [1.0, 2.0] if n % 2 else [-1.0, n / 1000]) for n in range(600)],
        "embeddings",
    )
    index = NeighbourIndex.build(embeddings, GraphSettings(shard_rows=200))
    assert values(index.search(embeddings.filter("vec_id = 3"), 3), *MATCH_COLUMNS) == [
        (3, 1, 1, 5),
        (3, 2, 5, 5),
        (3, 3, 7, 5),
    ]


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (2, [4.0, 0.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    embeddings = with_conflicting_columns(make_dataframe(spark, rows, "embeddings"))
    assert values(
        NeighbourIndex.build(embeddings).search(embeddings, 20), *MATCH_COLUMNS
    ) == [(1, 1, 2, 3), (2, 1, 1, 3)]
