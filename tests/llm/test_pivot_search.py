"""Tests that pivot search matches brute-force k-NN exactly and that its bounds prune candidates."""

import numpy as np
import pytest

from civicmart.llm import pivot_search
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(embeddings, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = embeddings @ embeddings[query_id]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return hits


def make_embeddings(kind):
    rng = np.random.default_rng(3)
    if kind == "clusters":
        centroids = rng.integers(-99, 99, (6, 3))
        return centroids[rng.integers(6, size=900)] + rng.integers(-9, 9, (900, 3))
    embeddings = rng.integers(-2, 3, (900, 8)) * rng.choice([0, 1, 1, 20], (900, 1))
    embeddings[::3] = embeddings[7] + 1
    return embeddings


@pytest.mark.parametrize("kind", ["clusters", "ties, mixed norms and a hot vector"])
def test_search_matches_brute_force(spark, kind):
    embeddings = make_embeddings(kind).astype(float)
    vectors_df = spark.createDataFrame(enumerate(embeddings.tolist()), SCHEMA)
    index = pivot_search.build_index(
        vectors_df, n_pivots=6, sample_rows=200, shard_rows=100
    )
    hits_df = pivot_search.search(
        index, vectors_df.filter("vec_id % 10 = 0"), 7, block_rows=40
    )

    assert collect_sorted_rows(hits_df) == brute_force_knn(
        embeddings, range(0, 900, 10), 7
    )
    record_bytes = 16 + 8 * embeddings.shape[1]
    assert (
        max(len(shard.members) for shard in index.shards.collect()) < 150 * record_bytes
    )


def test_bounds_prune_most_candidates():
    angles = np.linspace(0, np.pi, 8_000)
    points = 1000 * np.column_stack([np.cos(angles), np.sin(angles)])
    pivot = points[0]
    members = pivot_search.records(
        np.arange(8_000), np.linalg.norm(points - pivot, axis=1), points
    )
    queries = members[500::1000].copy()
    queries["key"] = -np.inf

    (query_ids, neighbor_ids, _), n_scored = pivot_search.search_shard(
        members, pivot, queries, 2, True
    )
    assert sorted(neighbor_ids - query_ids) == [-1] * 8 + [1] * 8
    assert n_scored < 0.05 * len(members) * len(queries)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [np.nan]),
        (7, [-np.inf]),
        (None, [9.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1.0]),
        (2, [3.0]),
        (3, []),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "cell", "rank"
    )
    index = pivot_search.build_index(vectors_df)
    assert collect_sorted_rows(pivot_search.search(index, vectors_df, 5)) == [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    longer_query_df = spark.createDataFrame([(1, [0.0, 1.0, 5.0])], SCHEMA)
    assert collect_sorted_rows(
        pivot_search.search(index, longer_query_df, 1, skip_own_id=False)
    ) == [(1, 1, 1, 2)]


def test_empty_index_or_queries_return_no_hits(spark):
    single_row_df, empty_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([(1, [1.0])], [])
    )
    assert (
        pivot_search.search(
            pivot_search.build_index(empty_df), single_row_df, 3
        ).collect()
        == []
    )
    assert (
        pivot_search.search(
            pivot_search.build_index(single_row_df), empty_df, 3
        ).collect()
        == []
    )
