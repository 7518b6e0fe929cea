"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.embedding_duplicates import HashTables, find_embedding_duplicates
from tests.llm.support import create_docs_df, find_connected_components, read_table_rows
from tests.support import assert_same_rows, get_shared_tables_dir

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_deduplicate(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    return [
        (vec_id, int(n), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_query_matches_brute_force(spark):
    rows = read_table_rows("embeddings")
    vectors = np.array([row["embedding"] for row in rows])
    expected = brute_force_deduplicate([row["vec_id"] for row in rows], vectors)
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, get_shared_tables_dir("sf0.01")),
        expected,
    )


def test_finds_large_duplicate_clusters_with_small_blocks(
    spark, little_memory, many_partitions
):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(60, 24))
    vectors = np.vstack(
        [
            centers,
            centers * 3 + rng.normal(size=centers.shape) * 0.9,
            np.tile(centers[0], (150, 1)),
            centers[0] + rng.normal(size=(120, 24)) * 0.03,
            centers[0] + rng.normal(size=(40, 24)) * 0.25,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings = create_docs_df(spark, list(zip(ids, vectors.tolist())), VECTORS_SCHEMA)
    actual = find_embedding_duplicates(
        embeddings, miss_rate=1e-7, bucket_rows=16, block_rows=32
    )
    assert_same_rows(actual, brute_force_deduplicate(ids, vectors))


def test_zero_and_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *(
            (20, [1.0, 1.0]),
            (20, [1.0, 1.0]),
            (20, None),
            (21, [1e300, 1e300]),
            (22, [1e-300] * 2),
        ),
        *((23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])),
    ]
    embeddings = create_docs_df(
        spark,
        [(*row, "x", 1) for row in rows],
        f"{VECTORS_SCHEMA}, id string, kept int",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 23, 24]
    ]
    duplicates = [(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)]
    assert_same_rows(find_embedding_duplicates(embeddings), singletons + duplicates)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(
        create_docs_df(spark, [], VECTORS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_lsh_maintains_recall_at_threshold_across_sizes(n_vectors):
    rng = np.random.default_rng(1)
    left, orthogonal = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * orthogonal
    tables = HashTables.sized_for(n_vectors, 0.95, miss_rate=0.001, bucket_rows=256)
    hyperplanes = tables.directions(64)
    has_collision = (
        tables.keys(left, hyperplanes) == tables.keys(right, hyperplanes)
    ).any(axis=1)
    assert has_collision.mean() >= 0.995
