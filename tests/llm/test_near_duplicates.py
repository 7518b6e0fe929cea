"""Test near-duplicate detection against brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm import hyperminhash, queries
from tallymill.llm.components import connected_components
from tallymill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tallymill.llm.shingles import ShingleSets, build_shingle_sets
from tallymill.llm.tiles import deal_tiles
from tests.llm.support import (
    create_docs_df,
    lower,
    generate_prose,
    find_connected_components,
    read_table_rows,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_shared_tables_dir


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(lower(text))
    n_starts = max(len(tokens) - width + 1, 1) if tokens else 0
    return {tuple(tokens[start : start + width]) for start in range(n_starts)}


def brute_force_deduplicate(rows: list[tuple], width: int) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}

    def is_near_duplicate(left: set, right: set) -> bool:
        if not 0 < 0.8 * max(len(left), len(right)) <= min(len(left), len(right)) + 1:
            return False
        return 100 * len(left & right) >= 80 * len(left | right)

    edges = [
        pair
        for pair in combinations(sets, 2)
        if is_near_duplicate(*map(sets.get, pair))
    ]
    roots = find_connected_components(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sets
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


def numbered(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_query_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows("documents")]
    result_df = queries.near_duplicate_documents(spark, get_shared_tables_dir("sf0.01"))
    assert_same_rows(result_df, brute_force_deduplicate(rows, 4))


def test_clusters_chains_and_edge_cases_with_small_tiles(
    spark, little_memory, many_partitions
):
    long_text = generate_prose(3, 30_000)
    texts = [
        *[generate_prose(1)] * 150,
        *(apply_random_edits(generate_prose(1), seed, 1) for seed in range(60)),
        *(
            apply_random_edits(generate_prose(2), seed, 1 + seed % 4)
            for seed in range(40)
        ),
        *(numbered("chain", 8 * step, 8 * step + 104) for step in range(25)),
        *(numbered("at", 0, 104), numbered("at", 0, 84)),
        *(numbered("under", 0, 104), numbered("under", 0, 83)),
        *(
            long_text,
            apply_random_edits(long_text, 0, 200),
            long_text[: len(long_text) // 2],
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "Éa b",
            "éa b",
            "a b",
            "a\x0bb",
            "a b",
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = [(i * 7 - 300, text) for i, text in enumerate(texts)]
    result_df = near_duplicates(
        create_docs_df(spark, rows), SimilarityConfig(block_documents=8)
    )
    assert_same_rows(result_df.drop("n_rows"), brute_force_deduplicate(rows, 5))


def test_variants_similar_only_to_original_are_not_compared_pairwise(spark):
    original = generate_prose(4, 200)
    rows = [
        (0, original),
        *((seed, apply_random_edits(original, seed, 4)) for seed in range(1, 400)),
    ]
    with mock.patch(
        "tallymill.llm.near_duplicates.deal_tiles", wraps=deal_tiles
    ) as tiling_spy:
        assert near_duplicates(create_docs_df(spark, rows)).filter("kept").count() == 1
    assert deal_tiles(*tiling_spy.call_args.args).count() < 10 * len(rows)


def test_drop_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (5, generate_prose(1), "first", True),
        (5, generate_prose(1), "first", True),
        (9, apply_random_edits(generate_prose(1), 1, 1), "near copy", True),
        (None, generate_prose(1), "no id", False),
        (7, None, None, None),
    ]
    docs_df = create_docs_df(
        spark, rows, "doc_id bigint, text string, row string, kept boolean"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, [rows[0], rows[3], rows[4]])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_docs_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [20, 300, 50_000])
@pytest.mark.parametrize("jaccard", [0, 0.5, 0.8, 1])
def test_sketch_jaccard_estimate_is_unbiased(size, jaccard):
    n_exclusive = round(size * (1 - jaccard) / (1 + jaccard))
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (40, size + n_exclusive), np.uint64
    )
    offsets = np.arange(41) * size
    sizes = np.full(40, size)
    left, right = (
        hyperminhash.compute_sketches(ShingleSets(subset.ravel(), offsets))
        for subset in (hashes[:, :size], hashes[:, n_exclusive:])
    )
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(
        (size - n_exclusive) / (size + n_exclusive), abs=0.02
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.random.default_rng(0).integers(0, 2**64, 300 * 2000, np.uint64)
    registers = hyperminhash.compute_sketches(
        ShingleSets(hashes, np.arange(301) * 2000)
    )
    observed = (registers[:150, None] == registers[None, 150:]).sum(axis=-1).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(2000, 2000), rel=0.1
    )


def test_shingles_do_not_cross_document_boundaries():
    texts = ["a b c", "d e f g h", None, "x x x x x x x", " ", "a b c"]
    sets = build_shingle_sets(pa.array(texts), 4)
    assert sets.sizes.tolist() == [len(shingles(text, 4)) for text in texts]
    assert sets.digests()[0] == sets.digests()[5] != sets.digests()[3]


def test_connected_components_on_long_path_and_large_star(spark, many_partitions):
    path = random.Random(1).sample(range(10_000), 600)
    edges = [
        *zip(path, path[1:]),
        *((20_000, 15_000 + leaf) for leaf in range(900)),
        (-4, -4),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(create_docs_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(result_df, [pair for pair in roots.items() if pair[0] != pair[1]])


def test_large_cluster_is_not_tiled_against_itself(spark):
    cluster_id = F.when(F.col("id") >= 5, -1).otherwise(F.col("id"))
    columns = {"bucket": F.lit(1), "family": cluster_id, "load": F.lit(0.01)}
    members_df = spark.range(5000).withColumns(columns)
    tile_sizes = [
        count
        for *_, count in collect_sorted_rows(
            deal_tiles(members_df).groupBy("low", "high").count()
        )
    ]
    assert sum(tile_sizes) < 5500 and max(tile_sizes) < 160
