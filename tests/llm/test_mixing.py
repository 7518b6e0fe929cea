"""Tests for source mixing against a reference water-filling allocation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.mixing import Mixture, assign_round_robin_weights
from tallymill.llm.recipe import build_source_mixture
from tests.llm.support import create_docs_df, generate_prose, read_table_rows, words
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shared_tables_dir,
)

DOC_SIZES_SCHEMA = "doc_id bigint, source string, n bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def allocate_by_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: float = 3
) -> dict:
    capped = {}
    while uncapped := {
        source: weights[source] for source in sizes if source not in capped
    }:
        level = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        caps = {source: max_epochs * sizes[source] for source in uncapped}
        newly_capped = {
            source: cap
            for source, cap in caps.items()
            if uncapped[source] * level > cap
        }
        if not newly_capped:
            return capped | {
                source: weight * level for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


def assert_meets_targets(decisions: list, targets: dict, max_epochs: int = 3) -> None:
    for source, target in targets.items():
        source_rows = [row for row in decisions if row.source == source]
        copies = [row.copies for row in source_rows]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(row.target == pytest.approx(target) for row in source_rows)
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6
        assert max(copies) - min(copies) <= 1 and max(copies) <= max_epochs


def test_query_meets_targets_without_python_udfs(spark):
    rows = read_table_rows("documents")
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    mix = queries.source_mix(spark, get_shared_tables_dir("sf0.01"))
    decisions = mix.collect()
    assert "Python" not in get_physical_plan(mix) and "Arrow" not in get_physical_plan(
        mix
    )
    expected = [(row["doc_id"], len(words(row["text"]))) for row in rows]
    assert_same_rows([row[:2] for row in decisions], expected)
    assert_meets_targets(
        decisions, allocate_by_water_filling(sizes, weights, sizes.total())
    )


def test_redistributes_excess_iteratively_regardless_of_row_order(
    spark, little_memory, many_partitions
):
    n_docs = {"hot": 900, "small": 4, "next": 40, None: 200, "unweighted": 30}
    weights = {"hot": 1.0, "small": 20.0, "next": 1.0, None: 1.0, "unweighted": 0.0}
    sources = [source for source, count in n_docs.items() for _ in range(count)]
    rows = [(doc_id, source, 1 + doc_id % 37) for doc_id, source in enumerate(sources)]
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in n_docs
    }
    weights_df = create_docs_df(
        spark, [*weights.items(), ("absent", 5.0)], WEIGHTS_SCHEMA
    )

    mix = Mixture(create_docs_df(spark, rows, DOC_SIZES_SCHEMA), weights_df, F.col("n"))
    decisions = mix.decisions().collect()
    assert_meets_targets(
        decisions, allocate_by_water_filling(sizes, weights, sum(sizes.values()))
    )
    assert_same_rows(
        mix.documents(), [row[:3] for row in decisions for _ in range(row.copies)]
    )
    reversed_mix = Mixture(
        create_docs_df(spark, rows[::-1], DOC_SIZES_SCHEMA).coalesce(1),
        weights_df,
        F.col("n"),
    )
    assert_same_rows(reversed_mix.decisions(), decisions)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, None, "wordless"), (2, "", "wordless"), (None, "a b c", None)]
    rows += [(3, "a b", "é")] * 2
    rows += [(4, generate_prose(0, 50_000), "Z"), (5, generate_prose(1, 50_000), "Z")]
    schema = "doc_id bigint, text string, source string, size string, draw int, row int"
    docs = create_docs_df(spark, [(*row, "own", 7, 8) for row in rows], schema)
    mix = build_source_mixture(docs).documents()
    assert mix.columns == docs.columns
    assert Counter(row[:1] + row[3:] for row in collect_sorted_rows(mix)) == {
        (doc_id, "own", 7, 8): copies
        for doc_id, copies in {None: 3, 3: 6, 4: 1, 5: 1}.items()
    }
    weights = dict(collect_sorted_rows(assign_round_robin_weights(docs, [1, 2, 3])))
    assert weights == {"Z": 1, "wordless": 2, "é": 3, None: 1}


def test_empty_input_returns_empty_mixture(spark):
    mix = build_source_mixture(
        create_docs_df(spark, [], "doc_id bigint, text string, source string")
    )
    assert mix.decisions().isEmpty() and mix.documents().isEmpty()
