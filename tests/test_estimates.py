"""Verify that every approximate result is within its documented error bound."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.operators import sketches
from tallymill.plans import estimates, sql
from tests import brute_force
from tests.support import create_corpus_df, connect_duckdb, settings


@pytest.fixture
def counts(any_tables) -> dict[str, Counter]:
    return brute_force.word_counts(any_tables)


@pytest.fixture
def totals(counts) -> Counter:
    return Counter(
        word for doc_counts in counts.values() for word in doc_counts.elements()
    )


def test_document_frequency(spark, any_tables, counts, totals):
    rows = estimates.approx_document_frequency(spark, any_tables).collect()
    assert sorted((row.term, row.total) for row in rows) == sorted(totals.items())
    assert all(1 <= row.approx_df <= row.total for row in rows)

    frequencies = brute_force.document_frequencies(counts)
    exact = np.array([frequencies[row.term] for row in rows])
    within_tolerance = abs(exact - [row.approx_df for row in rows]) <= np.maximum(
        2, 0.15 * exact
    )
    assert within_tolerance.mean() >= 0.99
    assert within_tolerance[exact >= 100].sum() >= 0.95 * (exact >= 100).sum()


def test_vocabulary_growth(spark, any_tables, counts):
    by_month = defaultdict(Counter)
    for file in brute_force.table(any_tables, "corpus_files"):
        by_month[f"{file['modified_at']:%Y-%m}"].update(counts[file["file_name"]])
    rows = sorted(estimates.approx_vocabulary_growth(spark, any_tables).collect())
    assert [row.file_month for row in rows] == sorted(
        m for m, month_counts in by_month.items() if month_counts
    )

    seen = set()
    for row in rows:
        month_counts = by_month[row.file_month]
        seen.update(month_counts)
        assert row.n_words == month_counts.total()
        assert row.approx_distinct == pytest.approx(len(month_counts), rel=0.05, abs=2)
        assert row.approx_distinct_so_far == pytest.approx(len(seen), rel=0.05, abs=2)


def assert_frequent_terms(rows: list, totals: Counter, min_share: float) -> None:
    threshold = totals.total() * min_share
    assert {row.term for row in rows} >= {
        word for word, n in totals.items() if n >= threshold
    }
    for row in rows:
        assert row.n_words == totals.total()
        assert totals[row.term] >= threshold / 2
        assert 0 <= totals[row.term] - row.approx_n <= threshold / 4


def test_frequent_words(spark, any_tables, totals):
    assert_frequent_terms(
        estimates.approx_frequent_words(spark, any_tables).collect(), totals, 0.001
    )


def test_retains_word_at_threshold_among_many_rare_words(spark):
    lines = [
        "steady " + " ".join(f"rare{n}-{k}" for k in range(9)) for n in range(2000)
    ]
    corpus = create_corpus_df(spark, {"doc": "\n".join(lines)})
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        rows = sketches.frequent_words(corpus, min_share=0.1).collect()
    assert_frequent_terms(rows, Counter(" ".join(lines).split()), 0.1)


def test_word_lookup(spark, any_tables, totals):
    requests = brute_force.table(any_tables, "search_requests")
    query_terms = {
        word for row in requests for word in brute_force.split_words(row["request"])
    }
    rows = estimates.approx_word_lookup(spark, any_tables).collect()
    assert sorted(row.term for row in rows) == sorted(query_terms)
    assert {row.n_words for row in rows} == {totals.total()}

    overcounts = np.array([row.approx_n - totals[row.term] for row in rows])
    assert overcounts.min() >= 0
    assert (overcounts <= math.ceil(totals.total() / 50_000)).mean() >= 0.98


def test_count_min_table_does_not_grow_with_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(sketches, "COUNT_MIN_WIDTH", 16)
    corpus = create_corpus_df(spark, {"doc": " ".join(map(str, range(5000)))})
    assert (
        sketches.build_count_min_table(corpus).count() == 16 * sketches.COUNT_MIN_DEPTH
    )


def test_balance_quantiles(spark, any_tables):
    balances_sql = "SELECT c_nationkey, list_sort(list(c_acctbal::DOUBLE)) FROM customers GROUP BY 1"
    with connect_duckdb(any_tables) as connection:
        balances = dict(
            connection.sql(f"WITH {sql.CUSTOMERS} {balances_sql}").fetchall()
        )
    rows = sorted(estimates.approx_balance_quantiles(spark, any_tables).collect())
    assert [row[:2] for row in rows] == [
        (k, p) for k in sorted(balances) for p in (25, 50, 75, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row.c_nationkey, row.balance))

    for nation, pct, n, balance in rows:
        nation_balances = balances[nation]
        assert n == len(nation_balances)
        ranks = range(
            bisect_left(nation_balances, balance) + 1,
            bisect_right(nation_balances, balance) + 1,
        )
        assert any(abs(rank - n * pct / 100) <= n / 200 + 1 for rank in ranks)
