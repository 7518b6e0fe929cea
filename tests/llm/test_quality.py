"""Test quality rules against pure-Python counts. All texts, clean or corrupted, are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.quality import (
    assess_quality,
    drop_low_quality_documents,
    jensen_shannon_distance,
)
from tests.llm.support import create_docs_df, generate_prose, read_table_rows, words
from tests.support import assert_same_rows, get_physical_plan, get_shared_tables_dir

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
GERMAN_STOP_WORDS = (
    "der die und den von zu das mit sich des auf für ist im dem nicht".split()
)


def compute_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_query_matches_reference_metrics_and_agrees_with_labels(spark):
    result_df = queries.document_quality(spark, get_shared_tables_dir("sf0.01"))
    actual = result_df.collect()
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    expected = [
        (row["doc_id"], *compute_base_metrics(row["text"]))
        for row in read_table_rows("documents")
    ]
    assert_same_rows([row[:7] for row in actual], expected)

    labels = {row["doc_id"]: row["quality"] for row in read_table_rows("labels")}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 6 * confusion_matrix[0, True]


def test_edge_case_texts_have_exact_metrics_and_use_only_base_rules(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx\r\n😀# <\x0b|",
        generate_prose(1, 40_000),
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(90))) for _ in range(60)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    result_df = assess_quality(create_docs_df(spark, rows, LABELLED_DOCS_SCHEMA))
    base_metrics = [compute_base_metrics(text) for text in texts]
    expected = [
        (i, *metrics, not metrics[-1], None, None)
        for i, metrics in enumerate(base_metrics)
    ]
    assert_same_rows(result_df, expected)


def test_drops_per_language_outliers_even_when_heavily_duplicated(spark, little_memory):
    clean_rows = [
        (seed, generate_prose(seed, 60 + 9 * seed), "en") for seed in range(40)
    ]
    clean_rows += [
        (seed, generate_prose(seed, 200, GERMAN_STOP_WORDS), "de")
        for seed in range(40, 80)
    ]
    clean_rows += [
        (None, generate_prose(80), "en"),
        (81, generate_prose(81), None),
        *[(82, generate_prose(82), "rare")] * 2,
    ]
    low_quality_rows = [
        (1, generate_prose(90).upper(), "en"),
        (91, generate_prose(91).replace(" ", "### "), None),
        (92, " ".join(str(number**3) for number in range(100)), "en"),
        (93, generate_prose(93, 300, GERMAN_STOP_WORDS), "en"),
        (None, None, None),
        *(
            (100 + i, generate_prose(94).replace(" ", " $$$ "), "en")
            for i in range(100)
        ),
    ]
    rows = [(*row, 1, 2) for row in clean_rows + low_quality_rows]
    docs_df = create_docs_df(
        spark, rows, f"{LABELLED_DOCS_SCHEMA}, kept int, common int"
    )
    filtered_df = drop_low_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, [(*row, 1, 2) for row in clean_rows])


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_docs_df(spark, [], LABELLED_DOCS_SCHEMA)).isEmpty()


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([2, 6], [1, 3]), ([1, 0], [0, 5]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        spark.range(1)
        .select([jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs])
        .first()
    )
    assert distances[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert distances[3] is None
