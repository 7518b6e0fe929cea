"""Compare spelling suggestions with brute-force edit distances on synthetic terms."""

import random
from collections import Counter

import pytest

from tallymill.operators.spelling import suggest_terms
from tallymill.sources.frames import create_small_dataframe
from tests.support import assert_same_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("limit", [5, 1000])
def test_suggestions_are_ranked_by_code_point_edit_distance(
    spark, little_memory, limit
):
    rng = random.Random(0)

    def apply_random_edits(term: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(term))
            term = (
                term[:pos]
                + rng.choice(["", *"aB-é😀"])
                + term[pos + rng.randrange(2) :]
            )
        return term or "a"

    base_terms = [
        "".join(rng.choices("abcé字😀", k=length)) for length in [*range(1, 12), 60]
    ]
    postings = {
        (apply_random_edits(rng.choice(base_terms)), rng.randrange(5))
        for _ in range(1200)
    }
    query_terms = {apply_random_edits(base_term) for base_term in base_terms * 3}
    doc_freqs = Counter(term for term, _ in postings)
    expected = []
    for term in query_terms:
        ranked = sorted(
            (edit_distance(term, other), -doc_freq, other)
            for other, doc_freq in doc_freqs.items()
        )
        nearest = [candidate for candidate in ranked if candidate[0] in (1, 2)][:limit]
        for rank, (distance, _, suggestion) in enumerate(nearest, start=1):
            expected.append(
                (
                    term,
                    rank,
                    suggestion,
                    distance,
                    doc_freqs[suggestion],
                    doc_freqs[term],
                )
            )

    requests = create_small_dataframe(
        spark,
        [[" ".join(query_terms)], [",".join(query_terms)], [None]],
        "request string",
    )
    suggestions = suggest_terms(
        create_small_dataframe(spark, postings, "term string, doc int"), requests, limit
    )
    assert_same_rows(suggestions, expected)
