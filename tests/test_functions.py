"""Tests for tokenizers, field parsing and number formatting. Malformed values are synthetic."""

import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallymill.functions import fields, numeric, text
from tallymill.sources.frames import create_small_dataframe


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_small_dataframe(
        spark, [[value] for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize(
    ("line", "terms", "words"),
    [
        (None, None, None),
        ("", [""], []),
        (" ", [], []),
        (",,", [], [",,"]),
        (" a", ["", "a"], ["a"]),
        ("a,b ,", ["a", "b"], ["a,b", ","]),
        ("a\x0bb", ["a", "b"], ["a\x0bb"]),
        ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
        (" \u2028", ["", "\u2028"], ["\u2028"]),
        ("A a.", ["A", "a."], ["A", "a."]),
    ],
)
def test_term_and_word_tokenizers(spark, line, terms, words):
    assert evaluate(spark, text.line_terms, [line]) == [terms]
    assert evaluate(spark, text.words, [line]) == [words]


def test_line_terms_match_split_without_trailing_empty_tokens(spark):
    def get_expected_terms(line):
        trimmed = line.rstrip(", \x0b")
        return re.split("[, \x0b]+", trimmed) if trimmed or not line else []

    lines = all_strings("a, \x0b\x85", 5)
    assert evaluate(spark, text.line_terms, lines) == list(
        map(get_expected_terms, lines)
    )


def test_lines_end_only_at_cr_and_lf(spark):
    texts = all_strings("a\r\n\x0c\u2028", 5)
    expected = [
        [line.decode() for line in body.encode().splitlines()] for body in texts
    ]
    assert evaluate(spark, text.lines, texts) == expected


@pytest.mark.parametrize(
    ("convert", "accepted", "refused"),
    [
        (
            fields.to_int,
            {"7": 7, "+07": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1},
            ["", " 7", "7\n", "7\u2028", "7.0", "2147483648", "٧", "+", None],
        ),
        (fields.to_bigint, {"2147483648": 2**31}, ["9223372036854775808", "1e3", "1L"]),
        (
            fields.to_amount,
            {"-1.5": Decimal("-1.5"), "9" * 16 + ".99": Decimal("9" * 16 + ".99")},
            ["1.", ".5", "1.234", "1e2", "NaN", "0" * 17, "1,5"],
        ),
        (
            fields.to_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-2-01",
                "2024-02-01T",
                "2024",
                "0000-01-01",
                "2024-13-01",
            ],
        ),
    ],
)
def test_field_conversion_requires_exact_format(spark, convert, accepted, refused):
    assert evaluate(spark, convert, accepted) == list(accepted.values())
    assert evaluate(spark, convert, refused) == [None] * len(refused)


def test_average_frequency_rounds_half_up(spark):
    pairs = [
        [total, doc_freq]
        for doc_freq in (1, 3, 8, 40, 200)
        for total in range(doc_freq, doc_freq + 450)
    ]
    pairs.append([10**13 + 5, 1000])
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    actual = evaluate(
        spark, lambda p: numeric.average_frequency(p[0], p[1]), pairs, "array<long>"
    )
    assert actual == expected


def test_idf_can_be_positive_zero_or_negative(spark):
    scores = evaluate(
        spark,
        lambda doc_freq: numeric.inverse_document_frequency(doc_freq, 3),
        [1, 2, 3],
        "int",
    )
    assert scores == pytest.approx([math.log10(1.5), 0.0, math.log10(0.75)])
    assert scores[1] == 0.0


def test_shortest_text(spark):
    expected = {
        75.25: "75.25",
        100.0: "100.0",
        0.0: "0.0",
        -0.01: "-0.01",
        1e7: "1.0E7",
    }
    expected |= {2e23: "2.0E23", 2.82879384806159e17: "2.82879384806159E17"}
    assert evaluate(spark, numeric.shortest_text, expected, "double") == list(
        expected.values()
    )

    rng = random.Random(0)
    totals = [
        rng.randrange(-(10**n), 10**n) / 100 for n in range(1, 24) for _ in range(200)
    ]
    for total, formatted in zip(
        totals, evaluate(spark, numeric.shortest_text, totals, "double")
    ):
        assert Decimal(formatted) == Decimal(repr(total))


def test_finite_vectors(spark):
    vectors = [
        [1.0, -2.0],
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [0.0, -math.inf],
        [math.inf],
    ]
    actual = evaluate(spark, numeric.is_finite_vector, vectors, "array<double>")
    assert actual == [True] + [False] * 6
