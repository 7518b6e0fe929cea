"""Suggest spelling corrections from the terms of an index.

If two terms are within two edits, so are their prefixes, and deleting two characters from each
prefix yields a common key. Joining on these keys (the symmetric delete algorithm) finds every
candidate without a cross join, using a fixed number of keys per term regardless of its length.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import terms
from tallymill.operators.grouped import top_n_per_group
from tallymill.operators.joins import join_lookup
from tallymill.operators.tfidf import document_frequency
from tallymill.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

_PREFIX_LENGTH = 8


def suggest_terms(
    postings: DataFrame, requests: DataFrame, limit: int = 5
) -> DataFrame:
    """Return ``(term, place, suggestion, distance, df, term_df)`` for each distinct request term.

    Suggestions are at Levenshtein distance 1 or 2, measured in code points. They are ranked by
    distance, then by descending document frequency. ``term_df`` is 0 for an unknown term.
    """
    request_terms = requests.select(
        F.explode(terms("request")).alias("term")
    ).distinct()
    vocabulary = document_frequency(postings).withColumnRenamed("term", "suggestion")
    distance = F.levenshtein("term", "suggestion", MAX_EDIT_DISTANCE).alias("distance")
    candidates = materialize(
        join_lookup(
            vocabulary.select("*", _keys("suggestion")),
            request_terms.select("*", _keys("term")),
            "key",
        )
        .select("term", "suggestion", distance, "df")
        .filter("distance >= 0")
        .distinct()
    )
    exact_matches = candidates.filter("distance = 0").select(
        "term", F.col("df").alias("term_df")
    )
    order = ["distance", F.desc("df"), "suggestion"]
    top_suggestions = top_n_per_group(
        candidates.filter("distance > 0"), "term", order, limit
    )
    return top_suggestions.join(exact_matches, "term", "left").select(
        "term",
        "place",
        "suggestion",
        "distance",
        "df",
        F.zeroifnull("term_df").alias("term_df"),
    )


def _keys(term: str) -> Column:
    prefix = F.rpad(term, _PREFIX_LENGTH, " ")
    deletions = combinations(range(1, _PREFIX_LENGTH + 1), MAX_EDIT_DISTANCE)
    keys = [
        F.overlay(F.overlay(prefix, F.lit(""), b, 1), F.lit(""), a, 1)
        for a, b in deletions
    ]
    return F.explode_outer(F.array_distinct(F.array(keys))).alias("key")
