"""Run a batch of search requests ``(request_id, request)`` in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import ranking_score
from tallymill.functions.text import terms, words
from tallymill.operators.grouped import top_n_per_group
from tallymill.operators.joins import fits_broadcast, join_lookup
from tallymill.operators.words import positioned_tokens

MAX_PUSHED_TERMS = 1000


def _look_up(index: DataFrame, request_terms: DataFrame) -> DataFrame:
    """Join each request term to its postings.

    A short list of terms is also pushed down as a filter, which lets the scan skip most of an
    index that is sorted by term.
    """
    term_rows = request_terms.select("term").distinct().take(MAX_PUSHED_TERMS + 1)
    if len(term_rows) <= MAX_PUSHED_TERMS:
        index = index.filter(F.col("term").isin([row.term for row in term_rows]))
    return join_lookup(index, request_terms, "term")


def search_boolean(postings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, doc, hits)`` for documents with all required and no excluded terms.

    ``-cat`` excludes ``cat``. ``hits`` counts occurrences of the required terms in the document.
    """

    def is_negated(token):
        return token.startswith("-") & (token != "-")

    token = F.col("token")
    request_terms = (
        requests.select(
            "request_id", F.array_distinct(terms("request")).alias("tokens")
        )
        .withColumn(
            "n_wanted", F.size("tokens") - F.size(F.filter("tokens", is_negated))
        )
        .filter(F.col("n_wanted") > 0)
        .withColumn("token", F.explode("tokens"))
        .select(
            "request_id",
            "n_wanted",
            is_negated(token).alias("excluded"),
            F.when(is_negated(token), F.substr(token, F.lit(2)))
            .otherwise(token)
            .alias("term"),
        )
    )
    return (
        _look_up(postings, request_terms)
        .groupBy("request_id", "n_wanted", "doc")
        .agg(
            F.count("*").alias("n_found"),
            F.bool_or("excluded").alias("excluded"),
            F.sum("tf").alias("hits"),
        )
        .filter(~F.col("excluded") & (F.col("n_found") == F.col("n_wanted")))
        .select("request_id", "doc", "hits")
    )


def search_ranked(scores: DataFrame, requests: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top documents by total TF-IDF: ``(request_id, place, doc, score, n_matched)``."""
    request_words = requests.select(
        "request_id", F.explode(F.array_distinct(words("request"))).alias("term")
    )
    matches = (
        _look_up(scores, request_words)
        .groupBy("request_id", "doc")
        .agg(F.sum("tfidf").alias("score"), F.count("*").cast("int").alias("n_matched"))
    )
    ranked = top_n_per_group(
        matches, "request_id", [ranking_score("score").desc(), "doc"], limit
    )
    return ranked.select("request_id", "place", "doc", "score", "n_matched")


def search_phrase(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, doc, n_matches, first_line_no)`` where a request's terms appear
    consecutively within a line of ``(doc, line_no, text)``. Matches may overlap.
    """
    phrases = requests.select("request_id", terms("request").alias("phrase")).filter(
        F.size("phrase") > 0
    )
    match_fn = (
        _match_phrases_in_line
        if fits_broadcast(phrases)
        else _match_phrases_by_position
    )
    return (
        match_fn(positioned_tokens(corpus, terms), phrases)
        .groupBy("request_id", "doc")
        .agg(F.count("*").alias("n_matches"), F.min("line_no").alias("first_line_no"))
    )


def _match_phrases_in_line(occurrences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match each broadcast phrase at every occurrence of its first term, without shuffling text."""
    candidate_tokens = F.slice("tokens", F.col("pos") + 1, F.size("phrase"))
    candidates = occurrences.join(
        F.broadcast(phrases), F.col("term") == F.get("phrase", 0)
    )
    # With plain equality, Spark would infer a null check that tokenizes every line again.
    return candidates.filter(candidate_tokens.eqNullSafe(F.col("phrase")))


def _match_phrases_by_position(occurrences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match phrases by counting terms per implied start position, when too many to broadcast."""
    phrase_terms = phrases.select(
        "request_id",
        F.size("phrase").alias("length"),
        F.posexplode("phrase").alias("step", "term"),
    )
    return (
        join_lookup(
            occurrences.select("doc", "line_no", "pos", "term"), phrase_terms, "term"
        )
        .groupBy("request_id", "length", "doc", "line_no", F.col("pos") - F.col("step"))
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") == F.col("length"))
    )
