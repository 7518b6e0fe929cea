"""Queries that run the saved search requests."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.indexes import write_score_index, write_search_index
from tallymill.operators import search, spelling
from tallymill.plans import sql
from tallymill.plans.inputs import corpus_and_size
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_corpus, load_table


def search_boolean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index, then find documents with all required and no excluded terms per request."""
    index = write_search_index(
        load_corpus(spark, sf_dir), scratch_path(spark, "search_index")
    )
    return search.search_boolean(index, load_table(spark, sf_dir, "search_requests"))


BOOLEAN_MATCHES_SQL = f"""
    WITH {sql.TERM_COUNTS},
    asked AS (
        SELECT DISTINCT request_id, unnest(regexp_extract_all(request, {sql.TERM_PATTERN})) AS token
        FROM search_requests),
    wanted AS (
        SELECT request_id, token AS term, count(*) OVER (PARTITION BY request_id) AS n_wanted
        FROM asked WHERE token NOT LIKE '-_%'),
    barred AS (
        SELECT request_id, doc FROM asked JOIN counts ON term = token[2:] WHERE token LIKE '-_%')
    SELECT request_id, doc, sum(tf)::BIGINT AS hits
    FROM wanted JOIN counts USING (term) ANTI JOIN barred USING (request_id, doc)
    GROUP BY request_id, doc, n_wanted HAVING count(*) = n_wanted
"""


def search_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the TF-IDF scores, then return the ten highest-scoring documents per request."""
    scores = write_score_index(
        *corpus_and_size(spark, sf_dir), scratch_path(spark, "score_index")
    )
    return search.search_ranked(scores, load_table(spark, sf_dir, "search_requests"))


RANKED_MATCHES_SQL = f"""
    WITH {sql.SCORES},
    asked AS (
        SELECT DISTINCT request_id, unnest(regexp_extract_all(request, {sql.WORD_PATTERN})) AS term
        FROM search_requests),
    matches AS (
        SELECT request_id, doc, sum(tfidf) AS score, count(*)::INT AS n_matched
        FROM asked JOIN scores USING (term) GROUP BY ALL)
    SELECT request_id, (row_number() OVER best)::INT AS place, doc, score, n_matched FROM matches
    WINDOW best AS (PARTITION BY request_id ORDER BY round(score, 6) DESC, doc) QUALIFY place <= 10
"""


def search_suggest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index, then return the top five spelling suggestions for each search term."""
    index = write_search_index(
        load_corpus(spark, sf_dir), scratch_path(spark, "search_index")
    )
    return spelling.suggest_terms(index, load_table(spark, sf_dir, "search_requests"))


def search_phrase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents matching each request as an exact phrase, with the first matching line."""
    requests = load_table(spark, sf_dir, "search_requests")
    return search.search_phrase(load_corpus(spark, sf_dir), requests)


PHRASE_MATCHES_SQL = f"""
    WITH lines AS (SELECT file_name AS doc, line_no, {sql.LINE_TERMS} AS terms FROM corpus_lines),
    phrases AS (
        SELECT request_id, regexp_extract_all(request, {sql.TERM_PATTERN}) AS phrase FROM search_requests),
    matches AS (
        SELECT request_id, doc, line_no,
               len(list_filter(terms, lambda term, i: terms[i:i + len(phrase) - 1] = phrase)) AS n
        FROM lines JOIN phrases
        ON len(phrase) > 0 AND contains(array_to_string(terms, ' '), array_to_string(phrase, ' ')))
    SELECT request_id, doc, sum(n)::BIGINT AS n_matches,
           min(line_no) FILTER (n > 0) AS first_line_no
    FROM matches GROUP BY ALL HAVING sum(n) > 0
"""
