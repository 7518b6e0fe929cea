"""Queries built on TF-IDF."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.text import words
from tallymill.jobs.changes import TermFrequencyTable
from tallymill.jobs.indexes import write_tf_idf_vectors
from tallymill.jobs.text import write_tf_idf
from tallymill.operators import similarity, tfidf
from tallymill.operators.words import corpus_size
from tallymill.plans import sql
from tallymill.plans.inputs import corpus_and_size
from tallymill.sources.parquet import write_table
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_changes, load_corpus, load_listing


def tf_idf_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the TF-IDF of every term in every document as text, and return the scores."""
    return write_tf_idf(
        *corpus_and_size(spark, sf_dir), scratch_path(spark, "tf_idf")
    ).drop("line")


TF_IDF_SQL = f"WITH {sql.SCORES} SELECT * FROM scores"


def export_tf_idf_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write TF-IDF in the legacy format, which counts hidden directory entries as documents."""
    n_entries = load_listing(spark, sf_dir).count()
    output_path = scratch_path(spark, "tf_idf_legacy")
    return write_tf_idf(
        load_corpus(spark, sf_dir), n_entries, output_path, legacy=True
    ).drop("tfidf")


def term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's total count, document frequency, average frequency and IDF."""
    return tfidf.term_statistics(*corpus_and_size(spark, sf_dir))


TERM_STATISTICS_SQL = f"""
    WITH {sql.WORD_COUNTS}
    SELECT *, {sql.AVG_FREQ} AS avg_freq, {sql.N_DOCS} AS n_docs,
           log10({sql.N_DOCS} / (df + 1)) AS idf
    FROM totals
"""


def document_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten terms per document by TF-IDF."""
    keywords = tfidf.top_keywords(tfidf.tf_idf(*corpus_and_size(spark, sf_dir)), 10)
    return keywords.select("doc", "place", "term", "tf", "tfidf")


DOCUMENT_KEYWORDS_SQL = f"""
    WITH {sql.SCORES}
    SELECT doc, (row_number() OVER best)::INT AS place, term, tf, tfidf FROM scores
    WINDOW best AS (PARTITION BY doc ORDER BY round(tfidf, 6) DESC, term) QUALIFY place <= 10
"""


def genre_tf_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute TF-IDF per genre, treating all files in a genre as one document."""
    return tfidf.collection_tf_idf(
        load_corpus(spark, sf_dir), load_listing(spark, sf_dir), "genre"
    )


GENRE_TF_IDF_SQL = f"""
    WITH pooled AS (
        SELECT genre AS file_name, line FROM corpus_lines JOIN corpus_files USING (file_name)
        WHERE genre IS NOT NULL),
    {sql.build_count_ctes(sql.LINE_WORDS, "pooled")},
    {sql.build_scores_cte("(SELECT count(DISTINCT genre) FROM corpus_files)")}
    SELECT doc AS genre, term, tf, idf, tfidf FROM scores
"""


def tf_idf_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as L2-normalized sparse vectors, and return the matrix entries."""
    return write_tf_idf_vectors(
        *corpus_and_size(spark, sf_dir), scratch_path(spark, "vectors")
    )


UNIT_WEIGHTS_SQL = f"""
    WITH {sql.SCORES}
    SELECT doc, dense_rank() OVER (ORDER BY term) - 1 AS term_id, term,
           coalesce(tfidf / nullif(sqrt(sum(tfidf ^ 2) OVER (PARTITION BY doc)), 0), 0) AS weight
    FROM scores
"""


def related_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five nearest neighbors by cosine similarity of top-20 keywords."""
    return similarity.related_documents(tfidf.tf_idf(*corpus_and_size(spark, sf_dir)))


RELATED_DOCUMENTS_SQL = f"""
    WITH {sql.SCORES},
    keywords AS (
        SELECT * FROM scores WHERE tfidf > 0
        QUALIFY row_number() OVER (PARTITION BY doc ORDER BY round(tfidf, 6) DESC, term) <= 20),
    unit AS (
        SELECT doc, term, tfidf / sqrt(sum(tfidf ^ 2) OVER (PARTITION BY doc)) AS weight
        FROM keywords),
    pairs AS (
        SELECT a.doc, b.doc AS other_doc, sum(a.weight * b.weight) AS similarity
        FROM unit a JOIN unit b ON a.term = b.term AND a.doc <> b.doc GROUP BY ALL)
    SELECT doc, (row_number() OVER best)::INT AS place, other_doc, similarity FROM pairs
    WINDOW best AS (PARTITION BY doc ORDER BY round(similarity, 6) DESC, other_doc)
    QUALIFY place <= 5
"""


def tf_idf_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store term frequencies, update them for changed files only, and rewrite all scores."""
    tf_table = TermFrequencyTable(spark, scratch_path(spark, "word_counts"), words)
    tf_table.build(load_corpus(spark, sf_dir), load_listing(spark, sf_dir))
    tf_table.apply(load_changes(spark, sf_dir))
    scores = tfidf.score_counts(tf_table.counts(), corpus_size(tf_table.listing()))
    return write_table(scores, scratch_path(spark, "scores"))


REFRESHED_TF_IDF_SQL = f"""
    WITH {sql.CHANGED_LINES},
    present AS (
        SELECT file_name FROM corpus_files ANTI JOIN winners USING (file_name)
        UNION SELECT file_name FROM winners WHERE NOT deleted),
    {sql.build_count_ctes(sql.LINE_WORDS, "changed_lines")},
    {sql.build_scores_cte(f"(SELECT count(*) FROM present WHERE {sql.IS_DOCUMENT})")}
    SELECT * FROM scores
"""
