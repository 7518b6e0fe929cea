"""Queries that build, store, reload and update the inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import line_terms
from tallymill.jobs.audit import write_index_audit
from tallymill.jobs.changes import TermFrequencyTable, apply_corpus_changes
from tallymill.jobs.indexes import merge_index_segments, write_index_segments
from tallymill.jobs.text import (
    run_frequency_sort,
    write_inverted_index,
    write_word_count,
)
from tallymill.jobs.text_sequence import write_text_jobs
from tallymill.operators import index
from tallymill.operators.ordering import read_numbered_lines
from tallymill.plans import sql
from tallymill.sources import index_text
from tallymill.sources.catalog import temporary_result_table
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.scratch import materialize, scratch_path
from tallymill.sources.tables import (
    load_changes,
    load_corpus,
    load_listing,
    load_table,
    ensure_parallelism,
)
from tallymill.sources.text import parse_key_value, read_key_values, read_lines


def _write_index(spark: SparkSession, sf_dir: str) -> str:
    output = scratch_path(spark, "inverted_index")
    write_inverted_index(load_corpus(spark, sf_dir), output)
    return output


def _write_sorted_index(spark: SparkSession, sf_dir: str) -> str:
    output = scratch_path(spark, "frequency_sort")
    run_frequency_sort(spark, _write_index(spark, sf_dir), output)
    return output


def tokenize_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every term occurrence with its file, line and position, including empty terms."""
    return index.tokenize_index(load_corpus(spark, sf_dir))


TERM_OCCURRENCES_SQL = f"""
    SELECT doc, line_no, (generate_subscripts(terms, 1) - 1)::INT AS pos, unnest(terms) AS term
    FROM (SELECT file_name AS doc, line_no, {sql.split_terms("line")} AS terms FROM corpus_lines)
"""


def inverted_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the inverted index as text and return each term with its serialized entry."""
    return read_key_values(
        spark, _write_index(spark, sf_dir), term="string", entry="string"
    )


INDEX_ENTRIES_SQL = f"""
    WITH {sql.INDEX_COUNTS}
    SELECT term, printf('%.2f,', {sql.AVG_FREQ})
                 || string_agg(doc || ':' || tf || ';', '' ORDER BY doc) AS entry
    FROM counts JOIN totals USING (term) GROUP BY term, total, df
"""


def frequency_sort_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index, sort it by average frequency, and return the output with line numbers."""
    lines = read_numbered_lines(spark, _write_sorted_index(spark, sf_dir))
    return lines.select(*parse_key_value(term="string", avg_freq="double"), "place")


TERMS_BY_FREQUENCY_SQL = f"""
    WITH {sql.INDEX_COUNTS}
    SELECT term, {sql.AVG_FREQ} AS avg_freq, row_number() OVER (ORDER BY avg_freq, term) AS place
    FROM totals
"""


def read_index_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index as text and read it back as one typed row per term and file."""
    return index_text.read_index_postings(spark, _write_index(spark, sf_dir))


POSTINGS_SQL = f"""
    WITH {sql.INDEX_COUNTS}
    SELECT term, doc, tf, {sql.AVG_FREQ} AS avg_freq FROM counts JOIN totals USING (term)
"""


def text_jobs_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the text jobs after indexing, restart them, and report which outputs were reused."""
    corpus = load_corpus(spark, sf_dir)
    listing = load_listing(spark, sf_dir)
    output = scratch_path(spark, "text_jobs")
    write_text_jobs(corpus, listing, output, stop_after="inverted_index")
    report = [
        (result.job, result.reused, read_lines(spark, result.output).count())
        for result in write_text_jobs(corpus, listing, output)
    ]
    return create_small_dataframe(
        spark, report, "job string, reused boolean, n_lines bigint"
    )


TEXT_JOB_SIZES_SQL = f"""
    SELECT unnest(['inverted_index', 'frequency_sort']) AS job, unnest([true, false]) AS reused,
           (WITH {sql.INDEX_COUNTS} SELECT count(*) FROM totals) AS n_lines
    UNION ALL
    SELECT 'tf_idf', false, (WITH {sql.WORD_COUNTS} SELECT count(*) FROM counts)
"""


def result_tables_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the word count and the sorted index as SQL tables to compare their tokenization."""
    counts_dir = scratch_path(spark, "word_count")
    write_word_count(load_corpus(spark, sf_dir), counts_dir)
    sorted_dir = _write_sorted_index(spark, sf_dir)
    with (
        temporary_result_table(
            spark, counts_dir, "term string, n bigint"
        ) as word_count,
        temporary_result_table(
            spark, sorted_dir, "term string, avg_freq double"
        ) as sorted_index,
    ):
        # The empty term is written as an empty field, which the table reads as null.
        return spark.sql(f"""
            SELECT term, n, avg_freq
            FROM {word_count}
            FULL JOIN (SELECT coalesce(term, '') AS term, avg_freq FROM {sorted_index}) USING (term)
        """)


WORDS_AND_TERMS_SQL = f"""
    SELECT term, n, avg_freq
    FROM (WITH {sql.WORD_COUNTS} SELECT term, total AS n FROM totals)
    FULL JOIN (WITH {sql.INDEX_COUNTS} SELECT term, {sql.AVG_FREQ} AS avg_freq FROM totals)
    USING (term)
"""


def index_whole_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index a table with one multi-line document per row. Use `index.build_posting_lists` to group
    the same postings into one list per term.
    """
    documents = ensure_parallelism(load_table(spark, sf_dir, "documents"), "doc_id")
    corpus = index.split_into_lines(
        documents.select(F.col("doc_id").alias("doc"), "text")
    )
    postings = index.with_term_averages(materialize(index.build_postings(corpus)))
    return postings.withColumnRenamed("doc", "doc_id")


WHOLE_DOCUMENT_POSTINGS_SQL = f"""
    WITH lines AS (
        SELECT doc_id AS file_name, unnest({sql.split_lines("text")}) AS line FROM documents),
    {sql.build_count_ctes(sql.split_terms("line"), "lines")}
    SELECT term, doc AS doc_id, tf, df, {sql.AVG_FREQ} AS avg_freq
    FROM counts JOIN totals USING (term)
"""


def term_top_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each term, return the documents with the highest term frequency."""
    postings = index.build_postings(load_corpus(spark, sf_dir), keep_empty=False)
    return index.term_top_documents(materialize(postings))


TERM_TOP_DOCUMENTS_SQL = f"""
    WITH {sql.TERM_COUNTS}
    SELECT term, doc, tf, df, tf / total AS share FROM counts JOIN totals USING (term)
    QUALIFY tf = max(tf) OVER (PARTITION BY term)
"""


def index_merge_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one index segment per quarter, then merge the segments without rereading the corpus."""
    quarter = F.concat(F.year("modified_at"), F.lit("-Q"), F.quarter("modified_at"))
    corpus = load_corpus(spark, sf_dir)
    listing = load_listing(spark, sf_dir)
    segments = write_index_segments(
        corpus, listing, quarter, scratch_path(spark, "segments")
    )
    return merge_index_segments(segments, scratch_path(spark, "merged_index"))


MERGED_TERMS_SQL = f"""
    WITH {sql.INDEX_COUNTS}
    SELECT term, sum(tf)::BIGINT AS total, count(*) AS df, {sql.AVG_FREQ} AS avg_freq,
           count(DISTINCT date_trunc('quarter', modified_at))::INT AS n_segments
    FROM counts JOIN corpus_files ON doc = file_name GROUP BY term
"""


def index_apply_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index, merge the change feed into it, and return the updated postings."""
    tf_table = TermFrequencyTable(spark, scratch_path(spark, "index"), line_terms)
    tf_table.build(load_corpus(spark, sf_dir))
    tf_table.apply(load_changes(spark, sf_dir))
    tf_table.compact()
    return index.with_term_averages(tf_table.counts()).select(
        "term", "doc", "tf", "avg_freq"
    )


CHANGED_POSTINGS_SQL = f"""
    WITH {sql.CHANGED_LINES}, {sql.build_count_ctes(sql.split_terms("line"), "changed_lines")}
    SELECT term, doc, tf, {sql.AVG_FREQ} AS avg_freq FROM counts JOIN totals USING (term)
"""


def index_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index and report per-file differences between it and the updated corpus."""
    saved_postings = index_text.read_index_postings(spark, _write_index(spark, sf_dir))
    updated_corpus = apply_corpus_changes(
        load_corpus(spark, sf_dir), load_changes(spark, sf_dir)
    )
    return write_index_audit(
        saved_postings, updated_corpus, scratch_path(spark, "audit")
    )


AUDITED_FILES_SQL = f"""
    WITH {sql.CHANGED_LINES},
    saved AS (WITH {sql.TERM_COUNTS} SELECT doc, term, tf AS was FROM counts),
    fresh AS (
        WITH {sql.build_count_ctes(sql.LINE_TERMS, "changed_lines")} SELECT doc, term, tf AS now FROM counts)
    SELECT doc, count(*) FILTER (was IS NULL) AS n_missing,
           count(*) FILTER (now IS NULL) AS n_stale,
           count(*) FILTER (was <> now) AS n_miscounted, count(*) FILTER (was = now) AS n_right,
           CASE WHEN count(was) = 0 THEN 'unindexed' WHEN count(now) = 0 THEN 'orphaned'
                WHEN n_right = count(*) THEN 'current' ELSE 'outdated' END AS status
    FROM saved FULL JOIN fresh USING (doc, term) GROUP BY doc
"""
