"""Queries that read a corpus and count its words."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.text import write_word_count
from tallymill.operators import words
from tallymill.plans import sql
from tallymill.sources import corpus
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_corpus, load_listing
from tallymill.sources.text import read_key_values


def read_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as a directory of files and read it back line by line."""
    corpus_dir = scratch_path(spark, "corpus")
    corpus.write_corpus(
        load_listing(spark, sf_dir), load_corpus(spark, sf_dir), corpus_dir
    )
    return corpus.read_corpus(spark, corpus_dir)


DIRECTORY_LINES_SQL = f"""
    SELECT file_name AS doc, if(line_no IS NULL, NULL, coalesce(line, '')) AS text
    FROM corpus_files LEFT JOIN corpus_lines USING (file_name) WHERE {sql.IS_DOCUMENT}
"""


def word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write word counts as sorted text, and read the output back."""
    output_path = scratch_path(spark, "word_count")
    write_word_count(load_corpus(spark, sf_dir), output_path)
    return read_key_values(spark, output_path, term="string", n="bigint")


WORD_COUNT_SQL = f"WITH {sql.WORD_COUNTS} SELECT term, total AS n FROM totals"


def tokenize_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every word occurrence with its document, line number and position in the line."""
    return words.word_occurrences(load_corpus(spark, sf_dir))


WORD_OCCURRENCES_SQL = f"""
    SELECT doc, line_no, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS term
    FROM (SELECT file_name AS doc, line_no, {sql.LINE_WORDS} AS words FROM corpus_lines)
"""


def term_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sparse term-document matrix of raw word counts."""
    return words.term_frequency(load_corpus(spark, sf_dir))


TERM_FREQUENCY_SQL = f"WITH {sql.WORD_COUNTS} SELECT term, doc, tf FROM counts"


def document_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines, words and distinct words per document, to detect empty or oversized files."""
    return words.document_profile(
        load_listing(spark, sf_dir), load_corpus(spark, sf_dir)
    )


DOCUMENT_PROFILE_SQL = f"""
    SELECT file_name AS doc, count(line_no) AS n_lines,
           count(line_no) FILTER (coalesce(len(words), 0) = 0) AS n_wordless,
           coalesce(sum(len(words)), 0)::BIGINT AS n_words,
           coalesce(list_unique(flatten(list(words))), 0)::BIGINT AS n_distinct,
           coalesce(max(length(line)), 0)::INT AS longest_line
    FROM corpus_files
    LEFT JOIN (SELECT *, {sql.LINE_WORDS} AS words FROM corpus_lines) USING (file_name)
    WHERE {sql.IS_DOCUMENT} GROUP BY ALL
"""


def top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their document frequency, as stop word candidates."""
    return words.top_words(load_corpus(spark, sf_dir))


TOP_WORDS_SQL = f"""
    WITH {sql.WORD_COUNTS}
    SELECT term, (row_number() OVER (ORDER BY total DESC, term))::INT AS place, total AS n, df,
           total / sum(total) OVER () AS share
    FROM totals QUALIFY place <= 100
"""


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all words by frequency, with their cumulative share of all word occurrences."""
    return words.vocabulary_coverage(load_corpus(spark, sf_dir))


VOCABULARY_COVERAGE_SQL = f"""
    WITH {sql.WORD_COUNTS}
    SELECT term, total AS n, row_number() OVER ranked AS place,
           (sum(total) OVER ranked)::BIGINT AS running_n,
           sum(total) OVER ranked / sum(total) OVER () AS coverage
    FROM totals WINDOW ranked AS (ORDER BY total DESC, term)
"""


def word_pair_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bigrams (pairs of adjacent words within a line)."""
    return words.word_pair_count(load_corpus(spark, sf_dir))


WORD_PAIRS_SQL = f"""
    SELECT first_word, second_word, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS share
    FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word
          FROM (SELECT {sql.LINE_WORDS} AS words FROM corpus_lines))
    WHERE second_word IS NOT NULL GROUP BY first_word, second_word
"""
