"""Word count operators. A *corpus* is a DataFrame ``(doc, text)`` with any number of rows per
document; a *listing* has one ``doc`` per directory entry.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import Tokenizer, is_hidden_file, words
from tallymill.operators.joins import join_lookup
from tallymill.operators.ordering import running_total, materialize_with_sequence_ids
from tallymill.operators.sizing import (
    KeySample,
    aggregate_per_document,
    split_by_document_size,
)
from tallymill.sources.scratch import materialize


def documents(listing: DataFrame) -> DataFrame:
    """Return the documents in a listing, excluding hidden files."""
    return listing.filter(~is_hidden_file("doc"))


def corpus_size(listing: DataFrame) -> int:
    """Return the number of documents, including empty ones."""
    return documents(listing).count()


def tokenize(
    corpus: DataFrame, tokenizer: Tokenizer = words, keep: Sequence[str] = ("doc",)
) -> DataFrame:
    """Explode the text into one ``(*keep, term)`` row per token occurrence."""
    return corpus.select(*keep, F.explode(tokenizer("text")).alias("term"))


def positioned_tokens(
    corpus: DataFrame, tokenizer: Tokenizer, keep_rows_without: bool = False
) -> DataFrame:
    """Return one row per token with its ``pos``, ``term`` and source ``tokens`` array."""
    # A non-outer explode makes Spark add an array size filter, which would tokenize two more times.
    occurrences = corpus.withColumn("tokens", tokenizer("text")).select(
        "*", F.posexplode_outer("tokens").alias("pos", "term")
    )
    return occurrences if keep_rows_without else occurrences.filter(F.isnotnull("pos"))


def word_occurrences(corpus: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word, with its zero-based position in ``pos``."""
    return positioned_tokens(corpus, words).drop("text", "tokens")


def word_count(corpus: DataFrame) -> DataFrame:
    """Count the occurrences of each word as ``(term, n)``. Supports streaming DataFrames."""
    return tokenize(corpus, keep=()).groupBy("term").agg(F.count("*").alias("n"))


def term_frequency(
    corpus: DataFrame,
    tokenizer: Tokenizer = words,
    by: Sequence[str] = ("doc",),
    serials: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Compute per-document term frequencies as ``(term, *by, tf)``.

    If ``serials`` is set, the counts are materialized with sequence IDs for
    `grouped.collect_adjacent_chunks`: when two rows of a term have consecutive IDs, no document
    containing that term sorts between them. If given, ``sample`` is populated when the counts are
    materialized.
    """
    if serials:
        counts = _count_tokens_by_range(corpus, tokenizer, by)
    else:
        counts = aggregate_per_document(
            corpus, by, partial(_count_tokens, tokenizer=tokenizer, by=by)
        )
    if sample:
        counts = sample.watch(counts)
    return materialize_with_sequence_ids(counts, ["term", *by]) if serials else counts


def _count_tokens(
    corpus: DataFrame, tokenizer: Tokenizer, by: Sequence[str]
) -> DataFrame:
    return (
        tokenize(corpus, tokenizer, by)
        .groupBy("term", *by)
        .agg(F.count("*").alias("tf"))
    )


def _count_tokens_by_range(
    corpus: DataFrame, tokenizer: Tokenizer, by: Sequence[str]
) -> DataFrame:
    """Count tokens in partitions of bounded size, range-partitioned by document.

    The grouping keys include the range partitioning keys, so aggregating needs no further shuffle.
    """
    short_docs, n_partitions, long_docs = split_by_document_size(corpus, by)
    if long_docs is None:
        return _count_tokens(
            short_docs.repartitionByRange(n_partitions, *by), tokenizer, by
        )

    # Pre-aggregate long documents, then union their counts with the raw text of the short ones.
    long_counts = _count_tokens(long_docs, tokenizer, by).withColumnRenamed(
        "term", "_counted"
    )
    combined = short_docs.withColumn("tf", F.lit(1)).unionByName(
        long_counts, allowMissingColumns=True
    )
    keys = [*by, "_counted"]

    def get_tokens(text: Column | str) -> Column:
        return F.when(F.isnull("_counted"), tokenizer(text)).otherwise(
            F.array("_counted")
        )

    occurrences = tokenize(
        combined.repartitionByRange(n_partitions, *keys), get_tokens, [*keys, "tf"]
    )
    return (
        occurrences.groupBy("term", *keys).agg(F.sum("tf").alias("tf")).drop("_counted")
    )


def term_totals(counts: DataFrame) -> DataFrame:
    """Return each term's total count and document frequency as ``(term, total, df)``."""
    return counts.groupBy("term").agg(
        F.sum("tf").alias("total"), F.count("*").alias("df")
    )


def document_profile(listing: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute line and word statistics for every listed document, with zeros for empty ones."""
    profiles = aggregate_per_document(corpus, ["doc"], _compute_document_profiles)
    return documents(listing).select("doc").join(profiles, "doc", "left").fillna(0)


def _compute_document_profiles(corpus: DataFrame) -> DataFrame:
    # A line without words yields one null term. Each line is counted once, at its first row.
    occurrences = positioned_tokens(
        corpus.withColumn("length", F.char_length("text")),
        words,
        keep_rows_without=True,
    )
    term_stats = occurrences.groupBy("doc", "term").agg(
        F.count("term").alias("tf"),
        F.count_if(F.zeroifnull("pos") == 0).alias("n_lines"),
        F.max("length").alias("length"),
    )
    return term_stats.groupBy("doc").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(F.isnull("term"), F.col("n_lines"))).alias("n_wordless"),
        F.sum("tf").alias("n_words"),
        F.count("term").alias("n_distinct"),
        F.max("length").alias("longest_line"),
    )


def top_words(corpus: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent words as ``(term, place, n, df, share)``, ties in byte order."""
    totals = materialize(term_totals(term_frequency(corpus))).withColumnRenamed(
        "total", "n"
    )
    n_words = totals.agg(F.sum("n")).first()[0]
    top_terms = totals.orderBy(F.desc("n"), "term").limit(limit)
    sorted_terms = F.sort_array(
        F.collect_list(F.struct(-F.col("n"), "term", "n", "df"))
    )
    return top_terms.select(F.posexplode(sorted_terms).alias("pos", "word")).select(
        "word.term",
        (F.col("pos") + 1).alias("place"),
        "word.n",
        "word.df",
        (F.col("word.n") / F.lit(n_words)).alias("share"),
    )


def vocabulary_coverage(corpus: DataFrame) -> DataFrame:
    """Rank all words by descending frequency as ``(term, n, place, running_n, coverage)``."""
    counts = materialize(word_count(corpus))
    n_words = counts.agg(F.sum("n")).first()[0]
    ranked = running_total(counts, [F.desc("n"), "term"], "n")
    return ranked.withColumn("coverage", F.col("running_n") / F.lit(n_words))


def word_pair_count(corpus: DataFrame) -> DataFrame:
    """Count bigrams as ``(first_word, second_word, n, share)``. Bigrams do not span rows.

    ``share`` is the bigram's relative frequency among all bigrams with the same first word.
    """
    bigrams = materialize(
        positioned_tokens(corpus, words)
        .filter(F.col("pos") > 0)
        .groupBy(
            F.get("tokens", F.col("pos") - 1).alias("first_word"),
            F.col("term").alias("second_word"),
        )
        .agg(F.count("*").alias("n"))
    )
    first_word_totals = materialize(
        bigrams.groupBy("first_word").agg(
            F.sum("n").alias("total"), F.count("*").alias("n_pairs")
        )
    )
    return join_lookup(
        bigrams, first_word_totals, "first_word", rows_per_key="n_pairs"
    ).select(*bigrams.columns, (F.col("n") / F.col("total")).alias("share"))
