"""Inverted index construction.

The index is represented as a table of *postings* ``(term, doc, tf)``, whose rows stay small however
frequent a term is. Per-term posting lists are built only for output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import average_frequency
from tallymill.functions.text import line_terms, lines, terms
from tallymill.operators.grouped import (
    collect_adjacent_chunks,
    collect_in_chunk_order,
    collect_sorted_chunks,
)
from tallymill.operators.joins import join_skewed_lookup, join_lookup
from tallymill.operators.ordering import SEQUENCE_ID_COLUMN
from tallymill.operators.sizing import RANGE_COLUMN, KeySample, repartition_if_large
from tallymill.operators.words import positioned_tokens, term_frequency, term_totals
from tallymill.sources.scratch import materialize


def split_into_lines(corpus: DataFrame) -> DataFrame:
    """Explode multi-line ``text`` into one row per line, as the indexing rules require."""
    return corpus.withColumn("text", F.explode(lines("text")))


def tokenize_index(corpus: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Replace each line's ``text`` with one row per term and its 0-based ``pos`` in the line.

    Dropping empty terms does not change the positions of the remaining terms.
    """
    occurrences = positioned_tokens(corpus, line_terms).drop("text", "tokens")
    return occurrences if keep_empty else occurrences.filter(F.col("term") != "")


def build_postings(
    corpus: DataFrame,
    keep_empty: bool = True,
    serials: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Build ``(term, doc, tf)`` postings from a corpus with one row per line.

    ``serials`` adds sequence IDs, as in `term_frequency`, which saves a shuffle when building
    posting lists. A ``sample`` of the terms also saves `render_posting_lists` a scan.
    """
    tokenizer = line_terms if keep_empty else terms
    return term_frequency(corpus, tokenizer, serials=serials, sample=sample)


def term_averages(postings: DataFrame) -> DataFrame:
    """Return ``(term, total, df, avg_freq)``, averaging over the documents containing the term."""
    average = average_frequency(F.col("total"), F.col("df"))
    return term_totals(postings).withColumn("avg_freq", average)


def with_term_averages(postings: DataFrame) -> DataFrame:
    """Add each term's ``df`` and ``avg_freq`` to materialized postings."""
    # Most terms have a single posting, whose tf equals the average, so the lookup omits them.
    multi_doc_terms = materialize(
        term_averages(postings).filter(F.col("df") > 1).drop("total")
    )
    return join_skewed_lookup(
        postings, multi_doc_terms, "term", rows_per_key="df", how="left"
    ).withColumns(
        {"df": F.coalesce("df", F.lit(1)), "avg_freq": F.coalesce("avg_freq", "tf")}
    )


def build_posting_lists(postings: DataFrame) -> DataFrame:
    """Return ``(term, avg_freq, postings)`` per term, with ``(doc, tf)`` in document order."""
    posting_lists = _aggregate_postings_by_term(
        postings, F.struct("doc", "tf"), F.col("items")
    )
    return posting_lists.select(
        "term", "avg_freq", F.flatten("pieces").alias("postings")
    )


def render_posting_lists(
    postings: DataFrame, text: Column, sample: KeySample | None = None
) -> DataFrame:
    """Like `build_posting_lists`, but ``postings`` concatenates the ``text`` of each posting."""
    posting_lists = _aggregate_postings_by_term(
        postings, text, F.concat_ws("", "items"), sample
    )
    return posting_lists.select(
        "term", "avg_freq", F.concat_ws("", "pieces").alias("postings")
    )


def _aggregate_postings_by_term(
    postings: DataFrame,
    item_expr: Column,
    chunk_expr: Column,
    sample: KeySample | None = None,
) -> DataFrame:
    """Aggregate postings per chunk, then per term. The result is range-partitioned by term.

    A term's final task receives only pre-aggregated chunks.
    """
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, tf: acc + tf)
    if SEQUENCE_ID_COLUMN in postings.columns:
        chunks = collect_adjacent_chunks(
            postings, "term", "doc", items=item_expr, counts=F.col("tf")
        )
    else:
        chunks = collect_sorted_chunks(
            postings, "term", ["doc"], items=item_expr, counts=F.col("tf")
        )
    chunks = chunks.withColumns(
        {"total": total, "df": F.size("counts"), "finished": chunk_expr}
    )
    if sample:
        # Including the range column in the grouping key avoids another shuffle.
        by_term = repartition_if_large(chunks, "term", sample=sample).groupBy(
            "term", RANGE_COLUMN
        )
    else:
        by_term = repartition_if_large(
            chunks.repartitionByRange("term"), "term", in_ranges=True
        ).groupBy("term")
    return by_term.agg(
        average_frequency(F.sum("total"), F.sum("df")).alias("avg_freq"),
        collect_in_chunk_order("finished").alias("pieces"),
    )


def term_top_documents(postings: DataFrame) -> DataFrame:
    """Return ``(term, doc, tf, df, share)`` for materialized postings at their term's max tf."""
    term_stats = materialize(
        postings.groupBy("term").agg(
            F.max("tf").alias("highest"),
            F.sum("tf").alias("total"),
            F.count("*").alias("df"),
        )
    )
    return (
        join_lookup(postings, term_stats, "term", rows_per_key="df")
        .filter(F.col("tf") == F.col("highest"))
        .select(
            "term", "doc", "tf", "df", (F.col("tf") / F.col("total")).alias("share")
        )
    )
