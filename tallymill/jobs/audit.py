"""Audit a saved inverted index against the current corpus."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import terms
from tallymill.operators.joins import fits_broadcast, join_lookup
from tallymill.operators.sizing import repartition_by_size, get_target_task_bytes
from tallymill.operators.words import tokenize
from tallymill.sources import files
from tallymill.sources.corpus import CorpusDirectory
from tallymill.sources.index_text import read_index_postings
from tallymill.sources.parquet import write_table
from tallymill.sources.scratch import materialize

# Chunks of a large document are hash-partitioned, so several per task are needed to avoid skew.
_CHUNKS_PER_TASK = 8


def write_index_audit(postings: DataFrame, corpus: DataFrame, output: str) -> DataFrame:
    """Compare saved ``(term, doc, tf)`` postings with a corpus, ignoring the empty term.

    Writes mismatched counts to ``<output>/differences`` as ``(term, doc, saved_tf, current_tf)``,
    using 0 for an absent posting. Writes and returns ``<output>/report``, with one row per file
    that has a term on either side: ``(doc, n_missing, n_stale, n_miscounted, n_right, status)``.
    """
    files.require_new_path(corpus.sparkSession, output)
    postings = postings.filter(F.col("term") != "").select("term", "doc", "tf")
    corpus = corpus.select("doc", "text")
    sizes = materialize(_compute_document_sizes(postings, corpus))
    comparison = _compare_postings(postings, corpus, sizes)
    differences = write_table(
        comparison.filter("saved_tf != current_tf"), f"{output}/differences"
    )
    return write_table(_build_audit_report(sizes, differences), f"{output}/report")


def _compute_document_sizes(postings: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``(doc, n_saved, n_bytes)``: the posting count and the size of postings plus text."""
    content = F.coalesce("text", F.concat_ws("", "term", "doc"))
    return (
        postings.unionByName(corpus, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            F.count("term").alias("n_saved"),
            F.sum(F.octet_length(content) + 1).alias("n_bytes"),
        )
    )


def _compare_postings(
    postings: DataFrame, corpus: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Compute ``(term, doc, saved_tf, current_tf)`` in partitions of bounded size.

    Text and saved postings are co-partitioned by document. A document too large for one task is
    pre-aggregated in chunks, then co-partitioned with its postings by document and term.
    """
    target_bytes = get_target_task_bytes(corpus.sparkSession)
    size = F.col("n_bytes")
    total_bytes, large_bytes = sizes.agg(
        F.sum(size), F.sum(F.when(size > target_bytes, size))
    ).first()
    current = corpus.withColumn("count", F.lit(1))
    keys = ["doc"]
    if large_bytes:
        n_chunks = F.ceil(size * _CHUNKS_PER_TASK / target_bytes)
        large_docs = sizes.filter(size > target_bytes).select(
            "doc", n_chunks.alias("n_lots")
        )
        join_large = partial(
            join_lookup, lookup=large_docs, on="doc", fits=fits_broadcast(large_docs)
        )
        chunk_counts = _count_terms_by_chunk(
            join_large(corpus), large_bytes
        ).withColumn("long_term", F.col("term"))
        current = join_large(current, how="left_anti").unionByName(
            chunk_counts, allowMissingColumns=True
        )
        large_doc_term = F.when(F.isnotnull("n_lots"), F.col("term"))
        postings = join_large(postings, how="left").withColumn(
            "long_term", large_doc_term
        )
        keys = ["doc", "long_term"]

    combined = postings.unionByName(current, allowMissingColumns=True)
    partitioned = repartition_by_size(combined, total_bytes or 0, *keys)
    return (
        tokenize(partitioned, _get_row_terms, [*keys, "tf", "count"])
        .groupBy("term", *keys)
        .agg(
            F.zeroifnull(F.sum("tf")).alias("saved_tf"),
            F.zeroifnull(F.sum("count")).alias("current_tf"),
        )
        .select("term", "doc", "saved_tf", "current_tf")
    )


def _get_row_terms(text: Column | str) -> Column:
    return F.when(F.isnull("term"), terms(text)).otherwise(F.array("term"))


def _count_terms_by_chunk(corpus: DataFrame, n_bytes: int) -> DataFrame:
    """Hash each document's lines into ``n_lots`` chunks; return ``(term, doc, count)`` for each."""
    # Neither hash input depends on row order, so a retried task assigns rows to the same chunks.
    chunk_id = F.pmod(F.xxhash64(F.spark_partition_id(), "text"), "n_lots")
    chunks = repartition_by_size(
        corpus.withColumn("lot", chunk_id), n_bytes, "doc", "lot"
    )
    return (
        tokenize(chunks, terms, ["doc", "lot"])
        .groupBy("term", "doc", "lot")
        .count()
        .drop("lot")
    )


def _build_audit_report(sizes: DataFrame, differences: DataFrame) -> DataFrame:
    """Summarize the differences and assign a status to each document.

    Matching postings are never materialized; their count is the saved total minus its mismatches.
    """
    in_index = F.col("saved_tf") > 0
    in_corpus = F.col("current_tf") > 0
    counts = (
        differences.unionByName(sizes.filter("n_saved > 0"), allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            F.count_if(~in_index).alias("n_missing"),
            F.count_if(~in_corpus).alias("n_stale"),
            F.count_if(in_index & in_corpus).alias("n_miscounted"),
            (F.zeroifnull(F.sum("n_saved")) - F.count_if(in_index)).alias("n_right"),
        )
    )
    status = (
        F.when(F.expr("n_stale + n_miscounted + n_right = 0"), "unindexed")
        .when(F.expr("n_missing + n_miscounted + n_right = 0"), "orphaned")
        .when(F.expr("n_missing + n_stale + n_miscounted = 0"), "current")
        .otherwise("outdated")
    )
    return counts.withColumn("status", status)


def run_index_audit(
    spark: SparkSession, index_dir: str, corpus_dir: str, output: str
) -> DataFrame:
    """Find missing, stale or miscounted postings in a saved text index.

    Reports how many files are current, outdated, unindexed and orphaned. The index is not modified.
    """
    postings = read_index_postings(spark, index_dir)
    corpus = CorpusDirectory(spark, corpus_dir).lines()
    return write_index_audit(postings, corpus, output).groupBy("status").count()
