"""Approximate aggregations using fixed-size sketches."""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.text import words
from tallymill.operators.words import tokenize, word_count
from tallymill.sources.scratch import materialize

# Count-min sketch: an estimate exceeds the true count by more than 1/50,000 of the corpus with
# probability below (50,000 / width) ** depth, about 0.1%.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**18


def approx_document_frequency(
    corpus: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Return ``(term, total, approx_df)`` in one shuffle, without building distinct term-doc pairs.

    ``relative_error`` is the standard error of the HyperLogLog estimate.
    """
    estimate = F.approx_count_distinct("doc", relative_error)
    return (
        tokenize(corpus)
        .groupBy("term")
        .agg(
            F.count("*").alias("total"),
            F.least(estimate, F.count("*")).alias("approx_df"),
        )
    )


def vocabulary_sketches(
    corpus: DataFrame, period: str, log_buckets: int = 14
) -> DataFrame:
    """Return ``(period, n_words, sketch)`` with one HyperLogLog sketch per period.

    By default, each sketch is under 16 KB and has a standard error of 0.8%.
    """
    return (
        tokenize(corpus, keep=[period])
        .groupBy(period)
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_agg("term", log_buckets).alias("sketch"),
        )
    )


def vocabulary_growth(sketches: DataFrame, period: str) -> DataFrame:
    """Estimate per-period and cumulative distinct word counts from the sketches alone."""
    # The unpartitioned window has only one row per calendar period, regardless of corpus size.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(period))
    return sketches.select(
        period,
        "n_words",
        F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_distinct_so_far"),
    )


def frequent_words(corpus: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(term, approx_n, n_words)`` for all words with at least ``min_share`` of the total.

    Each task keeps a Misra-Gries summary of ``4 / min_share`` counters, and the summaries are
    summed. Counts are never overestimated and are underestimated by at most a quarter of the
    threshold, so words down to three quarters of the threshold may also be reported.
    """
    capacity = math.ceil(4 / min_share)
    counters = materialize(
        corpus.select(words("text").alias("words"))
        .mapInArrow(
            lambda batches: _misra_gries(batches, capacity), "term string, n bigint"
        )
        .groupBy("term")
        .agg(F.sum("n").alias("approx_n"))
    )
    n_words = counters.agg(F.sum("approx_n")).first()[0] or 0
    min_count = n_words * (min_share - 1 / capacity)
    return counters.filter(
        F.isnotnull("term") & (F.col("approx_n") >= min_count)
    ).withColumn("n_words", F.lit(n_words).cast("bigint"))


def _misra_gries(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counters, then a null-term row counting the discarded occurrences."""
    schema = pa.schema({"term": pa.string(), "n": pa.int64()})
    counters = schema.empty_table()
    n_words = 0
    for batch in batches:
        batch_words = batch["words"].flatten()
        n_words += len(batch_words)
        batch_counts = pa.table(batch_words.value_counts().flatten(), schema=schema)
        merged = pa.concat_tables([counters, batch_counts]).group_by(
            "term", use_threads=False
        )
        counters = merged.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        if len(counters) > capacity:
            counters = counters.sort_by([("n", "descending")])
            decremented = pc.subtract(counters["n"], counters["n"][capacity])
            counters = pa.table([counters["term"], decremented], schema=schema)
            counters = counters.filter(pc.greater(decremented, 0))
    yield from counters.to_batches()
    n_discarded = n_words - pc.sum(counters["n"], min_count=0).as_py()
    yield pa.record_batch({"term": [None], "n": [n_discarded]}, schema=schema)


def _count_min_cells(term: str) -> Column:
    """Explode a term into one ``(level, bucket)`` row per level of the count-min sketch."""
    cells = [
        F.struct(
            F.lit(level).alias("level"),
            F.pmod(F.xxhash64(F.lit(level), term), COUNT_MIN_WIDTH).alias("bucket"),
        )
        for level in range(COUNT_MIN_DEPTH)
    ]
    return F.inline(F.array(*cells))


def build_count_min_table(corpus: DataFrame) -> DataFrame:
    """Build a count-min sketch of word counts: ``(level, bucket, n)``, up to about a million rows.

    Storing the sketch as rows lets it be built and queried with ordinary parallel aggregations and
    joins, and the sketches of two corpora can be merged by summing.
    """
    cells = word_count(corpus).select("n", _count_min_cells("term"))
    return cells.groupBy("level", "bucket").agg(F.sum("n").alias("n"))


def estimate_counts(table: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return ``(term, approx_n, n_words)`` for distinct terms. Counts are never underestimated."""
    n_words = table.filter(F.col("level") == 0).agg(F.sum("n")).first()[0] or 0
    return (
        query_terms.select("term", _count_min_cells("term"))
        .join(table, ["level", "bucket"], "left")
        .groupBy("term")
        .agg(F.min(F.zeroifnull("n")).alias("approx_n"))
        .withColumn("n_words", F.lit(n_words).cast("bigint"))
    )


def group_percentiles(
    df: DataFrame, key: str, value: str, percents: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Return approximate percentiles per key as ``(key, pct, n, value)``, with a rank error of at
    most ``n / accuracy``.
    """
    fractions = [percent / 100 for percent in percents]
    summaries = df.groupBy(key).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, fractions, accuracy).alias("values"),
    )
    return summaries.select(
        key, "n", F.posexplode("values").alias("pos", value)
    ).select(key, F.get(F.lit(list(percents)), "pos").alias("pct"), "n", value)
