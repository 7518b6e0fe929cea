"""Structured Streaming jobs for text.

Line records have the schema ``(doc, text)`` and change events have the schema
``(change_id, doc, changed_at, deleted, body)``.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import terms
from tallymill.jobs.changes import TermFrequencyTable
from tallymill.jobs.indexes import CorpusStatistics
from tallymill.operators.index import build_postings, term_averages
from tallymill.operators.joins import fits_broadcast, prefilter_by_keys
from tallymill.operators.sizing import repartition_if_large
from tallymill.operators.tfidf import score_new_counts, top_keywords
from tallymill.operators.words import term_frequency, word_count
from tallymill.sources.scratch import materialize
from tallymill.sources.versioned import MergedTable
from tallymill.streaming.base import StreamJob


class WordCountStream(StreamJob):
    """Maintain running word counts as ``(term, n)``.

    The vocabulary is unbounded, so it is not kept as streaming state. Each micro-batch's counts are
    appended to the table, which sums them on merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.counts = MergedTable(
            spark,
            f"{path}/counts",
            "term string, n bigint",
            merge=lambda rows: rows.groupBy("term").agg(F.sum("n").alias("n")),
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(word_count(batch_df), batch_id)

    def compact(self) -> None:
        self.counts.compact()

    def result(self) -> DataFrame:
        return self.counts.read()


def _sum_postings(rows: DataFrame) -> DataFrame:
    """Sum term frequencies by ``(term, doc)``.

    Postings are unique within a batch, so map-side aggregation would only waste memory.
    """
    return (
        repartition_if_large(rows, "term", "doc")
        .groupBy("term", "doc")
        .agg(F.sum("tf").alias("tf"))
    )


class InvertedIndexStream(StreamJob):
    """Maintain a ``postings`` table and report running ``(term, total, df, avg_freq)`` statistics.

    There are too many postings to duplicate in streaming state, so each micro-batch's counts
    are appended to the table, which sums them on merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.postings = MergedTable(
            spark,
            f"{path}/postings",
            "term string, doc string, tf bigint",
            merge=_sum_postings,
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.postings.append(build_postings(batch_df), batch_id)

    def compact(self) -> None:
        self.postings.compact()

    def result(self) -> DataFrame:
        return term_averages(self.postings.read())


class IndexChangesStream(StreamJob):
    """Maintain ``(doc, term, tf, change_id)`` for the latest change to each non-deleted file."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.index = TermFrequencyTable(spark, f"{path}/postings", terms)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.index.apply(batch_df)

    def compact(self) -> None:
        self.index.compact()

    def result(self) -> DataFrame:
        return self.index.counts().select("doc", "term", "tf", "change_id")


class KeywordStream(StreamJob):
    """Extract the top keywords of each upserted body as ``(change_id, place, doc, term, tfidf)``.

    Changes are deduplicated by ``change_id`` and scored against static corpus statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        statistics: CorpusStatistics,
        n_keywords: int = 5,
    ):
        super().__init__(path)
        self._statistics = statistics
        self._n_keywords = n_keywords
        self.keywords = MergedTable(
            spark,
            f"{path}/keywords",
            "change_id bigint, place int, doc string, term string, tfidf double",
            merge=lambda rows: rows,
            key=["change_id"],
        )

    @cached_property
    def _vocabulary_fits(self) -> bool:
        return fits_broadcast(self._statistics.frequencies)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        upserts = stream_df.filter(~F.col("deleted"))
        return upserts.select("change_id", "doc", F.col("body").alias("text"))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        unique_changes = batch_df.dropDuplicates(["change_id"])
        processed_ids = (
            self.keywords.read().filter(F.col("place") == 1).select("change_id")
        )
        processed_ids = prefilter_by_keys(processed_ids, batch_df.select("change_id"))
        new_changes = unique_changes.join(processed_ids, "change_id", "left_anti")

        counts = materialize(term_frequency(new_changes, by=["change_id", "doc"]))
        scores = score_new_counts(counts, *self._statistics, fits=self._vocabulary_fits)
        self.keywords.append(
            top_keywords(scores, self._n_keywords, by="change_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.keywords.read()
