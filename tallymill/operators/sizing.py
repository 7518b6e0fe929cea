"""Scale the partition count with the input so that task size stays bounded.

Spark sizes scan partitions by compressed bytes. Words and their counts take tens of times as much
memory in a hash table or a sort, so such steps first repartition large inputs to a target size.
"""

import json
import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallymill.operators.joins import fits_broadcast, join_lookup
from tallymill.sources.scratch import materialize
from tallymill.sources.text import MAX_FILES

TASK_BYTES_SETTING = "spark.tallymill.taskBytes"
DEFAULT_TASK_BYTES = 8 * 2**20

# Materialized counts are about half the size of their source text.
_TEXT_PER_STORED_BYTE = 2
_SMALL_INPUT_MAX_TASKS = 2

# Key sample limits, assuming one row per input byte. Spark also caps its sample at a million.
_KEYS_PER_TASK = 2048
_MAX_KEYS = 1_000_000

RANGE_COLUMN = "_range"


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the target number of bytes of source text per task."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total size of the plan's sources, or infinity if unknown. Triggers no job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return math.inf if unknown_size in sizes else sum(sizes)


def _is_small(spark: SparkSession, n_bytes: float) -> bool:
    return n_bytes <= _SMALL_INPUT_MAX_TASKS * get_target_task_bytes(spark)


def _estimate_num_tasks(spark: SparkSession, text_bytes: float) -> int:
    n_tasks = math.ceil(text_bytes / get_target_task_bytes(spark))
    return min(max(n_tasks, spark.sparkContext.defaultParallelism), MAX_FILES)


def needs_repartition(df: DataFrame) -> bool:
    """Return whether the DataFrame's sources are known to be large. Triggers no job."""
    n_bytes = _estimate_input_bytes(df)
    return math.isfinite(n_bytes) and not _is_small(df.sparkSession, n_bytes)


class KeySample:
    """A sample of sort keys, collected by the job that materializes the counts.

    Spark's own range partitioning computes its input twice, once just to sample the keys.
    The sample affects how balanced the partitions are, but never the row order.
    """

    def __init__(self, *keys: str):
        self._keys = keys
        self._observation = Observation()
        self._key_type = None

    def watch(self, counts: DataFrame) -> DataFrame:
        """Attach an observation that samples the keys. Materialize the result before `deal`."""
        self._key_type = counts.select(*self._keys).schema
        sample_interval = get_target_task_bytes(counts.sparkSession) / _KEYS_PER_TASK
        if needs_repartition(counts):
            sample_interval = max(
                sample_interval, _estimate_input_bytes(counts) / _MAX_KEYS
            )
        is_sampled = F.xxhash64(*counts.columns) % math.ceil(sample_interval) == 0
        keys = F.sort_array(F.collect_list(F.when(is_sampled, F.struct(*self._keys))))
        return counts.observe(self._observation, F.to_json(keys).alias("keys"))

    def deal(self, df: DataFrame, n_tasks: int, *keys: Column | str) -> DataFrame:
        """Range-partition rows derived from the counts, adding the range ID as `RANGE_COLUMN`."""
        sample = json.loads(self._observation.get["keys"])
        n_ranges = max(1, min(n_tasks, len(sample)))
        bounds = [sample[i * len(sample) // n_ranges] for i in range(1, n_ranges)]
        bounds = F.from_json(F.lit(json.dumps(bounds)), ArrayType(self._key_type))
        key = F.struct(*keys).cast(self._key_type.toNullable())
        range_id = F.col(RANGE_COLUMN)

        # Binary search for the last range whose lower bound is at or below the row's key.
        df = df.withColumn(RANGE_COLUMN, F.lit(0))
        for power in reversed(range((n_ranges - 1).bit_length())):
            next_id = range_id + 2**power
            meets_bound = key >= F.try_element_at(bounds, next_id)
            df = df.withColumn(
                RANGE_COLUMN, F.when(meets_bound, next_id).otherwise(range_id)
            )
        return df.repartitionById(n_ranges, range_id)


def repartition_if_large(
    df: DataFrame,
    *keys: Column | str,
    in_ranges: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Repartition rows derived from large materialized counts by key, bounding partition size.

    Small inputs and inputs of unknown size are left to the session's partitioning settings.
    Given a ``sample`` of the counts, input of any size is range-partitioned and read only once.
    """
    if not needs_repartition(df) and sample is None:
        return df
    n_tasks = _estimate_num_tasks(
        df.sparkSession, _estimate_input_bytes(df) * _TEXT_PER_STORED_BYTE
    )
    if sample:
        return sample.deal(df, n_tasks, *keys)
    repartition_fn = df.repartitionByRange if in_ranges else df.repartition
    return repartition_fn(n_tasks, *keys)


def repartition_by_size(
    df: DataFrame, text_bytes: int, *keys: Column | str
) -> DataFrame:
    """Repartition a known amount of text by key into partitions of bounded size."""
    return df.repartition(_estimate_num_tasks(df.sparkSession, text_bytes), *keys)


class DocumentSizeSplit(NamedTuple):
    """A corpus split into ``short`` documents, which need ``n_tasks``, and ``long`` ones, if any.

    A long document exceeds the target task size. Its rows are already repartitioned.
    """

    short: DataFrame
    n_tasks: int
    long: DataFrame | None


def split_by_document_size(corpus: DataFrame, by: Sequence[str]) -> DocumentSizeSplit:
    """Measure each document's ``text`` and split off documents too large for one task."""
    spark, size = corpus.sparkSession, F.col("_bytes")
    corpus = corpus.select(*by, "text")
    is_long = size > get_target_task_bytes(spark)
    sizes = materialize(
        corpus.groupBy(*by).agg(F.sum(F.octet_length("text") + 1).alias("_bytes"))
    )
    totals = sizes.agg(F.sum(F.when(~is_long, size)), F.sum(F.when(is_long, size)))
    short_bytes, long_bytes = totals.first()
    n_tasks = _estimate_num_tasks(spark, short_bytes or 0)
    if not long_bytes:
        return DocumentSizeSplit(corpus, n_tasks, None)
    long_keys = sizes.filter(is_long).select(*by)
    join_long_keys = partial(
        join_lookup, corpus, long_keys, by, fits=fits_broadcast(long_keys)
    )
    # The salt does not depend on row order, so a retried task partitions its rows the same way.
    salt = F.xxhash64(F.spark_partition_id(), *by, "text")
    long_docs = join_long_keys("left_semi").repartition(
        _estimate_num_tasks(spark, long_bytes), salt
    )
    return DocumentSizeSplit(join_long_keys("left_anti"), n_tasks, long_docs)


def aggregate_per_document(
    corpus: DataFrame, by: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate ``(*by, text)`` in tasks of bounded size. The grouping keys must include ``by``.

    A large corpus is measured eagerly and shuffled as text, which is smaller than its counts. Short
    documents are then aggregated within their partition; only long ones need a second shuffle.
    """
    if (
        corpus.isStreaming
        or _is_small(corpus.sparkSession, _estimate_input_bytes(corpus))
        or not by
    ):
        return aggregate(corpus)
    short_docs, n_tasks, long_docs = split_by_document_size(corpus, by)
    short_result = aggregate(short_docs.repartition(n_tasks, *by))
    return (
        short_result
        if long_docs is None
        else short_result.unionByName(aggregate(long_docs))
    )
