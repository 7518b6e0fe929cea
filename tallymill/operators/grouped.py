"""Per-group sums, maxima and top-N rows, for any group size and key cardinality."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import wide_sums
from tallymill.operators.joins import join_lookup, prefilter_by_keys
from tallymill.operators.ordering import SEQUENCE_ID_COLUMN, SortOrder
from tallymill.operators.sizing import needs_repartition, repartition_if_large
from tallymill.sources.scratch import materialize

PIECE_ROWS = 16_384

# Spark balances range partitions by row count, so chunks awaiting a sort must be similar in size.
_ADJACENT_CHUNK_ROWS = 64


def _to_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _drop_missing_values(rows: DataFrame, value: str) -> DataFrame:
    has_value = F.isnotnull(value)
    if dict(rows.dtypes)[value] in ("float", "double"):
        has_value &= ~F.isnan(value)
    return rows.filter(has_value)


def group_sum(rows: DataFrame, key: str, value: str, places: int = 2) -> DataFrame:
    """Return ``(key, <value>_sum)``: the exact sum of values rounded to ``places``, as a double.

    Null, NaN and infinite values are ignored, and a group with no other value has a null sum.
    """
    return (
        wide_sums.add_limb_columns(
            rows.select(key, F.col(value).alias("_value")), "_value", places
        )
        .groupBy(key, "_tier")
        .agg(wide_sums.sum_limb().alias("_amount"))
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_tier", "_amount"))).alias(
                "_tiers"
            )
        )
        .select(
            key,
            wide_sums.limbs_to_double(F.col("_tiers"), places).alias(f"{value}_sum"),
        )
    )


def group_max(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``(key, <value>_max, n_at_max, n_rows)``, ignoring rows with a null or NaN value."""
    histogram = (
        _drop_missing_values(rows, value)
        .groupBy(key, value)
        .agg(F.count("*").alias("_n"))
    )
    return histogram.groupBy(key).agg(
        F.max(value).alias(f"{value}_max"),
        F.max_by("_n", value).alias("n_at_max"),
        F.sum("_n").alias("n_rows"),
    )


def top_per_group(rows: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Return all rows tied for their group's maximum value. Null and NaN values are ignored.

    Takes one scan and one shuffle of only each task's top rows. All of a group's ties go to a
    single task, so use `top_per_large_group` when there can be very many.
    """
    rank = F.rank().over(Window.partitionBy(_to_key_list(keys)).orderBy(F.desc(value)))
    return (
        _drop_missing_values(rows, value)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def top_per_large_group(
    rows: DataFrame, keys: str | Sequence[str], value: str
) -> DataFrame:
    """Like `top_per_group`, for groups so large that their ties must stay distributed.

    Joins the maxima back to the rows, which are scanned twice but not shuffled as long as the
    maxima are small enough to broadcast.
    """
    rows = _drop_missing_values(rows, value)
    maxima = materialize(
        rows.groupBy(_to_key_list(keys)).agg(
            F.max(value).alias("_max"), F.count("*").alias("_n")
        )
    )
    rows_with_max = join_lookup(rows, maxima, keys, rows_per_key="_n")
    return rows_with_max.filter(F.col(value) == F.col("_max")).select(rows.columns)


def top_n_per_group(
    rows: DataFrame, keys: str | Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every map task before the shuffle, so a large group sends only
    ``n`` rows per task. It does so up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_number = F.row_number().over(
        Window.partitionBy(_to_key_list(keys)).orderBy(*order)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def top_n_per_group_salted(
    rows: DataFrame, keys: str | Sequence[str], order: SortOrder, n: int, salt: Column
) -> DataFrame:
    """Like `top_n_per_group`, but bounds the task size when reading large materialized tables.

    ``salt`` distributes a large group across tasks. Only the top ``n`` rows for each salt value
    reach the final ranking.
    """
    keys = _to_key_list(keys)
    if needs_repartition(rows):
        salted_rows = repartition_if_large(rows.withColumn("_lot", salt), *keys, "_lot")
        partial_top_n = top_n_per_group(salted_rows, [*keys, "_lot"], order, n).drop(
            "_lot", "place"
        )
        rows = repartition_if_large(partial_top_n, *keys)
    return top_n_per_group(rows, keys, order, n)


def latest_per_key(
    rows: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Each map task shuffles one row per key."""
    payload = F.struct([name for name in rows.columns if name != key])
    latest = rows.groupBy(key).agg(
        F.max_by(payload, F.struct(*version_columns)).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(rows.columns)


def get_newer_rows(
    incoming: DataFrame, existing: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, if it is newer than all existing rows for that key.

    The existing row it replaces is added as the struct ``previous``, null for a new key. When
    ``incoming`` is small, ``existing`` is filtered to its keys before the shuffle.
    """
    latest = latest_per_key(incoming, key, version_columns)
    affected = prefilter_by_keys(existing, incoming.select(key))
    previous = latest_per_key(affected, key, version_columns).select(
        key, F.struct("*").alias("previous")
    )
    previous_version = F.struct(
        [F.col("previous")[name].alias(name) for name in version_columns]
    )
    return latest.join(previous, key, "left").filter(
        F.isnull("previous") | (F.struct(*version_columns) > previous_version)
    )


def collect_sorted_chunks(
    rows: DataFrame, key: str, order: SortOrder, **values: Column
) -> DataFrame:
    """Collect each key's values, in order, into bounded arrays: ``(key, piece, *values)``.

    A key's chunks cover consecutive ranges of ``order``, which must be unique within the key. A hot
    key is therefore sorted by many tasks, and `collect_in_chunk_order` only has to order the
    per-chunk results. Slicing the sorted batches avoids the shuffle that a ``groupBy`` would need.
    """
    partitioned = repartition_if_large(rows, key, *order, in_ranges=True)
    projected = partitioned.orderBy(key, *order).select(
        key,
        F.monotonically_increasing_id().alias("piece"),
        *(value.alias(name) for name, value in values.items()),
    )
    schema = projected.withColumns(
        {name: F.array(name) for name in values}
    ).schema.toNullable()
    return projected.mapInArrow(partial(_split_into_chunks, PIECE_ROWS), schema)


def _split_into_chunks(
    max_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            keys, row_ids, *values = batch.slice(start, max_rows).columns
            runs = pc.run_end_encode(keys)
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in values
            ]
            chunk_columns = [runs.values, row_ids.take(offsets[:-1]), *list_arrays]
            yield pa.record_batch(chunk_columns, names=batch.schema.names)


def collect_adjacent_chunks(
    rows: DataFrame, key: str, order: str, **values: Column
) -> DataFrame:
    """Like `collect_sorted_chunks`, but finds adjacent rows by `SEQUENCE_ID_COLUMN` without a sort.

    Only rows with the same key and consecutive sequence IDs share a chunk, so the input may be in
    any order. ``piece`` is the ``order`` value of the chunk's first row.
    """
    aliased_values = (value.alias(name) for name, value in values.items())
    projected = rows.select(
        SEQUENCE_ID_COLUMN, key, F.col(order).alias("piece"), *aliased_values
    )
    schema = (
        projected.drop(SEQUENCE_ID_COLUMN)
        .withColumns({name: F.array(name) for name in values})
        .schema
    )
    split_batches = partial(_split_at_gaps, min(PIECE_ROWS, _ADJACENT_CHUNK_ROWS))
    return projected.mapInArrow(split_batches, schema.toNullable())


def _split_at_gaps(
    max_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sequence_column, keys, order, *values = batch.columns
        sequence_ids = sequence_column.to_numpy()
        is_chunk_start = np.append(True, np.diff(sequence_ids) != 1) | (
            sequence_ids % max_rows == 0
        )
        is_chunk_start[pc.run_end_encode(keys).run_ends.to_numpy()[:-1]] = True
        starts = np.flatnonzero(is_chunk_start)
        offsets = np.append(starts, len(batch)).astype(np.int32)
        list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in values]
        chunk_columns = [keys.take(starts), order.take(starts), *list_arrays]
        yield pa.record_batch(chunk_columns, names=batch.schema.names[1:])


def collect_in_chunk_order(column: str) -> Column:
    """Aggregate a column of one key's `collect_sorted_chunks` rows into an array in chunk order."""
    return F.sort_array(
        F.collect_list(F.struct("piece", F.col(column).alias("value")))
    )["value"]
