"""Joins between a large, skewed table and a lookup table of unknown size.

Nearly every job here joins a per-key value back to its source rows: a word's document frequency, a
group's maximum, a customer's nation. A window or a plain join would shuffle all rows of the hottest
key to one task, and an unchecked broadcast fails once the lookup no longer fits in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallymill.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.tallymill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SLOT_BYTES = 8
_HEADER_BYTES = 16
_ROWS_PER_SALT = 128
_MAX_PUSHED_KEYS = 200


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum number of bytes that a single join may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _field_bytes(prefix: str, struct: StructType) -> str:
    quoted_names = (f"{prefix}`{name.replace('`', '``')}`" for name in struct.names)
    sizes = (
        _value_bytes(value, field.dataType)
        for value, field in zip(quoted_names, struct)
    )
    return " + ".join([f"{_HEADER_BYTES}L", *sizes])


def _value_bytes(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            content_size = f"octet_length({value})"
        case StructType():
            content_size = _field_bytes(f"{value}.", data_type)
        case ArrayType(elementType=element_type):
            element_size = _value_bytes("item", element_type)
            content_size = f"aggregate({value}, {_HEADER_BYTES}L, (size, item) -> size + {element_size})"
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            return _value_bytes(f"map_entries({value})", ArrayType(entry_type))
        case _:
            return str(_SLOT_BYTES)
    return f"{_SLOT_BYTES} + coalesce({content_size}, 0)"


def _row_bytes(schema: StructType) -> Column:
    return F.expr(_field_bytes("", schema))


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure the rows' uncompressed size and check that it is within the broadcast threshold."""
    size = rows.agg(F.sum(_row_bytes(rows.schema))).first()[0]
    return (size or 0) <= get_broadcast_threshold(rows.sparkSession)


def _to_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an equi-join in which null keys match each other, as they do in ``groupBy``."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is not in the single-column ``filter_keys``, without a shuffle.

    A short key list, or else the key range, is pushed down to the scan for file skipping. This is
    only an optimization for a subsequent join: with too many keys, all rows in range are kept.
    """
    key = F.col(*filter_keys.columns)
    n_bytes = F.zeroifnull(F.sum(_row_bytes(filter_keys.schema)))
    key_stats = filter_keys.agg(F.count("*"), F.min(key), F.max(key), n_bytes)
    n_keys, min_key, max_key, size = key_stats.first()
    in_range = rows.filter(key.between(min_key, max_key) | key.isNull())
    if size > get_broadcast_threshold(rows.sparkSession):
        return in_range
    if n_keys <= _MAX_PUSHED_KEYS:
        return rows.filter(
            key.isin([value for value, in filter_keys.dropna().collect()])
            | key.isNull()
        )
    return _null_safe_join(
        in_range, F.broadcast(filter_keys), filter_keys.columns, "left_semi"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be arbitrarily skewed, to a lookup with few rows per key.

    A lookup within the broadcast threshold is broadcast; a larger one uses `join_salted`, which
    documents the arguments. The lookup is read more than once, so materialize an expensive one
    first. When joining the same lookup repeatedly, pass the result of `fits_broadcast` as ``fits``.
    """
    if fits_broadcast(lookup) if fits is None else fits:
        return _null_safe_join(rows, F.broadcast(lookup), _to_key_list(on), how)
    return join_salted(rows, lookup, on, how, rows_per_key)


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, on: str, rows_per_key: str, how: str = "inner"
) -> DataFrame:
    """Like `join_lookup`, for materialized ``rows`` and a lookup with one row and a count per key.

    If the whole lookup is too large, as many of the hottest keys as fit are still broadcast. In
    text data they cover most rows, and only the rest is shuffled. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup cannot be joined by frequency as {how!r}")
    # Four buckets per doubling of the count, so at most a few hundred are collected.
    frequency_bucket = F.floor(4 * F.log2(F.greatest(rows_per_key, F.lit(1))))
    bucket_sizes = (
        lookup.groupBy(frequency_bucket).agg(F.sum(_row_bytes(lookup.schema))).collect()
    )
    remaining_bytes = get_broadcast_threshold(rows.sparkSession)
    for cutoff, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            hot_lookup = lookup.filter(frequency_bucket > cutoff)
            cold_lookup = lookup.filter(frequency_bucket <= cutoff)
            cold_rows = _null_safe_join(
                rows, F.broadcast(hot_lookup.select(on)), [on], "left_anti"
            )
            return _null_safe_join(
                rows, F.broadcast(hot_lookup), [on], "inner"
            ).unionByName(join_salted(cold_rows, cold_lookup, on, how, rows_per_key))
    return join_lookup(rows, lookup, on, how, fits=True)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Run a single shuffle join, salting hot keys to distribute their rows across many tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys match each other.

    Detecting hot keys takes a pass over the key columns of ``rows``. If the lookup was aggregated
    from ``rows``, name its count column in ``rows_per_key`` to skip that pass; the lookup must then
    contain every hot key.
    """
    keys = _to_key_list(on)
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    if rows_per_key:
        salt_counts = _compute_salt_counts(
            lookup.select(key_hash, F.col(rows_per_key).alias("count"))
        )
    else:
        salt_counts = materialize(_compute_salt_counts(rows.groupBy(key_hash).count()))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts), key_hash == F.col("_key_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_spread")

    n_salts = F.coalesce("_spread", F.lit(1))
    # Neither hash input depends on row order, so a retried task assigns the same salts.
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype
    ]
    salted_rows = add_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns), n_salts)
    )
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    return _null_safe_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _compute_salt_counts(counts: DataFrame) -> DataFrame:
    """Return the number of salts for each hot key, in at most one small row per shuffle partition.

    Any omitted key has no more rows than an average task receives.
    """
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_broadcast_rows = get_broadcast_threshold(counts.sparkSession) // (
        _HEADER_BYTES + 2 * _SLOT_BYTES
    )
    # Salts hash to arbitrary partitions, so balancing the load takes several per partition.
    n_salts = F.least(F.ceil(F.max("count") / _ROWS_PER_SALT), F.lit(4 * n_partitions))
    hot_keys = counts.filter(F.col("count") > _ROWS_PER_SALT)
    return (
        hot_keys.groupBy("_key_hash")
        .agg(F.max("count").alias("count"), n_salts.alias("_spread"))
        .orderBy(F.desc("count"), "_key_hash")
        .limit(min(n_partitions, max_broadcast_rows))
        .drop("count")
    )
