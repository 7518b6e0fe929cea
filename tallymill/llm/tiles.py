"""Split pairwise comparisons within hash buckets into tiles of bounded size.

Buckets are never truncated and pairs are never materialized as rows. A bucket too large for one
task is split into blocks, and each pair of blocks forms a tile that a task compares in memory. A
family is a cluster of members already known to match. A bucket's largest family is never tiled
against itself, so the cost of a very large duplicate cluster is linear in its size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import find_run_boundaries
from tallymill.operators.joins import join_salted
from tallymill.sources.scratch import materialize

TILE_KEYS = ["bucket", "low", "high"]


def deal_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, replicating each row once per tile it belongs to.

    ``members`` has ``bucket``, ``id``, ``family`` and ``load`` (its size as a fraction of a block).
    The output replaces ``load`` with ``low`` and ``high`` (the tile's blocks) and ``block`` (the
    member's block). Two members of a bucket from different families are compared in exactly one tile.
    """
    family_stats_df = members.groupBy("bucket", "family").agg(
        F.sum("load").alias("load"), F.count("*").alias("n_members")
    )
    # The largest family is only worth isolating if it exceeds one block.
    main_load = F.when(F.max("load") > 1, F.max("load"))
    layouts_df = (
        family_stats_df.groupBy("bucket")
        .agg(
            F.count("*").alias("n_families"),
            F.sum("n_members").alias("n_members"),
            F.when(main_load.isNotNull(), F.max_by("family", "load")).alias("main"),
            F.zeroifnull(F.ceil(main_load)).alias("main_blocks"),
            F.ceil(F.sum("load") - F.zeroifnull(main_load)).alias("other_blocks"),
        )
        .filter("n_families > 1")
    )
    joined_df = join_salted(
        members, materialize(layouts_df), "bucket", rows_per_key="n_members"
    )

    in_main = F.col("family").eqNullSafe(F.col("main"))
    id_hash = F.xxhash64("id")
    n_other = F.col("other_blocks")
    block = F.when(in_main, n_other + F.pmod(id_hash, "main_blocks")).otherwise(
        F.pmod(id_hash, n_other)
    )
    n_paired_blocks = F.when(in_main, n_other).otherwise(n_other + F.col("main_blocks"))
    paired_block = F.explode(F.sequence(F.lit(0).cast("bigint"), n_paired_blocks - 1))
    return joined_df.select(
        "*", block.alias("block"), paired_block.alias("partner")
    ).select(
        *members.drop("load").columns,
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "block",
    )


def repartition_by_tile(tiled_df: DataFrame) -> DataFrame:
    """Repartition by tile and sort each partition by tile, then block."""
    return tiled_df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block")


def iter_tile_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices of each tile's two blocks. They are equal for a single-block tile."""
    bucket, low, high, block = (
        batch[name].to_numpy() for name in [*TILE_KEYS, "block"]
    )
    for start, end in pairwise(find_run_boundaries(bucket, low, high).tolist()):
        if low[start] == high[start]:
            yield slice(start, end), slice(start, end)
        else:
            boundary = start + int(np.searchsorted(block[start:end], high[start]))
            if start < boundary < end:
                yield slice(start, boundary), slice(boundary, end)
