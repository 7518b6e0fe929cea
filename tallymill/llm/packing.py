"""Pack documents into variable-length training sequences with best-fit decreasing bin packing.

Documents are split into chunks only if they exceed the maximum sequence length. Chunks are randomly
assigned to shards, and each shard is packed independently, longest chunk first:

1. Place each chunk in the open sequence with the tightest fit, regardless of sequence length.
2. If none has capacity, open a sequence of the length that fits it at the lowest cost per token.
3. Finally, shrink each sequence to the cheapest length that fits its contents.

Only token counts are shuffled, never text. Each shard leaves a few sequences partially filled,
which adds well under 0.1% overhead with tens of thousands of chunks per shard.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import find_run_boundaries, rebatch_by_group
from tallymill.sources.scratch import materialize

_CHUNK_COLUMNS = ["doc_id", "copy", "doc_offset", "n_tokens"]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, copy bigint, doc_offset bigint, n_tokens bigint, "
    "sequence_id bigint, sequence_length bigint, sequence_offset bigint"
)
_MAX_ARRAY_LENGTH = 4096


def estimate_transformer_costs(
    lengths: Sequence[int], model_width: int = 4096, overhead: float = 64
) -> dict[int, float]:
    """Estimate the training cost of one sequence of each length, in token equivalents.

    Attention raises the per-token cost of long sequences; fixed overhead raises it for short ones.
    """
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float],
    shard_pieces: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Pack all document tokens into sequences; ``costs`` maps each allowed length to its cost.

    Returns one row per chunk: ``n_tokens`` tokens from ``doc_offset`` in ``doc_id`` are placed at
    ``sequence_offset`` in ``sequence_id``, whose padded length is ``sequence_length``.

    Duplicate rows are all packed, numbered by ``copy`` and sharded independently, as are rows with
    a null id. Rows with a zero or null token count are skipped. The seed breaks ties, so the result
    does not depend on input order or partitioning. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Packing needs at least one length, and positive lengths and costs"
        )
    max_length = max(costs)
    doc_sizes = docs.select(
        F.col("doc_id").cast("bigint"), n_tokens.cast("bigint").alias("size")
    )
    doc_sizes = materialize(doc_sizes.groupBy("doc_id", "size").count()).filter(
        "size > 0"
    )
    n_chunks = F.ceil(F.col("size") / max_length)
    total_chunks = doc_sizes.agg(F.sum(n_chunks * F.col("count"))).first()[0] or 1

    # One row per distinct size keeps window partitions small, even for heavily duplicated ids.
    n_shorter = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy("size")
    ) - F.col("count")
    copies = _replicate_rows(
        doc_sizes.withColumn("n_shorter", n_shorter), F.col("count"), "copy"
    )
    offset = F.col("piece") * max_length
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "size", "copy", "piece")
    chunks = _replicate_rows(copies, n_chunks, "piece").select(
        "doc_id",
        (F.col("n_shorter") + F.col("copy")).alias("copy"),
        offset.alias("doc_offset"),
        F.least(F.col("size") - offset, F.lit(max_length)).alias("n_tokens"),
        F.pmod(chunk_hash, -(-total_chunks // shard_pieces)).alias("shard"),
        chunk_hash.alias("draw"),
    )
    shards = chunks.repartition("shard").sortWithinPartitions(
        "shard", F.desc("n_tokens"), "draw"
    )
    return shards.mapInArrow(partial(_pack_shards, dict(costs)), _PLACEMENT_SCHEMA)


def _replicate_rows(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row ``count`` times, indexed from 0, exploding twice to limit array size."""
    starts = F.sequence(F.lit(0).cast("bigint"), count - 1, F.lit(_MAX_ARRAY_LENGTH))
    indices = F.sequence(
        F.col(name), F.least(F.col(name) + _MAX_ARRAY_LENGTH, count) - 1
    )
    return df.withColumn(name, F.explode(starts)).withColumn(name, F.explode(indices))


def _pack_shards(
    costs: Mapping[int, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["shard"]):
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise(find_run_boundaries(shard_ids)):
            chunks = batch.slice(start, end - start).select(_CHUNK_COLUMNS)
            sequence_ids, offsets, lengths = pack_best_fit(
                chunks["n_tokens"].to_numpy().tolist(), costs
            )
            placements = {
                "sequence_id": (shard_ids[start] << 32) + np.array(sequence_ids),
                "sequence_length": np.array(lengths)[sequence_ids],
                "sequence_offset": np.array(offsets),
            }
            yield pa.record_batch(
                dict(zip(_CHUNK_COLUMNS, chunks.columns)) | placements
            )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks in order; return their sequence ids and offsets, and the final sequence lengths."""
    sequence_ids, offsets, token_counts = [], [], []
    free_capacities = []
    sequences_by_capacity = defaultdict(list)
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(free_capacities, size)
        if best_fit_index < len(free_capacities):
            capacity = free_capacities[best_fit_index]
            sequence_id = sequences_by_capacity[capacity].pop()
            if not sequences_by_capacity[capacity]:
                del free_capacities[best_fit_index]
        else:
            capacity = _choose_cheapest_length(costs, size, remaining_tokens)
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        remaining_tokens -= size
        if not sequences_by_capacity[capacity - size]:
            insort(free_capacities, capacity - size)
        sequences_by_capacity[capacity - size].append(sequence_id)
    return (
        sequence_ids,
        offsets,
        [
            _choose_cheapest_length(costs, n_tokens, n_tokens)
            for n_tokens in token_counts
        ],
    )


def _choose_cheapest_length(
    costs: Mapping[int, float], min_length: int, remaining_tokens: int
) -> int:
    """Return the length of at least ``min_length`` with the lowest cost per token it could pack."""
    candidates = (length for length in costs if length >= min_length)
    return min(
        candidates,
        key=lambda length: (costs[length] / min(length, remaining_tokens), length),
    )
