"""Mix sources to target weights using capped water-filling and seeded resampling.

Only built-in column expressions are used, and texts are never shuffled as long as the sources table
is small enough to broadcast. That table may still be as large as a list of all web domains.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite
from tallymill.llm.columns import ROW_STRUCT, nest_columns, unnest_columns
from tallymill.operators.joins import join_lookup
from tallymill.operators.ordering import number_rows
from tallymill.sources.scratch import materialize

# Narrow each source's cutoff to one of 256 hash buckets, twice, and sort only that bucket's rows.
_BUCKET_SHIFTS = (63 - 8, 63 - 16)


def assign_round_robin_weights(docs: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    sources_df = materialize(docs.select("source").distinct())
    numbered_df = number_rows(sources_df, [F.asc_nulls_last("source")], first=0)
    weight_index = (F.col("place") % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


class Mixture:
    """A sampling plan that repeats documents so that each source gets its share of ``total``.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is a row's size in words or tokens. ``total``
    defaults to the combined size of all rows. It is allocated by ``weights``, ``(source, weight)``,
    with each source capped at ``max_epochs`` times its own size and the excess redistributed to the
    others by weight. If all sources reach their cap, the mixture is smaller than the total.

    Each document is included once per full epoch of its source. The remainder of the target is
    sampled in a seeded random order for as long as that brings the source closer to its target, so
    the error is at most half a document. Results do not depend on row order or partitioning.

    Null is a valid source, and a null size counts as 0. Sources with no positive weight or with
    zero size are not sampled, and duplicate weight entries for a source are summed. Rows with equal
    ``id_cols`` (``doc_id`` by default; nulls compare equal) all count and are sampled together.
    Empty input gives an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        size: Column,
        total: float | None = None,
        max_epochs: float = 3,
        seed: int = 0,
        id_cols: tuple[str, ...] = ("doc_id",),
    ):
        if max_epochs <= 0 or (total or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and total must not be negative"
            )
        self._rows = nest_columns(
            docs,
            source="source",
            size=F.greatest(size.cast("bigint"), F.lit(0)),
            draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 1),
        )
        draws_df = materialize(self._rows.drop(ROW_STRUCT))
        targets_df = _allocate_targets(
            _aggregate_source_stats(draws_df, weights), total, max_epochs
        )
        self.sources = materialize(_add_sampling_cutoffs(targets_df, draws_df))

    def _counted(self) -> DataFrame:
        joined_df = join_lookup(
            self._rows, self.sources, "source", rows_per_key="n_docs"
        )
        extra_copy = F.zeroifnull((F.col("draw") <= F.col("last_draw")).cast("bigint"))
        return joined_df.withColumn("copies", F.col("epochs") + extra_copy)

    def decisions(self) -> DataFrame:
        """Return every row with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

        Existing columns with these names are overwritten.
        """
        return unnest_columns(
            self._counted(),
            size="size",
            source_size="source_size",
            target="target",
            taken=F.col("size") * F.col("copies"),
            copies="copies",
        )

    def documents(self) -> DataFrame:
        """Return the resampled documents: each row repeated ``copies`` times, columns unchanged."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return unnest_columns(self._counted().select(ROW_STRUCT, repeats))


def _aggregate_source_stats(draws_df: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights_df = weights.filter(is_finite(weight) & (weight > 0)).select(
        "source", weight
    )
    return materialize(
        draws_df.unionByName(valid_weights_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count("size").alias("n_docs"),
            F.zeroifnull(F.sum("size")).alias("source_size"),
            F.zeroifnull(F.sum("weight")).alias("weight"),
        )
    )


def _allocate_targets(
    sources_df: DataFrame, total: float | None, max_epochs: float
) -> DataFrame:
    """Water-fill the targets: raise the size per unit weight until no more sources are capped."""
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * float(max_epochs)
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        stats = sources_df.agg(
            F.count_if(is_capped).alias("n_full"),
            F.zeroifnull(F.sum(size)).alias("size"),
            F.zeroifnull(F.sum(F.when(is_capped, size))).alias("full_size"),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            break
        remaining_budget = (
            stats.size if total is None else total
        ) - stats.full_size * max_epochs
        size_per_weight = max(
            size_per_weight, remaining_budget / float(stats.open_weight)
        )
        n_capped = stats.n_full

    target = F.least(cap, weight * size_per_weight)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    return sources_df.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _add_sampling_cutoffs(targets_df: DataFrame, draws_df: DataFrame) -> DataFrame:
    """Add ``last_draw``, the inclusive hash cutoff for sampling each source's remaining target."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("part")
    ) - F.col("size")

    def aggregate_sub_buckets(
        buckets_df: DataFrame, bucket_shift: int, sub_bucket_shift: int
    ) -> DataFrame:
        bucketed_df = draws_df.withColumn("cell", F.shiftright("draw", bucket_shift))
        return (
            join_lookup(bucketed_df, buckets_df, ["source", "cell"])
            .groupBy(
                "source",
                "cell",
                "rest",
                F.shiftright("draw", sub_bucket_shift).alias("part"),
            )
            .agg(F.sum("size").alias("size"))
        )

    buckets_df = targets_df.select(
        "source", F.lit(0).cast("bigint").alias("cell"), "rest"
    )
    for bucket_shift, sub_bucket_shift in pairwise((63, *_BUCKET_SHIFTS)):
        buckets_df = materialize(
            aggregate_sub_buckets(buckets_df, bucket_shift, sub_bucket_shift)
            .withColumn("rest", F.col("rest") - preceding_size)
            .filter("rest > 0 AND rest <= size")
            .select("source", F.col("part").alias("cell"), "rest")
        )
    bucket_start = F.shiftleft(F.min("cell"), _BUCKET_SHIFTS[-1])
    cutoffs_df = (
        aggregate_sub_buckets(buckets_df, _BUCKET_SHIFTS[-1], 0)
        .withColumn(
            "drawn",
            F.when(preceding_size + F.col("size") / 2 < F.col("rest"), F.col("part")),
        )
        .groupBy(F.col("source").alias("drawn_source"))
        .agg(F.coalesce(F.max("drawn"), bucket_start - 1).alias("last_draw"))
    )
    join_condition = F.col("source").eqNullSafe(F.col("drawn_source"))
    return targets_df.join(cutoffs_df, join_condition, "left").drop(
        "drawn_source", "rest"
    )
