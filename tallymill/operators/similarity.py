"""Exact nearest-neighbor search over documents by cosine similarity of short keyword vectors.

A self-join on keyword is quadratic in the document frequency of the most common keyword. Instead:

1. Order keywords from rare to common. A document's *suffix vector* (``tail``) at a keyword is its
   vector from that keyword on, and ``reach`` is its L2 norm. At the first keyword two documents
   share, their cosine similarity is the dot product of their suffixes, bounded by the product of
   the norms. Later suffixes score lower, so a pair's maximum score is its cosine similarity.
2. Split each keyword's suffixes into *tiles* of bounded size. The first tile holds the largest
   norms, with ties broken by document name, and secondary tiles cluster similar suffixes. Identical
   suffixes, such as those of duplicate documents, are pruned to the few that could win a tie-break.
3. For every document, probe the first tile of each of its keywords and then, if it could improve
   the result, the document's own tile. This gives a lower bound (``floor``) on the score of its
   k-th neighbor.
4. Probe only those remaining tiles whose upper bounds could still meet that threshold.

A probe is a small matrix product that returns only the top matches. In a cluster of
near-duplicates, the fewer dimensions the documents differ in, the more tiles are pruned. If they
differ independently in all their keywords, no exact method can prune much, but tiling still
distributes the work across all executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import ranking_score, l2_norm
from tallymill.operators.grouped import top_n_per_group, top_n_per_group_salted
from tallymill.operators.joins import join_lookup
from tallymill.operators.ordering import SortOrder, secondary_sort
from tallymill.operators.sizing import repartition_if_large
from tallymill.operators.tfidf import top_keywords
from tallymill.operators.tile_bounds import SCORE_STEP, find_candidate_tiles
from tallymill.operators.tile_products import find_top_matches_in_tiles
from tallymill.sources.scratch import materialize

TILE_SIZE = 512
PROBES_PER_CHUNK = 1024

# The first tile is the smallest, since most probes need only that one.
_SECONDARY_TILE_FACTOR = 4
_SPLIT_DIMENSIONS = 3
_DUPLICATE_SALT_BUCKETS = 256
_TILE_KEY = ["word", "tile"]
_CHUNK_KEY = [*_TILE_KEY, "chunk"]
_ROUNDING_NOISE = 1e-12


def related_documents(
    scores: DataFrame,
    n_keywords: int = 20,
    n_related: int = 5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return nearest neighbors ``(doc, place, other_doc, similarity)`` from ``(doc, term, tfidf)``.

    A document's vector holds its top ``n_keywords`` positive scores. Only documents that share a
    keyword are related; ties are broken by name. ``tile_size`` does not affect the result.
    """
    suffixes = _build_suffix_vectors(
        top_keywords(scores.filter(F.col("tfidf") > 0), n_keywords)
    )
    targets = _rank_targets(suffixes, n_related)
    first_tile_cols = {"tile": F.lit(0).cast("bigint"), "floor": F.lit(0.0)}
    first_tiles = _build_tiles(
        targets.filter(F.col("place") <= tile_size).withColumns(first_tile_cols)
    )
    matches = _probe(
        suffixes.withColumns(first_tile_cols), first_tiles, "holders", n_related
    )
    neighbors = _select_top_neighbors(matches, n_related)

    remaining = targets.filter(F.col("place") > tile_size).select(suffixes.columns)
    if not remaining.isEmpty():
        remaining = _assign_secondary_tiles(
            remaining, _SECONDARY_TILE_FACTOR * tile_size
        )
        tiles = _build_tiles(remaining)
        neighbors = materialize(neighbors)
        can_improve = F.col("reach") ** 2 >= F.col("floor") + SCORE_STEP
        own_tile_probes = materialize(
            _with_score_thresholds(remaining, neighbors, n_related).filter(can_improve)
        )
        neighbors = materialize(
            _update_neighbors(neighbors, own_tile_probes, tiles, n_related)
        )
        candidates = find_candidate_tiles(
            _with_score_thresholds(suffixes, neighbors, n_related), remaining
        )
        other_tile_probes = materialize(
            candidates.join(own_tile_probes, ["doc", *_TILE_KEY], "left_anti")
        )
        neighbors = _update_neighbors(neighbors, other_tile_probes, tiles, n_related)
    return neighbors.select("doc", "place", "other_doc", "similarity")


def _build_suffix_vectors(keywords: DataFrame) -> DataFrame:
    """Return ``(doc, word, holders, tail, reach)`` for each keyword shared between documents."""
    # Sum in sorted order so that equal vectors get bitwise-identical weights.
    sorted_scores = F.sort_array(F.collect_list(F.struct("tfidf", "term"))).alias(
        "scored"
    )
    weights = materialize(
        keywords.groupBy("doc")
        .agg(sorted_scores)
        .withColumn("length", l2_norm(F.col("scored.tfidf")))
        .select("doc", "length", F.inline("scored"))
        .select("doc", "term", (F.col("tfidf") / F.col("length")).alias("weight"))
    )
    vocabulary = materialize(
        weights.groupBy("term")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .withColumn("word", F.monotonically_increasing_id())
    )
    suffix = F.slice("vector", F.col("pos") + 1, F.size("vector"))
    return materialize(
        repartition_if_large(
            join_lookup(weights, vocabulary, "term", rows_per_key="holders"), "doc"
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "word", "weight"))).alias(
                "vector"
            )
        )
        .select("doc", "vector", F.posexplode("vector").alias("pos", "head"))
        .withColumn(
            "tail", F.transform(suffix, lambda entry: entry.dropFields("holders"))
        )
        .withColumn("reach", l2_norm(F.col("tail.weight")))
        .select("doc", "head.word", "head.holders", "tail", "reach")
    )


def _rank_targets(suffixes: DataFrame, n_related: int) -> DataFrame:
    """Drop duplicate suffixes that cannot be a neighbor and rank the rest per word as ``place``."""
    # Hash the keys, since Spark adds an extra shuffle for a window partitioned by a double.
    hashed = suffixes.withColumns(
        {"digest": F.xxhash64("tail"), "length": F.xxhash64("reach")}
    )
    dedup_keys = ["digest", "word", "length"]
    salt = F.pmod(F.xxhash64("doc"), _DUPLICATE_SALT_BUCKETS)
    # Keep one extra row, because a document may match itself.
    candidates = top_n_per_group_salted(
        hashed, dedup_keys, ["doc"], n_related + 1, salt
    )
    order = [ranking_score("reach").desc(), "doc"]
    return _with_group_rank(candidates.select(suffixes.columns), "word", order)


def _with_group_rank(suffixes: DataFrame, group: str, order: SortOrder) -> DataFrame:
    """Add each suffix's rank in its group as ``place``, sorting in partitions of bounded size."""
    return secondary_sort(
        repartition_if_large(suffixes, group, *order, in_ranges=True), group, order
    )


def _assign_secondary_tiles(targets: DataFrame, size: int) -> DataFrame:
    """Add a 1-based ``tile`` by splitting each word's suffixes into slabs, one axis at a time."""
    n_slabs = F.ceil((F.col("holders") / size) ** (1 / _SPLIT_DIMENSIONS))
    tiled = targets.withColumn("tile", F.lit(1).cast("bigint"))
    for axis in range(_SPLIT_DIMENSIONS):
        slabs = tiled.withColumns(
            {"slab": F.array(_TILE_KEY), "along": F.get("tail.weight", axis)}
        )
        ranked = _with_group_rank(
            slabs, "slab", [F.round("reach", 2).desc(), F.desc("along"), "doc"]
        )
        n_tiles = (n_slabs ** (_SPLIT_DIMENSIONS - 1 - axis)).cast("bigint")
        tile_offset = F.floor((F.col("place") - 1) / (n_tiles * size)) * n_tiles
        tiled = ranked.select(
            *targets.columns, (F.col("tile") + tile_offset).alias("tile")
        )
    return tiled


def _build_tiles(targets: DataFrame) -> DataFrame:
    """Return ``(word, tile, holders, targets)``, with the targets sorted by document name."""
    sorted_targets = F.sort_array(F.collect_list(F.struct("doc", "tail"))).alias(
        "targets"
    )
    return materialize(
        repartition_if_large(targets, *_TILE_KEY)
        .groupBy(*_TILE_KEY, "holders")
        .agg(sorted_targets)
    )


def _with_score_thresholds(
    suffixes: DataFrame, neighbors: DataFrame, n_related: int
) -> DataFrame:
    """Add the k-th neighbor's name (``last_name``) and the minimum score to tie it (``floor``)."""
    threshold = (ranking_score("similarity") - 0.5) * SCORE_STEP - _ROUNDING_NOISE
    thresholds = neighbors.filter(F.col("place") == n_related).select(
        "doc", threshold.alias("floor"), F.col("other_doc").alias("last_name")
    )
    return (
        repartition_if_large(suffixes, "doc")
        .join(thresholds, "doc", "left")
        .fillna({"floor": -1.0})
    )


def _update_neighbors(
    neighbors: DataFrame, probes: DataFrame, tiles: DataFrame, n_related: int
) -> DataFrame:
    """Merge the matches of materialized probes into the current top neighbors."""
    probe_counts = materialize(
        probes.groupBy(_TILE_KEY).agg(F.count("*").alias("n_probes"))
    )
    probes = join_lookup(probes, probe_counts, _TILE_KEY, rows_per_key="n_probes")
    matches = _probe(probes, tiles.join(probe_counts, _TILE_KEY), "n_probes", n_related)
    return _select_top_neighbors(
        neighbors.drop("place").unionByName(matches), n_related
    )


def _probe(
    probes: DataFrame, tiles: DataFrame, n_probes: str, n_related: int
) -> DataFrame:
    """Return ``(doc, other_doc, similarity)`` for the top matches in each probe's tile.

    ``n_probes`` names the column, present in both inputs, that holds the probe count per tile.
    """
    n_chunks = F.ceil(F.col(n_probes) / PROBES_PER_CHUNK)
    probe_chunk = F.pmod(F.xxhash64("doc"), n_chunks).alias("chunk")
    all_chunks = F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias(
        "chunk"
    )
    # Replicate each tile per chunk and union. A join would choose its own, larger partitions.
    salted_probes = probes.select(
        *_TILE_KEY, probe_chunk, F.struct("doc", "tail", "floor").alias("probe")
    )
    replicated_tiles = tiles.select(*_TILE_KEY, all_chunks, "targets")
    combined = salted_probes.unionByName(
        replicated_tiles, allowMissingColumns=True
    ).repartition(*_CHUNK_KEY)
    return (
        repartition_if_large(combined, *_CHUNK_KEY)
        .groupBy(_CHUNK_KEY)
        .agg(
            F.collect_list("probe").alias("probes"),
            F.flatten(F.collect_list("targets")).alias("targets"),
        )
        .filter((F.size("probes") > 0) & (F.size("targets") > 0))
        .select("probes", "targets")
        .mapInArrow(
            lambda batches: find_top_matches_in_tiles(batches, n_related + 1),
            "doc string, other_doc string, similarity double",
        )
        .filter(F.col("doc") != F.col("other_doc"))
    )


def _select_top_neighbors(pairs: DataFrame, n_related: int) -> DataFrame:
    max_similarity = F.max("similarity").alias("similarity")
    pair_scores = (
        repartition_if_large(pairs, "doc")
        .groupBy("doc", "other_doc")
        .agg(max_similarity)
    )
    order = [ranking_score("similarity").desc(), "other_doc"]
    return top_n_per_group(pair_scores, "doc", order, n_related)
