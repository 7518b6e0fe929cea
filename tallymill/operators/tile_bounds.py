"""Find the tiles that may contain a vector's nearest neighbors without scanning every tile.

Each tile is summarized by its maximum vector norm, its minimum document name and a *bounding box*:
the minimum and maximum weight of each word common to all its vectors. Consecutive tiles are merged
the same way, level by level, to form a tree. A probe descends only into nodes whose bounds allow a
match that outranks its current k-th neighbor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize

# Scores are compared to six decimal places, with ties broken by document name.
SCORE_STEP = 1e-6

_BITS_PER_LEVEL = 5


def find_candidate_tiles(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Explode each probe ``(word, tail, reach, floor, last_name)`` into one row per ``tile`` of its
    word in which a target ``(word, tile, doc, tail, reach)`` might meet the score threshold.
    """
    point_box = F.transform(
        "tail", lambda entry: _axis_bounds(entry.word, entry.weight, entry.weight)
    )
    nodes = targets.select("word", "tile", "doc", "reach", point_box.alias("box"))
    parent = F.shiftright("tile", _BITS_PER_LEVEL)
    levels = []
    for _ in range(
        0, targets.agg(F.max("tile")).first()[0].bit_length(), _BITS_PER_LEVEL
    ):
        nodes = materialize(_merge_bounding_boxes(nodes))
        children = F.collect_list(F.struct("tile", "doc", "reach", "box")).alias(
            "children"
        )
        levels.append(nodes.groupBy("word", parent.alias("tile")).agg(children))
        nodes = nodes.withColumn("tile", parent)

    root_cols = {"tile": F.lit(0).cast("bigint"), "weights": F.map_from_entries("tail")}
    probes = probes.withColumns(root_cols)
    for level in reversed(levels):
        candidate_tile = F.explode(F.filter("children", _may_meet_threshold)["tile"])
        joined = join_lookup(materialize(probes), level, ["word", "tile"])
        probes = joined.withColumn("tile", candidate_tile).drop("children")
    return probes.drop("weights")


def _axis_bounds(axis: Column, low: Column, high: Column) -> Column:
    return F.struct(axis.alias("axis"), low.alias("low"), high.alias("high"))


def _merge_bounding_boxes(boxes: DataFrame) -> DataFrame:
    """Merge each tile's bounding boxes into a single ``(word, tile, doc, reach, box)`` row."""
    summary_aggs = F.min("doc").alias("doc"), F.max("reach").alias("reach")
    bounds = _axis_bounds(F.col("axis"), F.min("low"), F.max("high"))
    bounds_by_axis = (
        boxes.select("word", "tile", "doc", "reach", F.inline("box"))
        .groupBy("word", "tile", "axis")
        .agg(*summary_aggs, F.count("*").alias("n"), bounds.alias("side"))
    )
    bounds_by_tile = bounds_by_axis.groupBy("word", "tile").agg(
        *summary_aggs,
        F.max("n").alias("n_boxes"),
        F.collect_list(F.struct("n", "side")).alias("sides"),
    )
    shared_bounds = F.filter("sides", lambda entry: entry.n == F.col("n_boxes"))["side"]
    return bounds_by_tile.select(
        "word", "tile", "doc", "reach", shared_bounds.alias("box")
    )


def _may_meet_threshold(node: Column) -> Column:
    """Check whether a vector under ``node`` could meet the probe's score threshold.

    The dot product is at most the product of the norms, and the bound tightens as the probe's
    distance from the bounding box grows.
    """

    def add_squared_distance(acc: Column, bounds: Column) -> Column:
        weight = F.zeroifnull(F.try_element_at("weights", bounds.axis))
        offset = F.abs(weight - (bounds.low + bounds.high) / 2)
        return (
            acc + F.greatest(offset - (bounds.high - bounds.low) / 2, F.lit(0.0)) ** 2
        )

    probe_norm = F.col("reach")
    threshold = F.col("floor") + F.when(
        node.doc > F.col("last_name"), SCORE_STEP
    ).otherwise(0)
    squared_distance = F.aggregate(node.box, F.lit(0.0), add_squared_distance)
    meets_distance_bound = (
        probe_norm**2 + node.reach**2 - squared_distance >= 2 * threshold
    )
    return (probe_norm * node.reach >= threshold) & meets_distance_bound
