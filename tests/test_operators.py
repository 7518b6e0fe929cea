"""Tests for general-purpose operators, including code paths for large or skewed data."""

import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallymill.operators import grouped, joins, ordering
from tallymill.plans import tables
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.tables import load_corpus, load_listing
from tallymill.sources.text import write_sorted_text
from tests.support import (
    assert_same_rows,
    list_part_files,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 600 rows: 200 with a hot key, 200 with a null key and 200 across 100 other keys."""
    rows = [(["hot", None, f"k{n % 100}"][n % 3], n) for n in range(600)]
    return create_small_dataframe(spark, rows, "key string, n bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("frequent_key", ["hot", None])
@pytest.mark.parametrize("budget", [600, 10**6])
def test_join_lookup_matches_null_safe_join(spark, skewed, how, frequent_key, budget):
    entries = [(key, value) for key in [frequent_key, "k2", "unused"] for value in "ab"]
    entries += [(f"k{n}", None) for n in range(50, 90)]
    lookup = create_small_dataframe(spark, entries, "key string, value string")
    expected = skewed.join(lookup, skewed.key.eqNullSafe(lookup.key), how).drop(
        lookup.key
    )
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: budget}):
        assert_same_rows(
            joins.join_lookup(skewed, lookup, "key", how), expected.collect()
        )


@pytest.mark.usefixtures("little_memory", "many_partitions")
@pytest.mark.parametrize("rows_per_key", ["count", None])
def test_join_lookup_avoids_skew_within_broadcast_limit(
    spark, monkeypatch, rows_per_key
):
    key = F.expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE 'k' || id % 100 END"
    )
    df = spark.range(60_000).withColumn("key", key)
    broadcasts = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcasts.append(df) or df.hint("broadcast")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        joined = joins.join_lookup(
            df, df.groupBy("key").count(), "key", "left", rows_per_key
        )
        key_partition_counts = Counter(
            collect_sorted_rows(joined.select("key", F.spark_partition_id()))
        )
        assert broadcasts and all(map(joins.fits_broadcast, broadcasts))

    assert sum(key_partition_counts.values()) == 60_000
    assert max(key_partition_counts.values()) <= 20_000 / 4
    assert get_physical_plan(joined).count("SortMergeJoin") == 1


def test_join_lookup_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.join_lookup(skewed, skewed.select("key"), "key", "full")


def test_fits_broadcast_counts_bytes_not_rows(spark):
    long_string = "x" * 2000
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: 1000}):
        assert joins.fits_broadcast(spark.range(20))
        for value in (
            F.lit(long_string),
            F.array(F.struct(F.lit(long_string))),
            F.create_map("id", F.lit(long_string)),
        ):
            assert not joins.fits_broadcast(spark.range(1).select(value.alias("value")))


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_and_running_totals_span_partitions(skewed):
    descending = list(range(599, -1, -1))
    numbered = ordering.number_rows(skewed, [F.desc("n")], "rank", first=0)
    assert_same_rows(numbered.select("rank", "n"), enumerate(descending))
    running_totals = ordering.running_total(skewed, [F.desc("n")], "n")
    assert_same_rows(
        running_totals.select("place", "running_n"),
        enumerate(accumulate(descending), 1),
    )
    assert "SinglePartition" not in get_physical_plan(numbered) + get_physical_plan(
        running_totals
    )


@pytest.mark.usefixtures("many_partitions")
def test_secondary_sort_splits_large_group_across_files(spark, skewed, tmp_path):
    ranked = ordering.secondary_sort(
        skewed, "key", [F.desc("n")], str(tmp_path / "out")
    )
    expected = sorted(
        collect_sorted_rows(skewed), key=lambda row: (row[0] or "", -row[1])
    )
    group_sizes = Counter(key for key, _ in expected).values()
    ranks = [rank for size in group_sizes for rank in range(1, size + 1)]
    assert_same_rows(ranked, [(*row, rank) for row, rank in zip(expected, ranks)])

    rows_by_file = [
        spark.read.parquet(str(file)).collect()
        for file in list_part_files(tmp_path / "out")
    ]
    assert [tuple(row) for rows in rows_by_file for row in rows] == expected
    assert sum(any(row.key == "hot" for row in rows) for rows in rows_by_file) > 1


@pytest.mark.usefixtures("many_partitions")
def test_line_numbers_are_correct_across_input_splits(spark, skewed, tmp_path):
    write_sorted_text(skewed, str(tmp_path / "out"), ["n"], order=["n"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        lines = ordering.read_numbered_lines(spark, str(tmp_path / "out"))
        assert_same_rows(lines, [(n + 1, str(n)) for n in range(600)])


def test_range_buckets_cover_all_rows_in_order(skewed):
    buckets = skewed.groupBy(ordering.range_bucket(skewed, "n", 3)).agg(
        F.min("n"), F.count("*")
    )
    (_, min_a, count_a), (_, min_b, count_b), (_, min_c, count_c) = collect_sorted_rows(
        buckets
    )
    assert (min_a, min_b, min_c, count_a + count_b + count_c) == (
        0,
        count_a,
        count_a + count_b,
        600,
    )
    assert min(count_a, count_b, count_c) > 180


def test_group_sum_is_exact_and_rounds_shortest_decimal_representation(spark):
    rows = [("a", 0.1)] * 10 + [
        ("b", 1.005),
        ("b", None),
        ("c", -2.675),
        (None, float("inf")),
    ]
    amounts = create_small_dataframe(spark, rows, "shop string, paid double")
    expected = [("a", 1.0), ("b", 1.01), ("c", -2.68), (None, None)]
    assert (
        collect_sorted_rows(grouped.group_sum(amounts.repartition(5), "shop", "paid"))
        == expected
    )
    assert ("b", 1.005) in collect_sorted_rows(
        grouped.group_sum(amounts, "shop", "paid", places=3)
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_group_sum_is_exact_for_any_finite_doubles(spark, ansi):
    rng = random.Random(0)
    groups = [
        [1e36],
        [9e35, 9e35],
        [1e300, 0.25, -1e300],
        [-1e20, 0.01],
        [2e23, -1e23, -1e23],
    ]
    groups += [[1.7e308, 1.7e308], [5e-324, 0.005], [1e21, -9.9e19, -9.01e20]]
    for n_digits in range(1, 60):
        groups.append(
            [rng.uniform(-9, 9) * 10 ** rng.randrange(n_digits) for _ in range(9)]
        )
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    with localcontext(prec=400, rounding=ROUND_HALF_UP):
        expected = [
            float(sum(round(Decimal(repr(x)), 2) for x in values)) for values in groups
        ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        sums = grouped.group_sum(
            create_small_dataframe(spark, rows, "shop int, paid double"), "shop", "paid"
        )
        assert dict(sums.collect()) == dict(enumerate(expected))


def test_group_sum_raises_on_overflow_instead_of_returning_null(spark):
    amounts = create_small_dataframe(
        spark, [("a", Decimal("9e35"))] * 2, "shop string, paid decimal(38,2)"
    )
    with settings(spark, {"spark.sql.ansi.enabled": False}):
        with pytest.raises(Exception, match="Too large to sum"):
            grouped.group_sum(amounts, "shop", "paid").collect()


@pytest.mark.parametrize("top_of", [grouped.top_per_group, grouped.top_per_large_group])
def test_top_per_group_matches_group_max_and_is_idempotent(skewed, top_of):
    df = skewed.withColumn("value", F.col("n") % 4)
    top = top_of(df, "key", "value")
    maxima = grouped.group_max(df, "key", "value").drop("n_rows")
    assert_same_rows(top.groupBy("key", "value").count(), maxima.collect())
    assert collect_sorted_rows(top_of(top, "key", "value")) == collect_sorted_rows(top)


@pytest.mark.usefixtures("little_memory")
def test_top_per_group_uses_one_scan_and_one_shuffle_for_small_groups(
    spark, awkward_tables
):
    plan = get_physical_plan(tables.top_per_group(spark, awkward_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_n = grouped.top_n_per_group(skewed, "key", ["n"], 2)
    assert collect_sorted_rows(top_n.filter("key = 'hot'")) == [
        ("hot", 0, 1),
        ("hot", 3, 2),
    ]
    pre_shuffle_plan = get_physical_plan(top_n).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_get_newer_rows_includes_previous_version(spark):
    schema = "key string, version int"
    stored = create_small_dataframe(
        spark, [("same", 2), ("old", 2), ("new", 1), ("new", 2)], schema
    )
    incoming = [("same", 2), ("old", 1), ("new", 3), ("new", 4), ("added", 1)]
    newer = grouped.get_newer_rows(
        create_small_dataframe(spark, incoming, schema), stored, "key", ["version"]
    )
    expected = [("added", 1, None), ("new", 4, 2)]
    assert (
        collect_sorted_rows(newer.select("key", "version", "previous.version"))
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_group_is_sorted_in_bounded_chunks_across_partitions(skewed, monkeypatch):
    monkeypatch.setattr(grouped, "PIECE_ROWS", 64)
    chunks = grouped.collect_sorted_chunks(skewed, "key", ["n"], numbers=F.col("n"))
    hot_key_chunks = chunks.filter("key = 'hot'").collect()
    assert max(len(chunk.numbers) for chunk in hot_key_chunks) <= 64
    assert len({chunk.piece >> 33 for chunk in hot_key_chunks}) > 1
    values_by_key = dict(
        chunks.groupBy("key")
        .agg(F.flatten(grouped.collect_in_chunk_order("numbers")))
        .collect()
    )
    assert (values_by_key["hot"], values_by_key[None]) == (
        list(range(0, 600, 3)),
        list(range(1, 600, 3)),
    )
    assert sum(map(len, values_by_key.values())) == 600


@pytest.mark.usefixtures("little_memory")
def test_join_with_large_listing_scans_corpus_once(spark, awkward_tables):
    corpus = load_corpus(spark, awkward_tables)
    listing = load_listing(spark, awkward_tables)
    plan = get_physical_plan(joins.join_lookup(corpus, listing, "doc"))
    assert len(re.findall(r"FileScan parquet \[[^]]*line#", plan)) == 1
