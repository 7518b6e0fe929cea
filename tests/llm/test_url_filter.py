"""Test URL filtering against brute-force rule matching. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.bloom_cascade import BloomCascade
from tallymill.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.support import create_docs_df, lower
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shared_tables_dir,
)


def brute_force_match_url(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_query_matches_sql_without_joins_or_shuffles(spark):
    result_df = queries.url_verdicts(spark, get_shared_tables_dir("sf0.01"))
    assert not re.search("Join|Exchange", get_physical_plan(result_df))
    assert_matches_sql(
        result_df, queries.URL_VERDICTS_SQL, get_shared_tables_dir("sf0.01")
    )


def test_bloom_cascade_is_exact_over_universe_with_few_bits_per_key(spark):
    universe_df = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    members_df = spark.range(0, 90_000, 30).select(F.col("id").cast("string"))
    cascade = BloomCascade(members_df, universe_df.union(universe_df), 60_000)
    matched_df = universe_df.filter(cascade.holds(F.array("key"))[0])
    assert sorted(int(key) for key, in collect_sorted_rows(matched_df)) == list(
        range(0, 60_000, 30)
    )
    assert len(cascade.level_bytes) >= 4 and sum(cascade.level_bytes) < 2 * 3000


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://planet/",
        ),
        *(
            "HTTP://A.Example.NET/en/x",
            "http://a.example.net/EN/",
            "http://example.net/en",
        ),
        *(
            "http://badexample.net/en/",
            "http://example.net:80/en/",
            "http://example.net?/en/",
        ),
        *("http://É.org/fr/\n#x", "x?to=http://a.org/fr/://b.net/"),
        *("http://..net/", "http://net./"),
        *["http://" + "a." * 50_000 + "example.com/de/" + "b" * 100_000] * 2,
    ]
    pages_df = create_docs_df(
        spark, [(url, 1, 2) for url in urls], "url string, keys int, host int"
    )
    result_df = apply_url_rules(
        pages_df, create_docs_df(spark, queries.URL_RULES, RULE_SCHEMA)
    )
    assert result_df.columns == ["url", "keys", "host", "path", "rule", "verdict"]
    assert_same_rows(
        result_df,
        [(url, 1, *brute_force_match_url(url, queries.URL_RULES)) for url in urls],
    )


def test_overlapping_rules_match_brute_force_across_multiple_passes(spark):
    rng = random.Random(0)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "c", "ab", "d"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (*generate_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["http://" + "".join(generate_host_and_path(1)) for _ in range(2000)]
    pages_df = create_docs_df(spark, [(url,) for url in urls], "url string")
    result_df = apply_url_rules(
        pages_df, create_docs_df(spark, rules, RULE_SCHEMA), rules_at_once=200
    )
    assert_same_rows(
        result_df, [(url, *brute_force_match_url(url, rules)) for url in urls]
    )


def test_handles_empty_input_and_blank_or_invalid_rules(spark):
    pages_df = create_docs_df(spark, [("http://a.test",)], "url string")

    def collect_verdicts(df, rules) -> list[tuple]:
        return collect_sorted_rows(
            apply_url_rules(df, create_docs_df(spark, rules, RULE_SCHEMA)).select(
                "rule", "verdict"
            )
        )

    assert collect_verdicts(pages_df.limit(0), queries.URL_RULES) == []
    assert collect_verdicts(pages_df, [(None, "/", "block"), ("", "", "block")]) == [
        (None, "allow")
    ]
    assert collect_verdicts(pages_df, [("TEST", None, "block")]) == [("test", "block")]
    with pytest.raises(Exception, match="must be allow or block"):
        collect_verdicts(pages_df, [("test", "/", "maybe")])
