"""Apply any number of URL allow/block rules without joining pages to rules.

Each URL expands to a few candidate keys: its host and parent domains, each combined with every
path prefix that has the length of some rule's path. The keys of all pages form the universe of a
Bloom filter cascade over the rules, so membership tests on those keys are exact. A second cascade,
with the rules as its universe, identifies the block rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.bloom_cascade import BloomCascade
from tallymill.llm.columns import nest_columns, let, unnest_columns
from tallymill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Separates host and path in a key. It cannot occur in either component of a URL.
_KEY_SEPARATOR = "#"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    rules_at_once: int = 8_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    The host follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    continues up to ``?`` or ``#``. A ``(host, path, verdict)`` rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence, with
    ties broken by the longer host. If none matches, ``rule`` is null and ``default`` applies.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rows are
    evaluated independently, including duplicates, and long URLs are not truncated. Input columns
    are preserved unless they share a name with one of the four added columns. Empty input produces
    empty output. A null rule path is treated as empty, rules without a host are ignored, and
    conflicting verdicts for the same rule resolve to block.

    A cascade uses under 13 bytes per rule, typically 3. Rule sets larger than about
    ``rules_at_once`` are applied in multiple passes to bound per-task memory.
    """
    rules_df = materialize(_build_rule_keys(rules_df))
    key_shapes = _KeyShapes.of(rules_df)
    url = F.coalesce("url", F.lit(""))
    df = nest_columns(
        pages_df,
        host=_ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        best=F.when(F.lit(False), _build_match_struct(F.lit(""), F.lit(False))),
    )
    universe_df = df.select(F.explode(key_shapes.keys()))
    universe_size = (
        pages_df.count() * key_shapes.max_labels * len(key_shapes.path_lengths)
    )
    n_passes = -(-key_shapes.n_rules // rules_at_once)
    for pass_index in range(n_passes):
        rule_batch_df = rules_df.filter(
            F.pmod(F.xxhash64("key"), n_passes) == pass_index
        )
        rule_filter = BloomCascade(
            rule_batch_df.select("key"), universe_df, universe_size
        )
        block_keys_df = rule_batch_df.filter("blocks").select("key")
        block_filter = BloomCascade(
            block_keys_df, rule_batch_df.select("key"), key_shapes.n_rules
        )
        df = _with_best_match(
            materialize(df) if pass_index else df, key_shapes, rule_filter, block_filter
        )

    is_blocked = F.col("best.blocks")
    return unnest_columns(
        df,
        host="host",
        path="path",
        rule=F.replace("best.key", F.lit(_KEY_SEPARATOR)),
        verdict=F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
    )


@dataclass(frozen=True)
class _KeyShapes:
    """Rule statistics that determine which candidate keys to generate for a URL."""

    n_rules: int
    max_labels: int
    path_lengths: list[int]

    @classmethod
    def of(cls, rules_df: DataFrame) -> "_KeyShapes":
        host, path = (
            F.substring_index("key", _KEY_SEPARATOR, side) for side in (1, -1)
        )
        max_labels = F.zeroifnull(F.max(F.size(F.split(host, r"\."))))
        return cls(
            *rules_df.agg(
                F.count("*"), max_labels, F.collect_set(F.length(path))
            ).first()
        )

    def keys(self) -> Column:
        """Build an array of candidate keys from the ``host`` and ``path`` columns."""
        depths = F.sequence(F.lit(1), F.lit(max(self.max_labels, 1)))
        domains = F.transform(
            depths,
            lambda depth: F.call_function(
                "substring_index", "host", F.lit("."), -depth
            ),
        )
        lengths = F.lit(self.path_lengths).cast("array<int>")
        prefixes = F.array_distinct(
            F.transform(lengths, lambda length: F.left("path", length))
        )

        def build_candidate_keys(paths: Column) -> Column:
            def build_domain_keys(domain: Column) -> Column:
                return F.transform(
                    paths, lambda path: F.concat(domain, F.lit(_KEY_SEPARATOR), path)
                )

            return F.flatten(F.transform(F.array_distinct(domains), build_domain_keys))

        return let(prefixes, build_candidate_keys)


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _build_rule_keys(rules_df: DataFrame) -> DataFrame:
    """Return deduplicated ``(key, blocks)`` rows for the rules that can match a URL."""
    verdict = F.col("verdict")
    path = F.coalesce("path", F.lit(""))
    verdict_error = F.raise_error(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    blocks = F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        verdict_error
    )
    return (
        rules_df.filter(
            (F.col("host") != "") & ~F.concat("host", path).contains(_KEY_SEPARATOR)
        )
        .groupBy(
            F.concat(_ascii_lower("host"), F.lit(_KEY_SEPARATOR), path).alias("key")
        )
        .agg(F.max(blocks).alias("blocks"))
    )


def _build_match_struct(key: Column, blocks: Column) -> Column:
    """Build a struct for a matching rule such that the highest-precedence match sorts last."""
    return F.struct(
        F.length(key).alias("length"),
        F.instr(key, _KEY_SEPARATOR).alias("host_length"),
        key.alias("key"),
        blocks.alias("blocks"),
    )


def _with_best_match(
    df: DataFrame,
    key_shapes: _KeyShapes,
    rule_filter: BloomCascade,
    block_filter: BloomCascade,
) -> DataFrame:
    return (
        df.withColumn("keys", key_shapes.keys())
        .withColumn("listed", rule_filter.holds(F.col("keys")))
        .withColumn("keys", F.filter("keys", lambda _, index: F.col("listed")[index]))
        .withColumn("blocks", block_filter.holds(F.col("keys")))
        .withColumn(
            "best",
            F.greatest(
                "best", F.array_max(F.zip_with("keys", "blocks", _build_match_struct))
            ),
        )
        .select(df.columns)
    )
