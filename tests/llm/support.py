"""Test helpers for generating synthetic text and reading the generated tables without Spark."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.frames import create_small_dataframe
from tests.support import get_shared_tables_dir

DOCS_SCHEMA = "doc_id bigint, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON_WORDS = "the of and to a in is that it was for on are as with by".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_prose(
    seed: int, n_words: int = 120, common_words: list[str] = _COMMON_WORDS
) -> str:
    """Generate synthetic sentences from a mix of common and random words."""
    rng = random.Random(seed)
    tokens = []
    for position in range(n_words):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        word = rng.choice(common_words) if rng.random() < 0.35 else random_word
        tokens.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(tokens)


def read_table_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_shared_tables_dir(scale)}/{name}.parquet").to_pylist()


def create_docs_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parents[max_root] = parents[left] = parents[right] = min_root
    return {node: find_root(node) for node in parents}
