"""Named queries that run each operator with production settings on a full table in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.embedding_duplicates import find_embedding_duplicates
from tallymill.llm.extraction import extract_text
from tallymill.llm.language_model import LanguageModel
from tallymill.llm.near_duplicates import SimilarityConfig, near_duplicates
from tallymill.llm.quality import assess_quality
from tallymill.llm.recipe import (
    EOS_TOKEN_ID,
    load_corpus_tokenizer,
    build_source_mixture,
    pack_training_sequences,
)
from tallymill.llm.token_store import write_token_store
from tallymill.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_table, ensure_parallelism

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def _load_repartitioned_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, sf_dir, name))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% Jaccard threshold."""
    docs = _load_repartitioned_table(spark, sf_dir, "documents")
    return near_duplicates(docs, SimilarityConfig(shingle_words=4)).drop("n_rows")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    docs = load_table(spark, sf_dir, "documents")
    store = write_token_store(
        docs, scratch_path(spark, "tokens"), load_corpus_tokenizer(spark), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a language model trained on an 80% split and a unigram baseline."""
    docs = _load_repartitioned_table(spark, sf_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.train(docs.filter(~is_held_out))
    train_tokens = F.lit(model.shortlist.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    decisions = build_source_mixture(
        _load_repartitioned_table(spark, sf_dir, "documents")
    ).decisions()
    return decisions.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, most specific matching rule and allow/block verdict."""
    results = apply_url_rules(
        load_table(spark, sf_dir, "pages"),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )
    return results.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
    WITH rules(domain, start, ruling) AS (VALUES {", ".join(map(str, URL_RULES))}),
    urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || start AS rule, coalesce(ruling, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || start) DESC) = 1
"""


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each embedding's matches and cluster at a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(
        load_table(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and pass/fail flag."""
    return assess_quality(_load_repartitioned_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, one block per line."""
    return extract_text(_load_repartitioned_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each chunk."""
    return pack_training_sequences(
        _load_repartitioned_table(spark, sf_dir, "documents")
    )
