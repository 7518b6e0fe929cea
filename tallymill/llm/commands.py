"""CLI commands that read Parquet, apply an operator and write to a new directory."""

from pyspark.sql import SparkSession

from tallymill.llm import recipe
from tallymill.llm.embedding_duplicates import find_embedding_duplicates
from tallymill.llm.extraction import extract_text
from tallymill.llm.language_model import LanguageModel
from tallymill.llm.mixing import Mixture
from tallymill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallymill.llm.packing import pack_documents, estimate_transformer_costs
from tallymill.llm.preferences import format_preferences
from tallymill.llm.quality import QualityRules, drop_low_quality_documents
from tallymill.llm.token_store import write_token_store
from tallymill.llm.tokenizer import SharedTokenizer
from tallymill.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tallymill.llm.words import count_words
from tallymill.sources import files


def run_extraction(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the article text from each page and drop the html column."""
    extract_text(spark.read.parquet(pages)).drop("html").write.parquet(output)


def run_url_filter(spark: SparkSession, pages: str, rules: str, output: str) -> None:
    """Evaluate each page's URL against a CSV file of host,path,verdict rules."""
    rules_df = spark.read.csv(rules, schema=RULE_SCHEMA, mode="FAILFAST")
    apply_url_rules(spark.read.parquet(pages), rules_df).write.parquet(output)


def run_quality_filter(
    spark: SparkSession, docs: str, output: str, min_words: int = 50
) -> None:
    """Keep the (doc_id, text, lang) documents that pass the quality rules for their language."""
    drop_low_quality_documents(
        spark.read.parquet(docs), QualityRules(min_words)
    ).write.parquet(output)


def run_deduplication(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = 5,
    min_percent: int = 80,
) -> None:
    """Deduplicate (doc_id, text) documents, keeping one per near-duplicate cluster."""
    config = SimilarityConfig(shingle_words, min_percent)
    drop_near_duplicates(spark.read.parquet(docs), config).write.parquet(output)


def run_embedding_groups(
    spark: SparkSession, embeddings: str, output: str, min_cosine: float = 0.95
) -> None:
    """Cluster near-duplicate (vec_id, embedding) rows by cosine similarity."""
    find_embedding_duplicates(spark.read.parquet(embeddings), min_cosine).write.parquet(
        output
    )


def run_training(spark: SparkSession, docs: str, output: str) -> None:
    """Train a language model on (doc_id, text) documents and save it."""
    files.require_new_path(spark, output)
    LanguageModel.train(spark.read.parquet(docs)).save(output)


def run_scoring(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Score (doc_id, text) documents by log10 probability under a saved language model."""
    LanguageModel.load(spark, model).score(spark.read.parquet(docs)).write.parquet(
        output
    )


def run_mixing(
    spark: SparkSession,
    docs: str,
    weights: str,
    output: str,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> None:
    """Sample (doc_id, text, source) rows by word count to match a CSV of source,weight targets."""
    weights_df = spark.read.csv(
        weights, schema="source string, weight double", mode="FAILFAST"
    )
    docs_df = spark.read.parquet(docs)
    n_words = count_words("text")
    Mixture(
        docs_df, weights_df, n_words, max_epochs=max_epochs, seed=seed
    ).documents().write.parquet(output)


def run_tokenizing(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    output: str,
    end_id: int = recipe.EOS_TOKEN_ID,
) -> None:
    """Tokenize (doc_id, text) documents and write the token IDs to a random-access store."""
    write_token_store(
        spark.read.parquet(docs), output, SharedTokenizer(spark, tokenizer), end_id
    )


def run_packing(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    output: str,
    lengths: str | None = None,
) -> None:
    """Pack (doc_id, text) documents into token sequences of the given comma-separated lengths."""
    sequence_lengths = (
        list(map(int, lengths.split(","))) if lengths else recipe.SEQUENCE_LENGTHS
    )
    n_tokens = SharedTokenizer(spark, tokenizer).count_tokens("text") + 1
    packed_df = pack_documents(
        spark.read.parquet(docs), n_tokens, estimate_transformer_costs(sequence_lengths)
    )
    packed_df.write.parquet(output)


def run_preferences(
    spark: SparkSession, pairs: str, tokenizer: str, output: str
) -> None:
    """Convert (chosen, rejected) conversations into a prompt and two masked completions."""
    shared_tokenizer = SharedTokenizer(spark, tokenizer, special_as_text=True)
    format_preferences(spark.read.parquet(pairs), shared_tokenizer).write.parquet(
        output
    )


COMMANDS = {
    "extract-text": run_extraction,
    "judge-urls": run_url_filter,
    "filter-quality": run_quality_filter,
    "deduplicate": run_deduplication,
    "group-embeddings": run_embedding_groups,
    "train": run_training,
    "score": run_scoring,
    "mix": run_mixing,
    "tokenize": run_tokenizing,
    "pack": run_packing,
    "format-preferences": run_preferences,
}
