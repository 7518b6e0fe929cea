"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.mixing import Mixture, assign_round_robin_weights
from tallymill.llm.packing import pack_documents, estimate_transformer_costs
from tallymill.llm.tokenizer import SharedTokenizer, resolve_tokenizer_path
from tallymill.llm.words import count_words

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = [1, 2, 3]
MAX_EPOCHS = 3
SEQUENCE_LENGTHS = [512, 1024, 2048, 4096, 8192]


def load_corpus_tokenizer(spark: SparkSession) -> SharedTokenizer:
    """Load the training corpus tokenizer from the ``TOKENIZER_DIR`` directory."""
    return SharedTokenizer(spark, resolve_tokenizer_path(TOKENIZER_FILENAME))


def build_source_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with round-robin source weights, targeting the input's total word count."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return Mixture(docs, weights, count_words("text"), max_epochs=MAX_EPOCHS)


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack all documents into the allowed sequence lengths, counting one EOS token per row."""
    n_tokens = load_corpus_tokenizer(docs.sparkSession).count_tokens("text") + 1
    return pack_documents(docs, n_tokens, estimate_transformer_costs(SEQUENCE_LENGTHS))
