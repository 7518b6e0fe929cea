"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage's output is written as Parquet and read back as the next stage's input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.quality import drop_low_quality_documents
from tallymill.llm.recipe import build_source_mixture, pack_training_sequences
from tallymill.sources.parquet import write_table
from tallymill.sources.scratch import scratch_path, scratch_scope
from tallymill.sources.tables import load_table, ensure_parallelism


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for their language.

    Each row is evaluated on its own text and language, so ids may be null or duplicated.
    """
    return drop_low_quality_documents(ensure_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group connected by 80% five-word shingle similarity.

    Duplicate rows collapse to one. Documents with no words or a null id are never treated as
    near-duplicates.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source reaches its target share of words.

    A null source is its own group, null text counts as zero words, and duplicate rows all count.
    """
    return build_source_mixture(ensure_parallelism(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into training sequences.

    Null or empty text contributes only the end-of-document token.
    """
    return pack_training_sequences(ensure_parallelism(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces no rows.

    Every stage except the last preserves all input columns, regardless of their names.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
