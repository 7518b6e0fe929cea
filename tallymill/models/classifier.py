"""A multinomial naive Bayes text classifier with its model stored as DataFrames.

Training is an aggregation and prediction is a join, so the vocabulary size is unbounded. Each
label's term distribution is interpolated with that of the whole training set (Jelinek-Mercer
smoothing). Unlike additive smoothing, this does not favour labels with more text, and it keeps the
model sparse: a term never seen with a label contributes exactly zero to that label's score.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import ranking_score
from tallymill.operators.joins import join_lookup
from tallymill.operators.words import term_frequency
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes model with ``labels (label, log_prior)`` and ``words (term, label, weight)``."""

    labels: DataFrame
    words: DataFrame

    @classmethod
    def train(
        cls, corpus: DataFrame, examples: DataFrame, smoothing: float = 0.5
    ) -> "TextClassifier":
        """Train on the text of the ``(doc, label)`` examples.

        ``smoothing`` is the interpolation weight given to the overall term distribution.
        """
        term_counts = materialize(
            term_frequency(join_lookup(corpus, examples, "doc"), by=["label"])
        )
        label_sizes = materialize(
            term_counts.groupBy("label").agg(F.sum("tf").alias("label_size"))
        )
        n_tokens = label_sizes.agg(F.sum("label_size")).first()[0] or 1

        conditional_prob = F.col("tf") / F.col("label_size")
        # Each window partition has at most one row per label.
        background_prob = F.sum("tf").over(Window.partitionBy("term")) / n_tokens
        weight = F.log1p(
            (1 - smoothing) * conditional_prob / (smoothing * background_prob)
        )
        return cls(
            examples.groupBy("label").agg(F.log(F.count("*")).alias("log_prior")),
            join_lookup(term_counts, label_sizes, "label").select(
                "term", "label", weight.alias("weight")
            ),
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.words.write.parquet(f"{path}/words")
        self.labels.write.parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{path}/labels"), spark.read.parquet(f"{path}/words")
        )

    def predict(self, corpus: DataFrame, documents: DataFrame) -> DataFrame:
        """Add a ``predicted`` column: the most likely label, or null if the model has no labels.

        A document with no known terms is assigned the majority class.
        """
        term_counts = term_frequency(
            join_lookup(corpus, documents.select("doc"), "doc", "left_semi")
        )
        evidence = (
            join_lookup(materialize(term_counts), self.words, "term")
            .groupBy("doc", "label")
            .agg(F.sum(F.col("tf") * F.col("weight")).alias("evidence"))
        )
        # Labels with no matching terms score only their prior, so the majority class is the only
        # fallback candidate needed.
        majority_class = self.labels.orderBy(F.desc("log_prior"), "label").take(1)
        if not majority_class:
            null_label = F.lit(None).cast(self.labels.schema["label"].dataType)
            return documents.withColumn("predicted", null_label)
        fallback_scores = documents.select(
            "doc",
            F.lit(majority_class[0].label).alias("label"),
            F.lit(majority_class[0].log_prior).alias("score"),
        )
        scores = join_lookup(evidence, self.labels, "label").select(
            "doc", "label", (F.col("log_prior") + F.col("evidence")).alias("score")
        )
        best_label = F.min_by("label", F.struct(-ranking_score("score"), "label"))
        predictions = (
            scores.union(fallback_scores)
            .groupBy("doc")
            .agg(best_label.alias("predicted"))
        )
        return documents.join(predictions, "doc")


def compute_accuracy(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(n_labelled, n_correct, accuracy)`` row, ignoring rows with a null label."""
    n_correct = F.count_if(F.col(label_col) == F.col("predicted"))
    return predictions.agg(
        F.count(label_col).alias("n_labelled"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, F.count(label_col)).alias("accuracy"),
    )
