"""Incrementally update per-document term frequencies as files are added, replaced and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import Tokenizer, line_terms
from tallymill.operators.grouped import latest_per_key, get_newer_rows
from tallymill.operators.index import split_into_lines
from tallymill.operators.joins import join_lookup
from tallymill.operators.words import term_frequency
from tallymill.sources.corpus import CorpusDirectory
from tallymill.sources.scratch import materialize, scratch_scope
from tallymill.sources.versioned import MergedTable

# These columns determine the latest change to a file, regardless of arrival order.
CHANGE_VERSION_COLUMNS = ("changed_at", "change_id")


class TermFrequencyTable:
    """A merge-on-read ``(term, doc, tf)`` table whose updates process only the changed documents.

    Each document version has one row in the ``kind=header`` partition and one row per term in
    ``kind=posting``. Headers track empty documents and act as tombstones for deleted ones, so a
    late-arriving older change cannot restore them. Superseded versions are filtered out on read
    until `compact` removes them permanently.
    """

    SCHEMA = (
        "term string, doc string, tf bigint, "
        "changed_at timestamp_ntz, change_id bigint, deleted boolean, kind string"
    )

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self.table = MergedTable(
            spark,
            path,
            self.SCHEMA,
            merge=_drop_replaced_versions,
            key=["doc", "term"],
            partition_by=["kind"],
        )

    def _append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        kind = F.when(F.isnull("term"), "header").otherwise("posting")
        self.table.append(rows.withColumn("kind", kind), batch_id)

    def build(self, corpus: DataFrame, listing: DataFrame | None = None) -> None:
        """Run the initial load from a corpus with one row per line. Later calls are no-ops.

        Pass the file listing to include the initial documents in the result of `listing`.
        """
        rows = term_frequency(corpus, self._tokenizer)
        if listing is not None:
            rows = rows.unionByName(listing.select("doc"), allowMissingColumns=True)
        defaults = {
            "changed_at": F.lit(None),
            "change_id": F.lit(None),
            "deleted": F.lit(False),
        }
        self._append(rows.withColumns(defaults), batch_id=0)

    def apply(self, changes: DataFrame) -> None:
        """Merge ``(change_id, doc, changed_at, deleted, body)`` change records into the table.

        Stale and duplicate changes are ignored. A null body is treated as an empty document.
        """
        header_cols = ["doc", *CHANGE_VERSION_COLUMNS, "deleted"]
        with scratch_scope():
            stored_headers = _select_headers(self.table.read_unmerged())
            new_changes = materialize(
                get_newer_rows(
                    changes, stored_headers, "doc", CHANGE_VERSION_COLUMNS
                ).drop("previous")
            )
            if new_changes.isEmpty():
                return
            upserts = new_changes.filter(~F.col("deleted")).withColumnRenamed(
                "body", "text"
            )
            counts = term_frequency(
                split_into_lines(upserts), self._tokenizer, by=header_cols
            )
            self._append(
                counts.unionByName(
                    new_changes.select(header_cols), allowMissingColumns=True
                )
            )

    def counts(self) -> DataFrame:
        """Return current ``(term, doc, tf, change_id)`` rows; the id is null for unchanged docs."""
        current = self.table.read()
        return current.filter("kind = 'posting'").select(
            "term", "doc", "tf", "change_id"
        )

    def listing(self) -> DataFrame:
        """Return the ``doc`` of every current file, including empty files."""
        latest = latest_per_key(
            _select_headers(self.table.read_unmerged()), "doc", CHANGE_VERSION_COLUMNS
        )
        return latest.filter(~F.col("deleted")).select("doc")

    def compact(self) -> None:
        """Rewrite the table without the superseded rows of replaced and deleted documents."""
        self.table.compact()


def run_apply_changes(
    spark: SparkSession,
    index_dir: str,
    changes: str | None = None,
    corpus_dir: str | None = None,
) -> None:
    """Apply a Parquet table of change records to a stored index.

    The change schema is (change_id, file_name, changed_at, deleted, body). Pass a corpus directory
    on the first run to build the initial index.
    """
    tf_table = TermFrequencyTable(spark, index_dir, line_terms)
    if corpus_dir:
        directory = CorpusDirectory(spark, corpus_dir)
        tf_table.build(directory.lines(), directory.listing())
    if changes:
        tf_table.apply(
            spark.read.parquet(changes).withColumnRenamed("file_name", "doc")
        )
    tf_table.compact()


def apply_corpus_changes(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change to each file and return ``(doc, text)`` with one row per line."""
    latest_changes = materialize(latest_per_key(changes, "doc", CHANGE_VERSION_COLUMNS))
    unchanged = join_lookup(
        corpus.select("doc", "text"), latest_changes.select("doc"), "doc", "left_anti"
    )
    upserts = latest_changes.filter(~F.col("deleted")).select(
        "doc", F.col("body").alias("text")
    )
    return unchanged.union(split_into_lines(upserts))


def _select_headers(rows: DataFrame) -> DataFrame:
    return rows.filter("kind = 'header'").drop("term", "tf", "kind")


def _drop_replaced_versions(rows: DataFrame) -> DataFrame:
    change_headers = _select_headers(rows).filter(F.isnotnull("change_id"))
    latest_versions = materialize(
        latest_per_key(change_headers, "doc", CHANGE_VERSION_COLUMNS).select(
            "doc", F.col("change_id").alias("winner")
        )
    )
    joined = join_lookup(rows, latest_versions, "doc", "left")
    return joined.filter(F.col("change_id").eqNullSafe(F.col("winner"))).drop("winner")
