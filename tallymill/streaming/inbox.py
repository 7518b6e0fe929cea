"""Run a streaming job over the Parquet files arriving in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.clustering import read_centers
from tallymill.jobs.indexes import read_corpus_statistics
from tallymill.sources.tables import stream_table
from tallymill.streaming import exports, points, text

# Job name -> (job class, table that defines the input schema, optional model reader).
JOBS = {
    "word-count": (text.WordCountStream, "corpus_lines", None),
    "inverted-index": (text.InvertedIndexStream, "corpus_lines", None),
    "index-changes": (text.IndexChangesStream, "corpus_changes", None),
    "keywords": (text.KeywordStream, "corpus_changes", read_corpus_statistics),
    "nation-balance": (exports.NationBalanceStream, "customer_tbl", None),
    "top-orders": (exports.TopOrdersStream, "orders_tbl", None),
    "daily-ship-priority": (exports.DailyShipPriorityStream, "orders_tbl", None),
    "cluster-traffic": (points.ClusterTrafficStream, "point_lines", read_centers),
    "kmeans": (points.MonthlyKMeansStream, "point_lines", read_centers),
}


def run_stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    job_dir: str,
    model: str | None = None,
    every: str | None = None,
    skip_compaction: bool = False,
) -> DataFrame:
    """Run a streaming job on the Parquet files that have arrived since its last run.

    ``model`` is the path to saved corpus statistics for keywords, or to a cluster centers file for
    cluster-traffic and kmeans. If ``every`` is set, such as "1 minute", the job keeps running with
    that trigger interval. Otherwise it processes the available files and compacts its tables.
    Frequent runs can set ``skip_compaction`` to avoid the rewrite.
    """
    if job not in JOBS:
        raise ValueError(
            f"No streaming job is called {job!r}; choose from {', '.join(JOBS)}"
        )
    job_class, table_name, read_model = JOBS[job]
    if (model is None) != (read_model is None):
        raise ValueError(
            f"The {job} job {'needs a' if read_model else 'takes no'} model"
        )
    model_args = [read_model(spark, model)] if read_model else []
    stream_job = job_class(spark, job_dir, *model_args)

    writer = stream_job.writer(stream_table(spark, inbox, table_name))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    if not skip_compaction:
        stream_job.compact()
    return stream_job.result()
