"""Queries that replay a table through a streaming job, with one restart, and return its result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.fields import to_year_month
from tallymill.jobs.indexes import read_corpus_statistics, write_corpus_statistics
from tallymill.operators.ordering import range_bucket
from tallymill.plans import inputs, sql
from tallymill.plans.results import explode_vector, cast_decimals_to_double
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_changes, load_corpus, load_table
from tallymill.streaming.base import StreamJob
from tallymill.streaming.exports import (
    DailyShipPriorityStream,
    NationBalanceStream,
    TopOrdersStream,
)
from tallymill.streaming.points import ClusterTrafficStream, MonthlyKMeansStream
from tallymill.streaming.replay import replay
from tallymill.streaming.text import (
    IndexChangesStream,
    InvertedIndexStream,
    KeywordStream,
    WordCountStream,
)

N_BATCHES = 3


def _replay_as_stream(
    df: DataFrame, order_col: str, job_factory: Callable[[str], StreamJob]
) -> DataFrame:
    return replay(df, range_bucket(df, order_col, N_BATCHES), job_factory).result()


def stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update word counts as lines arrive; the final result matches the batch word count."""
    return _replay_as_stream(
        load_corpus(spark, sf_dir), "line_no", partial(WordCountStream, spark)
    )


def stream_inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the inverted index incrementally, with each file's lines split across micro-batches."""
    return _replay_as_stream(
        load_corpus(spark, sf_dir), "line_no", partial(InvertedIndexStream, spark)
    )


TERM_AVERAGES_SQL = (
    f"WITH {sql.INDEX_COUNTS} SELECT *, {sql.AVG_FREQ} AS avg_freq FROM totals"
)


def stream_index_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain postings from a change feed, handling late events, duplicates and deletes."""
    return _replay_as_stream(
        load_changes(spark, sf_dir), "change_id", partial(IndexChangesStream, spark)
    )


LATEST_POSTINGS_SQL = f"""
    WITH {sql.LATEST_CHANGES}
    SELECT file_name AS doc, term, count(*) AS tf, change_id
    FROM (SELECT file_name, change_id, unnest(regexp_extract_all(body, {sql.TERM_PATTERN})) AS term
          FROM winners WHERE NOT deleted)
    GROUP BY ALL
"""


def stream_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus statistics, then tag each incoming document with its top five keywords."""
    stats_path = scratch_path(spark, "corpus_statistics")
    write_corpus_statistics(*inputs.corpus_and_size(spark, sf_dir), stats_path)
    job_factory = partial(
        KeywordStream, spark, statistics=read_corpus_statistics(spark, stats_path)
    )
    return _replay_as_stream(load_changes(spark, sf_dir), "change_id", job_factory)


CHANGE_KEYWORDS_SQL = f"""
    WITH {sql.WORD_COUNTS},
    arrived AS (
        SELECT change_id, file_name AS doc, unnest(regexp_extract_all(body, {sql.WORD_PATTERN})) AS term
        FROM (SELECT DISTINCT * FROM corpus_changes WHERE NOT deleted)),
    scores AS (
        SELECT change_id, doc, term, count(*) * log10({sql.N_DOCS} / (coalesce(df, 0) + 1)) AS tfidf
        FROM arrived LEFT JOIN totals USING (term) GROUP BY change_id, doc, term, df)
    SELECT change_id, (row_number() OVER best)::INT AS place, doc, term, tfidf FROM scores
    WINDOW best AS (PARTITION BY change_id ORDER BY round(tfidf, 6) DESC, term) QUALIFY place <= 5
"""


def stream_nation_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the sum of current balances per nation as customer records are upserted."""
    lines = load_table(spark, sf_dir, "customer_tbl")
    return cast_decimals_to_double(
        _replay_as_stream(lines, "line_id", partial(NationBalanceStream, spark))
    )


CURRENT_BALANCES_SQL = f"""
    WITH {sql.CUSTOMERS}
    SELECT c_nationkey, count(*) AS n_customers, sum(c_acctbal)::DOUBLE AS c_acctbal_sum
    FROM current_customers GROUP BY ALL
"""


def stream_top_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the orders with the highest ship priority within each order priority."""
    lines = load_table(spark, sf_dir, "orders_tbl")
    return _replay_as_stream(lines, "line_id", partial(TopOrdersStream, spark))


LEADING_ORDERS_SQL = f"""
    WITH {sql.ORDERS} SELECT line_id, o_orderkey, o_orderpriority, o_shippriority FROM top_orders
"""


def stream_daily_ship_priority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate orders by order date and priority, updating past days for late-arriving orders."""
    lines = load_table(spark, sf_dir, "orders_tbl")
    return _replay_as_stream(lines, "line_id", partial(DailyShipPriorityStream, spark))


DAILY_ORDERS_SQL = f"""
    WITH {sql.ORDERS}
    SELECT o_orderdate, o_orderpriority, count(*) AS n_orders,
           max(o_shippriority) AS o_shippriority_max,
           count(*) FILTER (landed_at::DATE - o_orderdate > 3) AS n_late
    FROM valid_orders WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""


def stream_cluster_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign incoming points to fixed centers and track daily counts and distances per cluster."""
    job_factory = partial(
        ClusterTrafficStream, spark, centers=inputs.initial_centers(spark, sf_dir)
    )
    return _replay_as_stream(
        load_table(spark, sf_dir, "point_lines"), "line_id", job_factory
    )


DAILY_TRAFFIC_SQL = f"""
    WITH {sql.ASSIGNED_POINTS}
    SELECT landed_at::DATE AS landed_on, cid, count(*) AS n_points,
           avg(distance) AS mean_distance, max(distance) AS max_distance
    FROM assigned GROUP BY ALL
"""


def stream_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the k-means centers with each month's points, without reprocessing earlier ones."""
    job_factory = partial(
        MonthlyKMeansStream, spark, initial=inputs.initial_centers(spark, sf_dir)
    )
    job = replay(
        load_table(spark, sf_dir, "point_lines"),
        to_year_month("landed_at"),
        job_factory,
    )
    return explode_vector(job.result())
