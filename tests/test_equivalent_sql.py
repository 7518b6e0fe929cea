"""Verify that every query with equivalent SQL returns the same schema and rows as DuckDB."""

import pytest

from tallymill.plans import (
    balances,
    clustering,
    exports,
    index,
    orders,
    scoring,
    search,
    streams,
    tables,
    words,
)
from tests.support import assert_matches_sql, settings, get_shared_tables_dir

EQUIVALENT_SQL = {
    words.read_corpus: words.DIRECTORY_LINES_SQL,
    words.word_count_job: words.WORD_COUNT_SQL,
    words.tokenize_whitespace: words.WORD_OCCURRENCES_SQL,
    words.term_frequency: words.TERM_FREQUENCY_SQL,
    words.document_profile: words.DOCUMENT_PROFILE_SQL,
    words.top_words: words.TOP_WORDS_SQL,
    words.vocabulary_coverage: words.VOCABULARY_COVERAGE_SQL,
    words.word_pair_count: words.WORD_PAIRS_SQL,
    index.tokenize_index: index.TERM_OCCURRENCES_SQL,
    index.inverted_index_job: index.INDEX_ENTRIES_SQL,
    index.frequency_sort_job: index.TERMS_BY_FREQUENCY_SQL,
    index.read_index_postings: index.POSTINGS_SQL,
    index.text_jobs_restart: index.TEXT_JOB_SIZES_SQL,
    index.result_tables_join: index.WORDS_AND_TERMS_SQL,
    index.index_whole_documents: index.WHOLE_DOCUMENT_POSTINGS_SQL,
    index.term_top_documents: index.TERM_TOP_DOCUMENTS_SQL,
    index.index_merge_segments: index.MERGED_TERMS_SQL,
    index.index_apply_changes: index.CHANGED_POSTINGS_SQL,
    index.index_audit: index.AUDITED_FILES_SQL,
    scoring.tf_idf_job: scoring.TF_IDF_SQL,
    scoring.term_statistics: scoring.TERM_STATISTICS_SQL,
    scoring.document_keywords: scoring.DOCUMENT_KEYWORDS_SQL,
    scoring.genre_tf_idf: scoring.GENRE_TF_IDF_SQL,
    scoring.tf_idf_vectors: scoring.UNIT_WEIGHTS_SQL,
    scoring.related_documents: scoring.RELATED_DOCUMENTS_SQL,
    scoring.tf_idf_refresh: scoring.REFRESHED_TF_IDF_SQL,
    search.search_boolean: search.BOOLEAN_MATCHES_SQL,
    search.search_ranked: search.RANKED_MATCHES_SQL,
    search.search_phrase: search.PHRASE_MATCHES_SQL,
    exports.read_customer_tbl: exports.CUSTOMER_RECORDS_SQL,
    exports.read_orders_tbl: exports.ORDER_RECORDS_SQL,
    exports.read_vectors: exports.COORDINATES_SQL,
    exports.rejected_lines: exports.REJECTED_LINES_SQL,
    exports.export_validation_report: exports.VALIDATION_COUNTS_SQL,
    exports.customer_upsert: exports.CURRENT_CUSTOMERS_SQL,
    exports.orders_upsert: exports.CURRENT_ORDERS_SQL,
    balances.nation_balance_job: balances.NATION_BALANCES_SQL,
    balances.balance_result_table: balances.PUBLISHED_BALANCES_SQL,
    balances.result_tables_restore: balances.RESTORED_RESULTS_SQL,
    balances.balance_by_region: balances.REGION_BALANCES_SQL,
    balances.balance_reconcile: balances.RECONCILED_BALANCES_SQL,
    orders.top_orders_job: orders.TOP_ORDERS_SQL,
    orders.export_top_orders_legacy: orders.LEGACY_TOP_ORDER_LINES_SQL,
    orders.group_max: orders.HIGHEST_SHIP_PRIORITIES_SQL,
    orders.secondary_sort: orders.ORDER_PLACES_SQL,
    orders.top_orders_by_nation: orders.TOP_ORDERS_BY_NATION_SQL,
    tables.group_sum: tables.BALANCE_SUMS_SQL,
    tables.top_per_group: tables.LARGEST_LINE_ITEMS_SQL,
    tables.write_sorted_text: tables.SORTED_CUSTOMER_LINES_SQL,
    clustering.kmeans_assign: clustering.NEAREST_CENTERS_SQL,
    clustering.kmeans_update: clustering.UPDATED_CENTERS_SQL,
    streams.stream_word_count: words.WORD_COUNT_SQL,
    streams.stream_inverted_index: streams.TERM_AVERAGES_SQL,
    streams.stream_index_changes: streams.LATEST_POSTINGS_SQL,
    streams.stream_keywords: streams.CHANGE_KEYWORDS_SQL,
    streams.stream_nation_balance: streams.CURRENT_BALANCES_SQL,
    streams.stream_top_orders: streams.LEADING_ORDERS_SQL,
    streams.stream_daily_ship_priority: streams.DAILY_ORDERS_SQL,
    streams.stream_cluster_traffic: streams.DAILY_TRAFFIC_SQL,
}

pytestmark = pytest.mark.parametrize(
    "query", EQUIVALENT_SQL, ids=lambda query: query.__name__
)


def test_matches_sql_on_generated_tables(spark, query):
    tables_dir = get_shared_tables_dir("sf0.001")
    assert_matches_sql(query(spark, tables_dir), EQUIVALENT_SQL[query], tables_dir)


@pytest.mark.usefixtures("little_memory", "many_partitions")
def test_large_data_plans_match_sql_on_edge_case_tables(spark, awkward_tables, query):
    overrides = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with settings(spark, overrides):
        assert_matches_sql(
            query(spark, awkward_tables), EQUIVALENT_SQL[query], awkward_tables
        )
