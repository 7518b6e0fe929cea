"""Tests for behavior shared by all named queries."""

import re

import pytest

from tallymill.cli import main
from tallymill.plans.lookup import get_named_queries
from tallymill.plans.tables import BALANCE_SUMS_SQL
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, get_physical_plan

# Most queries return no rows for empty input. These still report jobs, sources, totals or centers.
EMPTY_INPUT_ROW_COUNTS = {
    "text_jobs_restart": 3,
    "export_validation_report": 3,
    "balance_by_region": 1,
    "read_vectors": 16,
    "kmeans_update": 16,
    "kmeans_job": 16,
    "kmeans_resume": 16,
    "kmeans_sampled": 16,
    "stream_kmeans": 16,
    "kmeans_trace": 1,
    "kmeans_k_sweep": 4,
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    one_center = {"center_lines": [(1, "0\t" + ",".join(["1"] * 16))]}
    return write_tables(tmp_path_factory.mktemp("empty"), one_center)


@pytest.mark.parametrize("name", get_named_queries())
def test_runs_on_empty_tables_without_leaking_session_state(spark, empty_tables, name):
    rows = get_named_queries()[name](spark, empty_tables).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert not spark.streams.active
    assert spark.sql("SHOW TABLES").isEmpty()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    "name", ["document_profile", "search_phrase", "term_statistics", "tokenize_index"]
)
def test_corpus_is_scanned_and_tokenized_once(spark, awkward_tables, name):
    plan = get_physical_plan(get_named_queries()[name](spark, awkward_tables))
    assert len(re.findall(r"FileScan parquet \[[^]]*line#", plan)) == 1
    assert len(re.findall(r"regexp_extract_all\((text|line)#", plan)) == 1
    assert "Python" not in plan


def test_cli_runs_named_query(spark, awkward_tables, tmp_path):
    main(["query", "group_sum", awkward_tables, "--output", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), BALANCE_SUMS_SQL, awkward_tables
    )
    with pytest.raises(SystemExit, match="choose from"):
        main(["query", "unheard_of", awkward_tables])
