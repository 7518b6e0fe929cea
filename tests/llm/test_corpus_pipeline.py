"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

from collections import Counter

import corpus_pipeline
from tallymill.sources.parquet import write_table
from tests.llm.support import create_docs_df, generate_prose
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, row int, copy int, size int"

CLEAN_DOCS = [
    (seed, generate_prose(seed), "en", "big" if seed > 2 else "small")
    for seed in range(40)
]
CLEAN_DOCS += [
    (None, generate_prose(50), None, None),
    (51, generate_prose(51, 20_000), "en", "big"),
]
DUPLICATE_DOCS = [
    (60, generate_prose(5), "en", "small"),
    (61, f"{generate_prose(6)} more", "en", "big"),
    CLEAN_DOCS[7],
]
LOW_QUALITY_DOCS = [
    (70, None, None, None),
    (71, "", "en", "big"),
    (72, generate_prose(72).upper(), "en", "small"),
]


def count_ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (*row, 1, 2, None) for row in CLEAN_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS
    ]
    docs = write_table(
        create_docs_df(spark, rows, DOCUMENTS_SCHEMA), f"{tmp_path}/documents.parquet"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        stage_outputs.append(docs.collect())
    filtered, deduplicated, mixed, packed = stage_outputs

    assert count_ids(filtered) == count_ids(CLEAN_DOCS + DUPLICATE_DOCS)
    assert_same_rows(deduplicated, rows[: len(CLEAN_DOCS)])
    assert set(mixed) <= set(deduplicated)
    assert [count_ids(mixed)[doc_id] for doc_id in (0, 1, 2, None)] == [3, 3, 3, 3]
    assert count_ids(
        segment for segment in packed if segment.doc_offset == 0
    ) == count_ids(mixed)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), packed)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_docs_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
