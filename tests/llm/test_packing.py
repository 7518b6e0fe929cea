"""Test that sequence packing assigns every token exactly once and follows the best-fit rule."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.packing import (
    pack_best_fit,
    pack_documents,
    estimate_transformer_costs,
)
from tallymill.llm.recipe import SEQUENCE_LENGTHS, TOKENIZER_FILENAME
from tallymill.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import create_docs_df, read_table_rows
from tests.support import assert_same_rows, get_shared_tables_dir

COSTS = {16: 20.0, 32: 34.0, 64: 80.0}
DOC_SIZES_SCHEMA = "doc_id bigint, n bigint, copy string"


def assert_valid_packing(
    chunks: list, doc_sizes: list[tuple], seq_lengths: list[int]
) -> None:
    doc_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for chunk in chunks:
        doc_spans[chunk.doc_id, chunk.copy].append((chunk.doc_offset, chunk.n_tokens))
        sequence_spans[chunk.sequence_id, chunk.sequence_length].append(
            (chunk.sequence_offset, chunk.n_tokens)
        )

    def get_contiguous_length(spans: list[tuple]) -> int:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        return end

    packed_sizes = [
        (doc_id, get_contiguous_length(spans))
        for (doc_id, _), spans in doc_spans.items()
    ]
    assert Counter(packed_sizes) == Counter(doc_sizes)
    assert len(chunks) == sum(-(-size // max(seq_lengths)) for _, size in doc_sizes)
    for (_, length), spans in sequence_spans.items():
        assert length == min(
            n for n in seq_lengths if n >= get_contiguous_length(spans)
        )


@given(st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_picks_tightest_sequence_or_opens_lowest_cost_length(sizes):
    sizes.sort(reverse=True)
    free_space = []
    for i, (size, sequence_id) in enumerate(zip(sizes, pack_best_fit(sizes, COSTS)[0])):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[sequence_id] == min(candidates)
        else:
            assert sequence_id == len(free_space)
            cost_per_token = {
                n: COSTS[n] / min(n, sum(sizes[i:])) for n in COSTS if n >= size
            }
            free_space.append(min(cost_per_token, key=cost_per_token.get))
        free_space[sequence_id] -= size


def test_sequence_shrinks_to_smallest_fitting_length():
    assert pack_best_fit([40, 30, 20, 9], COSTS) == (
        [0, 1, 0, 2],
        [0, 0, 40, 0],
        [64, 32, 16],
    )
    assert pack_best_fit([40, 40], {48: 50.0, 64: 60.0})[2] == [48, 48]


def test_query_packs_all_tokens_with_low_padding(spark):
    rows = read_table_rows("documents")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    encodings = tokenizer.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    doc_sizes = [
        (row["doc_id"], len(encoding) + 1) for row, encoding in zip(rows, encodings)
    ]
    chunks = queries.packed_sequences(spark, get_shared_tables_dir("sf0.01")).collect()
    assert_valid_packing(chunks, doc_sizes, SEQUENCE_LENGTHS)
    total_capacity = sum(
        {chunk.sequence_id: chunk.sequence_length for chunk in chunks}.values()
    )
    assert sum(size for _, size in doc_sizes) > 0.995 * total_capacity


def test_sharded_packing_handles_edge_cases_and_ignores_row_order(
    spark, many_partitions
):
    doc_sizes = [
        *((doc_id, 1 + doc_id % 70) for doc_id in range(300)),
        *[(-1, 7)] * 200,
    ]
    doc_sizes += [(None, 5), (None, 5), (None, 3), (-7, 70), (-7, 9)]
    doc_sizes += [(-2, 300_000), (-3, 64), (-4, 128)]
    rows = [(*row, "own") for row in [*doc_sizes, (-5, 0), (-6, None)]]

    def pack_rows(input_rows: list[tuple]) -> list:
        docs_df = create_docs_df(spark, input_rows, DOC_SIZES_SCHEMA)
        return pack_documents(docs_df, F.col("n"), COSTS, shard_pieces=500).collect()

    chunks = pack_rows(rows)
    assert_valid_packing(chunks, doc_sizes, list(COSTS))
    assert_same_rows(pack_rows(rows[::-1]), chunks)


def test_empty_input_returns_no_rows_and_empty_lengths_raise(spark):
    docs_df = create_docs_df(spark, [], DOC_SIZES_SCHEMA)
    assert pack_documents(
        docs_df, F.col("n"), estimate_transformer_costs([8])
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one length"):
        pack_documents(docs_df, F.col("n"), {})
