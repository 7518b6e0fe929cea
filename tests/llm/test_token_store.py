"""Test that token IDs round-trip through directly addressable codes."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.addressable_codes import AddressableCodeReader, encode
from tallymill.llm.recipe import EOS_TOKEN_ID, TOKENIZER_FILENAME, load_corpus_tokenizer
from tallymill.llm.token_store import TokenStore, write_token_store
from tallymill.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    create_docs_df,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_same_rows, get_shared_tables_dir


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def open_stored_codes(
    encoded: bytes, read_sizes: list[int] | None = None
) -> AddressableCodeReader:
    def read(offset: int, length: int) -> bytes:
        if read_sizes is not None:
            read_sizes.append(length)
        return encoded[offset : offset + length]

    return AddressableCodeReader(read)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=700), st.data()
)
def test_arbitrary_slices_round_trip(values, data):
    reader = open_stored_codes(encode(np.array(values, np.uint32)))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert len(reader) == len(values)
    assert reader.values(start, stop).tolist() == values[start:stop]


def test_random_access_reads_few_bytes_and_small_values_compress():
    values = np.random.default_rng(0).zipf(1.3, 200_000).clip(max=50_000)
    encoded, read_sizes = encode(values), []
    reader = open_stored_codes(encoded, read_sizes)
    assert len(encoded) < len(values)
    for index in [
        0,
        511,
        512,
        199_999,
        *np.flatnonzero(values == 50_000)[-20:].tolist(),
    ]:
        read_sizes.clear()
        assert reader[index] == values[index]
        assert sum(read_sizes) < 600
    with pytest.raises(IndexError):
        reader[len(values)]


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def encoder(request) -> Encoder:
    return Encoder(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


TEXT_FRAGMENTS = [
    *"aZ1 \t\n\r\x0b\x1c.,;:!?'sΣİé́\u0085  　字😀",
    "<|endoftext|>",
    "'ll",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text()
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.by_piece
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_query_checksums_match_reference_tokenizer(spark, ids_of, many_partitions):
    expected, start = [], 0
    for row in sorted(read_table_rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(
        queries.stored_token_ids(spark, get_shared_tables_dir("sf0.01")), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_store_preserves_edge_case_rows_and_supports_random_access(
    spark, ids_of, tmp_path
):
    rows = [
        *(
            (-3, None),
            (0, ""),
            (1, " \n"),
            (2, generate_prose(0, 40_000)),
            *[(4, "twice é 😀")] * 2,
        ),
        *((doc_id, generate_prose(doc_id)) for doc_id in range(10, 60)),
        (None, "no id"),
    ]
    docs_df = create_docs_df(
        spark, [(*row, 1, 2) for row in rows], f"{DOCS_SCHEMA}, start int, origin int"
    )
    path = f"{tmp_path}/a store"
    write_token_store(
        docs_df, path, load_corpus_tokenizer(spark), EOS_TOKEN_ID, segment_bytes=3000
    )

    store = TokenStore(spark, path)
    stored_rows = store.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [(doc_id, ids_of(text)) for doc_id, text in rows]
    tokens = [token for _, text in rows for token in ids_of(text)]
    positions_df = spark.range(-97, len(tokens) + 200, 97).toDF("position")
    assert_same_rows(store.tokens_at(positions_df), list(enumerate(tokens))[::97])
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, path, load_corpus_tokenizer(spark), EOS_TOKEN_ID)


def test_empty_input_writes_empty_store_and_incomplete_store_raises(spark, tmp_path):
    tokenizer = load_corpus_tokenizer(spark)
    store = write_token_store(
        create_docs_df(spark, []), f"{tmp_path}/out", tokenizer, EOS_TOKEN_ID
    )
    assert store.documents().isEmpty()
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
