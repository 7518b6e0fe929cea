"""Store a tokenized corpus in binary files that support random access to individual tokens.

A store is a directory containing ``data/*.dac`` and the Parquet table ``segments``. Each data file
is a sequence of segments, each holding the token IDs for a few megabytes of text:

    8 bytes                 magic number ``TOKDAC01``
    2 int64                 document count and non-null document ID count
    int64 per document      ``doc_id``, omitted if null
    int64 per document      token count
    token data              encoded as directly addressable codes

Each task attempt writes its own file, and only files listed in the table belong to the store.
Spark commits that table, so output from failed or duplicate attempts is never visible to readers.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.addressable_codes import AddressableCodeReader, encode
from tallymill.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from tallymill.llm.tokenizer import TEXT_BYTES_PER_BATCH, SharedTokenizer
from tallymill.operators.joins import join_lookup
from tallymill.operators.ordering import running_total
from tallymill.sources import files
from tallymill.sources.scratch import materialize
from tallymill.sources.task_files import TaskFolder

_MAGIC = b"TOKDAC01"
_HEADER_BYTES = len(_MAGIC) + 16
_SEGMENT_METADATA_SCHEMA = "task bigint, file string, offset bigint, n_tokens bigint"
_TOKENS_PER_TASK = 50_000_000
_PAGE_BITS = 20


class TokenStore:
    """Token store reader. Tasks fetch only the byte ranges they need from the data files."""

    def __init__(self, spark: SparkSession, path: str):
        if not files.is_write_complete(spark, f"{path}/segments"):
            raise FileNotFoundError(f"No finished token store at {path}")
        self.segments = spark.read.parquet(f"{path}/segments")
        self._data = TaskFolder.of(spark, f"{path}/data")

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

        ``ids`` is binary: little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
        """
        n_tokens = self.segments.agg(F.sum("n_tokens")).first()[0] or 0
        cores = self.segments.sparkSession.sparkContext.defaultParallelism
        segments_df = self.segments.repartition(
            max(cores, n_tokens // _TOKENS_PER_TASK), "start"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return segments_df.mapInArrow(partial(_read_documents, self._data), schema)

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return ``(position, token)`` for each input row whose ``position`` is in bounds."""
        position = F.col("position")
        start = F.col("start")
        end = start + F.col("n_tokens") - 1
        pages = F.sequence(
            F.shiftright(start, _PAGE_BITS), F.shiftright(end, _PAGE_BITS)
        )
        query_df = positions_df.select(
            position, F.shiftright(position, _PAGE_BITS).alias("page")
        )
        joined_df = join_lookup(
            query_df.withColumn("page", F.col("page").cast("bigint")),
            self.segments.withColumn("page", F.explode(pages)),
            "page",
        )
        return (
            joined_df.filter(position.between(start, end))
            .sortWithinPartitions(position)
            .mapInArrow(
                partial(_read_tokens, self._data), "position bigint, token bigint"
            )
        )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    segment_bytes: int = TEXT_BYTES_PER_BATCH,
) -> TokenStore:
    """Tokenize ``(doc_id, text)`` into a new directory, appending ``end_id`` to each document.

    Null or empty text is stored as ``end_id`` alone, and long text is never truncated. All rows
    are stored, sorted by ascending ID with nulls last and ties broken by the hash of the text.
    Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    files.require_new_path(spark, path)
    files.make_folder(spark, f"{path}/data")
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    # Duplicate rows can be in any order, so salt the sort with the partition ID to reduce skew.
    sorted_df = (
        docs_df.select(
            F.col("doc_id").cast("bigint"),
            "text",
            F.spark_partition_id().alias("origin"),
        )
        .orderBy(*sort_keys, "origin")
        .drop("origin")
    )
    data = TaskFolder.of(spark, f"{path}/data")
    write_partition = partial(_write_file, data, tokenizer, end_id, segment_bytes)
    metadata_df = materialize(
        sorted_df.mapInArrow(write_partition, _SEGMENT_METADATA_SCHEMA)
    )
    start = F.col("running_n_tokens") - F.col("n_tokens")
    segments_df = running_total(metadata_df, ["task", "offset"], "n_tokens")
    segments_df.select(
        "file", "offset", start.alias("start"), "n_tokens"
    ).write.parquet(f"{path}/segments")
    return TokenStore(spark, path)


def _write_file(
    data: TaskFolder,
    tokenizer: SharedTokenizer,
    end_id: int,
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_by_text_bytes(batches, segment_bytes, max_rows=100_000)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"{partition_id:08d}-{uuid.uuid4().hex}.dac"
    filesystem, directory = data.open()
    segments = []
    with filesystem.open_output_stream(f"{directory}/{filename}") as file:
        for batch in chain([first_slice], slices):
            encoded = tokenizer.encoder().encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            tokens = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            doc_ids = batch["doc_id"].drop_null().to_numpy()
            table = np.concatenate(
                [[len(batch), len(doc_ids)], doc_ids, np.diff(offsets) + 1]
            )
            segments.append(
                {
                    "task": partition_id,
                    "file": filename,
                    "offset": file.tell(),
                    "n_tokens": len(tokens),
                }
            )
            file.write(_MAGIC + table.astype("<i8").tobytes() + encode(tokens))
    yield pa.RecordBatch.from_pylist(segments)


class Segment:
    """Reader for a single segment of an open data file."""

    def __init__(self, file: pa.NativeFile, offset: int):
        header = file.read_at(_HEADER_BYTES, offset)
        if not header.startswith(_MAGIC):
            raise ValueError(f"No segment of tokens starts at byte {offset}")
        self._file = file
        self._table_at = offset + _HEADER_BYTES
        self._n_docs, self._n_ids = np.frombuffer(
            header, "<i8", offset=len(_MAGIC)
        ).tolist()
        self.tokens = AddressableCodeReader(
            self._read, self._table_at + 8 * (self._n_ids + self._n_docs)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the segment's document IDs and per-document token counts."""
        table = np.frombuffer(
            self._read(self._table_at, 8 * (self._n_ids + self._n_docs)), "<i8"
        )
        null_ids = pa.nulls(self._n_docs - self._n_ids, pa.int64())
        return (
            pa.concat_arrays([pa.array(table[: self._n_ids]), null_ids]),
            table[self._n_ids :],
        )

    def _read(self, offset: int, length: int) -> bytes:
        content = self._file.read_at(length, offset)
        if len(content) < length:
            raise EOFError(f"A file of tokens ends before byte {offset + length}")
        return content


def _open_segments(
    data: TaskFolder, batch: pa.RecordBatch
) -> Iterator[tuple[Segment, list[dict]]]:
    """Group consecutive rows by file and offset, and yield each segment with its rows."""
    filesystem, directory = data.open()
    for (filename, offset), rows in groupby(
        batch.to_pylist(), itemgetter("file", "offset")
    ):
        with filesystem.open_input_file(f"{directory}/{filename}") as file:
            yield Segment(file, offset), list(rows)


def _read_documents(
    data: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, [metadata] in _open_segments(data, batch):
            doc_ids, lengths = segment.documents()
            tokens = segment.tokens.values(0, len(segment.tokens)).astype(
                "<u4", copy=False
            )
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": metadata["start"] + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": build_binary_array(tokens, offsets * tokens.itemsize),
                }
            )


def _read_tokens(
    data: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, rows in _open_segments(data, batch):
            positions = [row["position"] for row in rows]
            tokens = [segment.tokens[row["position"] - row["start"]] for row in rows]
            yield pa.record_batch({"position": positions, "token": tokens})
