"""Read and write a corpus as a directory with one UTF-8 text file per document."""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import is_hidden_file, lines
from tallymill.operators.joins import join_lookup
from tallymill.sources import files
from tallymill.sources.scratch import materialize
from tallymill.sources.task_files import TaskFolder
from tallymill.sources.text import BYTE_ORDER_MARK

DECOMPRESS_SETTING = "spark.tallymill.decompressCorpus"
LINES_PER_BLOCK = 4096
BYTES_PER_READ = 1 << 20

# File suffixes that Spark's reader skips or automatically decompresses, respectively.
_SKIPPED_FILE_PATTERN = r"\._COPYING_\z"
_COMPRESSED_FILE_PATTERN = (
    r"(?i:\.(?:bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|passthrough|snappy|zst|zstd))\z"
)
_ENTRIES_PER_BATCH = 10_000


class CorpusDirectory:
    """Reader for a directory of documents. A single task lists it once into ``entries``.

    Files are read as plain text regardless of extension unless ``decompress`` is set, which
    defaults to ``spark.tallymill.decompressCorpus``. Spark's text reader is used, except for files
    it would skip or wrongly decompress based on their names; tasks stream those as raw bytes.
    """

    def __init__(self, spark: SparkSession, path: str, decompress: bool | None = None):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"No directory at {path}")
        files.require_readable_names(spark, path)
        if decompress is None:
            decompress = spark.conf.get(DECOMPRESS_SETTING, "false").lower() == "true"
        self._raw_names = (
            _SKIPPED_FILE_PATTERN
            if decompress
            else f"{_SKIPPED_FILE_PATTERN}|{_COMPRESSED_FILE_PATTERN}"
        )
        self._scan = spark.read.text(path)
        self._folder = TaskFolder.of(spark, path)
        entries = spark.range(1, numPartitions=1).mapInArrow(
            partial(_list_entries, self._folder), "doc string, n_bytes bigint"
        )
        self.entries = materialize(entries)

    def _documents(self) -> DataFrame:
        return self.entries.filter(F.isnotnull("n_bytes") & ~is_hidden_file("doc"))

    def listing(self) -> DataFrame:
        """Return ``(doc)`` for every non-hidden file, including empty ones."""
        return self._documents().select("doc")

    def empty_files(self) -> DataFrame:
        """Return ``(doc)`` for every non-hidden, zero-byte file."""
        return self._documents().filter("n_bytes = 0").select("doc")

    def lines(self) -> DataFrame:
        """Return ``(doc, text)`` for each line of every non-hidden file, split on LF, CRLF or CR."""
        name = F.col("_metadata.file_name")
        scanned = self._scan.filter(
            ~is_hidden_file(name) & ~name.rlike(self._raw_names)
        )
        scanned = scanned.select(_decode_file_name(name), "value").toDF("doc", "text")
        raw_files = self.listing().filter(F.col("doc").rlike(self._raw_names))
        if raw_files.isEmpty():
            return scanned
        blocks = raw_files.repartition(
            raw_files.sparkSession.sparkContext.defaultParallelism
        ).mapInArrow(partial(_read_blocks, self._folder), "doc string, block binary")
        return scanned.union(
            blocks.select("doc", F.explode(lines(F.col("block").cast("string"))))
        )


def _decode_file_name(name: Column) -> Column:
    """URL-decode a file name, keeping '+': Spark leaves it as is but url_decode reads a space."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _list_entries(folder: TaskFolder, _: Iterable) -> Iterator[pa.RecordBatch]:
    """Yield the name and size of each directory entry; subdirectories have a null size."""
    fs, path = folder.open()
    for entries in batched(fs.get_file_info(FileSelector(path)), _ENTRIES_PER_BATCH):
        sizes = pa.array([entry.size for entry in entries], pa.int64())
        yield pa.record_batch(
            {"doc": [entry.base_name for entry in entries], "n_bytes": sizes}
        )


def _read_blocks(
    folder: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = folder.open()
    for name in (name for batch in batches for name in batch["doc"].to_pylist()):
        with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
            for index, block in enumerate(_iter_line_aligned_blocks(stream)):
                content = (
                    block if index else block.removeprefix(BYTE_ORDER_MARK.encode())
                )
                yield pa.record_batch({"doc": [name], "block": [content]})


def _iter_line_aligned_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield a file's bytes in blocks that end on line boundaries, never splitting a CRLF."""
    buffer = []
    while chunk := stream.read(BYTES_PER_READ):
        if end := max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1:
            yield b"".join([*buffer, chunk[:end]])
            buffer = []
        buffer.append(chunk[end:])
    yield b"".join(buffer)


def read_corpus(
    spark: SparkSession, path: str, decompress: bool | None = None
) -> DataFrame:
    """Read a directory as one ``(doc, text)`` row per line, or one null text per empty file."""
    directory = CorpusDirectory(spark, path, decompress)
    return directory.lines().unionByName(
        directory.empty_files(), allowMissingColumns=True
    )


def write_corpus(listing: DataFrame, corpus: DataFrame, path: str) -> None:
    """Write ``(doc, line_no, text)`` rows to a new directory, one file per listed document.

    Lines of unlisted documents are dropped and null lines are written as empty lines. Lines are
    sorted and concatenated in bounded blocks across the cluster; the task that writes a file only
    streams those blocks into it, so a whole document never has to fit in memory.
    """
    spark = corpus.sparkSession
    files.require_new_path(spark, path)
    files.make_folder(spark, path)

    terminated_line = F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias(
        "ended"
    )
    listed_lines = join_lookup(corpus, listing.select("doc"), "doc", "left_semi")
    blocks = listed_lines.groupBy(
        "doc", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", terminated_line)))["ended"],
            "",
        ).alias("content")
    )
    (
        blocks.unionByName(listing.select("doc"), allowMissingColumns=True)
        .repartition("doc")
        .sortWithinPartitions("doc", F.asc_nulls_first("block"))
        .mapInArrow(partial(_write_files, TaskFolder.of(spark, path)), "n_files bigint")
        .write.format("noop")
        .mode("append")
        .save()
    )


def _write_files(
    target: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents. Each starts with its listing row, which has a null block."""
    fs, path = target.open()
    rows = (row for batch in batches for row in batch.to_pylist())
    n_files = 0
    for name, blocks in groupby(rows, itemgetter("doc")):
        next(blocks)
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"Not a file name: {name!r}")
        # A retried or speculative task attempt must never leave a partial file at the final path.
        temp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for block in blocks:
                if stream.tell() == 0 and block["content"].startswith(BYTE_ORDER_MARK):
                    stream.write(BYTE_ORDER_MARK.encode())
                stream.write(block["content"].encode())
        fs.move(temp_path, f"{path}/{name}")
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
