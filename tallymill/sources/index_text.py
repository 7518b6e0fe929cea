"""The inverted index as text: ``term TAB 1.50,a.txt:1;b.txt:2;``.

After the tab come the term's average frequency and its count in each document. A term holds no tab
or comma and a document name no tab or colon, so the format needs no escaping.

The readers refuse a folder without ``_SUCCESS``, unless told that it is complete but ``unmarked``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import fields
from tallymill.operators.index import render_posting_lists
from tallymill.operators.sizing import KeySample
from tallymill.sources import files
from tallymill.sources.text import TAB, read_lines, write_sorted_lines

_ENTRY_PREFIX_PATTERN = rf"[^\t]*+\t({fields.NUMBER_PATTERN})"
_POSTING_PATTERN = r"([^:\t]++:[0-9]{1,18}+);"


def write_index_text(
    postings: DataFrame, path: str, sample: KeySample | None = None
) -> None:
    """Write ``(term, doc, tf)`` as one line per term, sorted by term in byte order.

    If a ``sample`` of the terms is provided, stored postings are scanned only once.
    """
    posting = F.concat("doc", F.lit(":"), "tf", F.lit(";"))
    avg_freq = F.col("avg_freq").cast("decimal(20,2)")
    line = F.concat("term", F.lit(TAB), avg_freq, F.lit(","), "postings")
    posting_lists_df = render_posting_lists(postings, posting, sample)
    write_sorted_lines(
        posting_lists_df, path, line, ["term"], in_ranges=sample is not None
    )


def _read_validated_entries(
    spark: SparkSession, path: str, is_valid: Column, unmarked: bool
) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No index at {path}")
    if not unmarked and not files.is_write_complete(spark, path):
        raise FileNotFoundError(
            f"The index at {path} is only half written: it lacks _SUCCESS"
        )
    parse_error = fields.raise_parse_error("Malformed index line", F.col("line"))
    return (
        read_lines(spark, path)
        .filter(F.when(is_valid, True).otherwise(parse_error))
        .select(
            F.substring_index("line", TAB, 1).alias("term"),
            F.regexp_extract("line", rf"\A{_ENTRY_PREFIX_PATTERN}", 1)
            .try_cast("double")
            .alias("avg_freq"),
            F.substring_index("line", TAB, -1).alias("entry"),
        )
    )


def read_index_averages(
    spark: SparkSession, path: str, unmarked: bool = False
) -> DataFrame:
    """Read ``(term, avg_freq)`` from a saved index, failing on lines without a numeric average."""
    entries_df = _read_validated_entries(
        spark,
        path,
        F.col("line").rlike(rf"\A{_ENTRY_PREFIX_PATTERN}(?:,|\z)"),
        unmarked,
    )
    return entries_df.select("term", "avg_freq")


def read_index_postings(
    spark: SparkSession, path: str, unmarked: bool = False
) -> DataFrame:
    """Read ``(term, doc, tf, avg_freq)`` from a saved index, failing on malformed lines."""
    is_valid = fields.has_format(
        F.col("line"), f"{_ENTRY_PREFIX_PATTERN},(?:{_POSTING_PATTERN})++"
    )
    postings_text = F.substr("entry", F.instr("entry", ",") + 1)
    return (
        _read_validated_entries(spark, path, is_valid, unmarked)
        .withColumn(
            "posting",
            F.explode(F.regexp_extract_all(postings_text, F.lit(_POSTING_PATTERN), 1)),
        )
        .select(
            "term",
            F.substring_index("posting", ":", 1).alias("doc"),
            F.substring_index("posting", ":", -1).cast("bigint").alias("tf"),
            "avg_freq",
        )
    )
