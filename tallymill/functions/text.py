"""Word and term tokenizers.

*Words* are used for word count and TF-IDF. They are split on whitespace only, so ``cat,`` is a
distinct word. *Terms* are used for the inverted index and are also split on commas. Both tokenizers
preserve case and never split on non-ASCII characters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column | str], Column]

# Regex character classes for the separators. The range covers U+0009 to U+000D.
WORD_SEPARATORS = r" \t\r\n\f"
TERM_SEPARATORS = r", \t-\r"


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Returns null for null input."""
    return _extract_matches(text, f"[^{WORD_SEPARATORS}]+")


def terms(text: Column | str) -> Column:
    """Split text into non-empty terms, preserving order. Returns null for null input."""
    return _extract_matches(text, f"[^{TERM_SEPARATORS}]+")


def line_terms(line: Column | str) -> Column:
    """Split a line into terms for indexing, including the empty term.

    An empty line yields one empty term, as does a line with separators before its first term.
    A line containing only separators yields no terms.
    """
    empty_term_pattern = rf"\A(?=\z|[{TERM_SEPARATORS}]++(?!\z))"
    return _extract_matches(line, f"[^{TERM_SEPARATORS}]+|{empty_term_pattern}")


def lines(text: Column | str) -> Column:
    """Split text into lines on CRLF, CR or LF. A trailing newline does not add an empty line."""
    return _extract_matches(text, r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)", group=1)


def is_hidden_file(name: Column | str) -> Column:
    """Check for a hidden or marker file name, such as ``_SUCCESS``. These are not documents."""
    return F.left(name, F.lit(1)).isin("_", ".")
