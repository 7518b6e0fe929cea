"""Split text into words on ASCII whitespace (space and U+0009 to U+000D).

The same rule is implemented both as a column expression and for Arrow arrays inside tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each ASCII whitespace character with a space. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    for separator in "\t\n\v\f\r":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return text


def split_words(text: Column | str) -> Column:
    """Return the words in order (empty for null). Splitting is twice as fast as regex matching."""
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")


def count_words(text: Column | str) -> Column:
    """Return the word count of each text, or 0 for null."""
    return F.size(split_words(text)).cast("bigint")


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(word_lists.offsets.to_numpy())
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if is_word.all()
        else (words.filter(is_word), text_indices[is_word])
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and each input word's index into them."""
    encoded = pc.dictionary_encode(words)
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes, encoded.indices.to_numpy()
