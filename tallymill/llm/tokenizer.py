"""Tokenize text in Spark tasks using a Hugging Face ``tokenizers`` file.

In most tokenizers, no token spans the start of whitespace or sentence punctuation. For these, text
is split at those boundaries and each distinct piece is encoded once per worker and cached, which
produces the same IDs several times faster. Other tokenizers fall back to encoding whole texts.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    slice_by_text_bytes,
)

TEXT_BYTES_PER_BATCH = 8 << 20

_MAX_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 20_000

# Synthetic text covering every split rule, used to check that splitting does not change the IDs.
_PROBE_TEXT = "It's a test.\n\nAn end.  Of,\tthe  3.5% \r\n (é, e\u0301)! etc.'s a;b: x?! no...\u00a0 \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text arrays as lists of token IDs, without adding special tokens."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)])
        self.by_piece = self._encode_pieces(probes) == self._encode_whole(probes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for null."""
        texts = texts.fill_null("")
        return (
            self._encode_pieces(texts) if self.by_piece else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.int32)], []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            strings = (
                texts.slice(start, _PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.int32)
            )
            lengths += map(len, encodings)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.concatenate(ids)
        )

    def _encode_pieces(self, texts: pa.Array) -> pa.ListArray:
        content, offsets = get_string_buffers(texts)
        split_offsets = _find_split_offsets(content, offsets)
        pieces = pc.dictionary_encode(build_binary_array(content, split_offsets))
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)]
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct pieces, caching new ones until the cache is full."""
        matches = pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        indices = np.full(len(pieces), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._pieces) + np.arange(len(misses))
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_whole(misses.cast(pa.string()))]
        )
        if self._pieces.nbytes + self._piece_ids.nbytes < _MAX_CACHE_BYTES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, misses]),
                piece_ids,
            )
        return piece_ids.take(indices)


def _find_split_offsets(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace runs and punctuation after A-Z or a-z."""
    is_split = np.zeros(len(content) + 1, bool)
    is_split[offsets] = True

    candidates = np.flatnonzero(content[1:] <= ord("?")) + 1
    current = content[candidates]
    previous = content[candidates - 1]
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    after_utf8_space = content.take(candidates - 2, mode="clip") == 0xC2
    after_utf8_space |= _build_byte_mask(b"\xe1\xe2\xe3")[
        content.take(candidates - 3, mode="clip")
    ]
    starts_space = (
        _build_byte_mask(b" \t\n\r")[current]
        & (previous > ord(" "))
        & ~after_utf8_space
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_split[
        candidates[starts_space | _build_byte_mask(b".,;:!?")[current] & after_letter]
    ] = True
    return np.flatnonzero(is_split)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.bincount(list(byte_values), minlength=256) > 0


class SharedTokenizer:
    """Broadcasts a tokenizer file from the driver so executors do not need a local copy.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, special_as_text: bool = False):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast(
            {"arguments": (tokenizer_json, special_as_text)}
        )

    def encoder(self) -> Encoder:
        """Return this worker process's encoder, whose cache is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(*state["arguments"])
        return state["encoder"]

    def count_tokens(self, text: Column | str) -> Column:
        """Return the token count of each text, or 0 for null."""

        def count(texts: pa.Array) -> pa.Array:
            slices = slice_by_text_bytes(
                [pa.record_batch({"text": texts})], TEXT_BYTES_PER_BATCH
            )
            counts = [
                self.encoder().encode(batch["text"]).value_lengths() for batch in slices
            ]
            return pa.chunked_array(counts, pa.int32()).combine_chunks()

        return F.arrow_udf(count, "int")(text)
