"""Format preference pairs for training as a shared prompt and two completions with loss masks.

Common prefix detection and rendering use column expressions. Only tokenization runs in Python, and
the shared prompt is tokenized once per pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import lengths_to_offsets, slice_by_text_bytes
from tallymill.llm.columns import nest_columns, unnest_columns
from tallymill.llm.tokenizer import TEXT_BYTES_PER_BATCH, Encoder, SharedTokenizer

TURNS_TYPE = "array<struct<role: string, text: string>>"
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as: start token, role, newline, text, end token, newline.

    The special tokens use the first two ids after the tokenizer's vocabulary, so input text cannot
    produce them. The loss mask covers the text and end token of each ``trained_role`` turn.
    """

    start_mark: str = "<|im_start|>"
    end_mark: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column | str) -> Column:
        """Render an array of turns as a single string."""
        start, newline, end = map(F.lit, (self.start_mark, "\n", f"{self.end_mark}\n"))
        texts = F.transform(
            turns, lambda turn: F.concat(start, turn.role, newline, turn.text, end)
        )
        return F.array_join(texts, "")


def assemble_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` into ``(conv_id, turns)``, ordered by ``turn``.

    Exact duplicates are removed. Distinct rows with the same turn number are all kept, ordered by
    role and text, and null turn numbers sort last. Rows with a null ``conv_id`` are dropped. Other
    columns are ignored. Each conversation becomes one training example, so it must fit in one row.
    """
    sortable_turn = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "role", "text"
    )
    sorted_turns = F.sort_array(F.collect_set(sortable_turn))
    conversations = turns.filter(F.isnotnull("conv_id")).groupBy("conv_id")
    return conversations.agg(_normalize_turns(sorted_turns).alias("turns"))


def format_preferences(
    pairs: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Split each preference pair into a shared prompt and two completions, and tokenize them.

    The input columns ``chosen`` and ``rejected`` must have type `TURNS_TYPE`. Output columns:

    - ``n_prompt_turns``, ``prompt`` and ``prompt_ids``: the leading turns with equal role and text
    - ``chosen``, ``chosen_ids`` and ``chosen_mask``: the completion, its token ids and its loss mask
    - the same three columns for ``rejected``
    - ``status``: ``ok``, or why the pair is unusable for training: ``identical``, ``no_prompt``, or
      ``no_answer`` if a completion does not start with a ``trained_role`` turn

    Returns one row per input row, including duplicates, without truncation. Null conversations,
    turns, roles and texts are treated as empty. Other columns are preserved unless their names
    conflict with an output column. Empty input returns an empty result.
    """
    df = nest_columns(pairs, **{side: _normalize_turns(F.col(side)) for side in SIDES})
    turn_matches = F.zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )
    df = df.withColumn("n_prompt_turns", prefix_length).withColumns(
        {
            "prompt": F.slice("chosen", 1, "n_prompt_turns"),
            **{
                side: F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))
                for side in SIDES
            },
        }
    )

    def encode(conversations: pa.Array) -> pa.Array:
        return _encode_conversations(tokenizer.encoder(), template, conversations)

    encode_udf = F.arrow_udf(encode, "ids array<int>, mask array<boolean>")
    output_columns = {
        "status": _classify_pair(template),
        "n_prompt_turns": "n_prompt_turns",
    }
    for part in ("prompt", *SIDES):
        df = df.withColumn(f"{part}_tokens", encode_udf(part))
        output_columns |= {
            part: template.render(part),
            f"{part}_ids": f"{part}_tokens.ids",
        }
        if part in SIDES:
            output_columns[f"{part}_mask"] = f"{part}_tokens.mask"
    return unnest_columns(df, **output_columns)


def _normalize_turns(turns: Column) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role, text = (
            F.coalesce(turn[name], F.lit("")).alias(name) for name in ("role", "text")
        )
        return F.struct(role, text)

    return F.coalesce(F.transform(turns, fill_nulls), F.array().cast(TURNS_TYPE))


def _classify_pair(template: ChatTemplate) -> Column:
    chosen_has_answer, rejected_has_answer = (
        F.get(side, 0).role.eqNullSafe(template.trained_role) for side in SIDES
    )
    return (
        F.when(F.size("chosen") + F.size("rejected") == 0, "identical")
        .when(F.col("n_prompt_turns") == 0, "no_prompt")
        .when(chosen_has_answer & rejected_has_answer, "ok")
        .otherwise("no_answer")
    )


def _encode_conversations(
    encoder: Encoder, template: ChatTemplate, conversations: pa.ListArray
) -> pa.Array:
    """Tokenize each role and text separately so that no token crosses a loss mask boundary."""
    turns = pa.RecordBatch.from_struct_array(conversations.flatten())
    n_turns = len(turns)
    start_id = encoder.tokenizer.get_vocab_size()
    text_ids = (
        encoder.encode(batch["text"])
        for batch in slice_by_text_bytes([turns], TEXT_BYTES_PER_BATCH)
    )
    special_ids = pa.array([[start_id], [start_id + 1]], pa.list_(pa.int32()))
    newline_ids = encoder.encode(pa.array(["\n"]))
    segments = pa.concat_arrays(
        [special_ids, newline_ids, encoder.encode(turns["role"]), *text_ids]
    )

    start_idx = 0
    end_idx = 1
    newline_idx = 2
    role_idx = 3 + np.arange(n_turns)
    turn_layout = np.broadcast_arrays(
        start_idx, role_idx, newline_idx, role_idx + n_turns, end_idx, newline_idx
    )
    ordered_segments = segments.take(np.column_stack(turn_layout).ravel())
    is_trained_role = pc.equal(turns["role"], template.trained_role).to_numpy(
        zero_copy_only=False
    )
    segment_mask = np.outer(
        is_trained_role, [False, False, False, True, True, False]
    ).ravel()
    loss_mask = np.repeat(segment_mask, ordered_segments.value_lengths().to_numpy())

    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    token_offsets = ordered_segments.offsets.take(len(turn_layout) * turn_offsets)
    arrays = [
        pa.ListArray.from_arrays(token_offsets, values)
        for values in (ordered_segments.values, loss_mask)
    ]
    return pa.StructArray.from_arrays(arrays, ["ids", "mask"])
