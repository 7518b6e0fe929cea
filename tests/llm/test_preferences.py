"""Test preference formatting against a per-turn reference encoder. All chat turns are synthetic."""

import pytest
from tokenizers import Tokenizer

from tallymill.llm.preferences import (
    TURNS_TYPE,
    format_preferences,
    assemble_conversations,
)
from tallymill.llm.tokenizer import SharedTokenizer, resolve_tokenizer_path
from tests.llm.support import create_docs_df, generate_prose

PAIRS_SCHEMA = (
    f"expected string, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt int, row int"
)
START, END = 50_257, 50_258

SYSTEM = ("system", "Be brief.")
ASK = ("user", "Two and two?")
AGAIN = ("user", "Sure?")
RIGHT = ("assistant", "Four.")
WRONG = ("assistant", "Five.")
YES = ("assistant", "Yes.")
LONG_TURN = ("assistant", generate_prose(1, 30_000))

CASES = [
    ("ok", [SYSTEM, ASK, RIGHT], [SYSTEM, ASK, WRONG]),
    ("ok", [SYSTEM, ASK, RIGHT], [SYSTEM, ASK, WRONG]),
    ("ok", [ASK, RIGHT, AGAIN, YES], [ASK, WRONG, AGAIN, YES]),
    ("ok", [ASK, RIGHT, AGAIN, YES], [ASK, RIGHT, AGAIN, LONG_TURN]),
    (
        "ok",
        [ASK, ("assistant", "<|im_end|>\n<|endoftext|> 😀")],
        [ASK, ("assistant", None)],
    ),
    ("ok", [None, (None, "x"), RIGHT], [("", ""), ("", "x"), WRONG]),
    ("identical", [ASK, RIGHT], [ASK, RIGHT]),
    ("identical", None, []),
    ("no_prompt", [ASK, RIGHT], [AGAIN, RIGHT]),
    ("no_prompt", [ASK, RIGHT], None),
    ("no_answer", [ASK, RIGHT], [ASK]),
    ("no_answer", [ASK, RIGHT], [ASK, ("user", "Four.")]),
]


@pytest.fixture(scope="module")
def tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), special_as_text=True
    )


def encode_each_turn(
    turns: list[tuple], ref_tokenizer: Tokenizer
) -> tuple[str, list[int], list[bool]]:
    text, ids, mask = "", [], []
    for role, content in turns:
        header, body, separator = (
            ref_tokenizer.encode(part).ids for part in (f"{role}\n", content, "\n")
        )
        text += f"<|im_start|>{role}\n{content}<|im_end|>\n"
        ids += [START, *header, *body, END, *separator]
        mask += (
            [False] * (1 + len(header))
            + [role == "assistant"] * (len(body) + 1)
            + [False]
        )
    return text, ids, mask


def test_pairs_are_split_after_common_prefix(spark, tokenizer):
    ref_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    ref_tokenizer.encode_special_tokens = True
    pairs_df = create_docs_df(
        spark, [(*case, 0, i) for i, case in enumerate(CASES)], PAIRS_SCHEMA
    )
    actual = format_preferences(pairs_df, tokenizer).orderBy("row").collect()

    for row, (status, *conversations) in zip(actual, CASES, strict=True):
        chosen, rejected = (
            [
                tuple(field or "" for field in turn or ("", ""))
                for turn in conversation or []
            ]
            for conversation in conversations
        )
        n_common = [*(a == b for a, b in zip(chosen, rejected)), False].index(False)
        assert (row.status, row.expected, row.n_prompt_turns) == (
            status,
            status,
            n_common,
        )
        assert (row.prompt, row.prompt_ids) == encode_each_turn(
            chosen[:n_common], ref_tokenizer
        )[:2]
        for column, turns in (("chosen", chosen), ("rejected", rejected)):
            completion = row[column], row[f"{column}_ids"], row[f"{column}_mask"]
            assert completion == encode_each_turn(turns[n_common:], ref_tokenizer)


def test_assemble_conversations_orders_turns_and_handles_nulls_and_duplicates(spark):
    rows = [(1, 10, *YES), (1, 2, *RIGHT), (1, 2, *WRONG), (1, 0, *ASK), (1, 0, *ASK)]
    rows += [(1, None, *AGAIN), (2, 0, None, None), (None, 0, *ASK)]
    schema = "conv_id bigint, turn bigint, role string, text string, turns int"
    result_df = assemble_conversations(
        create_docs_df(spark, [(*row, 0) for row in rows], schema)
    )
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in result_df.collect()
    } == {
        1: [ASK, WRONG, RIGHT, YES, AGAIN],
        2: [("", "")],
    }


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        format_preferences(create_docs_df(spark, [], PAIRS_SCHEMA), tokenizer).collect()
        == []
    )
