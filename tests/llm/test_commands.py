"""Tests for CLI commands that need inputs besides a table. All data is synthetic."""

from tallymill.cli import main
from tallymill.llm.commands import COMMANDS
from tallymill.llm.token_store import TokenStore
from tallymill.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import create_docs_df
from tests.support import collect_sorted_rows


def test_commands_convert_pages_to_stored_and_packed_tokens(spark, tmp_path):
    def run_command(command: str, *paths: str):
        main([command, *(str(tmp_path / path) for path in paths)], COMMANDS)

    pages = [
        (1, "a", "http://a.test/", "<p>one two"),
        (2, "b", "http://b.test/", "<p>three four"),
    ]
    schema = "doc_id bigint, source string, url string, html string"
    create_docs_df(spark, pages, schema).write.parquet(f"{tmp_path}/pages")
    (tmp_path / "rules").write_text("b.test,/,block\n")
    (tmp_path / "weights").write_text("a,1\n")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")

    run_command("judge-urls", "pages", "rules", "judged")
    run_command("extract-text", "judged", "texts")
    run_command("mix", "texts", "weights", "mixed")
    run_command("tokenize", "mixed", tokenizer_path, "tokens")
    run_command("pack", "mixed", tokenizer_path, "packed")

    mixed = spark.read.parquet(f"{tmp_path}/mixed").select("text", "verdict")
    assert collect_sorted_rows(mixed) == [("one two", "allow")] * 2
    stored = (
        TokenStore(spark, f"{tmp_path}/tokens").documents().select("start", "n_tokens")
    )
    packed = spark.read.parquet(f"{tmp_path}/packed").select(
        "sequence_offset", "n_tokens"
    )
    assert (
        collect_sorted_rows(stored) == collect_sorted_rows(packed) == [(0, 3), (3, 3)]
    )
