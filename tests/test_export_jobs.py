"""Tests for balance, top-order, validation and load jobs on valid and malformed synthetic data."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tallymill.cli import main
from tallymill.jobs.exports import run_sql
from tallymill.jobs.loads import CurrentCustomers, CurrentOrders
from tallymill.sources import exports
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.tables import EXPORT_LINES_SCHEMA
from tests.support import (
    crash_before_commit,
    collect_sorted_rows,
    write_files,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

CUSTOMERS = """\
1|C1|addr|7|ph|100.50|AUTO|note|
2|C2|addr|07|ph|-25.25|AUTO|note
3|C3||10|ph|10000000.00|AUTO|note|||

4|C4|addr|7|ph|999.00|AUTO||
5|C5|addr|7|ph|999.00|AUTO|no|te|
6|C6|addr|x|ph|y|
"""
INVALID_NATION_LINE = "7|C7|addr|x|ph|1.00|AUTO|note|"
ORDERS = """\
1|1|O|1.00|1996-01-02|1-URGENT|Clerk|5|c|
2|1|O|1.00|1996-01-02|1-URGENT|Clerk|5|c|
3|1|O|1.00|1996-01-02|1-URGENT|Clerk|2|c|
4|1|O|1.00|1996-01-02|2-HIGH|Clerk|0|c|
5|1|O|1.00|1996-01-02|3-MEDIUM|Clerk|-1|c|
6|1|O|1.00|1996-01-02|3-MEDIUM|Clerk|-4|c|
7|1|O|1.00|1996-01-02||Clerk|9|c|
8|1|O|1.00|1996-01-02|5-LOW|Clerk|10
9|1|O|1.00|1996-01-02|5-LOW|Clerk|9|c|
"""


def write_export(directory: Path, content: str) -> str:
    return write_files(directory, {"export.tbl": content}) + "/export.tbl"


def test_nation_balance(spark, tmp_path):
    source = write_export(tmp_path / "in", CUSTOMERS + INVALID_NATION_LINE)
    output = str(tmp_path / "out")
    main(["nation-balance", source, output, "--table", "balances"])
    assert read_output_lines(output) == ["7\t75.25", "10\t1.0E7"]
    assert collect_sorted_rows(spark.sql("SELECT * FROM balances")) == [
        ("10", "1.0E7"),
        ("7", "75.25"),
    ]
    spark.sql("DROP TABLE balances")
    assert run_sql(spark, output, "SELECT * FROM balances").count() == 2
    spark.sql("DROP TABLE balances")

    reason_counts = spark.read.parquet(f"{output}/_rejected").groupBy("reason").count()
    assert collect_sorted_rows(reason_counts) == [
        ("bad_number", 1),
        ("blank", 1),
        ("field_count", 3),
    ]
    with pytest.raises(SystemExit, match="already exists"):
        main(["nation-balance", source, output])


@pytest.mark.parametrize(
    ("command", "lines"), [("nation-balance", CUSTOMERS), ("top-orders", ORDERS)]
)
def test_crash_before_writing_rejects_does_not_block_rerun(tmp_path, command, lines):
    args = [command, write_export(tmp_path / "in", lines), f"{tmp_path}/out"]
    with mock.patch(
        "tallymill.jobs.exports.write_table", side_effect=OSError("made-up crash")
    ):
        with pytest.raises(OSError, match="made-up crash"):
            main(args)
    assert not (tmp_path / "out").exists()
    main(args)
    assert {"_SUCCESS", "_rejected"} <= {
        entry.name for entry in (tmp_path / "out").iterdir()
    }


def test_strict_balances_fail_on_bad_numbers_but_not_on_wrong_field_counts(
    spark, tmp_path
):
    bad_field_count_path = write_export(tmp_path / "a", CUSTOMERS)
    assert exports.read_customers(spark, bad_field_count_path, strict=True).count() == 3
    bad_number_path = write_export(tmp_path / "b", CUSTOMERS + INVALID_NATION_LINE)
    with pytest.raises(Exception, match="bad_number"):
        exports.read_customers(spark, bad_number_path, strict=True).count()
    with pytest.raises(Exception, match="bad_number"):
        main(["nation-balance", bad_number_path, str(tmp_path / "out"), "--strict"])
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("many_partitions")
def test_top_orders(spark, tmp_path):
    source = write_export(tmp_path / "in", ORDERS + "1|2|3\n")
    main(["top-orders", source, str(tmp_path / "out")])
    assert read_output_lines(tmp_path / "out") == [
        "7\t\t9",
        "1\t1-URGENT\t5",
        "2\t1-URGENT\t5",
        "4\t2-HIGH\t0",
        "5\t3-MEDIUM\t-1",
        "8\t5-LOW\t10",
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/_rejected")) == [
        ("field_count", "1|2|3")
    ]

    main(["top-orders", source, str(tmp_path / "old"), "--legacy"])
    legacy_lines = ["11-URGENT-5", "21-URGENT-5", "42-HIGH0", "53-MEDIUM1", "85-LOW-10"]
    assert read_output_lines(tmp_path / "old") == legacy_lines


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("", "blank"),
        ("1|2|3|4|5|6|7|", "field_count"),
        ("1|2|3|4|5|6|7||", "bad_number"),
    ],
)
def test_strict_orders_fail_on_any_invalid_line(spark, tmp_path, line, reason):
    source = write_export(tmp_path / "in", f"{line}\n{ORDERS}")
    assert exports.read_orders(spark, source).count() == 9
    with pytest.raises(Exception, match=reason):
        exports.read_orders(spark, source, strict=True).count()


def test_validation_accounts_for_every_line(spark, tmp_path):
    customers = write_export(tmp_path / "c", CUSTOMERS)
    points = write_export(tmp_path / "p", "1\t1,2\n2\t1\n")
    output = str(tmp_path / "out")
    main(
        [
            "validate",
            output,
            "--customers",
            customers,
            "--points",
            points,
            "--dimension",
            "2",
        ]
    )
    report = spark.read.parquet(f"{output}/report")
    assert collect_sorted_rows(report) == [("customers", 7, 3, 4), ("points", 2, 1, 1)]
    assert ("points", "dimension", "2\t1") in collect_sorted_rows(
        spark.read.parquet(f"{output}/lines")
    )


def create_export_lines_df(spark, *lines: tuple[int, int, str]):
    rows = [(line_id, datetime(2024, 6, day), line) for line_id, day, line in lines]
    return create_small_dataframe(spark, rows, EXPORT_LINES_SCHEMA)


def make_order_line(order_key: str, order_date: str) -> str:
    return f"{order_key}|1|O|1.00|{order_date}|2-HIGH|Clerk|0|c|"


def test_upsert_moves_order_between_partitions_without_rewriting_others(
    spark, tmp_path
):
    table = CurrentOrders(spark, str(tmp_path))
    table.load(
        create_export_lines_df(
            spark,
            (1, 5, make_order_line("a", "2024-01-09")),
            (2, 5, make_order_line("b", "2024-02-09")),
        )
    )
    february_files = {
        file for file in table.records().inputFiles() if "2024-02" in file
    }

    second_batch = create_export_lines_df(
        spark,
        (3, 6, make_order_line("a", "soon")),
        (4, 1, make_order_line("b", "2024-03-09")),
        (5, 6, make_order_line("", "")),
    )
    table.load(second_batch)
    stored_files = set(table.records().inputFiles())
    assert february_files < stored_files
    second_batch.write.parquet(f"{tmp_path}/second")
    main(["load-orders", f"{tmp_path}/second", str(tmp_path)])
    assert set(table.records().inputFiles()) == stored_files

    current_orders = table.records().select("o_orderkey", "line_id", "order_month")
    assert collect_sorted_rows(current_orders) == [
        ("a", 3, "unknown"),
        ("b", 2, "2024-02"),
    ]
    assert collect_sorted_rows(table.rejected()) == [
        (5, "bad_key", make_order_line("", ""))
    ]


def test_failed_load_preserves_previous_table_and_can_be_retried(spark, tmp_path):
    def read_customer_names():
        return collect_sorted_rows(
            CurrentCustomers(spark, str(tmp_path)).records().select("c_name")
        )

    create_export_lines_df(spark, (1, 1, "1|Old||7||1|A|n")).write.parquet(
        f"{tmp_path}/first"
    )
    create_export_lines_df(spark, (2, 1, "+01|New||7||1|A|n")).write.parquet(
        f"{tmp_path}/restated"
    )
    main(["load-customers", f"{tmp_path}/first", str(tmp_path)])
    with crash_before_commit("records"), pytest.raises(OSError):
        main(["load-customers", f"{tmp_path}/restated", str(tmp_path)])
    assert read_customer_names() == [("Old",)]
    main(["load-customers", f"{tmp_path}/restated", str(tmp_path)])
    assert read_customer_names() == [("New",)]
