"""Small, skewed tables of edge-case values for testing text jobs.

All data is synthetic, and much of it is intentionally malformed.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WORDS = [
    *"the cat dog Cat cat, a,b bird. - -cat -- null NaN 1.50 x:1; #x 'q'".split(),
    *["é", "e\u0301", "猫", "😀", "\uffff"],
    *[
        '"',
        '""',
        '"open',
        "\\",
        "\\N",
        "\x00a",
        "a\x0bb",
        "a\xa0b",
        "a\x85",
        "\u2028",
        "a\ufeff",
    ],
]
SEPARATORS = [" "] * 8 + ["  ", "\t", ",", " , ", "\x0c", "\x0b"]
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    ",,",
    " , a",
    "a ,",
    "\x0b",
    "a a a",
    "\ufeffmark",
    "the " * 3000,
]
EDGE_CASE_FILE_NAMES = [
    "king_lear.txt",
    "book_2",
    "a b.txt",
    "p+q%41.txt",
    "x, (y);1.txt",
    "é😀.txt",
    "k=v",
]
INTEGERS = [
    "07",
    "+7",
    "-0",
    "-3",
    " 7",
    "7 ",
    "7\u2028",
    "7.0",
    "",
    "x",
    "٧",
    "2147483648",
]
AMOUNTS = [
    "+1.5",
    "-0.00",
    "12.345",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "",
    "10000000",
    "1" * 17,
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-05",
    "0000-01-01",
    "2024-01-05 ",
    "",
    "0999-12-31",
]
NUMBERS = [
    "NaN",
    "Infinity",
    "1e999",
    "",
    "x",
    " 1",
    "1.",
    ".5",
    "0x1p3",
    "1d",
    "+1E-2",
    "-0",
]

_TYPES = {
    "s": pa.string(),
    "i": pa.int32(),
    "l": pa.int64(),
    "d": pa.float64(),
    "b": pa.bool_(),
    "t": pa.timestamp("us"),
    "v": pa.list_(pa.float32()),
}
COLUMNS = {
    "corpus_files": "file_name:s modified_at:t genre:s",
    "corpus_lines": "file_name:s line_no:l line:s",
    "corpus_changes": "change_id:l file_name:s changed_at:t deleted:b body:s",
    "search_requests": "request_id:l request:s",
    "customer_tbl": "line_id:l landed_at:t line:s",
    "orders_tbl": "line_id:l landed_at:t line:s",
    "point_lines": "line_id:l landed_at:t line:s",
    "center_lines": "line_id:l line:s",
    "customer": "c_custkey:l c_name:s c_nationkey:i c_acctbal:d c_mktsegment:s",
    "lineitem": "l_orderkey:l l_partkey:l l_linenumber:i l_quantity:d",
    "nation": "n_nationkey:i n_name:s n_regionkey:i",
    "region": "r_regionkey:i r_name:s",
    "documents": "doc_id:l text:s",
    "embeddings": "vec_id:l embedding:v label:i",
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        schema = pa.schema([(c[:-2], _TYPES[c[-1]]) for c in columns.split()])
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Generate all edge-case tables and write them in random row order."""
    generator = _EdgeCaseGenerator(seed)
    tables = (
        generator.corpus()
        | generator.exports()
        | generator.points()
        | generator.typed()
    )
    for rows in tables.values():
        generator.shuffle(rows)
    return write_tables(output_dir, tables)


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self) -> datetime:
        return datetime(2024, 1, 31, 23, 30) + timedelta(days=61 * self.randrange(7))

    def numbered(self, lines: list) -> list[tuple]:
        return [(3 * i, self.moment(), line) for i, line in enumerate(lines)]

    def line(self) -> str | None:
        words = (
            self.mostly(
                self.choice(WORDS), ["the", "the", f"w{self.randrange(60)}"], 0.6
            )
            for _ in range(self.randint(1, 8))
        )
        return self.mostly(
            "".join(word + self.choice(SEPARATORS) for word in words), EDGE_CASE_LINES
        )

    def body(self) -> str | None:
        line_endings = ["\n", "\r\n", "\r", ""]
        text = "".join(
            (self.line() or "") + self.choice(line_endings) for _ in range(4)
        )
        return self.mostly(text, [None, "", "\n", "\r\n\r", "a\n\n"], 0.3)

    def corpus(self) -> dict[str, list[tuple]]:
        file_names = [*EDGE_CASE_FILE_NAMES, *(f"{i}.txt" for i in range(25))]
        lines_by_file = {
            name: [self.line() for _ in range(self.randint(1, 6))]
            for name in file_names
        }
        lines_by_file |= {f"copy{i}.txt": ["twin words w1 w2"] for i in range(12)}
        lines_by_file |= {
            "big.txt": [self.line() for _ in range(80)],
            "marked.txt": ["\ufeffmark"],
        }
        listed_files = [*lines_by_file, "empty.txt", "_SUCCESS", ".1.txt.crc", "_a=b"]
        lines_by_file["unlisted.txt"] = ["the stray cat"]
        changed_files = [
            *file_names[:12],
            "big.txt",
            "empty.txt",
            "new.txt",
            "new2.txt",
            "_new",
        ]
        changes = [
            (
                change_id,
                self.choice(changed_files),
                self.moment(),
                self.random() < 0.3,
                self.body(),
            )
            for change_id in range(50)
        ]
        requests = [None, "", " , ", "the", "the the", "the -cat", "-cat", "cat -cat"]
        requests += ["- the", "--", "the --cat"]
        requests += [
            "a a",
            "a,b",
            "cat,",
            "unheard the",
            "twin, words",
            "the cat dog",
            '" \\',
        ]
        return {
            "corpus_files": [
                (
                    name,
                    self.moment(),
                    self.choice(["verse", "Verse", "drama", "", None]),
                )
                for name in listed_files
            ],
            "corpus_lines": [
                (name, 1 + 1000 * i, line)
                for name, lines in lines_by_file.items()
                for i, line in enumerate(lines)
            ],
            "corpus_changes": changes + changes[::4],
            "search_requests": list(enumerate(requests)),
            "documents": [(doc_id, self.body()) for doc_id in range(30)],
        }

    def record(self, *fields) -> str | None:
        line = "|".join(map(str, fields))
        truncated = "|".join(line.split("|")[: self.randint(5, 8)])
        edge_cases = [None, "", "|" * 8, line, f"{line}|||", truncated, f"{truncated}|"]
        return self.mostly(f"{line}|", edge_cases, 0.25)

    def exports(self) -> dict[str, list[tuple]]:
        def generate_customer_key():
            return self.mostly(
                self.randrange(30), [1, 1, 1, "01", "x", "", "9" * 19], 0.5
            )

        customers = [
            self.record(
                generate_customer_key(),
                self.choice(WORDS),
                "",
                self.mostly(self.choice([7, 7, 1, 2, 10, 99]), INTEGERS),
                " phone ",
                self.mostly(f"{self.uniform(-999, 9999):.2f}", AMOUNTS),
                "AUTO",
                self.mostly("note", ["", "no|te", "two\nlines"]),
            )
            for _ in range(300)
        ]
        orders = [
            self.record(
                self.mostly(self.randrange(150), ["", "9", "09", "a\tb"], 0.3),
                generate_customer_key(),
                "O",
                self.mostly("1.00", AMOUNTS),
                self.mostly(
                    self.moment().date() - timedelta(days=self.randrange(6)), DATES
                ),
                self.choice(["1-URGENT"] * 4 + ["1-urgent", "5-LOW", "5-LOW ", ""]),
                "Clerk",
                self.mostly(self.choice([7, 7, 7, 0, -4]), INTEGERS),
                self.mostly("note", ["", "no|te"]),
            )
            for _ in range(400)
        ]
        orders.append("1|1|O|1|2024-01-02|5-LOW|Clerk|10")
        orders.append("2|1|O|1|2024-01-02|LAST|Clerk|-2147483648|")
        return {
            "customer_tbl": self.numbered(customers),
            "orders_tbl": self.numbered(orders),
        }

    def points(self) -> dict[str, list[tuple]]:
        def format_line(point_id, values) -> str:
            return f"{point_id}\t{','.join(map(str, values))}"

        centers = [[self.randrange(-40, 40) / 4 for _ in range(16)] for _ in range(19)]
        centers.append([1000.0] * 16)
        lines = [
            format_line(n, (self.gauss(x, 9) for x in self.choice(centers[:6])))
            for n in range(200)
        ]
        lines += [
            format_line(n, ((a + b) / 2 for a, b in zip(*centers[n : n + 2])))
            for n in range(18)
        ]
        lines += [format_line(7, [0] * 16)] * 100
        lines += [format_line(1, [1] * 15 + [last_value]) for last_value in NUMBERS]
        lines += [format_line(point_id, [2] * 16) for point_id in [*INTEGERS, "9" * 19]]
        lines += [
            None,
            "",
            "1",
            "1\t",
            format_line(1, [1] * 15),
            format_line(1, "x" * 17),
            lines[0] + "\t",
        ]
        return {
            "point_lines": self.numbered(lines),
            "center_lines": [
                (40 - cid, format_line(cid, center))
                for cid, center in enumerate(centers)
            ],
        }

    def typed(self) -> dict[str, list[tuple]]:
        invalid_numbers = [None, float("nan"), float("inf")]
        customers = [
            (
                key,
                self.choice([None, "", "a\tb", "a\r\nb", *WORDS]),
                self.choice([None, -1, 2, 10, 10]),
                self.mostly(self.choice([1.005, -2.675, 0.1, 1e9]), invalid_numbers),
                self.choice([None, " AUTO "]),
            )
            for key in range(-5, 100)
        ]
        order_keys = [self.mostly(self.randrange(60), [1], 0.4) for _ in range(200)]
        invalid_vectors = [
            None,
            [],
            [1.0],
            [None, 1.0, 1.0],
            [float("nan")] * 3,
            [1.0, 2.0, 3.0, 4.0],
        ]
        return {
            "customer": [*customers, (100, "only", 3, float("nan"), None)],
            "lineitem": [
                (key, None, 1, self.choice([1.0, 2.0, *invalid_numbers]))
                for key in order_keys
            ],
            "nation": [(1, "ONE", 0), (2, "TWO", 0), (7, "SEVEN", 1), (8, "EIGHT", 2)],
            "region": [(0, "EAST"), (1, "WEST"), (2, "NORTH")],
            "embeddings": [
                (
                    vec_id,
                    self.mostly(
                        [self.gauss() for _ in range(3)],
                        invalid_vectors + [[0.5] * 3] * 4,
                        0.4,
                    ),
                    self.choice([None, 1, 2, 3]),
                )
                for vec_id in range(150)
            ],
        }
