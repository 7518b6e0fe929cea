"""Common table expressions (CTEs) shared by the queries' equivalent DuckDB SQL."""

WORD_PATTERN = r"'[^ \t\r\n\f]+'"
TERM_PATTERN = r"'[^, \t-\r]+'"
AVG_FREQ = "((200 * total + df) // (2 * df))::DOUBLE / 100"
IS_DOCUMENT = "file_name[1] NOT IN ('_', '.')"
N_DOCS = f"(SELECT count(*) FROM corpus_files WHERE {IS_DOCUMENT})"

_INTEGER_PATTERN = "[+-]?[0-9]+"
_AMOUNT_PATTERN = r"[+-]?[0-9]{1,16}(\.[0-9][0-9]?)?"
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {sql_type}), NULL)"


def split_lines(text: str) -> str:
    """Build a SQL expression that splits multi-line text into a list of lines."""
    trimmed = rf"regexp_replace({text}, '(\r\n|\r|\n)\z', '')"
    return (
        rf"CASE WHEN {text} <> '' THEN string_split_regex({trimmed}, '\r\n|\r|\n') END"
    )


def split_terms(line: str) -> str:
    """Build a SQL expression that tokenizes a line into terms, including the empty term."""
    has_empty_term = rf"{line} = '' OR regexp_matches({line}, '^[, \t-\r]+[^, \t-\r]')"
    return f"list_concat(if({has_empty_term}, [''], []), regexp_extract_all({line}, {TERM_PATTERN}))"


def build_count_ctes(tokens: str, source: str = "corpus_lines") -> str:
    """Build CTEs ``counts (doc, term, tf)`` and ``totals (term, total, df)`` from token lists."""
    return f"""
    counts AS (
        SELECT doc, term, count(*) AS tf
        FROM (SELECT file_name AS doc, unnest({tokens}) AS term FROM {source}) GROUP BY ALL),
    totals AS (SELECT term, sum(tf)::BIGINT AS total, count(*) AS df FROM counts GROUP BY ALL)"""


def build_scores_cte(n_docs: str = N_DOCS) -> str:
    """Build the ``scores (doc, term, tf, idf, tfidf)`` CTE on top of `build_count_ctes`."""
    return f"""
    scores AS (
        SELECT doc, term, tf, idf, tf * idf AS tfidf
        FROM counts JOIN (SELECT term, log10({n_docs} / (df + 1)) AS idf FROM totals)
        USING (term))"""


def vectors(table: str) -> str:
    """Build a ``(line_id, ..., id, vector)`` subquery that parses a table's valid vector lines."""
    return rf"""(
        SELECT * FROM (
            SELECT *, try_cast(split_part(line, chr(9), 1) AS BIGINT) AS id,
                   try_cast(string_split(split_part(line, chr(9), 2), ',') AS DOUBLE[]) AS vector
            FROM {table}
            WHERE regexp_full_match(line, '{_INTEGER_PATTERN}\t{_NUMBER_PATTERN}(,{_NUMBER_PATTERN}){{15}}'))
        WHERE id IS NOT NULL AND len(list_filter(vector, lambda x: isfinite(x))) = 16)"""


LINE_WORDS = f"regexp_extract_all(line, {WORD_PATTERN})"
LINE_TERMS = f"regexp_extract_all(line, {TERM_PATTERN})"

WORD_COUNTS = build_count_ctes(LINE_WORDS)
TERM_COUNTS = build_count_ctes(LINE_TERMS)
INDEX_COUNTS = build_count_ctes(split_terms("line"))
SCORES = f"{WORD_COUNTS}, {build_scores_cte()}"

LATEST_CHANGES = """
    winners AS (
        SELECT * FROM corpus_changes
        QUALIFY row_number() OVER (
            PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1)"""

CHANGED_LINES = f"""{LATEST_CHANGES},
    changed_lines AS (
        SELECT file_name, line FROM corpus_lines ANTI JOIN winners USING (file_name)
        UNION ALL
        SELECT file_name, unnest({split_lines("body")}) FROM winners WHERE NOT deleted)"""

CUSTOMERS = f"""
    customers AS (
        SELECT * FROM (
            SELECT line_id, landed_at, {_cast_if_matches("f[1]", _INTEGER_PATTERN, "BIGINT")} AS c_custkey,
                   f[2] AS c_name, f[3] AS c_address,
                   {_cast_if_matches("f[4]", _INTEGER_PATTERN, "INTEGER")} AS c_nationkey, f[5] AS c_phone,
                   {_cast_if_matches("f[6]", _AMOUNT_PATTERN, "DECIMAL(18, 2)")} AS c_acctbal,
                   f[7] AS c_mktsegment, f[8] AS c_comment
            FROM (SELECT *, string_split(rtrim(line, '|'), '|') AS f FROM customer_tbl)
            WHERE len(f) = 8)
        WHERE c_nationkey IS NOT NULL AND c_acctbal IS NOT NULL),
    current_customers AS (
        SELECT * FROM customers WHERE c_custkey IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY c_custkey ORDER BY landed_at DESC, line_id DESC) = 1)"""

ORDERS = f"""
    valid_orders AS (
        SELECT * FROM (
            SELECT line_id, landed_at, f[1] AS o_orderkey,
                   {_cast_if_matches("f[2]", _INTEGER_PATTERN, "BIGINT")} AS o_custkey, f[3] AS o_orderstatus,
                   {_cast_if_matches("f[4]", _AMOUNT_PATTERN, "DOUBLE")} AS o_totalprice,
                   if(f[5] LIKE '0000%', NULL, {_cast_if_matches("f[5]", _DATE_PATTERN, "DATE")}) AS o_orderdate,
                   f[6] AS o_orderpriority, f[7] AS o_clerk,
                   {_cast_if_matches("f[8]", _INTEGER_PATTERN, "INTEGER")} AS o_shippriority, f[9] AS o_comment
            FROM (SELECT *, string_split(line, '|') AS f FROM orders_tbl))
        WHERE o_shippriority IS NOT NULL),
    top_orders AS (
        SELECT * FROM valid_orders
        QUALIFY rank() OVER (PARTITION BY o_orderpriority ORDER BY o_shippriority DESC) = 1)"""

ASSIGNED_POINTS = f"""
    assigned AS (
        SELECT p.line_id, p.landed_at, p.id, p.vector, c.id AS cid,
               list_distance(p.vector, c.vector) AS distance
        FROM {vectors("point_lines")} p, {vectors("center_lines")} c
        QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY distance, cid) = 1)"""
