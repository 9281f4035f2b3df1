"""DuckDB SQL equivalents of the ingestion queries, plus SQL fragments shared with other queries."""

from orderloom.functions.fields import MISSING_TOKENS
from orderloom.schemas import (
    CUSTOMERS,
    LINE_FIELDS,
    LINE_MONEY,
    LINE_TYPES,
    ORDER_HEADER,
    PRODUCTS,
)

ORDER_HEADER_SQL = ", ".join(ORDER_HEADER)

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_TIME_PATTERN = r"( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _is_missing_sql(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN {MISSING_TOKENS})"


def _cast_field_sql(name: str) -> str:
    trimmed = _trim_sql(name)
    data_type = LINE_TYPES[name]
    if data_type == "string":
        return name if name == "order_id" else trimmed
    if data_type == "date":
        date_part = f"split_part({trimmed}, ' ', 1)"
        return rf"""CAST(CASE
            WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}{_TIME_PATTERN}') THEN try_strptime({date_part}, '%m/%d/%Y')
            WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d{_TIME_PATTERN}') THEN try_strptime({date_part}, '%Y-%m-%d')
            END AS DATE)"""
    decimal_expr = rf"""(CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  THEN TRY_CAST({trimmed} AS DECIMAL(36,16)) END)"""
    if data_type != LINE_MONEY:
        return f"TRY_CAST(trunc({decimal_expr}) AS {data_type})"
    is_tie_on_even = f"abs({decimal_expr}) % 0.0002 = 0.00005"
    return f"TRY_CAST(CASE WHEN {is_tie_on_even} THEN {decimal_expr} - {decimal_expr} % 0.0001 ELSE round({decimal_expr}, 4) END AS {data_type})"


def build_cleaning_ctes(raw_table: str) -> str:
    """Build the CTEs ``typed``, ``checked`` (all lines, with any error in ``fault``) and ``clean`` (valid lines)."""
    rejection_rules = [
        *((_is_missing_sql(name), "missing_field", name) for name in LINE_FIELDS),
        ("typed_row_id IS NULL", "bad_row_id", "row_id"),
        *(
            (f"typed_{name} IS NULL", "bad_date", name)
            for name in ("order_date", "ship_date")
        ),
        *(
            (f"typed_{name} IS NULL", "bad_number", name)
            for name in ("sales", "quantity", "profit")
        ),
        ("typed_sales <= 0", "sales_not_positive", "sales"),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN ['{reason}', '{name}', {name}]"
        for condition, reason, name in rejection_rules
    )
    column_exprs = {name: f"typed_{name}" for name in LINE_FIELDS}
    column_exprs["discount"] = f"coalesce(typed_discount, 0)::{LINE_MONEY}"
    return f"""
    typed AS MATERIALIZED (SELECT *, {", ".join(f"{_cast_field_sql(name)} AS typed_{name}" for name in LINE_FIELDS)} FROM {raw_table}),
    checked AS (SELECT *, CASE {when_clauses} END AS fault FROM typed),
    clean AS (
        SELECT line_no, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())}
        FROM checked WHERE fault IS NULL)"""


CLEAN_LINES_CTES = build_cleaning_ctes("raw_order_lines")

MODEL_CTES = f"""
    customers AS (SELECT DISTINCT ON (customer_id) {", ".join(CUSTOMERS.columns)} FROM clean ORDER BY line_no),
    products AS (SELECT DISTINCT ON (product_id) {", ".join(PRODUCTS.columns)} FROM clean ORDER BY line_no),
    orders AS (
        SELECT order_id, {ORDER_HEADER_SQL}, count(*) AS item_count,
               (sum(sum(sales)) OVER (PARTITION BY order_id))::DECIMAL(24,4) AS sales_total,
               (sum(sum(profit)) OVER (PARTITION BY order_id))::DECIMAL(24,4) AS profit_total
        FROM clean GROUP BY order_id, {ORDER_HEADER_SQL}),
    order_items AS (
        SELECT row_id AS item_id, order_id, product_id, sales AS sales_amount, quantity, discount, profit FROM clean)"""

_HEADER_ALIAS_CASES = " ".join(
    f"WHEN '{name.replace('_', '')}' THEN '{name}'"
    for name in LINE_FIELDS
    if "_" in name
)
_FIELD_EXPRESSIONS = {
    name: f"fields[list_position(names, '{name}')]" for name in LINE_FIELDS
}

SOURCE_FILES_CTES = rf"""
    numbered AS (
        SELECT file_name, line_text, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no
        FROM source_file_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')),
    cut AS (
        SELECT file_name, record_no, [
            CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(
                IF(record_no = 0, ltrim(line_text, chr(65279)), line_text) || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
        ] AS fields FROM numbered),
    headers AS (
        SELECT file_name, [
            CASE n {_HEADER_ALIAS_CASES} ELSE n END FOR n IN [translate(lower({_trim_sql("f")}), ' -/', '___') FOR f IN fields]
        ] AS names FROM cut WHERE record_no = 0),
    verdicts AS (
        SELECT file_name, coalesce(len(names), 0)::INTEGER AS header_fields,
               coalesce(array_to_string(
                   [n FOR n IN {list(LINE_FIELDS)} IF NOT list_contains(coalesce(names, []), n)], ','), '')
                   AS missing_columns,
               count(*) FILTER (record_no > 0) AS records,
               count(*) FILTER (len(fields) < len(names)) AS short_records,
               count(*) FILTER (len(fields) > len(names)) AS long_records,
               missing_columns = '' AND long_records = 0 AS accepted
        FROM (SELECT DISTINCT file_name FROM source_file_lines)
        LEFT JOIN headers USING (file_name) LEFT JOIN cut USING (file_name) GROUP BY file_name, names),
    records AS (
        SELECT file_name, record_no,
               {", ".join(f"IF({_is_missing_sql(expr)}, NULL, {expr}) AS {name}" for name, expr in _FIELD_EXPRESSIONS.items())}
        FROM cut JOIN headers USING (file_name) JOIN verdicts USING (file_name) WHERE accepted AND record_no > 0)"""

LAND_SOURCE_ONCE = r"""
    WITH lines AS (
        SELECT file_name, line_no,
               IF(line_no = min(line_no) OVER (PARTITION BY file_name),
                  regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line
        FROM source_file_lines)
    SELECT file_name, count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count,
           arg_min(line, line_no) AS first_line, arg_max(line, line_no) AS last_line, true AS reused
    FROM lines GROUP BY file_name"""

VALIDATE_SOURCE_FILES = f"WITH {SOURCE_FILES_CTES} SELECT * FROM verdicts"

READ_SOURCE_FILES = f"WITH {SOURCE_FILES_CTES} SELECT * FROM records"

CLEAN_ORDER_LINES = f"WITH {CLEAN_LINES_CTES} SELECT * FROM clean"

REJECTED_ORDER_LINES = f"""
    WITH {CLEAN_LINES_CTES}
    SELECT line_no, fault[1] AS reason, fault[2] AS field_name, fault[3] AS raw_value
    FROM checked WHERE fault IS NOT NULL"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, (SELECT count(*) FROM raw_order_lines) - count(*) AS missing, count(*) AS present,
           count(*) FILTER ({_cast_field_sql(name)} IS NULL) AS malformed, count(*) FILTER ({_trim_sql(name)} != {name}) AS padded,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INTEGER AS max_length
    FROM raw_order_lines WHERE NOT {_is_missing_sql(name)}""" for name in LINE_FIELDS)

_ENTITY_ATTRIBUTES = {
    "order": ORDER_HEADER,
    "customer": CUSTOMERS.attributes,
    "product": PRODUCTS.attributes,
}

ATTRIBUTE_CONFLICTS = f"WITH {CLEAN_LINES_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, id AS entity_id, '{attribute}' AS attribute, count(DISTINCT held) AS distinct_values,
           earliest AS first_value, count(*) FILTER (held != earliest) AS differing_lines
    FROM (SELECT {entity}_id AS id, {attribute}::VARCHAR AS held,
                 first({attribute}::VARCHAR) OVER (PARTITION BY {entity}_id ORDER BY line_no) AS earliest FROM clean)
    GROUP BY id, earliest HAVING distinct_values > 1"""
    for entity, attributes in _ENTITY_ATTRIBUTES.items()
    for attribute in attributes
)

BUILD_DIM_CUSTOMERS = f"WITH {CLEAN_LINES_CTES}, {MODEL_CTES} SELECT * FROM customers"

BUILD_DIM_PRODUCTS = f"WITH {CLEAN_LINES_CTES}, {MODEL_CTES} SELECT * FROM products"

BUILD_FACT_ORDERS = f"WITH {CLEAN_LINES_CTES}, {MODEL_CTES} SELECT * FROM orders"

BUILD_FACT_ORDER_ITEMS = (
    f"WITH {CLEAN_LINES_CTES}, {MODEL_CTES} SELECT * FROM order_items"
)
