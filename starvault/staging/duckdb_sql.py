"""DuckDB reference queries that the tests compare with the output of the staging jobs."""

from starvault.functions.duckdb_sql import (
    parse_amount,
    round_to_cents,
    day,
    normalised,
    parse_phone_number,
    parse_quantity,
    sum_amounts,
)
from starvault.functions.records import NULL_TOKENS
from starvault.schemas import AMOUNT_COLUMNS, KEYED_SALES, SALE_COLUMNS

_FIELD = r'("([^"]|"")*"|[^",\r\n]*)'

_SPLIT_LINES = rf"""
    SELECT *, CASE WHEN regexp_full_match(record, '{_FIELD}(,{_FIELD})*') THEN
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(',' || record, ',{_FIELD}', 1)] END AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS record FROM export_lines)
"""


def _validated_lines_sql(field_count: int) -> str:
    field_exprs = ", ".join(
        f"CASE WHEN fields[{position}] NOT IN {NULL_TOKENS} THEN fields[{position}] END AS {name}"
        for position, name in enumerate(SALE_COLUMNS, start=1)
    )
    bad_amount = " OR ".join(
        f"{c} IS NOT NULL AND {parse_amount(c)} IS NULL" for c in AMOUNT_COLUMNS
    )
    return f"""
        SELECT *, CASE
            WHEN line_no = 1 OR record = '' THEN 'skipped'
            WHEN fields IS NULL OR len(fields) <> {field_count} THEN 'bad_shape'
            WHEN list_max([length(field) FOR field IN fields]) > 100 THEN 'too_long'
            WHEN phone IS NOT NULL AND {parse_phone_number("phone")} IS NULL THEN 'bad_phone'
            WHEN price IS NOT NULL AND {parse_amount("price")} IS NULL THEN 'bad_price'
            WHEN {bad_amount} THEN 'bad_amount'
            ELSE 'accepted' END AS outcome
        FROM (SELECT *, {field_exprs} FROM ({_SPLIT_LINES}))
    """


def _accepted_sales_sql(field_count: int) -> str:
    amount_exprs = ", ".join(
        f"({parse_amount(name)})::VARCHAR AS {name}" for name in AMOUNT_COLUMNS
    )
    return f"""
        SELECT * REPLACE ({parse_phone_number("phone")} AS phone,
                          ({parse_amount("price")})::VARCHAR::DOUBLE AS price, {amount_exprs})
        FROM (SELECT file_name, line_no, load_date, {", ".join(SALE_COLUMNS)}
              FROM ({_validated_lines_sql(field_count)}) WHERE outcome = 'accepted')
    """


def with_keys_sql(source: str) -> str:
    """Build a query that adds the eight business and hash keys to the table or subquery ``source``."""

    def build_key_exprs(entity: str, *extra_columns: str) -> str:
        hash_inputs = ", ".join(map(normalised, (f"{entity}_id", *extra_columns)))
        return f"md5({normalised(f'{entity}_id')}) AS bk_{entity}, md5(concat({hash_inputs})) AS hk_{entity}"

    return f"""
        SELECT {", ".join(KEYED_SALES.columns)}
        FROM (SELECT *, {build_key_exprs("customer", "customer_name")}, {build_key_exprs("product", "product_name")},
                     {build_key_exprs("store", "store_name")},
                     {build_key_exprs("transaction", "quantity", "transaction_date", *AMOUNT_COLUMNS)}
              FROM {source})
    """


ACCEPTED_SALES = _accepted_sales_sql(17)

SHORT_LAYOUT_SALES = f"""
    SELECT * FROM ({_accepted_sales_sql(15)})
    WHERE file_name IN (SELECT file_name FROM ({_SPLIT_LINES}) WHERE line_no = 1 AND len(fields) = 15)
"""

REJECTED_LINES = f"""
    SELECT file_name, line_no, load_date, outcome AS reason, line_text
    FROM ({_validated_lines_sql(17)}) WHERE outcome NOT IN ('accepted', 'skipped')
"""

FILE_VALIDATION_RESULTS = f"""
    SELECT file_name, max(load_date) AS load_date,
           count(*) FILTER (outcome = 'skipped') AS skipped_lines,
           count(*) FILTER (outcome = 'accepted') AS accepted_lines,
           count(*) FILTER (outcome NOT IN ('accepted', 'skipped')) AS rejected_lines,
           min(line_no) FILTER (outcome NOT IN ('accepted', 'skipped')) AS first_bad_line_no,
           bool_and(outcome IN ('accepted', 'skipped')) AS loadable,
           {sum_amounts(f"CASE WHEN outcome = 'accepted' THEN {parse_amount('total_amount')} END")} AS accepted_total
    FROM ({_validated_lines_sql(17)}) GROUP BY file_name
"""

STRICTLY_STAGED_SALES = f"""
    SELECT * FROM ({ACCEPTED_SALES}) sales ANTI JOIN ({REJECTED_LINES}) USING (file_name, load_date)
    QUALIFY load_date = max(load_date) OVER ()
"""

SALES_WITH_KEYS = with_keys_sql("etl_sale_data")

_CAST_EXPRS = {
    "price": round_to_cents("price"),
    "quantity": parse_quantity("quantity"),
    "transaction_date": day("transaction_date"),
    **{name: parse_amount(name) for name in AMOUNT_COLUMNS},
}
_UNREADABLE = ", ".join(
    f"CASE WHEN {name} IS NOT NULL AND {cast_expr} IS NULL THEN '{name}' END"
    for name, cast_expr in _CAST_EXPRS.items()
)
TYPED_MEASURES = f"""
    SELECT transaction_id, load_date,
           {", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _CAST_EXPRS.items())},
           concat_ws(',', {_UNREADABLE}) AS unreadable
    FROM etl_sale_data
"""

CSV_RECORDS = rf"""
    SELECT load_date, array_to_string(
        [CASE WHEN field IS NULL THEN ''
              WHEN field = '' OR regexp_matches(field, '[",\r\n]')
                THEN '"' || replace(field, '"', '""') || '"'
              ELSE field END
         FOR field IN [{", ".join(f"{name}::VARCHAR" for name in SALE_COLUMNS)}]], ',') AS line_text
    FROM (SELECT * REPLACE ({round_to_cents("price")} AS price) FROM etl_sale_data)
"""
