"""DuckDB SQL equivalents of the parsing and formatting functions.

Each package has a ``duckdb_sql`` module with reference queries for its jobs, written for clarity
rather than scale. The tests compare job output against those queries, which are built from the
fragments defined here.
"""


def normalised(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {data_type}) END"


def parse_amount(text: str) -> str:
    return _cast_if_matches(text, r"-?\d{1,16}(\.\d\d?)?", "DECIMAL(18,2)")


def parse_quantity(text: str) -> str:
    return _cast_if_matches(text, r"-?\d{1,9}", "INTEGER")


def parse_phone_number(text: str) -> str:
    return _cast_if_matches(text, r"[-+]?\d+", "BIGINT")


def day(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return rf"""CASE WHEN contains({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d\d\d')
          THEN try_strptime({trimmed}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({trimmed}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({trimmed} AS DATE) END"""


def round_to_cents(number: str, digits: int = 18) -> str:
    return f"try_cast(round(try_cast({number}::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL({digits},2))"


def format_amount(amount: str) -> str:
    return rf"regexp_replace({amount}::VARCHAR, '\.00$|0$', '')"


def sum_amounts(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38,2)"
