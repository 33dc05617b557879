"""Parse numbers and dates from staged string columns.

Every parser takes a column name and returns null for invalid values, whether or not the
session runs in ANSI mode. Spark's own casts are too lenient for that: they would round
``1.005`` and accept ``1e3`` or ``2025-01-09 noon``.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

# Patterns that the trimmed value must match in full.
AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
QUANTITY_PATTERN = r"-?[0-9]{1,9}"
PHONE_PATTERN = r"[+-]?[0-9]+"
MONTH_FIRST_DAY_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
ISO_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"trim({column}) RLIKE r'\A{pattern}\z'"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return expr(
        f"IF({_full_match_sql(column, pattern)}, try_cast(trim({column}) AS {data_type}), NULL)"
    )


def parse_amount(column: str) -> Column:
    """Parse an exact decimal amount. Values with more than two decimal places become null, not rounded."""
    return _cast_if_matches(column, AMOUNT_PATTERN, "decimal(18,2)")


def parse_quantity(column: str) -> Column:
    """Parse an integer quantity, which is negative for returned items."""
    return _cast_if_matches(column, QUANTITY_PATTERN, "int")


def parse_phone_number(column: str) -> Column:
    """Parse a phone number as an optionally signed ``bigint``; leading zeros are lost."""
    return _cast_if_matches(column, PHONE_PATTERN, "bigint")


def has_invalid_amount(*columns: str) -> Column:
    """Return true if any of the columns contains an invalid amount. Nulls do not count as invalid."""
    all_valid = " AND ".join(
        _full_match_sql(column, AMOUNT_PATTERN) for column in columns
    )
    return expr(f"({all_valid}) IS FALSE")


def parse_date_sql(column: str) -> str:
    """Return the SQL expression for :func:`day`, for use in view definitions."""
    trimmed = f"trim({column})"
    year_first = f"right({trimmed}, 4) || '-' || replace(substring_index({trimmed}, '/', 2), '/', '-')"
    return (
        f"try_cast(CASE WHEN {_full_match_sql(column, MONTH_FIRST_DAY_PATTERN)} THEN {year_first}"
        f" WHEN {_full_match_sql(column, ISO_DAY_PATTERN)} THEN {trimmed} END AS date)"
    )


def day(column: str) -> Column:
    """Parse a valid ``M/d/yyyy`` or ``yyyy-MM-dd`` date in the years 1 to 9999."""
    return expr(parse_date_sql(column))


def round_to_cents(column: str, digits: int = 18) -> Column:
    """Round a double to two decimal places, half away from zero; null if non-finite or on overflow."""
    return expr(f"try_cast({column} AS decimal({digits},2))")


def format_amount(amount: Column) -> Column:
    """Format a two-decimal amount without trailing fractional zeros, e.g. ``40`` or ``25.9``."""
    return regexp_replace(amount.cast("string"), r"\.?0+$", "")


def sum_amounts(amount: str) -> Column:
    """Sum an amount expression exactly as ``decimal(38,2)``, treating nulls as 0."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(38,2))")


def instant_sql(moment: datetime) -> str:
    """Return the SQL expression for :func:`timestamp_ntz_literal`."""
    if moment.tzinfo is not None:
        raise ValueError(f"load times carry no time zone, got {moment.isoformat()}")
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would convert the value using the system time zone."""
    return expr(instant_sql(moment))
