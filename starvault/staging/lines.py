"""Validate export lines: each is skipped, accepted as a typed sale, or rejected with a reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, isnotnull, isnull, when

from starvault.functions.records import get_field_value, split_record
from starvault.functions.values import (
    parse_amount,
    has_invalid_amount,
    parse_phone_number,
)
from starvault.schemas import AMOUNT_COLUMNS, EXPORT_LINES, SALE_COLUMNS

FULL_LAYOUT = SALE_COLUMNS
SHORT_LAYOUT = SALE_COLUMNS[: SALE_COLUMNS.index("cost")]
MAX_FIELD_LENGTH = 100

# SQL predicates on the ``outcome`` column added by judge_lines.
SKIPPED = "outcome = 'skipped'"
ACCEPTED = "outcome = 'accepted'"
REJECTED = "outcome NOT IN ('skipped', 'accepted')"


def judge_lines(lines: DataFrame, layout: Sequence[str] = FULL_LAYOUT) -> DataFrame:
    """Parse and validate each line independently, adding ``outcome`` and the 17 sale columns.

    Fields map to ``layout`` by position; missing columns are null. Headers and empty lines are
    ``skipped``. Any other line is ``accepted`` or gets the first rejection reason that applies:
    ``bad_shape``, ``too_long``, ``bad_phone``, ``bad_price``, ``bad_amount``.

    Amounts are normalised to two decimal places, so that ``40`` and ``40.00`` get the same
    transaction key. Dates and quantities are left unchanged.
    """
    parsed_df = _with_fields(lines).withColumns(
        {
            name: get_field_value("fields", position)
            for position, name in enumerate(SALE_COLUMNS)
        }
    )
    cast_exprs = {
        "phone": parse_phone_number("phone"),
        "price": parse_amount("price").cast("double"),
        **{name: parse_amount(name).cast("string") for name in AMOUNT_COLUMNS},
    }
    return (
        parsed_df.withColumn("outcome", _prevent_inlining(_classify_line(len(layout))))
        .withColumns(cast_exprs)
        .drop("fields")
    )


def find_files_with_layout(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Return the ``file_name`` of each file whose header is valid CSV with the layout's field count."""
    headers_df = _with_fields(lines.filter("line_no = 1"))
    return headers_df.filter(f"array_size(fields) = {len(layout)}").select("file_name")


def _with_fields(lines: DataFrame) -> DataFrame:
    record_expr = "IF(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("record", expr(record_expr)).select(
        *EXPORT_LINES.columns, _prevent_inlining(split_record("record")).alias("fields")
    )


def _prevent_inlining(column: Column) -> Column:
    """Wrap an expression, preserving its value, so Spark cannot inline it into downstream filters.

    Inlining repeats the computation and makes the generated code too large for the JVM to compile.
    """
    return explode(array(column))


def _classify_line(field_count: int) -> Column:
    max_length_expr = (
        f"greatest({', '.join(f'length({name})' for name in SALE_COLUMNS)})"
    )
    return (
        when(expr("line_no = 1 OR line_text IN ('', chr(13))"), "skipped")
        .when(expr(f"array_size(fields) IS DISTINCT FROM {field_count}"), "bad_shape")
        .when(expr(f"{max_length_expr} > {MAX_FIELD_LENGTH}"), "too_long")
        .when(isnotnull("phone") & isnull(parse_phone_number("phone")), "bad_phone")
        .when(has_invalid_amount("price"), "bad_price")
        .when(has_invalid_amount(*AMOUNT_COLUMNS), "bad_amount")
        .otherwise("accepted")
    )
