"""Tests for parsing text, numbers, dates and CSV records. Malformed values are synthetic."""

import csv
import hashlib
import io
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starvault.functions import values
from starvault.functions.records import (
    NULL_TOKENS,
    get_field_value,
    join_record,
    split_record,
)
from starvault.functions.text import digest, normalise_text
from tests.rows import run, create_df_from_tuples


def evaluate(spark, expression, inputs, data_type="string") -> list:
    df = create_df_from_tuples(
        spark, f"position int, value {data_type}", list(enumerate(inputs))
    )
    return (
        df.orderBy("position")
        .select(expression.alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_evaluates_to(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_amount_returns_exact_decimal_or_null(spark, any_ansi_mode):
    valid_cases = {
        "40": 40,
        " -7.5 ": Decimal("-7.5"),
        "007.10": Decimal("7.1"),
        "9" * 16: 10**16 - 1,
    }
    invalid_inputs = [
        "1.005",
        "1e3",
        ".5",
        "5.",
        "+5",
        "1,000",
        "4\n",
        "\t4",
        "٤",
        "9" * 17,
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        values.parse_amount("value"),
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_null_amount_is_not_flagged_as_invalid(spark):
    assert_evaluates_to(
        spark,
        values.has_invalid_amount("value"),
        {"40": False, None: False, "": True, "x": True},
    )


def test_parse_quantity_returns_integer_or_null(spark, any_ansi_mode):
    invalid_cases = dict.fromkeys(["1.0", "+2", "two", "1234567890", "", None])
    assert_evaluates_to(
        spark,
        values.parse_quantity("value"),
        {" 2 ": 2, "-1": -1, "999999999": 999999999, **invalid_cases},
    )


def test_phone_numbers_must_fit_in_bigint(spark, any_ansi_mode):
    cases = {
        "0987": 987,
        "+49": 49,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "555-0100": None,
    }
    assert_evaluates_to(spark, values.parse_phone_number("value"), cases)


def test_date_parsing_accepts_only_valid_us_or_iso_dates(spark, any_ansi_mode):
    valid_cases = {
        "1/9/2025": date(2025, 1, 9),
        " 01/09/2025 ": date(2025, 1, 9),
        "2025-01-09": date(2025, 1, 9),
        "2/29/2024": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "1/1/0001": date.min,
        "12/31/9999": date.max,
    }
    invalid_inputs = [
        "2/29/2023",
        "13/1/2025",
        "0/1/2025",
        "1/9/25",
        "2025-1-9",
        "0000-01-01",
    ]
    invalid_inputs += ["2025-01-09 10:00", "1/9/2025\n", "soon", "", None]
    assert_evaluates_to(
        spark, values.day("value"), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_round_to_cents_rounds_shortest_repr_half_away_from_zero(spark, any_ansi_mode):
    valid_cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        99999999.99: Decimal("99999999.99"),
    }
    invalid_cases = dict.fromkeys([99999999.995, float("inf"), float("nan"), None])
    assert_evaluates_to(
        spark,
        values.round_to_cents("value", digits=10),
        {**valid_cases, **invalid_cases},
        "double",
    )


def test_format_amount_strips_only_trailing_fractional_zeros(spark):
    cases = {
        Decimal("40.00"): "40",
        Decimal("25.90"): "25.9",
        Decimal("0.00"): "0",
        None: None,
    }
    assert_evaluates_to(
        spark, values.format_amount(col("value")), cases, "decimal(18,2)"
    )


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    assert evaluate(spark, values.timestamp_ntz_literal(run(9)), [""]) == [run(9)]
    with pytest.raises(ValueError, match="no time zone"):
        values.timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_normalise_text_preserves_tabs_and_accents(spark):
    assert_evaluates_to(
        spark,
        normalise_text("value"),
        {" ÉVA ": "éva", "A\t": "a\t", "\xa0A": "\xa0a", None: None},
    )


def test_digest_skips_nulls(spark):
    cases = {
        "é": hashlib.md5("éé".encode()).hexdigest(),
        None: hashlib.md5().hexdigest(),
    }
    assert_evaluates_to(spark, digest("value", "value"), cases)


def test_split_record_requires_well_formed_quoting(spark):
    valid_cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"two\nlines", x ': ["two\nlines", " x "],
        '""""': ['"'],
    }
    invalid_cases = dict.fromkeys(
        ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', "a\rb,c", '"a""']
    )
    assert_evaluates_to(spark, split_record("value"), {**valid_cases, **invalid_cases})


def test_large_quoted_field_does_not_cause_stack_overflow(spark):
    assert evaluate(spark, split_record("value"), ['"' + 'a""' * 200_000 + '"']) == [
        ['a"' * 200_000]
    ]


def test_only_exact_null_tokens_are_parsed_as_null(spark):
    cases = {**dict.fromkeys(NULL_TOKENS), " NA": " NA", "na": "na", "Nan": "Nan"}
    assert_evaluates_to(spark, get_field_value("array(value)", 0), cases)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text('a é,"\r\n', max_size=5)] * 3), min_size=20, max_size=40
    )
)
def test_csv_records_round_trip(spark, fields):
    df = create_df_from_tuples(spark, "a string, b string, c string", fields)
    records_df = df.withColumn("record", join_record("a", "b", "c"))
    for row in records_df.withColumn("fields", split_record("record")).collect():
        assert row.fields == [row.a, row.b, row.c]
        assert next(csv.reader(io.StringIO(row.record, newline=""))) == row.fields
