"""Helpers for comparing a job's result with a DuckDB reference query over the same tables."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def parametrize_sql_pairs(*pairs):
    """Parametrize a test over pairs of a ``query`` function and its reference SQL ``statement``."""
    return pytest.mark.parametrize(
        "query, statement", pairs, ids=[query.__name__ for query, _ in pairs]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with a view for each ``<table>.parquet`` file or folder in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows, including duplicates, sorted by non-float values first to tolerate rounding errors."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            (math.isnan(value), value) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _alike(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _get_column_types(table: pa.Table) -> list[pa.DataType]:
    """Return the column types, ignoring engine-specific names and nullability of list elements."""
    return [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written by its plan."""

    def sum_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_bytes(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_bytes(df._jdf.queryExecution().executedPlan())


def assert_results_equal(result_df: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal schemas and rows, in any row order, with no Cartesian or nested loop joins or Python UDFs."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    actual = result_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert actual.schema.names == expected.schema.names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_alike, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
