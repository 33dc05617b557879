"""Helpers for building small test inputs. All people, products and stores are fictional."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starvault.schemas import (
    CORRECTED_LINES,
    EXPORT_LINES,
    SALE_COLUMNS,
    STAGED_SALES,
    VAULT_TABLES,
    Table,
)

INPUT_TABLES = (EXPORT_LINES, CORRECTED_LINES, STAGED_SALES, *VAULT_TABLES)
HEADER = ",".join(SALE_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 18, 38)
    },
}


def run(run_number: int) -> datetime:
    """Return the load timestamp of a daily run. Run 9 falls in New York's daylight saving time gap."""
    return datetime(2025, 3, run_number, 2, 30)


def make_sale(**overrides) -> dict:
    """Build a valid staged sale for run 1, with optional column overrides."""
    return {
        "transaction_id": "T1",
        "customer_id": "C1",
        "customer_name": "Ada Quill",
        "email": "ada@post.example",
        "phone": 5550100,
        "product_id": "P1",
        "product_name": "Teapot",
        "category": "Kitchen",
        "price": 20.0,
        "store_id": "S1",
        "store_name": "Harbour Shop",
        "location": "Northport",
        "quantity": "2",
        "transaction_date": "1/9/2025",
        "total_amount": "40.00",
        "cost": "25.00",
        "profit": "15.00",
        "load_date": run(1),
        **overrides,
    }


def record(**overrides) -> str:
    """Format a :func:`make_sale` row as a CSV line. Overrides are inserted verbatim, without quoting."""
    row = make_sale(**overrides)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in SALE_COLUMNS
    )


def make_export_lines(
    file_name: str, load_date: datetime, *records: str, header: str = HEADER
) -> list[dict]:
    """Build the ``export_lines`` rows for one file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "load_date": load_date,
            "line_text": text,
        }
        for line_no, text in enumerate([header, *records], start=1)
    ]


def write_csv(path: Path, *records: str, header: str = HEADER) -> str:
    """Write an export file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in [header, *records]).encode())
    return str(path.parent)


def to_arrow(table: Table, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_table_df(
    spark: SparkSession, table: Table, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def create_df_from_tuples(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples without starting Python workers."""
    table = Table("test", "rows", tuple(schema.split(", ")))
    return create_table_df(
        spark, table, [dict(zip(table.columns, row)) for row in rows]
    )


def write_tables(output_dir: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow(table, rows), output_dir / f"{table.name}.parquet")
    return str(output_dir)
