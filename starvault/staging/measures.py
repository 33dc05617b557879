"""Typed views of the measures that staging stores as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from starvault.functions.values import parse_amount, round_to_cents, day, parse_quantity
from starvault.schemas import AMOUNT_COLUMNS, STAGED_SALES
from starvault.sources.warehouse import open_tables

MEASURES = ("price", "quantity", "transaction_date", *AMOUNT_COLUMNS)


def with_typed_measures(staged_df: DataFrame) -> DataFrame:
    """Cast the measures to decimal, integer and date types.

    Values that cannot be parsed become null. The added ``unreadable`` column contains a
    comma-separated list of the measures that failed to parse.
    """
    cast_exprs = {
        "price": round_to_cents("price"),
        "quantity": parse_quantity("quantity"),
        "transaction_date": day("transaction_date"),
        **{name: parse_amount(name) for name in AMOUNT_COLUMNS},
    }
    parse_failure_exprs = (
        f"IF(raw.{name} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in MEASURES
    )
    return (
        staged_df.withColumns({**cast_exprs, "raw": struct(*MEASURES)})
        .withColumn(
            "unreadable", expr(f"concat_ws(',', {', '.join(parse_failure_exprs)})")
        )
        .drop("raw")
    )


def type_sale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged sale's typed measures, with a list of those that failed to parse."""
    typed_df = with_typed_measures(open_tables(spark, data_dir).read(STAGED_SALES))
    return typed_df.select("transaction_id", "load_date", *MEASURES, "unreadable")
