"""Track how amendments and late-arriving sales changed the warehouse's reported figures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from starvault.functions.values import day, instant_sql, sum_amounts
from starvault.marts.views import FACT_TRANSACTION
from starvault.schemas import LINK_TRANSACTION, SAT_TRANSACTION
from starvault.sources.warehouse import Snapshot, open_tables

DEFAULT_AS_OF = datetime(2024, 7, 1, 2, 0, 8)


def find_amendments(satellite: DataFrame) -> DataFrame:
    """Find transaction IDs with multiple hash keys, and return their totals at the first and last load.

    A list price change alone does not change the hash key, so it is not an amendment.
    """
    # Both orderings break ties within a load by highest total, with nulls last.
    earliest = (
        "min(struct(load_date, total_amount IS NULL, -total_amount, total_amount))"
    )
    latest = "max(struct(load_date, total_amount))"
    return (
        satellite.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            expr("count(DISTINCT hk_transaction) AS version_count"),
            expr("count_if(is_actived) AS active_rows"),
            expr("min(load_date) AS first_load_date"),
            expr("max(load_date) AS last_load_date"),
            expr(f"{earliest}.total_amount AS original_total"),
            expr(f"{latest}.total_amount AS latest_total"),
        )
        .filter("version_count > 1")
        .selectExpr(
            "*", "CAST(latest_total - original_total AS decimal(38,2)) AS total_change"
        )
    )


def transactions_as_of(vault: Snapshot, as_of: datetime) -> DataFrame:
    """Return the transaction fact table as of a timestamp, including loads at exactly that time."""
    as_of_sql = instant_sql(as_of)
    is_loaded = f"load_date <= {as_of_sql}"
    is_open = expr(f"end_date IS NULL OR end_date > {as_of_sql}")
    link, versions = (
        vault.read(table).filter(is_loaded)
        for table in (LINK_TRANSACTION, SAT_TRANSACTION)
    )
    return FACT_TRANSACTION.read(
        vault, versions.filter(is_open).join(link, "hk_transaction")
    )


def compute_restatements(satellite: DataFrame) -> DataFrame:
    """Compute revenue added and withdrawn per sale month and load, with the month's running total."""
    revenue_changes = satellite.select(
        trunc(day("transaction_date"), "MM").alias("sale_month"), "*"
    ).selectExpr(
        "sale_month",
        "stack(2, load_date, total_amount, NULL, end_date, NULL, total_amount)"
        " AS (changed_at, added, withdrawn)",
    )
    cumulative_window = Window.partitionBy("sale_month").orderBy("changed_at")
    return (
        revenue_changes.filter("changed_at IS NOT NULL")
        .groupBy("sale_month", "changed_at")
        .agg(
            sum_amounts("added").alias("added_amount"),
            sum_amounts("withdrawn").alias("withdrawn_amount"),
            sum_amounts("coalesce(added, -withdrawn)").alias("net_change"),
        )
        .withColumn("reported_revenue", F.sum("net_change").over(cumulative_window))
    )


def transaction_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amended sales with their original and latest totals."""
    return find_amendments(open_tables(spark, data_dir).read(SAT_TRANSACTION))


def fact_transaction_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct the transaction fact table as of a past load."""
    return transactions_as_of(open_tables(spark, data_dir), as_of)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each month's reported revenue caused by each load."""
    return compute_restatements(open_tables(spark, data_dir).read(SAT_TRANSACTION))
