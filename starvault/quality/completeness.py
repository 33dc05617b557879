"""Completeness checks between the vault and the source: arrival lag and sales missing from exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from starvault.operators.joins import lookup_join
from starvault.schemas import LINK_TRANSACTION
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import open_tables
from starvault.staging.keys import read_keyed_sales
from starvault.vault.current import get_dated_sales

# Arrival deadlines: the next semi-monthly export, one month and one quarter.
DEADLINE_DAYS = (16, 31, 92)
# Each export contains a rolling 15-week window of sales.
EXPORT_WINDOW_DAYS = 105


def compute_arrival_lags(
    sales_df: DataFrame, link_df: DataFrame, deadlines: Sequence[int] = DEADLINE_DAYS
) -> DataFrame:
    """Compute days from sale to first load and the share within each deadline, per store and sale month.

    For an amended sale, the lag is measured to its first version rather than the current one.
    """
    first_loads_df = (
        link_df.filter("bk_transaction IS NOT NULL")
        .groupBy("bk_transaction")
        .agg(
            expr("min(load_date) AS first_loaded_at"),
            expr("max(load_date) AS last_loaded_at"),
        )
        .filter("first_loaded_at < last_loaded_at")
    )
    return (
        lookup_join(sales_df, first_loads_df, ["bk_transaction"])
        .selectExpr(
            "*",
            "datediff(date(coalesce(first_loaded_at, loaded_at)), sale_day) AS lag_days",
        )
        .groupBy("hk_store", "sale_month")
        .agg(
            expr("count(*) AS sale_count"),
            expr("avg(lag_days) AS mean_lag_days"),
            expr("max(lag_days) AS max_lag_days"),
            *(
                expr(f"avg(int(lag_days <= {days})) AS share_within_{days}d")
                for days in deadlines
            ),
        )
    )


def find_missing_sales(
    sales_df: DataFrame, keyed_df: DataFrame, window_days: int = EXPORT_WINDOW_DAYS
) -> DataFrame:
    """Return the current sales that are missing from the latest staged batch.

    ``day_covered`` is true if the batch should contain the sale, i.e. the sale is at most
    ``window_days`` older than the batch. ``repeated_share`` is the fraction of that day's sales
    present in the batch, or 0 if the whole day is missing. Sales without an id cannot be matched
    and are excluded.
    """
    latest_load_date = keyed_df.agg(F.max("load_date")).scalar()
    latest_batch_df = keyed_df.filter(col("load_date") == latest_load_date)
    exported_df = (
        latest_batch_df.select("bk_transaction")
        .distinct()
        .withColumn("repeated", lit(True))
    )
    columns = [
        "transaction_id",
        "hk_transaction",
        "hk_store",
        "sale_day",
        "total_amount",
    ]
    sales_with_id_df = sales_df.filter("bk_transaction IS NOT NULL")
    joined_df = materialize(
        lookup_join(sales_with_id_df, exported_df, ["bk_transaction"]).select(
            *columns, "repeated"
        )
    )
    in_export_window = (
        datediff(latest_load_date, "sale_day").between(0, window_days).eqNullSafe(True)
    )
    coverage_df = (
        joined_df.groupBy("sale_day")
        .agg(expr("count(repeated) / count(*) AS repeated_share"))
        .withColumn("day_covered", in_export_window)
    )
    return lookup_join(
        joined_df.filter("repeated IS NULL"), coverage_df, ["sale_day"], "inner"
    ).drop("repeated")


def sale_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each store's sales take to reach the vault, to help decide when to close a month."""
    vault = open_tables(spark, data_dir)
    return compute_arrival_lags(get_dated_sales(vault), vault.read(LINK_TRANSACTION))


def vanished_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales in the marts but not in the latest export. On covered days, these are source deletions."""
    tables = open_tables(spark, data_dir)
    return find_missing_sales(get_dated_sales(tables), read_keyed_sales(tables))
