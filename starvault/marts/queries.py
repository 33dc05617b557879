"""Query individual marts from a warehouse or a directory of vault tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starvault.marts import views
from starvault.schemas import Table
from starvault.sources.warehouse import Warehouse, open_tables, create_sandbox
from starvault.vault.current import get_current_sales

log = logging.getLogger(__name__)

MISDATED_SALES = Table(
    "quarantine",
    "misdated_sales",
    (
        "transaction_id string",
        "hk_transaction string",
        "hk_customer string",
        "hk_store string",
        "transaction_date string",
    ),
)


def report_misdated_sales(warehouse: Warehouse) -> int:
    """Quarantine and count the sales excluded from monthly marts because their date cannot be parsed."""
    with warehouse.transaction() as txn:
        misdated = get_current_sales(txn).filter(
            "transaction_date IS NOT NULL AND sale_day IS NULL"
        )
        txn.replace(MISDATED_SALES, misdated)
    count = txn.read(MISDATED_SALES).count()
    if count:
        quarantine_dir = txn.newest_folder(MISDATED_SALES)
        log.warning(
            "%d sales have an unreadable date; they are listed in %s",
            count,
            quarantine_dir,
        )
    return count


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer key with its ID and every active name variant."""
    return views.DIM_CUSTOMER.read(open_tables(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store key with its ID and every active name variant."""
    return views.DIM_STORE.read(open_tables(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product key with its ID and every active name, category and price."""
    return views.DIM_PRODUCT.read(open_tables(spark, data_dir))


def fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active measures and hub keys of every sale, without deduplicating rows."""
    return views.FACT_TRANSACTION.read(open_tables(spark, data_dir))


def fact_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, total spend and first and last transaction date per customer.

    Dates are raw strings compared lexicographically, so ``1/10/2025`` sorts before ``1/9/2025``.
    Use :func:`fact_customer_chrono` for chronological order.
    """
    return views.FACT_CUSTOMER.read(open_tables(spark, data_dir))


def fact_customer_chrono(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer spend with the first and last parsed date and the number of undated sales."""
    return views.FACT_CUSTOMER_CHRONO.read(open_tables(spark, data_dir))


def fact_customer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per store and raw transaction date."""
    return views.FACT_CUSTOMER_STORE.read(open_tables(spark, data_dir))


def fact_product_cost_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, cost and profit of each sale with its active store and product attributes."""
    return views.FACT_PRODUCT_COST_PROFIT.read(open_tables(spark, data_dir))


def track_store_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per month and store name (current or historical), ordered by name and month.

    Sales without a date are grouped under a null month. Sales with an unparseable date are quarantined.
    """
    warehouse = create_sandbox(spark, data_dir)
    report_misdated_sales(warehouse)
    return views.TRACK_STORE_CUSTOMER.read(warehouse.snapshot())


def fact_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its customer, store and product names."""
    return views.FACT_CUSTOMER_BEHAVIOR.read(open_tables(spark, data_dir))
