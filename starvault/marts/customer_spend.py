"""The materialized customer spend mart, refreshed incrementally after vault loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.functions.values import instant_sql
from starvault.marts.views import FACT_CUSTOMER
from starvault.operators.joins import lookup_join, union_by_name, upsert
from starvault.schemas import (
    HUB_CUSTOMER,
    LINK_TRANSACTION,
    SAT_CUSTOMER,
    SAT_TRANSACTION,
    Table,
)
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    get_affected_partitions,
    create_sandbox,
)
from starvault.staging.batches import get_completed_batches
from starvault.staging.keys import read_keyed_sales
from starvault.vault.current import get_current_sales
from starvault.vault.load import load_vault

CUSTOMER_SPEND = Table(
    "mart",
    "customer_spend",
    (
        "hk_customer string",
        "customer_id string",
        "customer_name string",
        "transaction_count bigint",
        "total_spent decimal(38,2)",
        "first_transaction_date string",
        "last_transaction_date string",
    ),
    part="left(md5(hk_customer), 1)",
)
CUSTOMER_SPEND_CHANGES = Table(
    "mart", "customer_spend_changes", (*CUSTOMER_SPEND.fields, "change_type string")
)

_MERGE_KEYS = ["hk_customer", "customer_name"]


def refresh_customer_spend(warehouse: Warehouse) -> None:
    """Refresh ``customer_spend`` from the vault, running a full build on the first call.

    Later calls recompute only customers affected by loads since the last refresh, rewrite only
    their partitions, and write the inserted, updated and deleted rows to ``customer_spend_changes``.
    """
    with warehouse.transaction() as txn:
        loaded_batches = {
            table.name: get_completed_batches(txn, table)
            for table in FACT_CUSTOMER.sources
        }
        txn.assign(CUSTOMER_SPEND_CHANGES, [])
        offsets = txn.properties.get(CUSTOMER_SPEND.name)
        if offsets is None:
            txn.replace(CUSTOMER_SPEND, FACT_CUSTOMER.read(txn))
        else:
            pending_dates = [
                date
                for name, dates in loaded_batches.items()
                for date in dates[offsets[name] :]
            ]
            if pending_dates:
                changed_customers = materialize(
                    _find_changed_customers(txn, min(pending_dates))
                )
                partitions = get_affected_partitions(CUSTOMER_SPEND, changed_customers)
                mart = txn.read_parts(CUSTOMER_SPEND, partitions)
                changes = txn.replace(
                    CUSTOMER_SPEND_CHANGES,
                    _compute_changes(txn, mart, changed_customers),
                )
                txn.replace_parts(
                    CUSTOMER_SPEND, partitions, apply_changes(mart, changes)
                )
        txn.properties[CUSTOMER_SPEND.name] = {
            name: len(dates) for name, dates in loaded_batches.items()
        }


def invalidate_customer_spend(txn: Transaction) -> None:
    """Force a full rebuild on the next refresh. Use when the vault is modified outside a load."""
    txn.properties[CUSTOMER_SPEND.name] = None


def apply_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge inserts, updates and deletes into a copy of the mart. The merge is idempotent."""
    return upsert(mart, changes, _MERGE_KEYS, deleted="change_type = 'delete'")


def _compute_changes(
    vault: Snapshot, mart: DataFrame, changed_customers: DataFrame
) -> DataFrame:
    affected_sales = lookup_join(
        get_current_sales(vault), changed_customers, ["hk_customer"], "left_semi"
    )
    old_spend = mart.join(changed_customers, "hk_customer", "left_semi")
    new_spend = FACT_CUSTOMER.read(vault, affected_sales)

    row_struct = f"struct({', '.join(CUSTOMER_SPEND.columns)})"
    joined = lookup_join(
        new_spend.selectExpr(*_MERGE_KEYS, f"{row_struct} AS new"),
        old_spend.selectExpr(*_MERGE_KEYS, f"{row_struct} AS old"),
        _MERGE_KEYS,
        "full",
    )
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        joined.filter("new IS DISTINCT FROM old")
        .selectExpr("coalesce(new, old) AS row", f"{change_type} AS change_type")
        .select("row.*", "change_type")
    )


def _find_changed_customers(vault: Snapshot, since: datetime) -> DataFrame:
    """Return the keys of customers whose own or sales records were inserted or end-dated since ``since``."""
    is_new = expr(f"load_date >= {instant_sql(since)}")
    is_changed = is_new | expr(f"end_date >= {instant_sql(since)}")
    link = vault.read(LINK_TRANSACTION)
    changed_sales = vault.read(SAT_TRANSACTION).filter(is_changed)
    sources = (
        vault.read(HUB_CUSTOMER).filter(is_new),
        vault.read(SAT_CUSTOMER).filter(is_changed),
        link.filter(is_new),
        link.filter(~is_new).join(changed_sales, "hk_transaction", "left_semi"),
    )
    return union_by_name(df.select("hk_customer") for df in sources).distinct()


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to insert, update or delete in the mart after loading all staged batches."""
    warehouse = create_sandbox(spark, data_dir)
    refresh_customer_spend(warehouse)
    load_vault(warehouse, read_keyed_sales(warehouse.snapshot()), FACT_CUSTOMER.sources)
    refresh_customer_spend(warehouse)
    return warehouse.read(CUSTOMER_SPEND_CHANGES)
