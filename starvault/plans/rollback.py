"""Point-in-time rollback of all loads since a bad export, using only the vault's own history."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from starvault.functions.values import timestamp_ntz_literal
from starvault.marts.customer_spend import invalidate_customer_spend
from starvault.marts.publish import vault_transaction
from starvault.plans.replay import REPLAYED_LINES, REPLAYED_ROWS
from starvault.schemas import (
    LATE_ROWS,
    REJECTED_LINES,
    RECEIVED_KEYS,
    UNREADABLE_AMOUNTS,
    UNREADABLE_DATES,
    VAULT_TABLES,
    Table,
)
from starvault.session import run_concurrently
from starvault.sources.warehouse import Transaction, Warehouse, create_sandbox
from starvault.staging.batches import reset_batches
from starvault.vault.changes import get_vault_rows
from starvault.vault.layout import write_satellite

log = logging.getLogger(__name__)

ROLLBACK_LOG = Table(
    "state",
    "rollback_log",
    (
        "restore_to timestamp_ntz",
        "table_name string",
        "removed_rows bigint",
        "reopened_rows bigint",
    ),
)
DRILL_RESTORE_POINT = datetime(2024, 11, 1, 2, 0, 14)


def roll_back(warehouse: Warehouse, restore_to: datetime) -> None:
    """Remove the vault rows loaded after ``restore_to`` and reopen those closed after it, in one commit.

    Each row is evaluated on its own timestamps. Rolled-back runs are no longer marked complete and
    are removed from quarantine, so corrected exports can replace them. ``rollback_log`` gets one
    row per affected table. Rolling back again to the same or a later timestamp is a no-op.
    """
    loaded_after, closed_after = (
        col(name) > timestamp_ntz_literal(restore_to)
        for name in ("load_date", "end_date")
    )
    with vault_transaction(warehouse) as change:
        counts_df = (
            get_vault_rows(change)
            .filter(loaded_after | closed_after)
            .groupBy(
                timestamp_ntz_literal(restore_to).alias("restore_to"), "table_name"
            )
            .agg(
                count_if(loaded_after).alias("removed_rows"),
                count_if(~loaded_after).alias("reopened_rows"),
            )
        )
        log_folders = change.write(ROLLBACK_LOG, counts_df)
        counts_by_table = {
            row.table_name: row
            for row in change.read_folders(ROLLBACK_LOG, log_folders).collect()
        }
        if counts_by_table:
            change.attach(ROLLBACK_LOG, log_folders)
            invalidate_customer_spend(change)
        tables = [table for table in VAULT_TABLES if table.name in counts_by_table]
        run_concurrently(
            change.spark,
            [partial(_restore_table, change, table, restore_to) for table in tables],
        )
        _roll_back_run_state(change, restore_to)
    for name, row in counts_by_table.items():
        log.info(
            "%s: removed %d rows and reopened %d",
            name,
            row.removed_rows,
            row.reopened_rows,
        )


def _restore_table(change: Transaction, table: Table, restore_to: datetime) -> None:
    retained_df = change.read(table).filter(
        col("load_date") <= timestamp_ntz_literal(restore_to)
    )
    if "end_date" not in table.columns:
        change.replace(table, retained_df)
        return
    closed_after = col("end_date") > timestamp_ntz_literal(restore_to)
    active_values = {"is_actived": True, "end_date": None}
    validity_cols = {
        name: when(closed_after, value).otherwise(col(name))
        for name, value in active_values.items()
    }
    write_satellite(change, table, retained_df.withColumns(validity_cols))


def _roll_back_run_state(change: Transaction, restore_to: datetime) -> None:
    """Remove quarantine rows and load state of later runs, and re-quarantine rows whose replay is undone."""

    def remove_later_rows(table: Table, timestamp_col: str) -> DataFrame | None:
        df = change.read_or_empty(table)
        is_later = (col(timestamp_col) > timestamp_ntz_literal(restore_to)).eqNullSafe(
            True
        )
        if not change.has(table) or df.filter(is_later).isEmpty():
            return None
        change.replace(table, df.filter(~is_later))
        return df.filter(is_later)

    for replayed_table, quarantine_table in (
        (REPLAYED_LINES, REJECTED_LINES),
        (REPLAYED_ROWS, LATE_ROWS),
    ):
        if (removed_df := remove_later_rows(replayed_table, "replayed_at")) is not None:
            change.append(quarantine_table, removed_df)
    remove_later_rows(RECEIVED_KEYS, "replayed_at")
    for table in (
        REJECTED_LINES,
        LATE_ROWS,
        UNREADABLE_AMOUNTS,
        UNREADABLE_DATES,
        RECEIVED_KEYS,
    ):
        remove_later_rows(table, "load_date")
    for table in VAULT_TABLES:
        reset_batches(change, table, after=restore_to)


def vault_rollback(
    spark: SparkSession, data_dir: str, restore_to: datetime = DRILL_RESTORE_POINT
) -> DataFrame:
    """Run a recovery drill: roll back to ``restore_to`` and return all rows of the eight vault tables."""
    warehouse = create_sandbox(spark, data_dir)
    roll_back(warehouse, restore_to)
    return get_vault_rows(warehouse.snapshot())
