"""Vault load jobs over the staged batches: backfill, incremental load, restart and rerun."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starvault.functions.values import timestamp_ntz_literal
from starvault.marts.views import FACT_TRANSACTION
from starvault.schemas import HUB_CUSTOMER, SAT_CUSTOMER
from starvault.sources.warehouse import Warehouse, open_tables, create_sandbox
from starvault.staging.batches import get_batch_dates, filter_batches
from starvault.staging.keys import read_keyed_sales
from starvault.vault.changes import (
    summarize_run_changes,
    build_load_log,
    get_vault_rows,
)
from starvault.vault.load import load_vault, merge_batches

log = logging.getLogger(__name__)

RUN_INTERVAL = timedelta(minutes=30)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a load."""


def rerun_batch(
    warehouse: Warehouse, keyed_df: DataFrame, batch_date: datetime, load_time: datetime
) -> None:
    """Reload the batch at ``batch_date`` as a new run at ``load_time``."""
    rerun_df = filter_batches(keyed_df, [batch_date]).withColumn(
        "load_date", timestamp_ntz_literal(load_time)
    )
    load_vault(warehouse, rerun_df, load_dates=[load_time])


def simulate_crash_in_latest_batch(warehouse: Warehouse, keyed_df: DataFrame) -> None:
    """Set up a recovery drill: load the batches, but abort the latest one after writing two tables.

    Raises ``RuntimeError`` if any of the aborted batch is visible to readers afterwards.
    """
    load_dates = get_batch_dates(keyed_df)
    load_vault(warehouse, keyed_df, load_dates=load_dates[:-1])
    committed_snapshot = warehouse.snapshot()
    try:
        with warehouse.transaction() as txn:
            merge_batches(txn, keyed_df, load_dates[-1:], [HUB_CUSTOMER, SAT_CUSTOMER])
            raise _SimulatedCrash
    except _SimulatedCrash:
        log.info("stopped with two of the eight tables written")
    if warehouse.snapshot() != committed_snapshot:
        raise RuntimeError("readers can see a partly loaded batch")


def vault_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty vault, backfill it from all staged batches, and return its sales."""
    warehouse = create_sandbox(spark)
    load_vault(warehouse, read_keyed_sales(open_tables(spark, data_dir)))
    return FACT_TRANSACTION.read(warehouse.snapshot())


def vault_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged batches into the existing vault and return a load log per batch and table."""
    warehouse = create_sandbox(spark, data_dir)
    before = warehouse.snapshot()
    load_dates = load_vault(warehouse, read_keyed_sales(before))
    return build_load_log(before, warehouse.snapshot(), load_dates)


def vault_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: abort a load midway, restart it, and return all vault rows.

    The restarted load receives only the warehouse root path.
    """
    crashed_warehouse = create_sandbox(spark, data_dir)
    simulate_crash_in_latest_batch(
        crashed_warehouse, read_keyed_sales(crashed_warehouse.snapshot())
    )
    restarted_warehouse = Warehouse(spark, crashed_warehouse.root)
    load_vault(restarted_warehouse, read_keyed_sales(restarted_warehouse.snapshot()))
    return get_vault_rows(restarted_warehouse.snapshot())


def vault_rerun_last_batch(
    spark: SparkSession, data_dir: str, delay: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Summarise the vault changes when the next scheduled run reloads the latest export unchanged.

    Only keys with multiple versions in the export change: those versions close each other on every run.
    """
    warehouse = create_sandbox(spark, data_dir)
    keyed_df = read_keyed_sales(warehouse.snapshot())
    load_dates = get_batch_dates(keyed_df)
    load_vault(warehouse, keyed_df, load_dates=load_dates)
    before = warehouse.snapshot()
    latest_load_date = max(load_dates, default=datetime.min)
    rerun_batch(warehouse, keyed_df, latest_load_date, latest_load_date + delay)
    return summarize_run_changes(before, warehouse.snapshot(), latest_load_date + delay)
