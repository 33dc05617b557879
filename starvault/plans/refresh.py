"""End-to-end warehouse refresh: stage CSV exports, add hash keys, load the vault and publish marts."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starvault.functions.values import instant_sql
from starvault.marts.publish import publish_marts, vault_transaction
from starvault.plans.maintenance import compact_tables
from starvault.schemas import (
    KEYED_SALES,
    REJECTED_LINES,
    RECEIVED_KEYS,
    STAGED_SALES,
    UNREADABLE_AMOUNTS,
    UNREADABLE_DATES,
    VAULT_TABLES,
)
from starvault.session import run_concurrently
from starvault.sources.exports import (
    Delivery,
    find_deliveries,
    read_exports,
    steady_splits,
)
from starvault.sources.warehouse import Snapshot, Transaction, Warehouse
from starvault.staging.keys import store_keyed_sales
from starvault.staging.lines import judge_lines
from starvault.staging.load import stage_lines
from starvault.vault.load import (
    create_tables,
    split_into_passes,
    merge_batches,
    get_latest_load_date,
    pending_batches,
)

log = logging.getLogger(__name__)

_OPEN_RUNS_KEY = "open_runs"


def refresh_warehouse(
    spark: SparkSession,
    input_folder: str,
    warehouse_root: str,
    load_time: datetime | None = None,
    prefix: str | None = None,
    multiline: bool = False,
) -> list[datetime]:
    """Load CSV exports into the warehouse and publish the mart views.

    If ``load_time`` is given, the exports in ``input_folder`` form a single run. Otherwise, each
    ``batch=<stamp>`` subfolder is a run with that timestamp. Returns the runs loaded, excluding
    previously completed runs and :func:`open_runs`. The ``prefix`` for the views' database is
    persisted. With ``multiline``, quoted fields may contain line breaks.
    """
    deliveries = (
        [Delivery(load_time, input_folder)]
        if load_time
        else find_deliveries(spark, input_folder)
    )
    if not deliveries:
        raise FileNotFoundError(
            f"no batch=<stamp> folder under {input_folder}, and no load time given"
        )

    def read_run_lines(run: datetime) -> AbstractContextManager[DataFrame]:
        return read_exports(
            spark,
            [delivery for delivery in deliveries if delivery.load_date == run],
            multiline,
        )

    warehouse = Warehouse(spark, warehouse_root)
    if prefix is not None:
        warehouse.use_prefix(prefix)
    return load_runs(
        warehouse, [delivery.load_date for delivery in deliveries], read_run_lines
    )


def open_runs(snapshot: Snapshot) -> list[datetime]:
    """Return the runs that had no accepted lines.

    These runs only changed the quarantine. A corrected delivery can reuse the same load time until
    a newer run is loaded; after that, their lines can only be replayed.
    """
    return [
        datetime.fromisoformat(timestamp)
        for timestamp in snapshot.properties.get(_OPEN_RUNS_KEY, [])
    ]


def load_runs(
    warehouse: Warehouse,
    load_times: Sequence[datetime],
    lines_of: Callable[[datetime], AbstractContextManager[DataFrame]],
) -> list[datetime]:
    """Stage, hash and merge the export lines of each pending run, oldest first, then publish the marts.

    Each run overwrites both staging tables and is a separate batch, but backlogged runs are staged
    concurrently and share one pass over the vault. Staging, quarantine and the eight vault tables
    are committed atomically: if a step fails, its error is raised and readers still see the
    previous snapshot.
    """
    with warehouse.transaction() as txn:
        create_tables(txn, STAGED_SALES, *VAULT_TABLES)
    superseded_runs = {
        run for run in open_runs(txn) if run <= get_latest_load_date(txn)
    }
    loaded_runs = []
    for runs in split_into_passes(
        pending_batches(txn, [run for run in load_times if run not in superseded_runs])
    ):
        with vault_transaction(warehouse) as txn:
            staging_tasks = [
                partial(_stage_run, txn.draft(), lines_of, run) for run in runs
            ]
            with steady_splits(txn.spark):
                drafts = run_concurrently(txn.spark, staging_tasks)
            keyed_folders = {}
            for run, staged in zip(runs, drafts):
                _replace_staging_tables(txn, run, staged)
                if staged.has(KEYED_SALES):
                    keyed_folders[run] = staged.newest_folder(KEYED_SALES)
            folders = list(keyed_folders.values())
            txn.attach(RECEIVED_KEYS, folders)
            merge_batches(
                txn, txn.read_folders(KEYED_SALES, folders), list(keyed_folders)
            )
        loaded_runs += keyed_folders
    log.info("loaded %d of %d runs", len(loaded_runs), len(load_times))
    compact_tables(
        warehouse,
        [
            *VAULT_TABLES,
            REJECTED_LINES,
            UNREADABLE_AMOUNTS,
            UNREADABLE_DATES,
            RECEIVED_KEYS,
        ],
    )
    publish_marts(warehouse)
    return loaded_runs


def _stage_run(
    draft: Transaction,
    lines_of: Callable[[datetime], AbstractContextManager[DataFrame]],
    run: datetime,
) -> Snapshot:
    """Write a run's staged and rejected lines to ``draft``, plus keyed sales if any line is accepted."""
    with lines_of(run) as lines_df:
        staged = stage_lines(draft, judge_lines(lines_df))
    if draft.folders[STAGED_SALES.name]:
        store_keyed_sales(draft, staged)
    return draft


def _replace_staging_tables(txn: Transaction, run: datetime, staged: Snapshot) -> None:
    """Overwrite both staging tables with a run's sales. If it has none, keep them and mark the run open."""
    open_run_times = set(open_runs(txn))
    if run in open_run_times:
        txn.replace(
            REJECTED_LINES,
            txn.read(REJECTED_LINES).filter(f"load_date <> {instant_sql(run)}"),
        )
    txn.attach(REJECTED_LINES, staged.folders[REJECTED_LINES.name])
    if staged.has(KEYED_SALES):
        for table in (STAGED_SALES, KEYED_SALES):
            txn.assign(table, staged.folders[table.name])
        open_run_times.discard(run)
    else:
        log.warning(
            "run %s has no acceptable line; it stays open for a corrected delivery", run
        )
        open_run_times.add(run)
    txn.properties[_OPEN_RUNS_KEY] = [
        run_time.isoformat() for run_time in sorted(open_run_times)
    ]
