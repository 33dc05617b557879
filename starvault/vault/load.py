"""Incremental loading of keyed batches into the vault.

Hubs and the link are append-only. For satellites, a load rewrites only the partitions that
the batches can affect; see :mod:`starvault.vault.layout`.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starvault.functions.digests import DIGEST_CODEC, pack_digests, unpack_digests
from starvault.functions.values import timestamp_ntz_literal
from starvault.marts.publish import vault_transaction
from starvault.operators.first_seen import (
    get_new_records,
    get_new_records_large_history,
)
from starvault.operators.versioning import (
    MAX_BATCHES,
    deduplicate_batches,
    merge_versions,
)
from starvault.schemas import (
    ENTITIES,
    HUB_CUSTOMER,
    HUB_PRODUCT,
    HUB_STORE,
    LINK_TRANSACTION,
    PARENTS,
    SAT_CUSTOMER,
    SAT_PRODUCT,
    SAT_STORE,
    SAT_TRANSACTION,
    UNREADABLE_AMOUNTS,
    UNREADABLE_DATES,
    VAULT_TABLES,
    Entity,
    Table,
)
from starvault.session import run_concurrently
from starvault.sources import files
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, Transaction, Warehouse, create_sandbox
from starvault.staging.batches import (
    get_batch_dates,
    get_completed_batches,
    mark_batches_completed,
    filter_batches,
    get_pending_batches,
)
from starvault.staging.keys import KEY_COLUMNS, read_keyed_sales, build_key_columns
from starvault.vault.current import SALE_BRIDGE
from starvault.vault.layout import find_unaffected_folders, write_satellite
from starvault.vault.versions import (
    get_source_columns,
    build_versions,
    with_unreadable_amounts,
    with_unreadable_dates,
)

log = logging.getLogger(__name__)

# Above this size, it is cheaper to check incoming keys against the recent hub or link rows first.
LARGE_HUB_BYTES = 1 << 30
# Slightly longer than the window of sales that an export resends. Affects only performance.
EXPORT_LOOKBACK = timedelta(weeks=18)

_ENTITY_BY_TABLE = {
    table: entity for entity in ENTITIES for table in (entity.hub, entity.satellite)
}
_REPORT_BUILDERS = {
    UNREADABLE_AMOUNTS: with_unreadable_amounts,
    UNREADABLE_DATES: with_unreadable_dates,
}


def load_vault(
    warehouse: Warehouse,
    keyed: DataFrame,
    tables: Sequence[Table] = VAULT_TABLES,
    load_dates: Sequence[datetime] | None = None,
) -> list[datetime]:
    """Load the pending batches of ``keyed``, oldest first, and return their load dates.

    Missing tables are created. Several batches share a pass and a commit, so a backlog costs
    about as much as one large batch. Retrying after a failure is idempotent.
    ``load_dates`` restricts the load to those batches.
    """
    requested_dates = get_batch_dates(keyed) if load_dates is None else load_dates
    with vault_transaction(warehouse) as txn:
        create_tables(txn, *tables)

    pending_dates = pending_batches(warehouse.snapshot(), requested_dates, tables)
    for dates in split_into_passes(pending_dates):
        with vault_transaction(warehouse) as txn:
            merge_batches(txn, keyed, dates, tables)
    log.info(
        "loaded %d of %d batches; the others were finished before",
        len(pending_dates),
        len(requested_dates),
    )
    return pending_dates


def create_tables(change: Transaction, *tables: Table) -> None:
    """Create any missing tables, plus the sale bridge if the whole vault is new.

    The bridge is not added to an existing vault automatically, as the backfill joins all its sales.
    """
    if all(table in tables and not change.has(table) for table in VAULT_TABLES):
        change.create_if_absent(SALE_BRIDGE)
    change.create_if_absent(*tables)


def pending_batches(
    snapshot: Snapshot,
    load_dates: Sequence[datetime],
    tables: Sequence[Table] = VAULT_TABLES,
) -> list[datetime]:
    """Return the ``load_dates`` that are pending for at least one table, oldest first."""
    return sorted(
        {
            date
            for table in tables
            for date in get_pending_batches(snapshot, table, load_dates)
        }
    )


def get_latest_load_date(snapshot: Snapshot) -> datetime:
    """Return the latest load date completed by any vault table, or ``datetime.min`` if there is none."""
    return max(
        (
            date
            for table in VAULT_TABLES
            for date in get_completed_batches(snapshot, table)
        ),
        default=datetime.min,
    )


def split_into_passes(load_dates: Sequence[datetime]) -> list[Sequence[datetime]]:
    """Split ``load_dates`` into chunks of at most ``MAX_BATCHES``, one per :func:`merge_batches` call."""
    return [
        load_dates[start : start + MAX_BATCHES]
        for start in range(0, len(load_dates), MAX_BATCHES)
    ]


def merge_batches(
    change: Transaction,
    keyed: DataFrame,
    load_dates: Sequence[datetime],
    tables: Sequence[Table] = VAULT_TABLES,
) -> None:
    """Merge the pending batches into each table, writing all tables concurrently.

    Rows whose optional ``closes`` column is false can insert versions but never close them.
    """
    change.create_if_absent(*tables)
    writes = []
    for table in tables:
        pending_dates = get_pending_batches(change, table, load_dates)
        if not pending_dates:
            continue
        entity = _ENTITY_BY_TABLE[table]
        batches_df = filter_batches(keyed, pending_dates)
        if table == entity.hub:
            writes.append(
                partial(_insert_new_keys, change, entity, batches_df, pending_dates[0])
            )
        else:
            writes.append(
                partial(
                    _merge_satellite_versions, change, entity, batches_df, pending_dates
                )
            )
        if table == SAT_TRANSACTION:
            for report_table, get_invalid_rows in _REPORT_BUILDERS.items():
                writes.append(
                    partial(
                        change.append,
                        report_table,
                        get_invalid_rows(batches_df).hint("rebalance"),
                    )
                )
        mark_batches_completed(change, table, pending_dates)
    run_concurrently(change.spark, writes)


def _insert_new_keys(
    change: Transaction, entity: Entity, batches: DataFrame, oldest: datetime
) -> None:
    if entity in PARENTS:
        # Deduplicate before hashing: a customer, product or store has many sales but few raw key variants.
        distinct_keys_df = batches.groupBy(*KEY_COLUMNS[entity.name]).agg(
            expr("min(load_date) AS load_date")
        )
        batches = distinct_keys_df.withColumns(build_key_columns(entity))
    hub = entity.hub
    hash_cols = [name for name in hub.columns if name.startswith(("hk_", "bk_"))]
    incoming_df = pack_digests(hub.conform(batches), hash_cols)
    existing_df = pack_digests(change.read(hub), hash_cols)
    if (
        sum(files.size(change.spark, folder) for folder in change.folders[hub.name])
        > LARGE_HUB_BYTES
    ):
        is_recent = col("load_date") >= timestamp_ntz_literal(oldest) - EXPORT_LOOKBACK
        new_records_df = get_new_records_large_history(
            incoming_df, existing_df, entity.key, is_recent
        )
    else:
        new_records_df = get_new_records(incoming_df, existing_df, entity.key)
    change.append(hub, unpack_digests(new_records_df, hash_cols))


def _merge_satellite_versions(
    change: Transaction,
    entity: Entity,
    batches: DataFrame,
    load_dates: Sequence[datetime],
) -> None:
    satellite = entity.satellite
    columns = [
        *get_source_columns(entity),
        "load_date",
        *({"closes"} & set(batches.columns)),
    ]
    deduplicated_df = deduplicate_batches(batches.select(columns), load_dates)
    versions_df = materialize(build_versions(entity, deduplicated_df), DIGEST_CODEC)
    unaffected_folders = find_unaffected_folders(change, entity, versions_df)
    affected_folders = [
        folder
        for folder in change.folders[satellite.name]
        if folder not in unaffected_folders
    ]
    existing_df = change.read_folders(satellite, affected_folders)
    merged_df = merge_versions(
        existing_df, versions_df, load_dates, entity.key, entity.close_on
    )
    write_satellite(change, satellite, merged_df, unaffected_folders)


def _load_and_read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = create_sandbox(spark, data_dir)
    load_vault(warehouse, read_keyed_sales(warehouse.snapshot()), [table])
    return warehouse.read(table)


def load_hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new customer keys from all staged batches and return the customer hub."""
    return _load_and_read_table(spark, data_dir, HUB_CUSTOMER)


def load_hub_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new product keys from all staged batches and return the product hub."""
    return _load_and_read_table(spark, data_dir, HUB_PRODUCT)


def load_hub_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new store keys from all staged batches and return the store hub."""
    return _load_and_read_table(spark, data_dir, HUB_STORE)


def load_link_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new staged transactions with their first-seen parent keys and return the link."""
    return _load_and_read_table(spark, data_dir, LINK_TRANSACTION)


def load_sat_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged batches and return the history of customer names, emails and phones."""
    return _load_and_read_table(spark, data_dir, SAT_CUSTOMER)


def load_sat_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged batches and return the history of product names, categories and prices."""
    return _load_and_read_table(spark, data_dir, SAT_PRODUCT)


def load_sat_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged batches and return the history of store names and locations."""
    return _load_and_read_table(spark, data_dir, SAT_STORE)


def load_sat_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the history of sale measures. An update closes versions with the same transaction id."""
    return _load_and_read_table(spark, data_dir, SAT_TRANSACTION)
