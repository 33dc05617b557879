"""Publish the marts and stored tables as SQL views.

Views are registered in the session catalog, so a shared metastore exposes them to every SQL client.
Each view is pinned to the directories of one snapshot, so it never exposes a partial load. Mart views
are refreshed on every :func:`vault_transaction`. Database names start with the warehouse's prefix.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starvault.functions.digests import pack_digest_sql, unpack_digest_sql
from starvault.marts.views import FACT_TRANSACTION, MARTS
from starvault.schemas import VAULT_TABLES, Table
from starvault.session import run_concurrently
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, Transaction, Warehouse, create_sandbox
from starvault.vault.current import (
    SALE_BRIDGE,
    SALE_KEYS,
    has_fresh_bridge,
    refresh_bridge,
)

log = logging.getLogger(__name__)

_MEASURE_COLUMNS = "transaction_id, transaction_date, total_amount, cost, profit"
_JOINED_SALES = f"""(
    SELECT {", ".join(f"{unpack_digest_sql(key)} AS {key}" for key in SALE_KEYS)}, hk_store, {_MEASURE_COLUMNS}
    FROM (
        SELECT {pack_digest_sql("hk_transaction")} AS hk_transaction, {_MEASURE_COLUMNS}
        FROM {{link_transaction_sat_detail}} WHERE is_actived
    ) JOIN (
        SELECT {", ".join(f"{pack_digest_sql(key)} AS {key}" for key in SALE_KEYS)}, hk_store
        FROM {{link_transaction}}
    ) USING (hk_transaction)
)"""


@contextmanager
def vault_transaction(warehouse: Warehouse) -> Iterator[Transaction]:
    """Open a vault transaction that also refreshes any existing sale bridge and published mart views.

    Views left stale by an earlier crash are refreshed too, even if this transaction changes nothing.
    """
    with warehouse.transaction() as txn:
        yield txn
        if txn.has(SALE_BRIDGE):
            refresh_bridge(txn)
    published_root, published_state_id = _get_published_state(warehouse)
    if published_root == warehouse.root and published_state_id != _compute_state_id(
        warehouse.snapshot()
    ):
        publish_marts(warehouse)


def get_mart_database(warehouse: Warehouse) -> str:
    return f"{warehouse.prefix}mart"


def publish_marts(warehouse: Warehouse) -> None:
    """Create or replace the nine mart views in the database named by :func:`get_mart_database`."""
    vault = warehouse.snapshot()
    database = get_mart_database(warehouse)
    published_root, published_state_id = _get_published_state(warehouse)
    if (published_root, published_state_id) == (
        warehouse.root,
        _compute_state_id(vault),
    ):
        if _list_table_names(vault.spark, database) >= {mart.name for mart in MARTS}:
            return
    elif published_root not in ("", warehouse.root):
        log.warning(
            "%s showed %s until now; give each warehouse a prefix of its own",
            database,
            published_root,
        )
    sources = _register_external_tables(
        warehouse, vault, _get_source_tables(vault), f"{database}_sources"
    )
    sales_sql = sources.get(SALE_BRIDGE.name) or _JOINED_SALES.format(**sources)
    _replace_views(
        warehouse,
        database,
        {mart.name: mart.sql.format(**sources, sales=sales_sql) for mart in MARTS},
    )
    _drop_stale_external_tables(vault, _get_source_tables(vault), f"{database}_sources")
    comment = _quote_literal(f"{warehouse.root} {_compute_state_id(vault)}")
    vault.spark.sql(f"COMMENT ON DATABASE {database} IS {comment}")


def _get_source_tables(vault: Snapshot) -> list[Table]:
    return [*VAULT_TABLES, SALE_BRIDGE] if has_fresh_bridge(vault) else [*VAULT_TABLES]


def _compute_state_id(vault: Snapshot) -> str:
    return sha256(
        repr(
            [vault.folders.get(table.name) for table in _get_source_tables(vault)]
        ).encode()
    ).hexdigest()


def _get_published_state(warehouse: Warehouse) -> tuple[str, str]:
    """Read the warehouse root and state ID of the published views from the mart database's comment."""
    catalog = warehouse.spark.catalog
    database = get_mart_database(warehouse)
    comment = (
        catalog.databaseExists(database) and catalog.getDatabase(database).description
    )
    root, _, state_id = (comment or "").rpartition(" ")
    return root, state_id


def publish_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Create or replace a ``<prefix><layer>.<name>`` view over each stored table's current snapshot."""
    snapshot = warehouse.snapshot()
    prefix = warehouse.prefix
    stored = [table for table in tables if snapshot.has(table)]
    sources = _register_external_tables(
        warehouse, snapshot, stored, f"{prefix}table_sources"
    )
    for layer in sorted({table.layer for table in stored}):
        views = {
            table.sql_name or table.name: sources[table.name]
            for table in stored
            if table.layer == layer
        }
        _replace_views(warehouse, prefix + layer, views)
    _drop_stale_external_tables(snapshot, stored, f"{prefix}table_sources")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current row count and control column sum of each published mart view.

    All fact views derive from the transaction fact. Without a fresh sale bridge, it is cached while
    they are read, so the link is joined to its satellite once rather than once per view.
    """
    spark = warehouse.spark
    database = get_mart_database(warehouse)
    # Use one SQL statement: DataFrame.union would rewrite the unions inside the views and miss the cache.
    totals_sql = " UNION ALL ".join(f"""
        SELECT '{mart.name}' AS view_name, count(*) AS row_count,
               CAST(sum({mart.control_column or "NULL"}) AS decimal(38,2)) AS control_total
        FROM {database}.{mart.name}
        """ for mart in MARTS)
    if has_fresh_bridge(warehouse.snapshot()):
        return materialize(spark.sql(totals_sql))
    with _cached(spark, f"{database}.{FACT_TRANSACTION.name}"):
        return materialize(spark.sql(totals_sql))


@contextmanager
def _cached(spark: SparkSession, view: str) -> Iterator[None]:
    """Cache a view for the duration of the block. A view that was already cached stays cached."""
    if spark.catalog.isCached(view):
        yield
        return
    df = spark.table(view).persist()
    try:
        df.count()
        yield
    finally:
        df.unpersist()


def _create_database(warehouse: Warehouse, database: str) -> None:
    location = _quote_literal(f"{warehouse.root}/_catalog/{database}")
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def _replace_views(
    warehouse: Warehouse, database: str, definitions: dict[str, str]
) -> None:
    _create_database(warehouse, database)
    _execute_concurrently(
        warehouse.spark,
        [
            f"CREATE OR REPLACE VIEW {database}.{name} AS {sql}"
            for name, sql in definitions.items()
        ],
    )


def _register_external_tables(
    warehouse: Warehouse, snapshot: Snapshot, tables: Sequence[Table], database: str
) -> dict[str, str]:
    """Register each data directory as an external table and return the query that reads each table."""
    _create_database(warehouse, database)
    existing_names = _list_table_names(snapshot.spark, database)
    statements, sources = [], {}
    for table in tables:
        locations = _pieces(snapshot, table)
        statements += [
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({table.schema})"
            f" USING parquet LOCATION {_quote_literal(path)}"
            for name, path in locations.items()
            if name not in existing_names
        ]
        queries = [f"SELECT * FROM {database}.{name}" for name in locations] or [
            table.no_rows_sql
        ]
        sources[table.name] = f"({' UNION ALL '.join(queries)})"
    _execute_concurrently(snapshot.spark, statements)
    return sources


def _drop_stale_external_tables(
    snapshot: Snapshot, tables: Sequence[Table], database: str
) -> None:
    """Drop the external tables of earlier snapshots without deleting their data files."""
    current_names = {name for table in tables for name in _pieces(snapshot, table)}
    name_pattern = re.compile(
        f"({'|'.join(table.name for table in tables)})__[0-9a-f]{{16}}"
    )
    stale_names = filter(
        name_pattern.fullmatch,
        _list_table_names(snapshot.spark, database) - current_names,
    )
    _execute_concurrently(
        snapshot.spark,
        [f"DROP TABLE IF EXISTS {database}.{name}" for name in stale_names],
    )


def _pieces(snapshot: Snapshot, table: Table) -> dict[str, str]:
    paths = snapshot.folders[table.name]
    return {
        f"{table.name}__{sha256(path.encode()).hexdigest()[:16]}": path
        for path in paths
    }


def _list_table_names(spark: SparkSession, database: str) -> set[str]:
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()}


def _execute_concurrently(spark: SparkSession, statements: Sequence[str]) -> None:
    run_concurrently(spark, [partial(spark.sql, statement) for statement in statements])


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine mart views in a sandbox database and return their control totals."""
    warehouse = create_sandbox(spark, data_dir)
    publish_marts(warehouse)
    return compute_control_totals(warehouse)
