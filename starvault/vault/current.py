"""Current-state views of the vault, used as inputs to reports and models."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from starvault.functions.digests import pack_digests, unpack_digests
from starvault.functions.values import day
from starvault.schemas import LINK_TRANSACTION, SAT_PRODUCT, SAT_TRANSACTION, Table
from starvault.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    part_of,
    create_sandbox,
)
from starvault.vault.layout import CLOSED_PARTITION, active_partition_expr

SALE_BRIDGE = Table(
    "vault",
    "bridge_sale",
    (
        "hk_transaction string",
        "bk_transaction string",
        "hk_customer string",
        "hk_product string",
        "hk_store string",
        "transaction_id string",
        "quantity string",
        "price decimal(18,2)",
        "transaction_date string",
        "total_amount decimal(18,2)",
        "cost decimal(18,2)",
        "profit decimal(18,2)",
        "sale_day date",
        "sale_month date",
        "loaded_at timestamp_ntz",
    ),
)

# Link keys to pack for the satellite join. The store key has low cardinality and already compresses well.
SALE_KEYS = ("hk_transaction", "bk_transaction", "hk_customer", "hk_product")

_ALL_LINKED_KEY = "bridge_sale:all_linked"


def get_current_sales(vault: Snapshot, packed: bool = False) -> DataFrame:
    """Return all active transaction versions, including duplicates, with their three parent keys.

    ``sale_day`` and ``sale_month`` are null if the date cannot be parsed. ``loaded_at`` is when the
    transaction was first loaded into the link. Reads the bridge table if it is up to date.
    Otherwise ``packed`` halves the shuffle size of the keys in the join without changing the result.
    """
    if has_fresh_bridge(vault):
        return vault.read(SALE_BRIDGE)
    return SALE_BRIDGE.conform(
        _join_transaction_link(
            vault, vault.read(SAT_TRANSACTION).filter("is_actived"), packed
        )
    )


def _join_transaction_link(
    vault: Snapshot, versions_df: DataFrame, packed: bool = False
) -> DataFrame:
    link_df = vault.read(LINK_TRANSACTION).withColumnRenamed("load_date", "loaded_at")
    dated_df = versions_df.withColumn("sale_day", day("transaction_date"))
    if packed:
        joined_df = pack_digests(dated_df, ["hk_transaction"]).join(
            pack_digests(link_df, SALE_KEYS), "hk_transaction"
        )
        sales_df = unpack_digests(joined_df, SALE_KEYS)
    else:
        sales_df = dated_df.join(link_df, "hk_transaction")
    return sales_df.withColumn("sale_month", trunc("sale_day", "MM"))


def store_sale_bridge(warehouse: Warehouse) -> None:
    """Materialize the current sales as ``bridge_sale``, which subsequent loads keep up to date.

    Joining the link to its satellite is the largest shuffle in the fact marts and in most
    reports. The bridge lets them skip that join.
    """
    with warehouse.transaction() as txn:
        refresh_bridge(txn)


def refresh_bridge(change: Transaction) -> None:
    """Rebuild the quarterly bridge partitions whose satellite data changed since the last refresh.

    Falls back to a full refresh if the link was rewritten or some versions had no matching link row.
    """
    if has_fresh_bridge(change):
        return
    link_folders, sat_folders = _get_bridge_source_folders(change)
    previous_sources = change.properties.get(SALE_BRIDGE.name)
    unchanged = set()
    if (
        previous_sources
        and set(previous_sources[0]) <= set(link_folders)
        and change.properties.get(_ALL_LINKED_KEY)
    ):
        changed = set(map(part_of, set(previous_sources[1]) ^ set(sat_folders)))
        unchanged = (
            set()
            if None in changed
            else set(map(part_of, sat_folders)) - changed - {None}
        )
    stale_folders = [
        folder
        for folder in sat_folders
        if part_of(folder) not in (CLOSED_PARTITION, *unchanged)
    ]
    versions_df = change.read_folders(SAT_TRANSACTION, stale_folders).filter(
        "is_actived"
    )
    sales_df = _join_transaction_link(change, versions_df).select(
        *SALE_BRIDGE.columns, "load_date"
    )
    new_folders = change.write_parts(
        SALE_BRIDGE, sales_df, active_partition_expr(SAT_TRANSACTION)
    )
    reused_folders = [
        folder
        for folder in change.folders.get(SALE_BRIDGE.name, [])
        if part_of(folder) in unchanged
    ]
    change.assign(SALE_BRIDGE, [*reused_folders, *new_folders])
    change.properties[SALE_BRIDGE.name] = [link_folders, sat_folders]
    change.properties[_ALL_LINKED_KEY] = (
        change.read_folders(SALE_BRIDGE, new_folders).count() == versions_df.count()
    )


@contextmanager
def keeping_bridge(change: Transaction) -> Iterator[None]:
    """Keep a fresh bridge valid across a block that only moves rows between folders, avoiding a rebuild."""
    was_fresh = has_fresh_bridge(change)
    yield
    if was_fresh:
        change.properties[SALE_BRIDGE.name] = _get_bridge_source_folders(change)


def _get_bridge_source_folders(vault: Snapshot) -> list[list[str] | None]:
    return [
        vault.folders.get(table.name) for table in (LINK_TRANSACTION, SAT_TRANSACTION)
    ]


def has_fresh_bridge(vault: Snapshot) -> bool:
    """Check whether the bridge is up to date. Folders are immutable, so comparing paths is enough."""
    return vault.properties.get(SALE_BRIDGE.name) == _get_bridge_source_folders(vault)


def get_dated_sales(vault: Snapshot) -> DataFrame:
    """Return the current sales that have a valid sale date."""
    return get_current_sales(vault).filter("sale_day IS NOT NULL")


def get_current_products(vault: Snapshot) -> DataFrame:
    """Return one row per product key, so that joins to sales cannot fan out.

    If several versions are active, use the minimum name, the minimum category and the
    maximum price.
    """
    return (
        vault.read(SAT_PRODUCT)
        .filter("is_actived")
        .groupBy("hk_product")
        .agg(
            expr("min(product_name) AS product_name"),
            expr("min(category) AS category"),
            expr("max(price) AS current_price"),
        )
    )


def sale_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table: every current sale with its keys, measures and calendar columns."""
    warehouse = create_sandbox(spark, data_dir)
    store_sale_bridge(warehouse)
    return get_current_sales(warehouse.snapshot())
