"""Warehouse maintenance: compaction and detection of unreferenced data folders."""

from collections import Counter
from collections.abc import Sequence

from starvault.marts.publish import vault_transaction
from starvault.schemas import ENTITIES, Table
from starvault.sources import files
from starvault.sources.warehouse import Transaction, Warehouse, part_of
from starvault.vault.current import keeping_bridge
from starvault.vault.layout import write_satellite

MAX_FOLDERS = 32
SMALL_FOLDER_BYTES = 16 * 2**30


def compact_tables(
    warehouse: Warehouse,
    tables: Sequence[Table],
    max_folders: int = MAX_FOLDERS,
    small_bytes: int = SMALL_FOLDER_BYTES,
) -> list[Table]:
    """Compact tables with too many small folders in a partition, and return the compacted tables.

    The data is unchanged. Large folders are skipped, so the cost scales with recently appended
    data rather than table size. The refresh job and the streams call this after each load.
    """
    folders = warehouse.snapshot().folders
    compacted_tables = []
    for table in tables:
        if max_folders_per_partition(folders.get(table.name, [])) <= max_folders:
            continue
        with vault_transaction(warehouse) as txn, keeping_bridge(txn):
            sizes = {
                folder: files.size(txn.spark, folder)
                for folder in txn.folders[table.name]
            }
            small_folders = [
                folder for folder, size in sizes.items() if size < small_bytes
            ]
            if max_folders_per_partition(small_folders) > max_folders:
                _compact_folders(txn, table, small_folders)
                compacted_tables.append(table)
    return compacted_tables


def max_folders_per_partition(folders: Sequence[str]) -> int:
    """Return the largest number of the given folders that belong to a single partition."""
    return max(Counter(map(part_of, folders)).values(), default=0)


def _compact_folders(txn: Transaction, table: Table, folders: Sequence[str]) -> None:
    retained_folders = [
        folder for folder in txn.folders[table.name] if folder not in folders
    ]
    df = txn.read_folders(table, folders).hint("rebalance")
    if any(table == entity.satellite for entity in ENTITIES):
        write_satellite(txn, table, df, retained_folders)
    else:
        txn.assign(table, [*retained_folders, *txn.write(table, df)])


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders under the warehouse root that the latest snapshot does not reference.

    They contain superseded versions and output from failed jobs. Folders not named by the warehouse
    are never listed. The library never deletes data; these folders are safe to delete once the
    views have been republished and while no job is running.
    """
    referenced = set().union(*warehouse.snapshot().folders.values())
    return [
        folder for folder in warehouse.written_folders() if folder not in referenced
    ]
