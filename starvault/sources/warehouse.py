"""Parquet tables with atomic multi-table transactions.

A table is a list of immutable Parquet folders. A versioned JSON manifest in ``_commits`` lists
the folders of every table and stores small properties such as each job's progress. Jobs write
new folders first and publish a new manifest last, so readers always see a consistent snapshot
and a failed job leaves behind only unreferenced folders.
"""

import json
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.functions.digests import DIGEST_CODEC
from starvault.schemas import Table
from starvault.sources import files
from starvault.sources.scratch import new_folder

_COMMIT_LOCK = threading.Lock()
# Manifests store paths inside the warehouse relative to its root, so that it can be copied or moved.
_RELATIVE_ROOT = "."
_CATALOG_PREFIX_KEY = "catalog_prefix"


class TableNotFoundError(LookupError):
    """Raised when a required table does not exist."""


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit conflicts with another job's commit. Retry the failed job."""


@dataclass
class Snapshot:
    """A consistent point-in-time view of a set of tables."""

    spark: SparkSession
    folders: dict[str, list[str]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    version: int = 0

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise TableNotFoundError(
                f"no table {table.name} among {sorted(self.folders)}"
            )
        return self.read_folders(table, self.folders[table.name])

    def newest_folder(self, table: Table) -> str:
        """Return the table's most recently written folder, for use in user-facing messages."""
        return self.folders[table.name][-1]

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders with the table's declared schema."""
        if folders:
            return self.spark.read.schema(table.schema).parquet(*folders)
        return self.spark.sql(table.no_rows_sql)

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read_folders(table, self.folders.get(table.name, []))

    def read_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table, plus any of its data that is not yet partitioned."""
        folders = self.folders[table.name]
        return self.read_folders(
            table,
            [folder for folder in folders if part_of(folder) in (None, *partitions)],
        )


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to others until commit."""

    def __init__(self, root: str, base: Snapshot):
        super().__init__(
            base.spark, dict(base.folders), dict(base.properties), base.version
        )
        self._root = root

    def draft(self) -> "Transaction":
        """Return an empty transaction for concurrent work; its folders can be attached afterwards."""
        return Transaction(self._root, Snapshot(self.spark))

    def create_if_absent(self, *tables: Table) -> None:
        for table in tables:
            self.folders.setdefault(table.name, [])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self.assign(table, self.write(table, df))
        return self.read(table)

    def replace_parts(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the data that :meth:`read_parts` returns with ``df``; other partitions are untouched."""
        retained_folders = [
            folder
            for folder in self.folders[table.name]
            if part_of(folder) not in (None, *partitions)
        ]
        self.assign(table, [*retained_folders, *self.write(table, df)])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return only the newly stored rows."""
        folders = self.write(table, df)
        self.attach(table, folders)
        return self.read_folders(table, folders)

    def assign(self, table: Table, folders: Sequence[str]) -> None:
        """Replace the table's folder list with the given existing folders."""
        self.folders[table.name] = list(folders)

    def attach(self, table: Table, folders: Sequence[str]) -> None:
        """Add existing folders to the table, creating it if absent."""
        self.assign(table, [*self.folders.get(table.name, []), *folders])

    def new_folder(self, table: Table) -> str:
        return f"{self._root}/{table.layer}/{table.name}/{uuid4().hex}"

    def write(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` to new folders and return their paths without attaching them to the table."""
        if table.part:
            return self.write_parts(table, table.conform(df), expr(table.part))
        folder = self.new_folder(table)
        table.conform(df).write.parquet(folder, compression=DIGEST_CODEC)
        return [folder]

    def write_parts(
        self, table: Table, df: DataFrame, partition_col: Column
    ) -> list[str]:
        """Write ``df`` in one pass, partitioned by ``partition_col``; empty partitions are omitted."""
        folder = self.new_folder(table)
        df.withColumn("part", partition_col).write.partitionBy("part").parquet(
            folder, compression=DIGEST_CODEC
        )
        return [
            path
            for name in files.list_folder(self.spark, folder)
            if part_of(path := f"{folder}/{name}")
        ]


def part_of(folder: str) -> str | None:
    """Return the partition value of a folder written by :meth:`Transaction.write_parts`, else None."""
    name = folder.rpartition("/")[2]
    return name.removeprefix("part=") if name.startswith("part=") else None


def get_affected_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the partitions of ``table`` that the rows in ``df`` belong to."""
    return [
        partition for (partition,) in df.selectExpr(table.part).distinct().collect()
    ]


class Warehouse:
    """The tables stored under one root folder, which is created by the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        manifest_path = files.last_glob_match(
            self.spark, f"{self.root}/_commits/*.json"
        )
        if manifest_path is None:
            return Snapshot(self.spark)
        snapshot = Snapshot(
            self.spark, **json.loads(files.read_text(self.spark, manifest_path))
        )
        snapshot.folders = _replace_root(snapshot.folders, _RELATIVE_ROOT, self.root)
        return snapshot

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @property
    def prefix(self) -> str:
        """The prefix of this warehouse's SQL database names, persisted in the manifest."""
        return self.snapshot().properties.get(_CATALOG_PREFIX_KEY, "")

    def use_prefix(self, prefix: str) -> None:
        with self.transaction() as txn:
            txn.properties[_CATALOG_PREFIX_KEY] = prefix

    def written_folders(self) -> list[str]:
        """List all data folders under the root, referenced or not, with each partition listed separately."""
        folder_glob = f"{self.root}/*/*/{'[0-9a-f]' * 32}"
        partition_paths = files.glob_paths(self.spark, f"{folder_glob}/part=*")
        partitioned = {path.rpartition("/")[0] for path in partition_paths}
        return sorted(
            partition_paths
            + [
                path
                for path in files.glob_paths(self.spark, folder_glob)
                if path not in partitioned
            ]
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically, or discard them if it raises."""
        base = self.snapshot()
        txn = Transaction(self.root, base)
        yield txn
        if (txn.folders, txn.properties) != (base.folders, base.properties):
            self._commit(base, txn)

    def _commit(self, base: Snapshot, txn: Snapshot) -> None:
        with _COMMIT_LOCK:
            latest = self.snapshot()
            version = latest.version + 1
            folders = _rebase_changes(base.folders, txn.folders, latest.folders)
            manifest = {
                "version": version,
                "folders": _replace_root(folders, self.root, _RELATIVE_ROOT),
                "properties": _rebase_changes(
                    base.properties, txn.properties, latest.properties
                ),
            }
            path = f"{self.root}/_commits/{version:012d}.json"
            if not files.write_text_atomically(
                self.spark, path, json.dumps(manifest, indent=1)
            ):
                raise ConcurrentModificationError(
                    f"another application committed {path} first"
                )


def _replace_root(
    folders: dict[str, list[str]], old_root: str, new_root: str
) -> dict[str, list[str]]:
    def rewrite_path(path: str) -> str:
        return (
            new_root + path.removeprefix(old_root)
            if path.startswith(f"{old_root}/")
            else path
        )

    return {name: list(map(rewrite_path, paths)) for name, paths in folders.items()}


def _rebase_changes(base: dict, ours: dict, latest: dict) -> dict:
    """Apply our changes since ``base`` on top of ``latest``, raising on a write conflict."""
    changed = {name: value for name, value in ours.items() if value != base.get(name)}
    conflicts = [name for name in changed if latest.get(name) != base.get(name)]
    if conflicts:
        raise ConcurrentModificationError(
            f"changed by another job meanwhile: {', '.join(conflicts)}"
        )
    return {**latest, **changed}


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return a snapshot of a warehouse, or of a plain folder containing ``<table>.parquet`` entries."""
    warehouse = Warehouse(spark, location)
    names = files.list_folder(spark, warehouse.root)
    if "_commits" in names:
        return warehouse.snapshot()
    folders = {
        name.removesuffix(".parquet"): [f"{warehouse.root}/{name}"]
        for name in names
        if name.endswith(".parquet")
    }
    return Snapshot(spark, folders)


def create_sandbox(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Create a warehouse in the shared scratch folder, as a shallow clone of ``location`` if given.

    Jobs that write can run here on real data without changing it: the source tables are neither
    copied nor modified, and views are published under a prefix unique to the sandbox.
    """
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    source = Snapshot(spark) if location is None else open_tables(spark, location)
    with warehouse.transaction() as txn:
        txn.folders.update(source.folders)
        txn.properties.update(
            {**source.properties, _CATALOG_PREFIX_KEY: f"trial_{uuid4().hex[:12]}_"}
        )
    return warehouse
