"""Adopt externally written vault tables after validating their schemas and primary keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starvault.marts.customer_spend import invalidate_customer_spend
from starvault.marts.publish import vault_transaction
from starvault.operators.joins import union_by_name
from starvault.schemas import ENTITIES, VAULT_TABLES, Table
from starvault.sources.warehouse import Snapshot, Warehouse
from starvault.staging.batches import (
    get_completed_batches,
    reset_batches,
    mark_batches_completed,
)

FAULTY_KEYS = Table(
    "quarantine",
    "faulty_keys",
    ("table_name string", "hash_key string", "row_count bigint"),
)


class VaultValidationError(ValueError):
    """Raised when a source vault fails validation. ``faults`` maps each invalid table to its error."""

    def __init__(self, errors: dict[str, str]):
        super().__init__(
            "vault refused: "
            + "; ".join(f"{name} {error}" for name, error in errors.items())
        )
        self.faults = errors


def adopt_vault(warehouse: Warehouse, source: Snapshot) -> None:
    """Atomically register the eight ``source`` tables as the warehouse's vault, without copying them.

    Each table must have its declared columns and types, and hub and link keys must be non-null and
    unique. Otherwise this raises :class:`VaultValidationError` and the existing vault is unchanged. The
    ``faulty_keys`` table lists the invalid keys from the latest key validation with their row counts.
    """
    if schema_errors := {
        table.name: error
        for table in VAULT_TABLES
        if (error := _get_schema_error(source, table))
    }:
        raise VaultValidationError(schema_errors)
    with vault_transaction(warehouse) as txn:
        invalid_key_counts = (
            txn.replace(FAULTY_KEYS, find_invalid_keys(source))
            .groupBy("table_name")
            .count()
            .collect()
        )
        if not invalid_key_counts:
            for table in VAULT_TABLES:
                txn.assign(table, source.folders[table.name])
                reset_batches(txn, table, after=datetime.min)
                mark_batches_completed(txn, table, get_completed_batches(source, table))
            invalidate_customer_spend(txn)
    if invalid_key_counts:
        report_path = txn.newest_folder(FAULTY_KEYS)
        raise VaultValidationError(
            {
                name: f"has {n} null or repeated keys, see {report_path}"
                for name, n in sorted(invalid_key_counts)
            }
        )


def find_invalid_keys(vault: Snapshot) -> DataFrame:
    """Return the null or duplicate keys in the hub and link tables, with their row counts."""
    keys_df = union_by_name(
        vault.read(entity.hub).selectExpr(
            f"'{entity.hub.name}' AS table_name", f"{entity.key} AS hash_key"
        )
        for entity in ENTITIES
    )
    key_counts_df = keys_df.groupBy("table_name", "hash_key").agg(
        count("*").alias("row_count")
    )
    return key_counts_df.filter("hash_key IS NULL OR row_count > 1")


def _get_schema_error(source: Snapshot, table: Table) -> str | None:
    if not source.has(table):
        return "is missing"
    folders = source.folders[table.name]
    actual_types = (
        dict(source.spark.read.parquet(*folders, mergeSchema=True).dtypes)
        if folders
        else table.types
    )
    mismatched_cols = [
        f"{name} {dtype}"
        for name, dtype in table.types.items()
        if actual_types.get(name) != dtype
    ]
    return f"lacks {', '.join(mismatched_cols)}" if mismatched_cols else None
