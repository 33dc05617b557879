"""Incremental updates of streaming aggregate tables, upserting only the rows a micro-batch affects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starvault.operators.joins import union_by_name, upsert
from starvault.schemas import Table
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Transaction, get_affected_partitions


def merge_increments(
    txn: Transaction,
    table: Table,
    increments_df: DataFrame,
    keys: list[str],
    combine: Sequence[Column],
    deleted: str = "false",
) -> None:
    """Merge ``increments_df`` into the table's aggregates by ``keys``.

    ``combine`` aggregates an existing row with its increments. Results matching the SQL predicate
    ``deleted`` are removed from the table. Only the affected partitions are read and rewritten.
    """
    partitions = get_affected_partitions(table, increments_df)
    existing_df = txn.read_parts(table, partitions)
    matched_df = existing_df.join(
        increments_df.select(keys).distinct(), keys, "left_semi"
    )
    updates_df = materialize(
        union_by_name([matched_df, increments_df]).groupBy(keys).agg(*combine)
    )
    txn.replace_parts(table, partitions, upsert(existing_df, updates_df, keys, deleted))
