"""Satellite partitioning, which lets a load rewrite recent rows instead of the full history.

Closed rows are immutable and stored in separate folders. Active transactions are partitioned
by load quarter: exports resend only recent weeks, so a load leaves older quarters unchanged.
Every export contains customers, products and stores of any age, so each of those satellites
keeps its active rows in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when, xxhash64

from starvault.operators.joins import lookup_join
from starvault.schemas import SAT_TRANSACTION, Entity, Table
from starvault.sources.warehouse import Snapshot, Transaction, part_of

CLOSED_PARTITION = "closed"


def write_satellite(
    txn: Transaction,
    satellite: Table,
    df: DataFrame,
    unaffected_folders: Sequence[str] = (),
) -> None:
    """Overwrite the satellite with ``df``, retaining its ``unaffected_folders``."""
    partition_expr = when(
        col("is_actived"), active_partition_expr(satellite)
    ).otherwise(CLOSED_PARTITION)
    new_folders = txn.write_parts(satellite, satellite.conform(df), partition_expr)
    txn.assign(satellite, [*unaffected_folders, *new_folders])


def find_unaffected_folders(
    vault: Snapshot, entity: Entity, versions_df: DataFrame
) -> list[str]:
    """Return the satellite folders with no rows that ``versions_df`` could close or duplicate.

    Folders registered from external locations are never returned, so the first load partitions them.
    """
    satellite = entity.satellite
    closed = [
        folder
        for folder in vault.folders[satellite.name]
        if part_of(folder) == CLOSED_PARTITION
    ]
    active = [
        folder
        for folder in vault.folders[satellite.name]
        if part_of(folder) not in (CLOSED_PARTITION, None)
    ]
    if len(active) < 2:
        return closed

    existing_df = _with_match_hashes(vault.read_folders(satellite, active), entity)
    incoming_df = _with_match_hashes(versions_df, entity).select("mention").distinct()
    partitions_df = (
        lookup_join(existing_df, incoming_df, ["mention"], "left_semi")
        .select(active_partition_expr(satellite))
        .distinct()
    )
    affected_partitions = {partition for (partition,) in partitions_df.collect()}
    return closed + [
        folder for folder in active if part_of(folder) not in affected_partitions
    ]


def active_partition_expr(satellite: Table) -> Column:
    """Return the partition expression for the satellite's active rows."""
    if satellite == SAT_TRANSACTION:
        return expr("'active-' || year(load_date) || 'Q' || quarter(load_date)")
    return lit("active")


def _with_match_hashes(df: DataFrame, entity: Entity) -> DataFrame:
    """Explode the two merge keys into 64-bit hashes. A collision only causes an unnecessary rewrite."""
    return (
        df.withColumn("mention", explode(array(entity.key, entity.close_on)))
        .filter("mention IS NOT NULL")
        .withColumn("mention", xxhash64("mention"))
    )
