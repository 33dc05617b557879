"""Changed rows and load metrics, computed by diffing vault snapshots from before and after a load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starvault.functions.values import instant_sql
from starvault.operators.joins import union_by_name
from starvault.schemas import ENTITIES, VAULT_TABLES
from starvault.sources.warehouse import Snapshot


def get_vault_rows(vault: Snapshot) -> DataFrame:
    """Union all eight vault tables into one schema: ``table_name``, ``hash_key`` and ``load_date``,
    plus ``hash_diff``, ``is_actived`` and ``end_date`` for satellites."""

    def project_table(table, key_col, *extra_cols):
        return vault.read_or_empty(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_col} AS hash_key",
            "load_date",
            *extra_cols,
        )

    version_cols = ("hash_diff", "is_actived", "end_date")
    hub_dfs = [project_table(entity.hub, entity.key) for entity in ENTITIES]
    return union_by_name(
        hub_dfs
        + [
            project_table(entity.satellite, entity.key, *version_cols)
            for entity in ENTITIES
        ]
    )


def get_changed_rows(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the new or updated rows of ``after``, in the :func:`get_vault_rows` schema."""
    return get_vault_rows(_exclude_shared_folders(after, before)).exceptAll(
        get_vault_rows(_exclude_shared_folders(before, after))
    )


def _exclude_shared_folders(snapshot: Snapshot, other: Snapshot) -> Snapshot:
    """Return ``snapshot`` without the folders it shares with ``other``, whose rows are identical."""
    other_paths = set().union(*other.folders.values())
    folders = {
        name: [path for path in paths if path not in other_paths]
        for name, paths in snapshot.folders.items()
    }
    return Snapshot(snapshot.spark, folders)


def build_load_log(
    before: Snapshot, after: Snapshot, load_dates: Sequence[datetime]
) -> DataFrame:
    """Return metrics per table and batch loaded between two snapshots: rows inserted and closed,
    and the total and active row counts after the batch."""
    load_dates_sql = f"CAST(array({', '.join(map(instant_sql, load_dates))}) AS array<timestamp_ntz>)"
    baseline_df = _count_table_rows(before)
    batch_spine_df = baseline_df.selectExpr(
        "table_name", f"explode({load_dates_sql}) AS load_date"
    )
    batch_counts_df = (
        union_by_name([_get_change_events(before, after), baseline_df, batch_spine_df])
        .groupBy("table_name", "load_date")
        .agg(*_sums("inserted_rows", "closed_rows", "stored_rows", "stored_active"))
    )
    table_window = Window.partitionBy("table_name")
    running_window = table_window.orderBy("load_date")
    inserted = F.sum("inserted_rows").over(running_window)
    closed = F.sum("closed_rows").over(running_window)
    return batch_counts_df.select(
        "table_name",
        "load_date",
        "inserted_rows",
        "closed_rows",
        (F.sum("stored_rows").over(table_window) + inserted).alias("total_rows"),
        (F.sum("stored_active").over(table_window) + inserted - closed).alias(
            "active_rows"
        ),
    ).filter(f"array_contains({load_dates_sql}, load_date)")


def summarize_run_changes(
    before: Snapshot, after: Snapshot, load_date: datetime
) -> DataFrame:
    """Return per-table metrics for the single run between two snapshots: rows inserted and
    closed, distinct keys changed, and the total row count after the run."""
    changed_key = expr(
        f"IF(load_date = {instant_sql(load_date)}, hash_key, NULL) AS changed_key"
    )
    key_counts_df = (
        union_by_name([_get_change_events(before, after), _count_table_rows(before)])
        .groupBy("table_name", changed_key)
        .agg(*_sums("inserted_rows", "closed_rows", "stored_rows"))
    )
    return key_counts_df.groupBy("table_name").agg(
        *_sums("inserted_rows", "closed_rows"),
        expr("count_if(inserted_rows > 0 OR closed_rows > 0) AS changed_keys"),
        expr("sum(stored_rows + inserted_rows) AS total_rows"),
    )


def _get_change_events(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each row's insert and close events, weighted +1 in ``after`` and -1 in ``before``.

    Only folders that differ between the snapshots are read. When summed per timestamp, rows
    rewritten unchanged cancel out without a join, even if they have a batch's load timestamp.
    """
    snapshots = {
        -1: _exclude_shared_folders(before, after),
        1: _exclude_shared_folders(after, before),
    }
    signed_df = union_by_name(
        get_vault_rows(vault).withColumn("sign", lit(sign))
        for sign, vault in snapshots.items()
    )
    return (
        signed_df.selectExpr("*", "explode(array(false, true)) AS closing")
        .filter("NOT closing OR is_actived IS FALSE")
        .selectExpr(
            "table_name",
            "hash_key",
            "IF(closing, end_date, load_date) AS load_date",
            "IF(closing, 0, sign) AS inserted_rows",
            "IF(closing, sign, 0) AS closed_rows",
        )
    )


def _count_table_rows(vault: Snapshot) -> DataFrame:
    """Return one literal row per vault table with its ``stored_rows`` and ``stored_active`` counts.

    Counting scans no hub or link columns, and only the active flag of each satellite.
    """
    counts_df = (
        get_vault_rows(vault)
        .groupBy("table_name")
        .agg(count("*"), expr("count_if(is_actived IS NOT FALSE)"))
    )
    row_counts = {table.name: (0, 0) for table in VAULT_TABLES} | {
        row[0]: row[1:] for row in counts_df.collect()
    }
    values_sql = ", ".join(
        f"('{name}', {total}L, {active}L)"
        for name, (total, active) in row_counts.items()
    )
    return vault.spark.sql(
        f"VALUES {values_sql} AS sizes(table_name, stored_rows, stored_active)"
    )


def _sums(*columns: str):
    return (expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns)
