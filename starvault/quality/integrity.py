"""Post-load checks of the integrity constraints that a database would enforce on the vault."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.operators.joins import union_by_name
from starvault.operators.periods import find_overlapping_groups
from starvault.schemas import ENTITIES, LINK_TRANSACTION, PARENTS
from starvault.sources.warehouse import Snapshot, open_tables

# SQL expressions for the violations per key, based on the counts from _count_key_occurrences.
_HUB_CHECKS = {
    "duplicate_key": "int(hub_rows > 1)",
    "no_satellite": "IF(versions = 0, hub_rows, 0)",
}
_SATELLITE_CHECKS = {
    "orphan": "IF(hub_rows = 0, versions, 0)",
    "several_active": "int(active > 1)",
    "flag_mismatch": "misflagged",
    "ends_before_start": "reversed",
    "overlap": "overlapping",
}
_UNKNOWN_PARENT_CHECK = "IF(hub_rows = 0, linked_sales, 0)"


def audit_integrity(vault: Snapshot) -> DataFrame:
    """Count the ``violations`` of each check on each vault table, including zero counts.

    Hubs and link: ``duplicate_key`` (keys with multiple rows) and ``no_satellite`` (rows without a
    satellite row). Link: ``unknown_<parent>`` (rows whose parent is not in its hub). Satellites:
    ``orphan`` (rows without a hub row), ``several_active`` (keys with multiple active rows),
    ``overlap`` (keys with overlapping validity periods), ``flag_mismatch`` (rows whose active
    flag contradicts their ``end_date``) and ``ends_before_start``.
    """
    check_exprs = []
    for entity in ENTITIES:
        check_exprs += _violation_count_exprs(entity.name, entity.hub.name, _HUB_CHECKS)
        check_exprs += _violation_count_exprs(
            entity.name, entity.satellite.name, _SATELLITE_CHECKS
        )
        if entity in PARENTS:
            parent_check = {f"unknown_{entity.name}": _UNKNOWN_PARENT_CHECK}
            check_exprs += _violation_count_exprs(
                entity.name, LINK_TRANSACTION.name, parent_check
            )
    summary = _count_key_occurrences(vault).agg(
        expr(f"array({', '.join(check_exprs)}) AS checks")
    )
    return summary.selectExpr("inline(checks)")


def _violation_count_exprs(
    entity_name: str, table_name: str, checks: Mapping[str, str]
) -> list[str]:
    return [
        f"struct('{table_name}' AS table_name, '{check_name}' AS check_name,"
        f" coalesce(sum({violation_expr}) FILTER (WHERE entity = '{entity_name}'), 0) AS violations)"
        for check_name, violation_expr in checks.items()
    ]


def _count_key_occurrences(vault: Snapshot) -> DataFrame:
    """Count each entity key's occurrences per table, using one aggregation instead of eleven joins."""
    link = vault.read(LINK_TRANSACTION)

    def select_with_key(entity, df, *columns):
        return df.selectExpr(
            f"'{entity.name}' AS entity", f"{entity.key} AS key", *columns
        )

    satellites = union_by_name(
        select_with_key(
            entity, vault.read(entity.satellite), "is_actived", "load_date", "end_date"
        )
        for entity in ENTITIES
    )
    occurrences = union_by_name(
        [
            *(
                select_with_key(entity, vault.read(entity.hub), "1 AS hub_rows")
                for entity in ENTITIES
            ),
            *(select_with_key(entity, link, "1 AS linked_sales") for entity in PARENTS),
            find_overlapping_groups(satellites, ["key", "entity"]).selectExpr(
                "*", "1 AS overlapping"
            ),
            satellites.selectExpr(
                "entity",
                "key",
                "1 AS versions",
                "int(is_actived) AS active",
                "int(is_actived = (end_date IS NOT NULL)) AS misflagged",
                "int(end_date < load_date) AS reversed",
            ),
        ]
    )
    count_columns = [
        name for name in occurrences.columns if name not in ("entity", "key")
    ]
    return occurrences.groupBy("entity", "key").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )


def vault_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vault's key uniqueness, referential integrity and validity periods."""
    return audit_integrity(open_tables(spark, data_dir))
