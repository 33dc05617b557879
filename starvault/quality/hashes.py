"""Detect stored hashes that differ from the hashes recomputed from the stored values.

Mismatches come from manual edits, or from a vault populated by a loader with different hashing
rules. A load treats such a row as changed when it is exported again, so run this check before
the first load into a migrated vault.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, regexp_replace

from starvault.operators.joins import lookup_join, union_by_name
from starvault.schemas import (
    AMOUNT_COLUMNS,
    ENTITIES,
    PARENTS,
    STAGED_SALES,
    TRANSACTION,
    Entity,
)
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, open_tables
from starvault.staging.keys import build_key_columns
from starvault.vault.versions import (
    get_source_columns,
    build_versions_from_keyed,
    build_versions,
)


def find_hash_mismatches(vault: Snapshot, entity: Entity) -> DataFrame:
    """Return active satellite rows whose hash key or ``hash_diff`` differs from the recomputed value.

    ``effect`` is what reloading the same values would create: a ``new_key`` or only a
    ``new_version``. A ``key_collision`` has no effect: the row is valid, but the hub stores its
    key under the id of another (id, name) pair. ``expected_hash_diff`` uses the stored key.
    Parent ids are read from the hub, so parent rows without a hub row are not checked.
    """
    df = (
        vault.read(entity.satellite)
        .filter("is_actived")
        .withColumnRenamed("hash_diff", "stored_hash_diff")
    )
    if entity in PARENTS:
        hub_ids = vault.read(entity.hub).select(entity.key, entity.id_column)
        df = lookup_join(df, hub_ids, [entity.key], "inner")
    else:
        df = df.withColumns({name: col(name).cast("string") for name in AMOUNT_COLUMNS})
    rehashed = build_versions_from_keyed(
        entity, df.withColumn("expected_key", build_key_columns(entity)[entity.key])
    )
    mismatches = rehashed.filter(
        f"{entity.key} <> expected_key OR stored_hash_diff <> hash_diff"
    )
    if entity not in PARENTS:
        mismatches = _exclude_amount_format_matches(
            materialize(mismatches), vault.read_or_empty(STAGED_SALES)
        )
    return mismatches.selectExpr(
        f"'{entity.name}' AS entity",
        "load_date",
        f"{entity.key} AS stored_key",
        "expected_key",
        "stored_hash_diff",
        "hash_diff AS expected_hash_diff",
        f"""CASE WHEN {entity.key} = expected_key THEN 'new_version'
                 WHEN stored_hash_diff = hash_diff AND {entity in PARENTS} THEN 'key_collision'
                 ELSE 'new_key' END AS effect""",
    )


def _exclude_amount_format_matches(
    mismatches: DataFrame, staged: DataFrame
) -> DataFrame:
    """Drop false positives that arise because loads hash an amount's staged text but store a decimal.

    A transaction is excluded if ``40``, ``40.0`` or ``40.00``, or a staged row, reproduces its hashes.
    """
    columns = get_source_columns(TRANSACTION)
    format_variants = mismatches.select(columns)
    for name in AMOUNT_COLUMNS:
        formats = (
            regexp_replace(col(name).cast("string"), pattern, "")
            for pattern in ("$", "0$", r"\.00$")
        )
        format_variants = format_variants.withColumn(
            name, explode(array_distinct(array(*formats)))
        )
    staged_matches = lookup_join(
        staged, mismatches.select("transaction_id"), ["transaction_id"], "left_semi"
    )
    candidates = build_versions(
        TRANSACTION, union_by_name([format_variants, staged_matches.select(columns)])
    )
    join_keys = [TRANSACTION.key, *columns, "stored_hash_diff"]
    return lookup_join(
        mismatches,
        candidates.withColumnRenamed("hash_diff", "stored_hash_diff"),
        join_keys,
        "left_anti",
    )


def vault_hash_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active vault rows that a load would treat as changed if they were re-exported unchanged."""
    vault = open_tables(spark, data_dir)
    return union_by_name(find_hash_mismatches(vault, entity) for entity in ENTITIES)
