"""Joins and merges that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Keys are compared with null-safe equality, which also enables skew handling: adaptive query
    execution splits a skewed partition only if the join has its own shuffles. Unlike a plain join
    on the same key, a null-safe join never shares them with an upstream or downstream
    aggregation. Spark still broadcasts ``lookup_df`` when its measured size is small enough.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    deleted: str = "false",
) -> DataFrame:
    """Return ``target_df`` with the rows of ``changes_df`` inserted or replaced by key.

    Changes matching the SQL predicate ``deleted`` delete their key instead. The operation is
    idempotent.
    """
    unchanged_df = lookup_join(target_df, changes_df.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(
        changes_df.filter(f"NOT ({deleted})").select(*target_df.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
