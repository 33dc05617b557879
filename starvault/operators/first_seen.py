"""Insert-if-absent loading for hubs and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from starvault.sources.scratch import materialize

# Above this many keys, the hash table of their 64-bit hashes is too large to broadcast to every executor.
MAX_BROADCAST_KEYS = 4_000_000


def get_new_records(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the :func:`get_earliest_records` row for each incoming ``key`` not in ``existing_df``."""
    return (
        get_earliest_records(incoming_df, key)
        .join(existing_df.select(key), key, "left_anti")
        .select(*incoming_df.columns)
    )


def get_new_records_large_history(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    is_recent: Column,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the same rows as :func:`get_new_records`, optimised for a much larger ``existing_df``.

    Most incoming keys match existing rows that satisfy ``is_recent``. If at most ``max_broadcast_keys``
    remain, their hashes are materialized and used to prefilter the older rows. When the hashes fit
    under the session's broadcast threshold, this is a broadcast join and the history is not shuffled.
    """
    unmatched_df = materialize(
        get_new_records(incoming_df, existing_df.filter(is_recent), key)
    )
    older_keys_df = existing_df.filter(~is_recent | is_recent.isNull()).select(key)
    if unmatched_df.count() <= max_broadcast_keys:
        key_hashes_df = materialize(unmatched_df.select(xxhash64(key).alias("sought")))
        older_keys_df = older_keys_df.join(
            key_hashes_df,
            xxhash64(older_keys_df[key]) == key_hashes_df["sought"],
            "left_semi",
        )
    return unmatched_df.join(older_keys_df, key, "left_anti").select(
        *incoming_df.columns
    )


def get_earliest_records(incoming_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the earliest ``load_date``.

    Ties go to the smallest values in column order, nulls first, so the result does not depend
    on row order. A single aggregation handles any number of batches, and partial aggregation
    combines duplicate keys before the shuffle.
    """
    value_cols = [
        column for column in incoming_df.columns if column not in (key, "load_date")
    ]
    return (
        incoming_df.groupBy(key)
        .agg(F.min(struct("load_date", *value_cols)).alias("first"))
        .select(key, "first.*")
    )
