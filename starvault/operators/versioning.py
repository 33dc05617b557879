"""Hash-diff history (slowly changing dimension type 2) for multiple batches in one pass.

A single batch is applied in two steps:

1. Close every active row whose ``close_on`` value has a different ``hash_diff`` in the batch.
2. Insert every distinct row of the batch whose ``key`` and ``hash_diff`` match no active row.

Applying a backlog this way would read and rewrite the satellite once per batch. However, step 1
depends only on the batches, so the later batches in which a row stays active can be computed up
front. Step 2 then reduces to skipping the batches in which a matching row is still active.

Batches are numbered from 1, and a set of batches is a bitmask with bit ``b`` set for batch
``b``. Existing active rows are treated as batch 0.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starvault.functions.digests import pack_digests, unpack_digests
from starvault.functions.values import instant_sql
from starvault.operators.joins import lookup_join, union_by_name
from starvault.sources.scratch import materialize

# Each batch in a pass needs one bit of an integer bitmask and three aggregates per key.
MAX_BATCHES = 16


def deduplicate_batches(df: DataFrame, load_dates: Sequence[datetime]) -> DataFrame:
    """Deduplicate rows across the batches in ``load_dates``, ignoring other batches.

    ``load_date`` is replaced by ``sent_in``, a bitmask of the batches containing the row. Most rows
    repeat across exports, so this should run first, even before hashing.
    """
    dates_sql = _load_dates_sql(load_dates)
    return (
        df.filter(f"array_contains({dates_sql}, load_date)")
        .groupBy(*(column for column in df.columns if column != "load_date"))
        .agg(
            expr(
                f"bit_or(shiftleft(1, int(array_position({dates_sql}, load_date)))) AS sent_in"
            )
        )
    )


def merge_versions(
    satellite_df: DataFrame,
    versions_df: DataFrame,
    load_dates: Sequence[datetime],
    key: str,
    close_on: str,
) -> DataFrame:
    """Return ``satellite_df`` with the batches in ``load_dates`` applied, oldest first.

    ``versions_df`` has the satellite's key, attributes and ``hash_diff``, plus ``sent_in`` from
    :func:`deduplicate_batches`. It is scanned several times, so it should be materialized. A version
    closes no rows if its ``close_on`` value is null or its optional ``closes`` column is
    false. All existing rows are returned, including duplicates.
    """
    dates_sql = _load_dates_sql(load_dates)
    num_batches = len(load_dates)
    version_keys = [key, "hash_diff"]
    active_df = pack_digests(satellite_df.filter("is_actived"), version_keys)
    versions_df = pack_digests(versions_df, version_keys)
    closes_sql = "closes" if "closes" in versions_df.columns else "true"
    merge_cols = dict.fromkeys([*version_keys, close_on])
    candidates_df = union_by_name(
        [
            active_df.selectExpr(*merge_cols, "1 AS sent_in", "0 AS closes_in"),
            versions_df.selectExpr(
                *merge_cols, "sent_in", f"IF({closes_sql}, sent_in, 0) AS closes_in"
            ),
        ]
    )
    timeline_df = materialize(
        _build_hash_timeline(candidates_df, close_on, num_batches)
    )

    def add_closing_batches(df: DataFrame) -> DataFrame:
        # A sentinel batch after the last one closes all rows, so every row has a closing batch.
        change_bits = (
            f"IF(timeline[{n}] <> hash_diff, {2 << n}, 0)" for n in range(num_batches)
        )
        closing_mask = expr(" + ".join([*change_bits, str(2 << num_batches)]))
        return lookup_join(df, timeline_df, [close_on]).withColumn(
            "closers", closing_mask
        )

    def end_date_sql(opening_batch: str) -> str:
        return f"try_element_at({dates_sql}, {opening_batch} + bit_count({_active_batches_sql(opening_batch)}) + 1)"

    updated_df = add_closing_batches(active_df).withColumns(
        {
            "is_actived": expr(f"{end_date_sql('0')} IS NULL"),
            "end_date": expr(f"coalesce({end_date_sql('0')}, end_date)"),
        }
    )
    opening_batches_df = _find_opening_batches(
        add_closing_batches(candidates_df), key, num_batches
    )
    new_versions_df = (
        add_closing_batches(
            lookup_join(versions_df, opening_batches_df, version_keys, "inner")
        )
        .withColumn("opened", expr(f"explode(sequence(1, {num_batches}))"))
        .filter("bit_get(sent_in & open_in, opened) = 1")
    )
    inserted_df = new_versions_df.selectExpr(
        "*",
        f"{end_date_sql('opened')} IS NULL AS is_actived",
        f"element_at({dates_sql}, opened) AS load_date",
        f"{end_date_sql('opened')} AS end_date",
    )
    columns = satellite_df.columns
    merged_df = union_by_name(
        [updated_df.select(columns), inserted_df.select(columns).distinct()]
    )
    return union_by_name(
        [
            satellite_df.filter("is_actived IS NOT TRUE"),
            unpack_digests(merged_df, version_keys),
        ]
    )


def _load_dates_sql(load_dates: Sequence[datetime]) -> str:
    if not 0 < len(load_dates) <= MAX_BATCHES:
        raise ValueError(
            f"a pass takes 1 to {MAX_BATCHES} batches, got {len(load_dates)}"
        )
    return f"array({', '.join(map(instant_sql, sorted(load_dates)))})"


def _build_hash_timeline(
    candidates_df: DataFrame, close_on: str, num_batches: int
) -> DataFrame:
    """Return each batch's hash per ``close_on`` value: null if none, ``several`` if more than one.

    This is enough to close rows, and its size is fixed regardless of how many versions a value has.
    Values whose existing and incoming rows all share one hash close nothing and are excluded. The
    result therefore scales with the number of changes and is usually small enough to broadcast.
    """

    def batch_hash_sql(batch: int) -> str:
        hash_sql = f"IF(bit_get(closes_in, {batch}) = 1, hash_diff, NULL)"
        return (
            f"IF(min({hash_sql}) < max({hash_sql}), binary('several'), min({hash_sql}))"
        )

    timeline_sql = ", ".join(
        batch_hash_sql(batch) for batch in range(1, num_batches + 1)
    )
    return (
        candidates_df.dropna(subset=[close_on])
        .groupBy(close_on)
        .agg(
            expr(f"array({timeline_sql}) AS timeline"),
            expr("min(hash_diff) < max(hash_diff) AND max(closes_in) > 0 AS contested"),
        )
        .filter("contested")
        .drop("contested")
    )


def _active_batches_sql(opening_batch: str) -> str:
    """Build SQL for the bitmask of batches after ``opening_batch`` and before the row's next closing batch."""
    after_open_mask = f"shiftleft(-2, {opening_batch})"
    closing_mask = f"(closers & {after_open_mask})"
    before_close_mask = f"(({closing_mask} - 1) & ~{closing_mask})"
    return f"({after_open_mask} & {before_close_mask})"


def _find_opening_batches(
    candidates_df: DataFrame, key: str, num_batches: int
) -> DataFrame:
    """Return the versions to insert, each with a bitmask (``open_in``) of the batches that insert it.

    An insert is skipped while a row with the same ``key`` and ``hash_diff`` is still active, even
    under a different ``close_on`` value. A skipped row cannot suppress later inserts, so the batches
    are folded in order.
    """

    def batch_state_sql(batch: int) -> str:
        active_mask = (
            f"IF(bit_get(sent_in, {batch}) = 1, {_active_batches_sql(str(batch))}, 0)"
        )
        return f"struct({batch} AS batch, bit_or({active_mask}) AS survived)"

    skipped_mask = """
        aggregate(sendings, 0,
                  (so_far, sent) -> IF(bit_get(so_far, sent.batch) = 1, so_far, so_far | sent.survived))
    """
    return (
        candidates_df.groupBy(key, "hash_diff")
        .agg(
            expr(
                f"array({', '.join(map(batch_state_sql, range(num_batches)))}) AS sendings"
            ),
            expr("bit_or(sent_in) & ~1 AS sent_in"),
        )
        .selectExpr(
            key,
            "hash_diff",
            f"IF(sent_in = 0, 0, sent_in & ~{skipped_mask}) AS open_in",
        )
        .filter("open_in <> 0")
    )
