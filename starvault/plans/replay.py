"""Replay corrected and late-arriving rows from quarantine without overwriting newer data."""

import logging
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starvault.functions.values import timestamp_ntz_literal
from starvault.marts.publish import vault_transaction
from starvault.operators.joins import lookup_join, union_by_name
from starvault.plans.refresh import load_runs
from starvault.plans.vault_runs import RUN_INTERVAL
from starvault.schemas import (
    CORRECTED_LINES,
    ENTITIES,
    EXPORT_LINES,
    LATE_ROWS,
    REJECTED_LINES,
    RECEIVED_KEYS,
    Entity,
    Table,
)
from starvault.session import run_concurrently
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, Transaction, Warehouse, create_sandbox
from starvault.staging.batches import (
    LateBatchError,
    get_batch_dates,
    get_completed_batches,
    filter_batches,
)
from starvault.staging.keys import with_keys
from starvault.staging.lines import ACCEPTED, judge_lines
from starvault.vault.changes import get_changed_rows
from starvault.vault.load import merge_batches, get_latest_load_date

log = logging.getLogger(__name__)

_REPLAYED_AT = "replayed_at timestamp_ntz"
REPLAYED_LINES = Table(
    "quarantine", "replayed_lines", (*REJECTED_LINES.fields, _REPLAYED_AT)
)
REPLAYED_ROWS = Table("quarantine", "replayed_rows", (*LATE_ROWS.fields, _REPLAYED_AT))
UNUSED_CORRECTIONS = Table(
    "quarantine",
    "unused_corrections",
    ("file_name string", "line_no bigint", "reason string", "line_text string"),
)

_LINE_KEY = ["file_name", "line_no"]


def replay_corrections(
    warehouse: Warehouse, corrections_df: DataFrame, load_time: datetime
) -> None:
    """Load quarantined lines whose latest correction is valid, as a batch at ``load_time``.

    Ties on ``corrected_at`` are broken by the greatest ``line_text``. Corrected lines move to
    ``replayed_lines`` in the commit that loads them, so none is loaded twice; the rest stay in
    quarantine. ``unused_corrections`` lists corrections that are still invalid or that match no
    line (``no_such_line``).
    """
    latest_text = expr("max(struct(corrected_at, line_text)).line_text AS line_text")
    corrections_df = materialize(corrections_df.groupBy(*_LINE_KEY).agg(latest_text))
    with vault_transaction(warehouse) as txn:
        txn.create_if_absent(REJECTED_LINES, REPLAYED_LINES)
        rejected_df = txn.read(REJECTED_LINES)
        validated_df = materialize(
            judge_lines(rejected_df.drop("line_text").join(corrections_df, _LINE_KEY))
        )
        unmatched_df = corrections_df.join(
            union_by_name([rejected_df, txn.read(REPLAYED_LINES)]),
            _LINE_KEY,
            "left_anti",
        )
        invalid_df = validated_df.filter(f"NOT {ACCEPTED}").withColumnRenamed(
            "outcome", "reason"
        )
        unused_df = union_by_name(
            [unmatched_df.withColumn("reason", lit("no_such_line")), invalid_df]
        )
        if unused_count := txn.replace(UNUSED_CORRECTIONS, unused_df).count():
            log.warning(
                "%d corrections mend nothing; see %s",
                unused_count,
                txn.newest_folder(UNUSED_CORRECTIONS),
            )

        accepted_df = validated_df.filter(ACCEPTED)
        if not accepted_df.isEmpty():
            _merge_late_rows(txn, materialize(with_keys(accepted_df)), load_time)
            replayed_df = rejected_df.join(accepted_df, _LINE_KEY, "left_semi")
            txn.append(
                REPLAYED_LINES,
                replayed_df.withColumn("replayed_at", timestamp_ntz_literal(load_time)),
            )
            txn.replace(
                REJECTED_LINES, rejected_df.join(accepted_df, _LINE_KEY, "left_anti")
            )


def replay_late_rows(warehouse: Warehouse, load_time: datetime) -> None:
    """Load the late-arriving rows quarantined by the vault stream and move them to ``replayed_rows``."""
    with vault_transaction(warehouse) as txn:
        late_df = txn.read_or_empty(LATE_ROWS)
        if not late_df.isEmpty():
            _merge_late_rows(txn, late_df, load_time)
            txn.append(
                REPLAYED_ROWS,
                late_df.withColumn("replayed_at", timestamp_ntz_literal(load_time)),
            )
            txn.assign(LATE_ROWS, [])


def _merge_late_rows(
    txn: Transaction, keyed_df: DataFrame, load_time: datetime
) -> None:
    """Merge rows from earlier runs, identified by their ``load_date``, as one new batch."""
    if load_time <= get_latest_load_date(txn):
        raise LateBatchError(
            f"a replay needs a load time after {get_latest_load_date(txn)}, not {load_time}"
        )
    batches = [(keyed_df, [entity.hub for entity in ENTITIES])]
    batches += [
        (_drop_superseded_rows(txn, entity, keyed_df), [entity.satellite])
        for entity in ENTITIES
    ]
    load_time_col = timestamp_ntz_literal(load_time)
    merge_tasks = [
        partial(
            merge_batches,
            txn,
            df.withColumn("load_date", load_time_col),
            [load_time],
            tables,
        )
        for df, tables in batches
    ]
    run_concurrently(txn.spark, merge_tasks)
    txn.append(RECEIVED_KEYS, keyed_df.withColumn("replayed_at", load_time_col))


def _drop_superseded_rows(
    snapshot: Snapshot, entity: Entity, keyed_df: DataFrame
) -> DataFrame:
    """Drop late rows whose key also appears in a later run, whether it arrived on time or late.

    If a row's own run already delivered the key on time, ``closes`` is false: the row is added
    alongside that run's versions as if it had arrived with them.
    """
    key = entity.close_on
    late_keys_df = keyed_df.selectExpr(key, "load_date", "false AS on_time").dropna()
    history_df = lookup_join(
        _get_key_history(snapshot, entity),
        late_keys_df.select(key).distinct(),
        [key],
        "left_semi",
    )
    latest_df = (
        union_by_name([history_df, late_keys_df])
        .groupBy(key)
        .agg(expr("max(struct(load_date, on_time)) AS latest"))
    )
    return (
        lookup_join(keyed_df, latest_df, [key])
        .filter("latest IS NULL OR latest.load_date = load_date")
        .withColumn("closes", expr("latest.on_time IS NOT TRUE"))
    )


def _get_key_history(snapshot: Snapshot, entity: Entity) -> DataFrame:
    """Return the keys received per run. For batches loaded directly from a table, only versions are known."""
    received_df = snapshot.read_or_empty(RECEIVED_KEYS)
    history_df = received_df.selectExpr(
        entity.close_on, "load_date", "replayed_at IS NULL AS on_time"
    )
    recorded_batches = get_batch_dates(
        received_df.selectExpr("coalesce(replayed_at, load_date) AS load_date")
    )
    if unrecorded_batches := sorted(
        set(get_completed_batches(snapshot, entity.satellite)) - set(recorded_batches)
    ):
        versions_df = filter_batches(
            snapshot.read(entity.satellite), unrecorded_batches
        )
        return union_by_name(
            [
                history_df,
                versions_df.selectExpr(entity.close_on, "load_date", "true AS on_time"),
            ]
        )
    return history_df


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports, replay the corrected lines one run later, and return the changed vault rows."""
    warehouse = create_sandbox(spark, data_dir)
    lines_df = warehouse.read(EXPORT_LINES)
    corrections_df = warehouse.read(CORRECTED_LINES)
    runs = get_batch_dates(lines_df)
    load_runs(warehouse, runs, lambda run: nullcontext(filter_batches(lines_df, [run])))
    before = warehouse.snapshot()
    last_corrected_at = corrections_df.agg(F.max("corrected_at")).first()[0]
    replay_corrections(
        warehouse,
        corrections_df,
        max([*runs, last_corrected_at or datetime.min]) + RUN_INTERVAL,
    )
    return get_changed_rows(before, warehouse.snapshot())
