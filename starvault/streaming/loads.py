"""The staging and vault loads as streams, in place of a schedule."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starvault.functions.values import timestamp_ntz_literal
from starvault.operators.first_seen import get_earliest_records
from starvault.operators.joins import union_by_name
from starvault.schemas import (
    EXPORT_LINES,
    KEYED_SALES,
    LINK_TRANSACTION,
    LATE_ROWS,
    REJECTED_LINES,
    RECEIVED_KEYS,
    STAGED_SALES,
    UNREADABLE_AMOUNTS,
    UNREADABLE_DATES,
    VAULT_TABLES,
    Table,
)
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, Transaction, get_affected_partitions
from starvault.staging.batches import get_batch_dates, filter_batches
from starvault.staging.keys import KEY_COLUMNS, with_keys
from starvault.staging.lines import judge_lines
from starvault.staging.load import stage_lines
from starvault.streaming.runner import CsvStreamJob, StreamJob
from starvault.vault.load import split_into_passes, merge_batches, get_latest_load_date

log = logging.getLogger(__name__)

NEW_TRANSACTIONS = Table(
    "feed",
    "new_transactions",
    (
        "hk_transaction string",
        *(f"{name} string" for name in KEY_COLUMNS["transaction"]),
        "load_date timestamp_ntz",
        "arrival bigint",
    ),
    part="left(hk_transaction, 1)",
)


def _stage(change: Transaction, judged: DataFrame) -> None:
    stage_lines(change, judged, keep_earlier=True)


def _load_vault(change: Transaction, arrived: DataFrame) -> None:
    """Batches must arrive whole and oldest first; those arriving together stay separate loads.

    Rows that come after their own or a newer batch was finished go to ``overtaken_rows``, to be
    replayed. Loading them here would rewrite history, and failing would block the stream for good.
    """
    keyed = change.replace(KEYED_SALES, arrived)
    load_dates = get_batch_dates(keyed)
    reached = get_latest_load_date(change)
    overtaken = [date for date in load_dates if date <= reached]
    if overtaken:
        change.append(LATE_ROWS, filter_batches(keyed, overtaken))
        log.warning(
            "rows of past batches were set aside in %s", change.newest_folder(LATE_ROWS)
        )
        on_time = keyed.filter(col("load_date") > timestamp_ntz_literal(reached))
        change.append(RECEIVED_KEYS, on_time.withColumn("replayed_at", lit(None)))
    else:
        change.attach(RECEIVED_KEYS, change.folders[KEYED_SALES.name])
    for dates in split_into_passes(load_dates[len(overtaken) :]):
        merge_batches(change, keyed, dates)


def _transaction_versions(staged: DataFrame) -> DataFrame:
    return with_keys(staged).select(
        "hk_transaction", *KEY_COLUMNS["transaction"], "load_date"
    )


def _append_new_versions(change: Transaction, arrived: DataFrame) -> None:
    """Append, under the next arrival number, each version that neither the link nor the feed has yet."""
    versions = materialize(get_earliest_records(arrived, "hk_transaction"))
    fed = change.read_parts(
        NEW_TRANSACTIONS, get_affected_partitions(NEW_TRANSACTIONS, versions)
    )
    known = union_by_name(
        rows.select("hk_transaction")
        for rows in (change.read_or_empty(LINK_TRANSACTION), fed)
    )
    # A small arrival is broadcast here, so that the known keys are filtered where they lie.
    repeated = known.join(versions, "hk_transaction", "left_semi")
    arrival = change.properties[NEW_TRANSACTIONS.name] = get_latest_offset(change) + 1
    unseen = versions.join(repeated, "hk_transaction", "left_anti")
    change.append(NEW_TRANSACTIONS, unseen.withColumn("arrival", lit(arrival)))


def get_latest_offset(state: Snapshot) -> int:
    """How far the feed has come. Arrivals count from 1."""
    return state.properties.get(NEW_TRANSACTIONS.name, 0)


def read_feed(state: Snapshot, after: int = 0) -> DataFrame:
    """What the feed has gained since the arrival ``after``.

    A reader that remembers each snapshot's :func:`last_arrival` gets every key once, also when
    the feed's files are gathered in between.
    """
    return state.read(NEW_TRANSACTIONS).filter(col("arrival") > after).drop("arrival")


_STAGING_TABLES = [STAGED_SALES, REJECTED_LINES]
_LOADED_TABLES = [*VAULT_TABLES, UNREADABLE_AMOUNTS, UNREADABLE_DATES, RECEIVED_KEYS]

STAGE_FILES = StreamJob(
    "stage_files", EXPORT_LINES, _STAGING_TABLES, judge_lines, _stage
)
STAGE_CSV = CsvStreamJob(
    "stage_csv", EXPORT_LINES, _STAGING_TABLES, judge_lines, _stage
)
VAULT_LOAD = StreamJob(
    "vault_load", STAGED_SALES, _LOADED_TABLES, with_keys, _load_vault
)
TRANSACTION_FEED = StreamJob(
    "new_transactions",
    STAGED_SALES,
    [NEW_TRANSACTIONS],
    _transaction_versions,
    _append_new_versions,
)


def count_lines_by_outcome(state: Snapshot) -> DataFrame:
    """Per file and ``outcome``, the lines that have reached staging or the quarantine so far."""
    accepted = state.read(STAGED_SALES).selectExpr(
        "file_name", "line_no", "'accepted' AS outcome"
    )
    rejected = state.read(REJECTED_LINES).selectExpr(
        "file_name", "line_no", "reason AS outcome"
    )
    return (
        accepted.unionByName(rejected)
        .groupBy("file_name", "outcome")
        .agg(
            expr("count(*) AS line_count"),
            expr("min(line_no) AS first_line_no"),
            expr("max(line_no) AS last_line_no"),
        )
    )
