"""Exact distinct customer and transaction counts per store and day, updated incrementally."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starvault.functions.values import day
from starvault.operators.joins import lookup_join, union_by_name
from starvault.schemas import STAGED_SALES, Table
from starvault.session import run_concurrently
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Transaction, get_affected_partitions
from starvault.staging.keys import with_keys
from starvault.streaming.runner import StreamJob
from starvault.streaming.totals import merge_increments

_STORE_DAY_FIELDS = ("hk_store string", "sale_day date")
_MONTH_PARTITION = "left(string(sale_day), 7)"

STORE_DAILY_CUSTOMERS = Table(
    "mart",
    "store_daily_customers",
    (
        *_STORE_DAY_FIELDS,
        "customer_count bigint",
        "transaction_count bigint",
        "last_load_date timestamp_ntz",
    ),
    part=_MONTH_PARTITION,
)
COUNTED_MEMBERS = Table(
    "state",
    "store_day_members",
    (*_STORE_DAY_FIELDS, "is_customer boolean", "member string"),
    part=_MONTH_PARTITION,
)
UNDATED_ROWS = Table(
    "quarantine",
    "undated_rows",
    (
        "transaction_id string",
        "hk_customer string",
        "hk_store string",
        "transaction_date string",
        "load_date timestamp_ntz",
    ),
)

_STORE_DAY_KEY = ["hk_store", "sale_day"]


def _extract_visits(staged: DataFrame) -> DataFrame:
    sale_day = day("transaction_date").alias("sale_day")
    return with_keys(staged).select(*UNDATED_ROWS.columns, "bk_transaction", sale_day)


def _count_visits(change: Transaction, visits: DataFrame) -> None:
    """Update the counts from rows with a valid date and quarantine the rest in ``undated_rows``."""
    undated_df = visits.filter("sale_day IS NULL").hint("rebalance")
    actions = [
        partial(_update_distinct_counts, change, visits.filter("sale_day IS NOT NULL")),
        partial(change.append, UNDATED_ROWS, undated_df),
    ]
    run_concurrently(change.spark, actions)


def _update_distinct_counts(change: Transaction, dated: DataFrame) -> None:
    """Add unseen customers and transactions per store and day to the state table and the counts."""
    unpivot_expr = (
        "stack(2, true, hk_customer, false, bk_transaction) AS (is_customer, member)"
    )
    incoming_df = materialize(
        dated.selectExpr(*_STORE_DAY_KEY, unpivot_expr, "load_date")
        .filter("member IS NOT NULL")
        .groupBy(COUNTED_MEMBERS.columns)
        .agg(expr("max(load_date) AS last_load_date"))
    )
    # A micro-batch affects few store-day keys, so filtering on them keeps most state out of the shuffle.
    store_days_df = incoming_df.groupBy(_STORE_DAY_KEY).agg(
        expr("max(last_load_date) AS last_load_date")
    )
    state_df = change.read_parts(
        COUNTED_MEMBERS, get_affected_partitions(COUNTED_MEMBERS, incoming_df)
    )
    existing_df = lookup_join(state_df, store_days_df, _STORE_DAY_KEY, "left_semi")
    inserted_df = change.append(
        COUNTED_MEMBERS,
        incoming_df.join(existing_df, COUNTED_MEMBERS.columns, "left_anti"),
    )

    counts_df = inserted_df.selectExpr(
        *_STORE_DAY_KEY,
        "int(is_customer) AS customer_count",
        "int(NOT is_customer) AS transaction_count"
    )
    aggs = [
        expr("sum(customer_count) AS customer_count"),
        expr("sum(transaction_count) AS transaction_count"),
        expr("max(last_load_date) AS last_load_date"),
    ]
    merge_increments(
        change,
        STORE_DAILY_CUSTOMERS,
        union_by_name([counts_df, store_days_df]),
        _STORE_DAY_KEY,
        aggs,
    )


STORE_DAYS = StreamJob(
    "store_daily_customers",
    STAGED_SALES,
    [STORE_DAILY_CUSTOMERS, COUNTED_MEMBERS, UNDATED_ROWS],
    _extract_visits,
    _count_visits,
)
