"""Incrementally maintain spend per customer, handling rows that amend or reassign earlier sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from starvault.functions.values import parse_amount, has_invalid_amount, sum_amounts
from starvault.plans.maintenance import MAX_FOLDERS, max_folders_per_partition
from starvault.schemas import STAGED_SALES, Table
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Transaction, get_affected_partitions
from starvault.staging.keys import with_keys
from starvault.streaming.runner import StreamJob
from starvault.streaming.totals import merge_increments

# A transaction's current version is the maximum of this struct, compared field by field with nulls lowest.
_TRANSACTION_VERSION_TYPE = (
    "struct<load_date:timestamp_ntz,amount:decimal(18,2),hk_customer:string>"
)

LIVE_CUSTOMER_SPEND = Table(
    "mart",
    "live_customer_spend",
    ("hk_customer string", "transaction_count bigint", "total_spent decimal(38,2)"),
    part="left(hk_customer, 1)",
)
TRANSACTION_CHANGELOG = Table(
    "state",
    "winning_claims",
    (
        "bk_transaction string",
        f"winner {_TRANSACTION_VERSION_TYPE}",
        f"beaten {_TRANSACTION_VERSION_TYPE}",
    ),
    part="left(bk_transaction, 1)",
)


def _extract_transaction_versions(staged: DataFrame) -> DataFrame:
    return (
        with_keys(staged)
        .filter(isnotnull("transaction_id") & ~has_invalid_amount("total_amount"))
        .withColumn("amount", parse_amount("total_amount"))
        .selectExpr("bk_transaction", "struct(load_date, amount, hk_customer) AS claim")
    )


def _update_customer_spend(change: Transaction, claims: DataFrame) -> None:
    """Log each change to a transaction's current version and apply the deltas to customer spend.

    The current version is a maximum, so arrival order does not matter and a micro-batch only
    appends to the changelog. Once a partition reaches ``MAX_FOLDERS`` folders, the changelog is
    compacted to the current version of each transaction.
    """
    if (
        max_folders_per_partition(change.folders[TRANSACTION_CHANGELOG.name])
        >= MAX_FOLDERS
    ):
        compacted_df = (
            change.read(TRANSACTION_CHANGELOG)
            .groupBy("bk_transaction")
            .agg(expr("max(winner) AS winner"))
        )
        change.replace(
            TRANSACTION_CHANGELOG, compacted_df.withColumn("beaten", lit(None))
        )
    incoming_df = materialize(
        claims.groupBy("bk_transaction").agg(expr("max(claim) AS winner"))
    )
    current_df = (
        change.read_parts(
            TRANSACTION_CHANGELOG,
            get_affected_partitions(TRANSACTION_CHANGELOG, incoming_df),
        )
        .join(incoming_df, "bk_transaction", "left_semi")
        .groupBy("bk_transaction")
        .agg(expr("max(winner) AS beaten"))
    )
    candidates_df = incoming_df.join(current_df, "bk_transaction", "left")
    updates_df = change.append(
        TRANSACTION_CHANGELOG, candidates_df.filter("beaten IS NULL OR winner > beaten")
    )

    deltas_df = updates_df.selectExpr(
        """stack(2, winner.hk_customer, 1, winner.amount, beaten.hk_customer, -1, -beaten.amount)
           AS (hk_customer, transaction_count, total_spent)"""
    )
    merge_increments(
        change,
        LIVE_CUSTOMER_SPEND,
        deltas_df.filter("hk_customer IS NOT NULL"),
        keys=["hk_customer"],
        combine=[
            expr("sum(transaction_count) AS transaction_count"),
            sum_amounts("total_spent").alias("total_spent"),
        ],
        deleted="transaction_count = 0",
    )


CUSTOMER_SPEND = StreamJob(
    "customer_spend",
    STAGED_SALES,
    [LIVE_CUSTOMER_SPEND, TRANSACTION_CHANGELOG],
    _extract_transaction_versions,
    _update_customer_spend,
)
