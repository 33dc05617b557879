"""Test skew handling when one key holds a third of the rows, plus column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from starvault.analytics.stores import store_monthly_growth
from starvault.marts import queries
from starvault.operators.as_of import join_as_of
from starvault.operators.joins import lookup_join
from starvault.operators.versioning import merge_versions
from starvault.schemas import LINK_TRANSACTION, SAT_TRANSACTION, VAULT_TABLES, Table
from tests.compare import get_query_plan
from tests.rows import run

ROW_COUNT = 30_000
SKEWED_KEY_EXPR = "string(IF(id % 3 = 0, 0, id))"

# Scale down Spark's size thresholds so that this small dataset triggers AQE skew join handling.
SKEW_TEST_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def cramped(spark):
    session = spark.newSession()
    for name, value in SKEW_TEST_CONF.items():
        session.conf.set(name, value)
    return session


def create_range_df(spark, *select_exprs: str) -> DataFrame:
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(*select_exprs)


def create_skewed_df(spark, table: Table, hot: tuple[str, ...] = ()) -> DataFrame:
    """Create active rows with a skewed key in the ``hot`` columns and the row ID in other data columns."""
    overrides = {
        "is_actived": "true",
        "load_date": "'2025-01-01'",
        "end_date": "NULL",
        **dict.fromkeys(hot, SKEWED_KEY_EXPR),
    }
    return table.conform(
        create_range_df(
            spark, *(f"{overrides.get(name, 'id')} AS {name}" for name in table.columns)
        )
    )


def assert_balanced(df: DataFrame, rows: int = ROW_COUNT) -> None:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == rows
    assert (
        max(count["counts"] for count in partition_ids.value_counts().to_pylist())
        < rows / 5
    )


def test_lookup_join_with_aggregate_splits_skewed_partition(cramped):
    df = create_range_df(cramped, "id", f"{SKEWED_KEY_EXPR} AS key")
    assert_balanced(lookup_join(df, df.groupBy("key").count(), ["key"]))


def test_as_of_join_splits_skewed_partition(cramped):
    df = create_range_df(cramped, "id", f"{SKEWED_KEY_EXPR} AS key", "0 AS day")
    assert_balanced(join_as_of(df, df, ["key"], "day", "latest"))


def test_merge_versions_stays_balanced_with_skewed_transaction_id(cramped):
    existing_df = create_skewed_df(cramped, SAT_TRANSACTION, hot=("transaction_id",))
    incoming_df = existing_df.drop("is_actived", "load_date", "end_date").withColumn(
        "sent_in", lit(2)
    )
    merged_df = merge_versions(
        existing_df, incoming_df, [run(1)], "hk_transaction", "transaction_id"
    )
    assert_balanced(merged_df, rows=ROW_COUNT + ROW_COUNT // 3)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write a skewed vault in which a third of all sales share the same customer, product and store."""
    vault_dir = tmp_path_factory.mktemp("hot")
    for table in VAULT_TABLES:
        skewed_columns = (
            ("hk_customer", "hk_product", "hk_store")
            if table == LINK_TRANSACTION
            else ()
        )
        create_skewed_df(spark, table, skewed_columns).write.parquet(
            str(vault_dir / f"{table.name}.parquet")
        )
    return str(vault_dir)


@pytest.mark.parametrize(
    "mart", [queries.fact_product_cost_profit, queries.fact_customer_behavior]
)
def test_mart_joins_stay_balanced_with_skewed_dimension_keys(cramped, hot_dir, mart):
    assert_balanced(mart(cramped, hot_dir))


def test_report_prunes_columns_and_pushes_down_active_filter(spark, sample_dir):
    plan = get_query_plan(store_monthly_growth(spark, sample_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "hk_transaction",
        "hk_store",
        "transaction_date",
        "total_amount",
        "is_actived",
    }
    assert "EqualTo(is_actived,true)" in plan
