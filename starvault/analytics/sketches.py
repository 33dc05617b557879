"""Approximate aggregations using fixed-size sketches, where exact results would need a large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from starvault.schemas import Table
from starvault.sources.warehouse import Warehouse, open_tables, create_sandbox
from starvault.vault.current import get_current_sales, get_dated_sales

CUSTOMER_SKETCHES = Table(
    "mart",
    "store_month_customer_sketches",
    ("hk_store string", "sale_month date", "sale_count bigint", "customers binary"),
)

# 2^13 HyperLogLog registers take 4 KB and have a standard error of about 1%.
_HLL_LOG_REGISTERS = 13
# A KLL sketch of this size has a normalized rank error of about 0.001.
_KLL_SIZE = 2048
_SKETCHES_PER_MERGE = 512

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_customer_sketches(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the table of HyperLogLog customer sketches per store and month."""
    with warehouse.transaction() as txn:
        sketches = (
            get_dated_sales(txn)
            .groupBy("hk_store", "sale_month")
            .agg(
                expr("count(*) AS sale_count"),
                hll_sketch_agg("hk_customer", _HLL_LOG_REGISTERS).alias("customers"),
            )
        )
        txn.replace(CUSTOMER_SKETCHES, sketches)
    return warehouse.read(CUSTOMER_SKETCHES)


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by store-month, store, month and overall, using only the sketches."""
    return (
        sketches.cube("hk_store", "sale_month")
        .agg(
            expr(
                "array('store_month', 'store', 'month', 'all')[int(grouping_id())] AS grain"
            ),
            expr("sum(sale_count) AS sale_count"),
            expr(
                "hll_sketch_estimate(hll_union_agg(customers)) AS estimated_customers"
            ),
        )
        .select("grain", "hk_store", "sale_month", "sale_count", "estimated_customers")
    )


def estimate_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate sale amount quantiles per store, along with the exact count, minimum and maximum.

    The sketches store integer cents, so every estimate is an observed amount. They are merged
    in two stages so that no single task receives a sketch from every partition.
    """
    shard_sketches = (
        sales.filter("total_amount IS NOT NULL")
        .withColumn("shard", expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"))
        .groupBy("hk_store", "shard")
        .agg(
            expr("count(*) AS sales"),
            expr("min(total_amount) AS smallest"),
            expr("max(total_amount) AS largest"),
            expr(
                f"kll_sketch_agg_bigint(bigint(total_amount * 100), {_KLL_SIZE}) AS cents"
            ),
        )
    )
    store_sketches = shard_sketches.groupBy("hk_store").agg(
        expr("sum(sales) AS sale_count"),
        expr("min(smallest) AS min_amount"),
        expr("max(largest) AS max_amount"),
        expr(f"kll_merge_agg_bigint(cents, {_KLL_SIZE}) AS cents"),
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS decimal(18,2)) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return store_sketches.selectExpr(
        "hk_store", "sale_count", "min_amount", *quantile_exprs, "max_amount"
    )


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at four grains from one stored sketch per store and month."""
    return estimate_customers(store_customer_sketches(create_sandbox(spark, data_dir)))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each store's sale amounts."""
    return estimate_amount_quantiles(get_current_sales(open_tables(spark, data_dir)))
