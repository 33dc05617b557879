"""Impute costs for sales that were ingested without one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_current_products, get_current_sales


def estimate_costs(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the cost and profit of each sale that has a total but no cost.

    The cost-to-total ratio is fitted by least squares through the origin. ``basis`` records which
    ratio was used: the sale's ``category``, the ``overall`` fallback, or ``none`` if neither exists.
    """
    enriched = lookup_join(
        sales.filter("total_amount IS NOT NULL"), products, ["hk_product"]
    )
    moments = materialize(
        enriched.filter("cost IS NOT NULL AND total_amount <> 0")
        .groupBy("category")
        .agg(
            expr("sum(double(total_amount) * double(cost)) AS total_by_cost"),
            expr("sum(pow(double(total_amount), 2)) AS total_squared"),
        )
    )
    category_ratios = moments.selectExpr(
        "category", "total_by_cost / total_squared AS category_share"
    )
    overall_ratio = moments.selectExpr("sum(total_by_cost) / sum(total_squared)")
    estimate = "coalesce(category_share, overall_share) * double(total_amount)"
    return (
        lookup_join(
            enriched.filter("cost IS NULL"), category_ratios.dropna(), ["category"]
        )
        .withColumn("overall_share", overall_ratio.scalar())
        .selectExpr(
            "transaction_id",
            "hk_transaction",
            "category",
            "total_amount",
            """CASE WHEN category_share IS NOT NULL THEN 'category'
                    WHEN overall_share IS NOT NULL THEN 'overall' ELSE 'none' END AS basis""",
            f"{estimate} AS estimated_cost",
            f"double(total_amount) - {estimate} AS estimated_profit",
        )
    )


def missing_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost and profit for sales with a missing cost, using sales in the same category."""
    vault = open_tables(spark, data_dir)
    return estimate_costs(get_current_sales(vault), get_current_products(vault))
