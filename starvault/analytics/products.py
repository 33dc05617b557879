"""Revenue and profitability by product and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from starvault.functions.values import sum_amounts
from starvault.operators.joins import lookup_join
from starvault.operators.ranking import with_running_totals
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_current_products, get_current_sales

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rollup_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales from category, store and month (``depth`` 3) to the grand total (``depth`` 0).

    ``margin`` uses only sales where both ``total_amount`` and ``profit`` are non-null.
    """
    group_columns = ["category", "hk_store", "sale_month"]
    measure_exprs = {
        "revenue": "total_amount",
        "cost": "cost",
        "profit": "profit",
        "rated_revenue": "IF(profit IS NULL, NULL, total_amount)",
        "rated_profit": "IF(total_amount IS NULL, NULL, profit)",
    }
    # Pre-aggregate at the finest grain; a rollup directly over sales would expand each row into four.
    base_totals = (
        lookup_join(sales, products, ["hk_product"])
        .groupBy(*group_columns)
        .agg(
            expr("count(*) AS sales"),
            *(sum_amounts(measure_exprs[name]).alias(name) for name in measure_exprs),
        )
    )
    return (
        base_totals.rollup(*group_columns)
        .agg(
            expr(f"{len(group_columns)} - bit_count(grouping_id()) AS depth"),
            expr("sum(sales) AS sale_count"),
            *(sum_amounts(name).alias(name) for name in measure_exprs),
        )
        .selectExpr(
            "depth",
            *group_columns,
            "sale_count",
            "revenue",
            "cost",
            "profit",
            "try_divide(double(rated_profit), double(rated_revenue)) AS margin",
        )
    )


def get_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most profitable products per store, breaking ties by smallest product key.

    Spark applies the rank limit within each partition before shuffling by store.
    """
    profit_window = Window.partitionBy("hk_store").orderBy(desc("profit"), "hk_product")
    top_products = (
        sales.groupBy("hk_store", "hk_product")
        .agg(
            expr("count(*) AS sale_count"),
            sum_amounts("total_amount").alias("revenue"),
            sum_amounts("profit").alias("profit"),
        )
        .withColumn("profit_rank", row_number().over(profit_window))
        .filter(f"profit_rank <= {top_n}")
    )
    return lookup_join(top_products, products, ["hk_product"]).select(
        "hk_store",
        "profit_rank",
        "hk_product",
        "product_name",
        "sale_count",
        "revenue",
        "profit",
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share of positive revenue."""
    product_revenue = sales.groupBy("hk_product").agg(
        sum_amounts("total_amount").alias("revenue")
    )
    ranked_products = with_running_totals(
        product_revenue,
        [desc("revenue"), "hk_product"],
        {"revenue_rank": lit(1), "cumulative_revenue": expr("greatest(revenue, 0)")},
    )
    preceding_revenue_expr = "100 * (cumulative_revenue - revenue)"
    return ranked_products.selectExpr(
        "hk_product",
        "revenue",
        "revenue_rank",
        "cumulative_revenue",
        f"""CASE WHEN revenue <= 0 THEN 'C'
                 WHEN {preceding_revenue_expr} < {CLASS_A_PERCENT} * cumulative_revenue_overall THEN 'A'
                 WHEN {preceding_revenue_expr} < {CLASS_B_PERCENT} * cumulative_revenue_overall THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost, profit and margin by category, store and month, with subtotals."""
    vault = open_tables(spark, data_dir)
    return rollup_profit(get_current_sales(vault), get_current_products(vault))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable products per store."""
    vault = open_tables(spark, data_dir)
    return get_top_products(get_current_sales(vault), get_current_products(vault))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative revenue share."""
    return assign_abc_classes(get_current_sales(open_tables(spark, data_dir)))
