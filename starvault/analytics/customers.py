"""Customer RFM scoring and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, datediff, struct

from starvault.functions.values import sum_amounts
from starvault.operators.joins import lookup_join
from starvault.operators.ranking import with_running_totals
from starvault.schemas import HUB_CUSTOMER
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_dated_sales

TOP_SCORE = 5

# SQL expression for each RFM metric, signed so that higher is better.
_RFM_METRICS = {"recency": "-recency_days", "frequency": "frequency", "spend": "spend"}


def compute_customer_activity(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (relative to the latest day in ``sales``), ``frequency`` (distinct sale
    days) and ``spend`` per customer. The aggregate is materialized, so repeated reads are cheap.
    """
    customers = materialize(
        sales.groupBy("hk_customer").agg(
            F.expr("max(sale_day) AS last_day"),
            F.expr("count(DISTINCT sale_day) AS frequency"),
            sum_amounts("total_amount").alias("spend"),
        )
    )
    latest_sale_day = customers.agg(F.max("last_day")).scalar()
    return customers.select(
        "hk_customer",
        datediff(latest_sale_day, "last_day").alias("recency_days"),
        "frequency",
        "spend",
    )


def compute_rfm_scores(activity: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers with a strictly worse value.

    Only distinct values are ranked, to find the exact lower threshold of each score.
    Customers are then compared with those fifteen thresholds, avoiding a global sort of customers.
    """
    metric_exprs = {
        name: f"CAST({expr} AS decimal(38,2))" for name, expr in _RFM_METRICS.items()
    }
    histogram = (
        activity.selectExpr(
            f"posexplode(array({', '.join(metric_exprs.values())})) AS (measure, merit)"
        )
        .groupBy("measure", "merit")
        .agg(F.expr("count(*) AS customers"))
    )
    # Customers appear once per metric, so each preceding metric offsets the running total by the customer count.
    customer_count_expr = f"(ranked_overall DIV {len(metric_exprs)})"
    lower_count_expr = f"(ranked - customers - measure * {customer_count_expr})"
    thresholds = (
        with_running_totals(
            histogram, ["measure", "merit"], {"ranked": col("customers")}
        )
        .groupBy(
            "measure",
            F.expr(
                f"int(1 + {TOP_SCORE} * {lower_count_expr} DIV {customer_count_expr}) AS score"
            ),
        )
        .agg(F.expr("min(merit) AS merit"))
        .agg(collect_list(struct("measure", "merit", "score")))
    )
    score_columns = {
        f"{name}_score": F.expr(
            "array_max(transform(floors,"
            f" floor -> IF(floor.measure = {metric_index} AND floor.merit <= {expr}, floor.score, 1)))"
        )
        for metric_index, (name, expr) in enumerate(metric_exprs.items())
    }
    return (
        activity.withColumn("floors", thresholds.scalar())
        .withColumns(score_columns)
        .drop("floors")
    )


def compute_cohort_retention(sales: DataFrame, customer_hub: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and month offset.

    Customers are identified by business key, so a renamed customer is not counted as new.
    """
    revenue_by_hash_key = sales.groupBy("hk_customer", "sale_month").agg(
        sum_amounts("total_amount").alias("revenue")
    )
    customer_keys = customer_hub.select("hk_customer", "bk_customer").dropna()
    revenue_by_business_key = (
        lookup_join(revenue_by_hash_key, customer_keys, ["hk_customer"], "inner")
        .groupBy("bk_customer", "sale_month")
        .agg(sum_amounts("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("bk_customer"))
        )
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size_expr = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return (
        revenue_by_business_key.groupBy(
            "cohort_month",
            F.expr("int(months_between(sale_month, cohort_month)) AS month_offset"),
        )
        .agg(
            F.expr("count(*) AS active_customers"),
            sum_amounts("revenue").alias("revenue"),
        )
        .selectExpr(
            "cohort_month",
            "month_offset",
            "active_customers",
            f"{cohort_size_expr} AS cohort_size",
            f"active_customers / {cohort_size_expr} AS retention",
            "revenue",
        )
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend."""
    return compute_rfm_scores(
        compute_customer_activity(get_dated_sales(open_tables(spark, data_dir)))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and revenue by month of first purchase."""
    vault = open_tables(spark, data_dir)
    return compute_cohort_retention(get_dated_sales(vault), vault.read(HUB_CUSTOMER))
