"""Revenue and customer trends per store.

All window functions run on data pre-aggregated to a daily or monthly grain, so window partition size
is bounded by the date range and is not skewed by large stores or a catch-all customer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    expr,
    lag,
    lead,
    months_between,
    when,
    year,
)

from starvault.functions.values import sum_amounts
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_dated_sales

TRAILING_DAYS = (1, 7, 28)


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and year-to-date revenue per store.

    ``growth`` is null unless the previous calendar month had positive revenue.
    """
    store_window = Window.partitionBy("hk_store").orderBy("sale_month")
    ytd_window = Window.partitionBy("hk_store", year("sale_month")).orderBy(
        "sale_month"
    )
    is_consecutive_month = lag("sale_month").over(store_window) == add_months(
        "sale_month", -1
    )
    growth_expr = "double(revenue - previous_revenue) / double(previous_revenue)"
    return (
        sales.groupBy("hk_store", "sale_month")
        .agg(sum_amounts("total_amount").alias("revenue"))
        .withColumn(
            "previous_revenue",
            when(is_consecutive_month, lag("revenue").over(store_window)),
        )
        .withColumn("growth", expr(f"IF(previous_revenue > 0, {growth_expr}, NULL)"))
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )


def count_rolling_customers(
    sales: DataFrame, window_lengths: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Compute exact rolling distinct customer counts per store for each day with a sale.

    A visit is counted until it leaves the window or is superseded by the customer's next visit.
    Each count is therefore a running sum of +1 and -1 events, which avoids collecting customer sets.
    """
    customer_window = Window.partitionBy("hk_store", "hk_customer").orderBy("day")
    visits = (
        sales.selectExpr("hk_store", "hk_customer", "unix_date(sale_day) AS day")
        .distinct()
        .withColumn("next_day", lead("day").over(customer_window))
    )
    expiry_args = "".join(
        f", least(day + {days}, next_day), {days}" for days in window_lengths
    )
    events = visits.selectExpr(
        "hk_store",
        f"stack({len(window_lengths) + 1}, day, 0{expiry_args}) AS (on_day, leaves_window)",
    )
    daily_counts = events.groupBy("hk_store", "on_day").agg(
        expr("count_if(leaves_window = 0) AS arrived"),
        *(
            expr(f"count_if(leaves_window = {days}) AS left_{days}")
            for days in window_lengths
        ),
    )
    over_clause = "OVER (PARTITION BY hk_store ORDER BY on_day)"
    return (
        daily_counts.selectExpr(
            "hk_store",
            "date_from_unix_date(on_day) AS sale_day",
            "arrived",
            *(
                f"sum(arrived - left_{days}) {over_clause} AS customers_{days}d"
                for days in window_lengths
            ),
        )
        .filter("arrived > 0")
        .drop("arrived")
    )


def count_new_and_returning_customers(sales: DataFrame) -> DataFrame:
    """Count new, retained (active the previous month) and won-back customers per store and month."""
    customer_window = Window.partitionBy("hk_store", "hk_customer").orderBy(
        "sale_month"
    )
    return (
        sales.select("hk_store", "hk_customer", "sale_month")
        .distinct()
        .withColumn(
            "away",
            months_between("sale_month", lag("sale_month").over(customer_window)),
        )
        .groupBy("hk_store", "sale_month")
        .agg(
            expr("count(*) AS customer_count"),
            expr("count_if(away IS NULL) AS new_customers"),
            expr("count_if(away = 1) AS retained_customers"),
            expr("count_if(away > 1) AS won_back_customers"),
        )
    )


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per store, with month-over-month growth and the year-to-date total."""
    return compute_monthly_growth(get_dated_sales(open_tables(spark, data_dir)))


def store_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per store over the trailing 1, 7 and 28 days."""
    return count_rolling_customers(get_dated_sales(open_tables(spark, data_dir)))


def store_new_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's monthly customers, split into new, retained and won back."""
    return count_new_and_returning_customers(
        get_dated_sales(open_tables(spark, data_dir))
    )
