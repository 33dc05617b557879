"""Impact of list price changes on sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starvault.functions.values import parse_quantity, sum_amounts
from starvault.history.products import build_price_history
from starvault.operators.joins import lookup_join
from starvault.schemas import HUB_PRODUCT, SAT_PRODUCT
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_dated_sales

WINDOW_DAYS = 28


def compute_price_effects(
    sales: DataFrame, price_history: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute net units and revenue for the ``window_days`` before and after each price change.

    ``price_history`` comes from :func:`build_price_history`, so a change is dated by the load that
    detected it. The day of the change belongs to the after window. ``days_before`` and
    ``days_after`` count the days of each window that fall within the date range of ``sales``.
    ``elasticity`` is the arc elasticity, or null if either window is incomplete; it is descriptive
    and does not establish causation.
    """
    daily_sales = materialize(
        sales.withColumn("units", parse_quantity("quantity"))
        .groupBy("hk_product", expr("unix_date(sale_day) AS day"))
        .agg(expr("sum(units) AS units"), sum_amounts("total_amount").alias("revenue"))
    )
    price_changes = (
        price_history.filter("previous_price IS NOT NULL")
        .selectExpr("*", "unix_date(date(valid_from)) AS change_day")
        .withColumn(
            "known",
            daily_sales.selectExpr(
                "struct(min(day) AS first, max(day) AS last)"
            ).scalar(),
        )
        .withColumns(
            {
                "days_before": _count_observed_days(-window_days, -1),
                "days_after": _count_observed_days(0, window_days - 1),
            }
        )
    )
    # Both windows fit within three consecutive date bins, so the range join becomes an equi-join on the bin.
    bin_expr = f"floor(change_day / {window_days})"
    changes_with_sales = lookup_join(
        price_changes.selectExpr(
            "*", f"explode(sequence({bin_expr} - 1, {bin_expr} + 1)) AS block"
        ),
        daily_sales.selectExpr("*", f"floor(day / {window_days}) AS block"),
        ["hk_product", "block"],
    )
    is_before = f"change_day - day BETWEEN 1 AND {window_days}"
    is_after = f"day - change_day BETWEEN 0 AND {window_days - 1}"
    has_full_windows = f"least(days_before, days_after) = {window_days}"
    unit_change_expr = (
        "try_divide(units_after - units_before, units_after + units_before)"
    )
    price_change_expr = (
        "try_divide(double(price - previous_price), double(price + previous_price))"
    )
    return (
        changes_with_sales.groupBy(
            "hk_product", expr("valid_from AS changed_at"), "previous_price", "price"
        )
        .agg(
            expr(f"sum(IF({is_before}, nvl(units, 0), 0)) AS units_before"),
            expr(f"sum(IF({is_after}, nvl(units, 0), 0)) AS units_after"),
            sum_amounts(f"IF({is_before}, revenue, 0)").alias("revenue_before"),
            sum_amounts(f"IF({is_after}, revenue, 0)").alias("revenue_after"),
            *(F.max(name).alias(name) for name in ("days_before", "days_after")),
        )
        .selectExpr(
            "*",
            f"IF({has_full_windows}, try_divide({unit_change_expr}, {price_change_expr}), NULL) AS elasticity",
        )
    )


def _count_observed_days(start_offset: int, end_offset: int) -> Column:
    """Count the days between two inclusive offsets from ``change_day`` that fall in the ``known`` range."""
    start = f"greatest(change_day + {start_offset}, known.first)"
    end = f"least(change_day + {end_offset}, known.last)"
    return expr(f"IF(known.first IS NULL, 0, greatest({end} - {start} + 1, 0))")


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales in the four weeks before and after every list price change."""
    vault = open_tables(spark, data_dir)
    return compute_price_effects(
        get_dated_sales(vault),
        build_price_history(vault.read(HUB_PRODUCT), vault.read(SAT_PRODUCT)),
    )
