"""Match product returns to their original purchases, which the exports do not reference."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when, zeroifnull

from starvault.functions.values import parse_quantity
from starvault.operators.as_of import join_as_of
from starvault.operators.joins import lookup_join
from starvault.schemas import CUSTOMER, PRODUCT
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, open_tables
from starvault.vault.current import get_dated_sales

_CUSTOMER_PRODUCT_KEYS = ["bk_customer", "bk_product"]
_CUSTOMER_PRODUCT_DAY_KEYS = [*_CUSTOMER_PRODUCT_KEYS, "sale_day"]


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return date.

    A return is a sale with a negative quantity. Joins use business keys, so renames do not break
    matches. If a day has several purchases, the one with the most units is selected.
    ``units_left`` is the total purchased through the return date, minus all returns from the first
    purchase up to and including this one. Same-day returns are ordered by transaction id.
    ``finding`` is ``no_purchase``, ``more_than_bought`` (negative ``units_left``) or ``matched``.
    """
    sales_with_units = sales.withColumn("units", parse_quantity("quantity"))
    returns = materialize(sales_with_units.filter("units < 0"))
    daily_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS).orderBy("sale_day")
    daily_purchases = (
        lookup_join(
            sales_with_units.filter("units > 0"),
            returns.select(*_CUSTOMER_PRODUCT_KEYS).distinct(),
            _CUSTOMER_PRODUCT_KEYS,
            "left_semi",
        )
        .groupBy(*_CUSTOMER_PRODUCT_DAY_KEYS)
        .agg(
            expr("max(struct(units, transaction_id)) AS largest"),
            expr("sum(units) AS of_day"),
        )
        .select(
            *_CUSTOMER_PRODUCT_DAY_KEYS,
            "largest.*",
            F.sum("of_day").over(daily_window).alias("so_far")
        )
    )
    daily_returns = returns.groupBy(*_CUSTOMER_PRODUCT_DAY_KEYS).agg(
        expr("sum(units) AS of_day")
    )
    daily_balances = join_as_of(
        daily_returns, daily_purchases, _CUSTOMER_PRODUCT_KEYS, "sale_day", "bought"
    )
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_return_units = F.sum(when(isnotnull("bought"), col("of_day"))).over(
        prior_days_window
    )
    daily_balances = daily_balances.withColumn(
        "held", col("bought.so_far") + zeroifnull(prior_return_units)
    )

    intraday_window = Window.partitionBy(*_CUSTOMER_PRODUCT_DAY_KEYS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_return_units = F.sum("units").over(
        intraday_window.orderBy(
            "transaction_id", "hk_transaction", "units", "total_amount"
        )
    )
    return lookup_join(
        returns.withColumn("up_to_here", running_return_units),
        daily_balances,
        _CUSTOMER_PRODUCT_DAY_KEYS,
    ).selectExpr(
        "transaction_id",
        "hk_customer",
        "hk_product",
        "hk_store",
        "sale_day AS return_day",
        "-units AS returned_units",
        "-total_amount AS refund",
        "bought.transaction_id AS purchase_id",
        "bought.sale_day AS purchase_day",
        "bought.units AS bought_units",
        "held + up_to_here AS units_left",
        """CASE WHEN bought IS NULL THEN 'no_purchase'
                WHEN held + up_to_here < 0 THEN 'more_than_bought' ELSE 'matched' END AS finding""",
    )


def with_business_keys(vault: Snapshot, sales: DataFrame) -> DataFrame:
    """Add ``bk_customer`` and ``bk_product`` from the hubs, falling back to the hash key if missing."""
    for entity in (CUSTOMER, PRODUCT):
        sales = lookup_join(
            sales,
            vault.read(entity.hub).select(entity.key, entity.business_key),
            [entity.key],
        )
        sales = sales.withColumn(
            entity.business_key, coalesce(entity.business_key, entity.key)
        )
    return sales


def matched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase to identify unmatched refunds."""
    vault = open_tables(spark, data_dir)
    return match_returns(with_business_keys(vault, get_dated_sales(vault)))
