"""Market basket analysis. A basket is one customer's purchases at one store on one day."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starvault.operators.cooccurrence import frequent_pairs, frequent_itemsets
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_dated_sales

MIN_BASKETS = 3
MIN_BUNDLE_SUPPORT = Fraction(1, 2000)


@dataclass(frozen=True)
class Baskets:
    """Distinct (``basket``, ``item``) rows derived from sales, with the total basket count."""

    members: DataFrame
    count: int

    @classmethod
    def of(cls, sales: DataFrame) -> "Baskets":
        basket_key_expr = (
            "unhex(md5(concat_ws('|', hk_customer, hk_store, unix_date(sale_day))))"
        )
        basket_items = materialize(
            sales.selectExpr(
                f"{basket_key_expr} AS basket", "hk_product AS item"
            ).distinct()
        )
        return cls(basket_items, basket_items.select("basket").distinct().count())


def compute_pair_affinity(
    baskets: Baskets, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute ``lift`` (observed / expected co-occurrence) for product pairs in at least ``min_baskets`` baskets."""
    return frequent_pairs(baskets.members, min_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        f"double(pair_baskets) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return itemsets of any size that meet both the ``min_support`` and ``min_baskets`` thresholds."""
    threshold = max(min_baskets, math.ceil(min_support * baskets.count))
    return frequent_itemsets(baskets.members, threshold).selectExpr(
        "array_join(items, ',') AS products",
        "size(items) AS set_size",
        "baskets AS basket_count",
        f"baskets / {baskets.count} AS support",
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least three baskets, with their lift."""
    return compute_pair_affinity(
        Baskets.of(get_dated_sales(open_tables(spark, data_dir)))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products that are frequently bought together."""
    return find_frequent_itemsets(
        Baskets.of(get_dated_sales(open_tables(spark, data_dir)))
    )
