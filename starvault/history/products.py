"""Change history of product prices and descriptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, isnull, lag, lead

from starvault.marts.publish import vault_transaction
from starvault.operators.as_of import join_as_of
from starvault.operators.joins import lookup_join
from starvault.operators.periods import max_over_time, merge_periods
from starvault.schemas import HUB_PRODUCT, LINK_TRANSACTION, SAT_PRODUCT, Table
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, Warehouse, open_tables, create_sandbox
from starvault.vault.current import get_current_products, get_current_sales
from starvault.vault.layout import write_satellite


def build_price_history(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return one row per product price change, with its validity period and price difference.

    If a load has several prices for a product, the highest is used. Null prices are ignored.
    """
    product_window = Window.partitionBy("hk_product").orderBy("valid_from")
    return (
        satellite.filter("price IS NOT NULL")
        .groupBy("hk_product", expr("load_date AS valid_from"))
        .agg(expr("max(price) AS price"))
        .withColumn("previous_price", lag("price").over(product_window))
        .filter("price IS DISTINCT FROM previous_price")
        .withColumn("valid_to", lead("valid_from").over(product_window))
        .join(hub.select("hk_product", "product_id"), "hk_product", "left")
        .selectExpr(
            "hk_product",
            "product_id",
            "valid_from",
            "valid_to",
            "price",
            "previous_price",
            "CAST(price - previous_price AS decimal(18,2)) AS price_change",
        )
    )


def list_prices_at_load(vault: Snapshot) -> DataFrame:
    """Return each current sale with the highest list price valid at load time and the current price.

    Validity periods are converted to change points and as-of joined to each product's load times.
    This avoids join fan-out for products with many sales or frequent price changes.
    """
    prices = max_over_time(vault.read(SAT_PRODUCT), "hk_product", "price")
    loads = (
        vault.read(LINK_TRANSACTION)
        .selectExpr("hk_product", "load_date AS moment")
        .distinct()
    )
    prices_at_load = join_as_of(
        materialize(loads), prices, ["hk_product"], "moment", "listed"
    ).selectExpr("hk_product", "moment AS loaded_at", "listed.price AS price_at_load")
    sales = lookup_join(
        get_current_sales(vault), prices_at_load, ["hk_product", "loaded_at"]
    )
    return lookup_join(sales, get_current_products(vault), ["hk_product"]).selectExpr(
        "transaction_id",
        "hk_transaction",
        "hk_product",
        "total_amount",
        "loaded_at",
        "price_at_load",
        "current_price",
        "CAST(current_price - price_at_load AS decimal(18,2)) AS price_change",
    )


def compact_satellite(
    warehouse: Warehouse, satellite: Table = SAT_PRODUCT
) -> DataFrame:
    """Rewrite a satellite, merging identical versions with adjacent or overlapping validity periods.

    Returns the compacted rows, each with its source row count in ``merged_rows``. Readers see
    the old table until the rewrite is committed.
    """
    version_columns = [
        c for c in satellite.columns if c not in ("is_actived", "load_date", "end_date")
    ]
    with vault_transaction(warehouse) as txn:
        merged = materialize(
            merge_periods(txn.read(satellite), version_columns)
            .withColumn("is_actived", isnull("end_date"))
            .select(*satellite.columns, "merged_rows")
        )
        write_satellite(txn, satellite, merged)
    return merged


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of every product."""
    vault = open_tables(spark, data_dir)
    return build_price_history(vault.read(HUB_PRODUCT), vault.read(SAT_PRODUCT))


def sale_list_price_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's list price at first load with the current list price."""
    return list_prices_at_load(open_tables(spark, data_dir))


def satellite_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the product satellite by merging identical versions that loads reinserted or duplicated."""
    return compact_satellite(create_sandbox(spark, data_dir))
