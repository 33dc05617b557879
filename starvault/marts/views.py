"""Spark SQL definitions of the nine marts.

Each query backs both a DataFrame (:meth:`Mart.read`) and a catalog view. Join inputs are
deduplicated *before* joining: a key may have many active satellite rows, which would otherwise
fan out each sale only for it to be deduplicated again. Joins from sales to their dimensions use
``<=>`` even though these keys are never null, for the reason given in
:func:`starvault.operators.joins.lookup_join`: it lets Spark split the skewed partition of a hot key,
such as a catch-all customer, a best seller or a flagship store. Customer and product keys are
packed before sales are shuffled; see :mod:`starvault.functions.digests`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starvault.functions.digests import pack_digest_sql
from starvault.functions.values import parse_date_sql
from starvault.schemas import LINK_TRANSACTION, SAT_TRANSACTION, VAULT_TABLES, Table
from starvault.sources.warehouse import Snapshot
from starvault.vault.current import get_current_sales


@dataclass(frozen=True)
class Mart:
    """A mart's SQL template and the column summed for its control total.

    In the template, ``{table}`` is a placeholder for a vault table, and ``{sales}`` for the link
    joined to its active satellite rows, which is precomputed if the warehouse has a sale bridge.
    """

    name: str
    sql: str
    control_column: str | None = None

    @property
    def sources(self) -> list[Table]:
        return [
            *self._named,
            *((LINK_TRANSACTION, SAT_TRANSACTION) if "{sales}" in self.sql else ()),
        ]

    @property
    def _named(self) -> list[Table]:
        return [table for table in VAULT_TABLES if f"{{{table.name}}}" in self.sql]

    def read(self, vault: Snapshot, sales: DataFrame | None = None) -> DataFrame:
        """Query the mart against a vault snapshot, optionally using only a subset of its current ``sales``."""
        tables = {table.name: vault.read(table) for table in self._named}
        if "{sales}" in self.sql:
            tables["sales"] = (
                get_current_sales(vault, packed=True) if sales is None else sales
            )
        return vault.spark.sql(self.sql, **tables)


_SALE_DAY_SQL = parse_date_sql("transaction_date").replace("{", "{{").replace("}", "}}")


def _active_versions_sql(entity: str, attributes: str) -> str:
    return f"SELECT DISTINCT hk_{entity}, {attributes} FROM {{hub_{entity}_sat_detail}} WHERE is_actived"


def _dimension_sql(entity: str, attributes: str) -> str:
    return f"""
        SELECT hk_{entity}, {entity}_id, {attributes}
        FROM ({_active_versions_sql(entity, attributes)}) JOIN {{hub_{entity}}} USING (hk_{entity})
    """


def _dimension_names_sql(entity: str) -> str:
    """Build the dimension's name query. A semi join caps the planner's size estimate at the satellite's."""
    names_sql = _active_versions_sql(entity, f"{entity}_name")
    return f"SELECT * FROM ({names_sql}) LEFT SEMI JOIN {{hub_{entity}}} USING (hk_{entity})"


def _with_packed_keys(query: str, *entities: str) -> str:
    keys = ", ".join(
        f"{pack_digest_sql(f'hk_{entity}')} AS {entity}_key" for entity in entities
    )
    return f"SELECT *, {keys} FROM ({query})"


DIM_CUSTOMER = Mart("dim_customer_view", _dimension_sql("customer", "customer_name"))
DIM_STORE = Mart("dim_store_view", _dimension_sql("store", "store_name"))
DIM_PRODUCT = Mart(
    "dim_product_view",
    _dimension_sql("product", "product_name, category, price"),
    "price",
)

FACT_TRANSACTION = Mart(
    "fact_transaction_view",
    """
    SELECT transaction_id, hk_transaction, hk_customer, hk_product, hk_store,
           transaction_date, total_amount, cost, profit
    FROM {sales}
    """,
    "total_amount",
)
_SALES_SQL = _with_packed_keys(FACT_TRANSACTION.sql, "customer", "product")
_CUSTOMERS_SQL = _with_packed_keys(DIM_CUSTOMER.sql, "customer")


def _customer_spend_sql(date_expr: str, more: str = "") -> str:
    return f"""
        WITH purchases AS (
            SELECT DISTINCT customer_key, transaction_id, total_amount, transaction_date
            FROM ({_SALES_SQL})
        ), spend AS (
            SELECT customer_key,
                   count(transaction_id) AS transaction_count,
                   CAST(sum(total_amount) AS decimal(38,2)) AS total_spent,
                   min(bought_on) AS first_transaction_date,
                   max(bought_on) AS last_transaction_date {more}
            FROM (SELECT *, {date_expr} AS bought_on FROM purchases)
            GROUP BY customer_key
        )
        SELECT hk_customer, customer_id, customer_name, spend.* EXCEPT (customer_key)
        FROM ({_CUSTOMERS_SQL}) customer JOIN spend ON customer.customer_key <=> spend.customer_key
    """


FACT_CUSTOMER = Mart(
    "fact_customer_view", _customer_spend_sql("transaction_date"), "total_spent"
)
FACT_CUSTOMER_CHRONO = Mart(
    "fact_customer_chrono",
    _customer_spend_sql(
        _SALE_DAY_SQL, more=", count_if(bought_on IS NULL) AS undated_count"
    ),
    "total_spent",
)

FACT_CUSTOMER_STORE = Mart(
    "fact_customer_store_view",
    f"""
    WITH visits AS (
        SELECT hk_store, transaction_date, count(DISTINCT customer_key) AS customer_count
        FROM ({_SALES_SQL})
        GROUP BY hk_store, transaction_date
    )
    SELECT visits.hk_store, store_name, transaction_date, customer_count
    FROM visits JOIN ({_active_versions_sql("store", "store_name")}) store ON visits.hk_store <=> store.hk_store
    """,
    "customer_count",
)

FACT_PRODUCT_COST_PROFIT = Mart(
    "fact_product_cost_profit",
    f"""
    WITH sale AS (
        SELECT DISTINCT transaction_id, hk_store, product_key, total_amount, cost, profit
        FROM ({_SALES_SQL})
    )
    SELECT transaction_id, sale.hk_store, hk_product, store_name, product_name, category,
           total_amount, cost, profit
    FROM sale
    JOIN ({_active_versions_sql("store", "store_name")}) store ON sale.hk_store <=> store.hk_store
    JOIN ({_with_packed_keys(_active_versions_sql("product", "product_name, category"), "product")}) product
      ON sale.product_key <=> product.product_key
    """,
    "profit",
)

# Each customer-month is in a single partition, so deduplicating it per store name needs no second shuffle.
TRACK_STORE_CUSTOMER = Mart(
    "track_store_customer",
    f"""
    WITH customer_months AS (
        SELECT customer_key, CAST(trunc(sale_day, 'MM') AS timestamp_ntz) AS transaction_month,
               collect_set(struct(hk_store)) AS stores
        FROM (SELECT *, {_SALE_DAY_SQL} AS sale_day FROM ({_SALES_SQL}))
        WHERE transaction_date IS NULL OR sale_day IS NOT NULL
        GROUP BY customer_key, transaction_month
    ), visits AS (
        SELECT customer_key, transaction_month, inline(stores) FROM customer_months
    ), names_ever AS (
        SELECT DISTINCT hk_store, store_name FROM {{hub_store_sat_detail}}
    )
    SELECT store_name, transaction_month, count(DISTINCT customer_key) AS monthly_customer_count
    FROM visits JOIN names_ever ON visits.hk_store <=> names_ever.hk_store
    GROUP BY store_name, transaction_month
    ORDER BY store_name NULLS LAST, transaction_month NULLS LAST
    """,
    "monthly_customer_count",
)

FACT_CUSTOMER_BEHAVIOR = Mart(
    "fact_customer_behavior",
    f"""
    WITH bought AS (
        SELECT DISTINCT transaction_id, customer_key, store_name, product_name, total_amount
        FROM ({_SALES_SQL}) sale
        JOIN ({_with_packed_keys(_dimension_names_sql("product"), "product")}) product
          ON sale.product_key <=> product.product_key
        JOIN ({_dimension_names_sql("store")}) store ON sale.hk_store <=> store.hk_store
    )
    SELECT transaction_id, hk_customer, customer_id, customer_name,
           store_name, product_name, total_amount
    FROM bought JOIN ({_CUSTOMERS_SQL}) customer ON bought.customer_key <=> customer.customer_key
    """,
    "total_amount",
)

MARTS = (
    DIM_CUSTOMER,
    DIM_STORE,
    DIM_PRODUCT,
    FACT_TRANSACTION,
    FACT_CUSTOMER,
    FACT_CUSTOMER_STORE,
    FACT_PRODUCT_COST_PROFIT,
    TRACK_STORE_CUSTOMER,
    FACT_CUSTOMER_BEHAVIOR,
)
