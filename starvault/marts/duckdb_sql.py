"""What the marts return, in plain DuckDB SQL; the tests compare the two."""

from starvault.vault.duckdb_sql import CURRENT_SALES, build_post_load_query


def _active_satellite_sql(entity: str, details: str) -> str:
    return (
        f"(SELECT hk_{entity}, {details} FROM hub_{entity}_sat_detail WHERE is_actived)"
    )


def _dimension_sql(entity: str, details: str) -> str:
    return f"""SELECT DISTINCT hk_{entity}, {entity}_id, {details}
               FROM hub_{entity} JOIN {_active_satellite_sql(entity, details)} USING (hk_{entity})"""


CUSTOMER_DIMENSION = _dimension_sql("customer", "customer_name")
STORE_DIMENSION = _dimension_sql("store", "store_name")
PRODUCT_DIMENSION = _dimension_sql("product", "product_name, category, price")

TRANSACTIONS = f"""
    SELECT transaction_id, hk_transaction, hk_customer, hk_product, hk_store, transaction_date,
           total_amount, cost, profit
    FROM ({CURRENT_SALES})
"""


def _customer_spend_sql(date: str, more: str = "") -> str:
    return f"""
        SELECT hk_customer, customer_id, customer_name, count(transaction_id) AS transaction_count,
               sum(total_amount) AS total_spent,
               min({date}) AS first_transaction_date, max({date}) AS last_transaction_date {more}
        FROM (SELECT DISTINCT customer.*, transaction_id, total_amount, transaction_date, sale_day
              FROM ({CURRENT_SALES}) JOIN ({CUSTOMER_DIMENSION}) customer USING (hk_customer))
        GROUP BY ALL
    """


CUSTOMER_SPEND = _customer_spend_sql("transaction_date")
CUSTOMER_SPEND_BY_CALENDAR = _customer_spend_sql(
    "sale_day", ", count(*) - count(sale_day) AS undated_count"
)

STORE_CUSTOMERS_PER_DATE = f"""
    SELECT hk_store, store_name, transaction_date, count(DISTINCT hk_customer) AS customer_count
    FROM ({TRANSACTIONS}) JOIN {_active_satellite_sql("store", "store_name")} USING (hk_store) GROUP BY ALL
"""

SALE_COST_AND_PROFIT = f"""
    SELECT DISTINCT transaction_id, hk_store, hk_product, store_name, product_name, category,
           total_amount, cost, profit
    FROM ({TRANSACTIONS})
    JOIN {_active_satellite_sql("store", "store_name")} USING (hk_store)
    JOIN {_active_satellite_sql("product", "product_name, category")} USING (hk_product)
"""

STORE_CUSTOMERS_PER_MONTH = f"""
    SELECT store_name, sale_month::TIMESTAMP AS transaction_month,
           count(DISTINCT hk_customer) AS monthly_customer_count
    FROM ({CURRENT_SALES}) JOIN hub_store_sat_detail USING (hk_store)
    WHERE transaction_date IS NULL OR sale_day IS NOT NULL
    GROUP BY ALL ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

NAMED_PURCHASES = f"""
    SELECT DISTINCT transaction_id, hk_customer, customer_id, customer_name, store_name, product_name,
           total_amount
    FROM ({TRANSACTIONS})
    JOIN ({CUSTOMER_DIMENSION}) USING (hk_customer)
    JOIN ({STORE_DIMENSION}) USING (hk_store)
    JOIN ({PRODUCT_DIMENSION}) USING (hk_product)
"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, count(*) AS row_count,
               sum({column})::DECIMAL(38,2) AS control_total FROM ({rows})"""
    for view, rows, column in (
        ("dim_customer_view", CUSTOMER_DIMENSION, "NULL"),
        ("dim_store_view", STORE_DIMENSION, "NULL"),
        ("dim_product_view", PRODUCT_DIMENSION, "price"),
        ("fact_transaction_view", TRANSACTIONS, "total_amount"),
        ("fact_customer_view", CUSTOMER_SPEND, "total_spent"),
        ("fact_customer_store_view", STORE_CUSTOMERS_PER_DATE, "customer_count"),
        ("fact_product_cost_profit", SALE_COST_AND_PROFIT, "profit"),
        ("track_store_customer", STORE_CUSTOMERS_PER_MONTH, "monthly_customer_count"),
        ("fact_customer_behavior", NAMED_PURCHASES, "total_amount"),
    )
)

CUSTOMER_SPEND_CHANGES = f"""
    WITH before AS ({CUSTOMER_SPEND}), after AS ({build_post_load_query(CUSTOMER_SPEND)}),
    changed AS (SELECT * FROM after EXCEPT SELECT * FROM before)
    SELECT changed.*, CASE WHEN before.hk_customer IS NULL THEN 'insert' ELSE 'update' END AS change_type
    FROM changed LEFT JOIN before ON changed.hk_customer = before.hk_customer
     AND changed.customer_name IS NOT DISTINCT FROM before.customer_name
    UNION ALL
    SELECT *, 'delete' FROM before ANTI JOIN after ON after.hk_customer = before.hk_customer
     AND after.customer_name IS NOT DISTINCT FROM before.customer_name
"""
