"""What the vault loads return, in plain DuckDB SQL; the tests compare the two.

Satellites are loaded here the literal way, by closing and inserting for one batch after the
other. The statements expect the batches to load under the name ``keyed``.
"""

from starvault.functions.duckdb_sql import (
    parse_amount,
    round_to_cents,
    day,
    normalised,
    format_amount,
)
from starvault.schemas import (
    AMOUNT_COLUMNS,
    CUSTOMER,
    ENTITIES,
    PRODUCT,
    STORE,
    TRANSACTION,
    Entity,
)
from starvault.staging.duckdb_sql import SALES_WITH_KEYS

VERSIONS_SQL = {
    CUSTOMER: f"""
        SELECT hk_customer, customer_name, email, phone::VARCHAR AS phone, load_date,
               md5(concat(hk_customer, {normalised("customer_name")}, {normalised("email")}, phone))
                 AS hash_diff
        FROM keyed""",
    PRODUCT: f"""
        SELECT hk_product, product_name, category, {round_to_cents("price", 10)} AS price, load_date,
               md5(concat(hk_product, {normalised("product_name")}, {normalised("category")},
                          {format_amount(round_to_cents("price", 10))})) AS hash_diff
        FROM keyed""",
    STORE: f"""
        SELECT hk_store, store_name, location, load_date,
               md5(concat(hk_store, {normalised("store_name")}, {normalised("location")})) AS hash_diff
        FROM keyed""",
    TRANSACTION: f"""
        SELECT hk_transaction, transaction_id, quantity, {round_to_cents("price")} AS price, transaction_date,
               {", ".join(f"{parse_amount(name)} AS {name}" for name in AMOUNT_COLUMNS)}, load_date,
               md5(concat(hk_transaction, transaction_id, quantity, {format_amount(round_to_cents("price"))},
                          transaction_date, trim(total_amount, ' '), trim(cost, ' '),
                          trim(profit, ' '))) AS hash_diff
        FROM keyed
        WHERE {" AND ".join(f"({c} IS NULL OR {parse_amount(c)} IS NOT NULL)" for c in AMOUNT_COLUMNS)}""",
}


def _build_hub_load_sql(entity: Entity, stored: str) -> str:
    columns = entity.hub.columns
    order = ", ".join(f"{name} NULLS FIRST" for name in columns)
    return f"""
        SELECT {", ".join(columns)} FROM {stored}
        UNION ALL
        SELECT {", ".join(columns)} FROM keyed
        WHERE {entity.key} NOT IN (SELECT {entity.key} FROM {stored})
        QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY load_date, {order}) = 1
    """


def _build_satellite_load_sql(entity: Entity, stored: str) -> str:
    details = ", ".join(entity.satellite.columns[:-4])
    return f"""
        WITH RECURSIVE sent AS (
            SELECT DISTINCT *, dense_rank() OVER (ORDER BY load_date) AS batch FROM ({VERSIONS_SQL[entity]})
        ), state AS (
            SELECT 0::BIGINT AS batch, satellite.*
            FROM (SELECT 1) LEFT JOIN (SELECT {", ".join(entity.satellite.columns)} FROM {stored}) satellite
              ON true
            UNION ALL (
                WITH checked AS (
                    SELECT *, (SELECT max(sent.load_date) FROM sent
                               WHERE sent.batch = state.batch + 1 AND state.is_actived
                                 AND sent.{entity.close_on} = state.{entity.close_on}
                                 AND sent.hash_diff <> state.hash_diff) AS closed_at
                    FROM state WHERE batch < (SELECT max(batch) FROM sent)
                )
                SELECT batch + 1, {details}, is_actived AND closed_at IS NULL, load_date,
                       coalesce(closed_at, end_date), hash_diff
                FROM checked
                UNION ALL
                SELECT batch, {details}, true, load_date, NULL, hash_diff
                FROM sent
                WHERE batch = (SELECT max(batch) + 1 FROM checked) AND NOT EXISTS (
                    SELECT 1 FROM checked
                    WHERE checked.is_actived AND checked.closed_at IS NULL
                      AND checked.{entity.key} = sent.{entity.key} AND checked.hash_diff = sent.hash_diff)
            )
        )
        SELECT * EXCLUDE (batch) FROM state
        WHERE batch = (SELECT max(batch) FROM state) AND hash_diff IS NOT NULL
    """


def build_post_load_query(
    query: str, keyed: str = SALES_WITH_KEYS, from_nothing: bool = False
) -> str:
    """``query`` with the vault's table names standing for their state after loading ``keyed``."""
    stored = "(SELECT * FROM {} WHERE false)" if from_nothing else "{}"
    loaded = {}
    for entity in ENTITIES:
        hub = entity.hub.name
        satellite = entity.satellite.name
        loaded[hub] = _build_hub_load_sql(entity, stored.format(hub))
        loaded[satellite] = _build_satellite_load_sql(entity, stored.format(satellite))
    return f"""
        WITH keyed AS ({keyed}), {", ".join(f"new_{name} AS ({sql})" for name, sql in loaded.items())}
        SELECT * FROM (
            WITH {", ".join(f"{name} AS (SELECT * FROM new_{name})" for name in loaded)}
            SELECT * FROM ({query}))
    """


LOADED_CUSTOMER_HUB = build_post_load_query("SELECT * FROM hub_customer")
LOADED_PRODUCT_HUB = build_post_load_query("SELECT * FROM hub_product")
LOADED_STORE_HUB = build_post_load_query("SELECT * FROM hub_store")
LOADED_LINK = build_post_load_query("SELECT * FROM link_transaction")
LOADED_CUSTOMER_SATELLITE = build_post_load_query(
    "SELECT * FROM hub_customer_sat_detail"
)
LOADED_PRODUCT_SATELLITE = build_post_load_query("SELECT * FROM hub_product_sat_detail")
LOADED_STORE_SATELLITE = build_post_load_query("SELECT * FROM hub_store_sat_detail")
LOADED_TRANSACTION_SATELLITE = build_post_load_query(
    "SELECT * FROM link_transaction_sat_detail"
)

VAULT_ROWS = " UNION ALL BY NAME ".join(
    f"""SELECT '{entity.hub.name}' AS table_name, {entity.key} AS hash_key, load_date
        FROM {entity.hub.name}
        UNION ALL BY NAME
        SELECT '{entity.satellite.name}' AS table_name, {entity.key} AS hash_key, load_date,
               hash_diff, is_actived, end_date
        FROM {entity.satellite.name}""" for entity in ENTITIES
)

CURRENT_SALES = f"""
    SELECT *, date_trunc('month', sale_day)::DATE AS sale_month
    FROM (SELECT version.*, bk_transaction, hk_customer, hk_product, hk_store, link.load_date AS loaded_at,
                 {day("transaction_date")} AS sale_day,
                 (SELECT min(category) FROM hub_product_sat_detail product
                  WHERE product.is_actived AND product.hk_product = link.hk_product) AS category
          FROM link_transaction_sat_detail version JOIN link_transaction link USING (hk_transaction)
          WHERE is_actived)
"""
DATED_SALES = f"SELECT * FROM ({CURRENT_SALES}) WHERE sale_day IS NOT NULL"
BRIDGED_SALES = f"""
    SELECT hk_transaction, bk_transaction, hk_customer, hk_product, hk_store, transaction_id, quantity,
           price, transaction_date, total_amount, cost, profit, sale_day, sale_month, loaded_at
    FROM ({CURRENT_SALES})
"""
