"""DuckDB reference queries that the tests compare against the history reports."""

from starvault.functions.duckdb_sql import day, normalised, sum_amounts
from starvault.vault.duckdb_sql import CURRENT_SALES

PRICE_HISTORY = """
    WITH points AS (
        SELECT hk_product, load_date AS valid_from, max(price) AS price
        FROM hub_product_sat_detail WHERE price IS NOT NULL GROUP BY ALL
    ), kept AS (
        SELECT * FROM points
        QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY hk_product ORDER BY valid_from)
    )
    SELECT hk_product, product_id, valid_from, lead(valid_from) OVER in_time AS valid_to, price,
           lag(price) OVER in_time AS previous_price,
           (price - lag(price) OVER in_time)::DECIMAL(18,2) AS price_change
    FROM kept LEFT JOIN hub_product USING (hk_product)
    WINDOW in_time AS (PARTITION BY hk_product ORDER BY valid_from)
"""

LIST_PRICES_AT_LOAD = f"""
    SELECT *, (current_price - price_at_load)::DECIMAL(18,2) AS price_change
    FROM (SELECT transaction_id, hk_transaction, hk_product, total_amount, loaded_at,
                 (SELECT max(listed.price) FROM hub_product_sat_detail listed
                  WHERE listed.hk_product = sale.hk_product AND listed.load_date <= sale.loaded_at
                    AND coalesce(listed.end_date, 'infinity') > sale.loaded_at) AS price_at_load,
                 (SELECT max(listed.price) FROM hub_product_sat_detail listed
                  WHERE listed.hk_product = sale.hk_product AND listed.is_actived) AS current_price
          FROM ({CURRENT_SALES}) sale)
"""

COMPACTED_PRODUCT_SATELLITE = """
    WITH periods AS (
        SELECT *, greatest(coalesce(end_date, 'infinity'), load_date) AS ends,
               dense_rank() OVER (ORDER BY hk_product, product_name, category, price, hash_diff) AS kind
        FROM hub_product_sat_detail
    ), openers AS (
        SELECT DISTINCT kind, load_date AS opened FROM periods own
        WHERE NOT EXISTS (SELECT 1 FROM periods other WHERE other.kind = own.kind
                          AND other.load_date < own.load_date AND other.ends >= own.load_date)
    )
    SELECT hk_product, product_name, category, price, isinf(max(ends)) AS is_actived,
           opened AS load_date, nullif(max(ends), 'infinity') AS end_date, hash_diff,
           count(*) AS merged_rows
    FROM periods ASOF JOIN openers ON periods.kind = openers.kind AND periods.load_date >= opened
    GROUP BY hk_product, product_name, category, price, hash_diff, opened
"""

CONTACT_CHANGES = f"""
    WITH fields AS (
        SELECT hk_customer, load_date, unnest(['email', 'phone']) AS field_name,
               unnest([{normalised("email")}, {normalised("phone")}]) AS text
        FROM hub_customer_sat_detail
    ), per_load AS (
        SELECT hk_customer, field_name, load_date,
               coalesce(list_sort(list(DISTINCT text) FILTER (text <> '')), []) AS texts
        FROM fields GROUP BY ALL
    )
    SELECT hk_customer, field_name, load_date AS changed_at,
           lag(load_date) OVER in_time AS previous_load_date,
           lag(texts) OVER in_time AS old_values, texts AS new_values
    FROM per_load WINDOW in_time AS (PARTITION BY hk_customer, field_name ORDER BY load_date)
    QUALIFY old_values <> new_values
"""

CUSTOMER_MONTH_ENDS = """
    WITH snapshots AS (
        SELECT DISTINCT (date_trunc('month', load_date) + INTERVAL 1 MONTH)::TIMESTAMP AS snapshot_date
        FROM hub_customer_sat_detail
    )
    SELECT hub.hk_customer, snapshot_date, max(version.load_date) AS sat_load_date,
           last(hash_diff ORDER BY version.load_date, hash_diff) AS hash_diff,
           count(hash_diff) AS valid_rows
    FROM hub_customer hub JOIN snapshots ON hub.load_date <= snapshot_date
    LEFT JOIN hub_customer_sat_detail version ON version.hk_customer = hub.hk_customer
     AND version.load_date <= snapshot_date AND coalesce(end_date, 'infinity') > snapshot_date
    GROUP BY hub.hk_customer, snapshot_date
"""

AMENDMENTS = """
    SELECT *, latest_total::DECIMAL(38,2) - original_total AS total_change
    FROM (SELECT transaction_id, count(DISTINCT hk_transaction) AS version_count,
                 count(*) FILTER (is_actived) AS active_rows, first_load_date, last_load_date,
                 max(total_amount) FILTER (load_date = first_load_date) AS original_total,
                 max(total_amount) FILTER (load_date = last_load_date) AS latest_total
          FROM (SELECT *, min(load_date) OVER same_id AS first_load_date,
                       max(load_date) OVER same_id AS last_load_date
                FROM link_transaction_sat_detail WINDOW same_id AS (PARTITION BY transaction_id))
          WHERE transaction_id IS NOT NULL GROUP BY ALL)
    WHERE version_count > 1
"""

PAST_TRANSACTIONS = """
    SELECT transaction_id, hk_transaction, hk_customer, hk_product, hk_store, transaction_date,
           total_amount, cost, profit
    FROM (SELECT *, TIMESTAMP '2024-07-01 02:00:08' AS as_of FROM link_transaction_sat_detail) version
    JOIN link_transaction link USING (hk_transaction)
    WHERE greatest(version.load_date, link.load_date) <= as_of AND coalesce(end_date, 'infinity') > as_of
"""

RESTATEMENTS = f"""
    WITH versions AS (
        SELECT *, date_trunc('month', {day("transaction_date")})::DATE AS sale_month
        FROM link_transaction_sat_detail
    ), moves AS (
        SELECT sale_month, load_date AS changed_at, total_amount AS added FROM versions
        UNION ALL BY NAME
        SELECT sale_month, end_date AS changed_at, total_amount AS withdrawn FROM versions
        WHERE end_date IS NOT NULL
    )
    SELECT *, added_amount - withdrawn_amount AS net_change,
           sum(added_amount - withdrawn_amount) OVER (PARTITION BY sale_month ORDER BY changed_at)
             AS reported_revenue
    FROM (SELECT sale_month, changed_at, {sum_amounts("added")} AS added_amount,
                 {sum_amounts("withdrawn")} AS withdrawn_amount
          FROM moves GROUP BY ALL)
"""
