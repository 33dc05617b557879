"""Where the streams end up once everything has arrived, in plain DuckDB SQL.

The tests compare the two.
"""

from starvault.functions.duckdb_sql import parse_amount, day, sum_amounts
from starvault.marts.duckdb_sql import SALE_COST_AND_PROFIT
from starvault.staging.duckdb_sql import ACCEPTED_SALES, REJECTED_LINES, SALES_WITH_KEYS
from starvault.vault.duckdb_sql import build_post_load_query

LINE_COUNTS = f"""
    SELECT file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no,
           max(line_no) AS last_line_no
    FROM (SELECT file_name, line_no, 'accepted' AS outcome FROM ({ACCEPTED_SALES})
          UNION ALL SELECT file_name, line_no, reason FROM ({REJECTED_LINES}))
    GROUP BY ALL
"""

LOADED_COST_AND_PROFIT = build_post_load_query(SALE_COST_AND_PROFIT)

STORE_DAILY_COUNTS = f"""
    SELECT hk_store, {day("transaction_date")} AS sale_day, count(DISTINCT hk_customer) AS customer_count,
           count(DISTINCT bk_transaction) AS transaction_count, max(load_date) AS last_load_date
    FROM ({SALES_WITH_KEYS}) WHERE sale_day IS NOT NULL GROUP BY ALL
"""

DEDUPLICATED_SPEND = f"""
    SELECT hk_customer, count(*) AS transaction_count, {sum_amounts("paid")} AS total_spent
    FROM (SELECT * FROM (SELECT *, {parse_amount("total_amount")} AS paid FROM ({SALES_WITH_KEYS}))
          WHERE transaction_id IS NOT NULL AND (total_amount IS NULL OR paid IS NOT NULL)
          QUALIFY 1 = row_number() OVER (PARTITION BY bk_transaction
                                         ORDER BY load_date DESC, paid DESC NULLS LAST, hk_customer DESC))
    GROUP BY ALL
"""
