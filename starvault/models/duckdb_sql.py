"""What the cost model returns, in plain DuckDB SQL; the tests compare the two."""

from starvault.vault.duckdb_sql import CURRENT_SALES

_SLOPE = """(
    SELECT sum(known.total_amount::DOUBLE * known.cost::DOUBLE)
           / nullif(sum(known.total_amount::DOUBLE ** 2), 0)
    FROM sales known WHERE known.cost IS NOT NULL AND {}
)"""

COST_ESTIMATES = f"""
    WITH sales AS ({CURRENT_SALES})
    SELECT transaction_id, hk_transaction, category, total_amount,
           CASE WHEN own IS NOT NULL THEN 'category' WHEN overall IS NOT NULL THEN 'overall'
                ELSE 'none' END AS basis,
           coalesce(own, overall) * total_amount AS estimated_cost,
           total_amount - coalesce(own, overall) * total_amount AS estimated_profit
    FROM (SELECT *, {_SLOPE.format("known.category = sales.category")} AS own,
                 {_SLOPE.format("true")} AS overall
          FROM sales WHERE total_amount IS NOT NULL AND cost IS NULL)
"""
