"""What the business reports return, in plain DuckDB SQL; the tests compare the two."""

from starvault.functions.duckdb_sql import parse_quantity, sum_amounts
from starvault.history.duckdb_sql import PRICE_HISTORY
from starvault.vault.duckdb_sql import CURRENT_SALES, DATED_SALES

MONTHLY_GROWTH = f"""
    WITH monthly AS (
        SELECT hk_store, sale_month, {sum_amounts("total_amount")} AS revenue FROM ({DATED_SALES}) GROUP BY ALL
    )
    SELECT this.*, before.revenue AS previous_revenue,
           CASE WHEN before.revenue > 0
                THEN (this.revenue - before.revenue)::DOUBLE / before.revenue::DOUBLE END AS growth,
           sum(this.revenue) OVER (PARTITION BY this.hk_store, year(this.sale_month)
                                   ORDER BY this.sale_month) AS year_to_date
    FROM monthly this LEFT JOIN monthly before
      ON before.hk_store = this.hk_store AND before.sale_month + INTERVAL 1 MONTH = this.sale_month
"""

ROLLING_CUSTOMERS = f"""
    WITH sales AS ({DATED_SALES})
    SELECT hk_store, trading.sale_day,
           count(DISTINCT hk_customer) FILTER (trading.sale_day = sales.sale_day) AS customers_1d,
           count(DISTINCT hk_customer) FILTER (trading.sale_day - sales.sale_day < 7) AS customers_7d,
           count(DISTINCT hk_customer) AS customers_28d
    FROM (SELECT DISTINCT hk_store, sale_day FROM sales) trading JOIN sales USING (hk_store)
    WHERE trading.sale_day - sales.sale_day BETWEEN 0 AND 27 GROUP BY ALL
"""

NEW_AND_RETURNING = f"""
    WITH visits AS (SELECT DISTINCT hk_store, hk_customer, sale_month FROM ({DATED_SALES})),
    marked AS (
        SELECT *, sale_month = min(sale_month) OVER own AS is_new,
               list_contains(list(sale_month) OVER own, (sale_month - INTERVAL 1 MONTH)::DATE) AS stayed
        FROM visits WINDOW own AS (PARTITION BY hk_store, hk_customer)
    )
    SELECT hk_store, sale_month, count(*) AS customer_count, count(*) FILTER (is_new) AS new_customers,
           count(*) FILTER (stayed) AS retained_customers,
           count(*) FILTER (NOT is_new AND NOT stayed) AS won_back_customers
    FROM marked GROUP BY ALL
"""

CUSTOMER_ACTIVITY = f"""
    SELECT hk_customer, (max(max(sale_day)) OVER () - max(sale_day))::INTEGER AS recency_days,
           count(DISTINCT sale_day) AS frequency, {sum_amounts("total_amount")} AS spend
    FROM ({DATED_SALES}) GROUP BY hk_customer
"""

_RFM_SCORE_TEMPLATE = (
    "(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER ())::INTEGER"
)
RFM_SCORES = f"""
    SELECT *, {_RFM_SCORE_TEMPLATE.format("recency_days DESC")} AS recency_score,
           {_RFM_SCORE_TEMPLATE.format("frequency")} AS frequency_score, {_RFM_SCORE_TEMPLATE.format("spend")} AS spend_score
    FROM ({CUSTOMER_ACTIVITY})
"""

COHORT_RETENTION = f"""
    WITH bought AS (
        SELECT bk_customer, sale_month, total_amount,
               min(sale_month) OVER (PARTITION BY bk_customer) AS cohort_month
        FROM ({DATED_SALES}) JOIN hub_customer USING (hk_customer) WHERE bk_customer IS NOT NULL
    ), sizes AS (SELECT cohort_month, count(DISTINCT bk_customer) AS cohort_size FROM bought GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS month_offset,
           count(DISTINCT bk_customer) AS active_customers, cohort_size,
           count(DISTINCT bk_customer) / cohort_size AS retention, {sum_amounts("total_amount")} AS revenue
    FROM bought JOIN sizes USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size
"""

PROFIT_ROLLUP = f"""
    SELECT (3 - grouping(category) - grouping(hk_store) - grouping(sale_month))::INTEGER AS depth,
           category, hk_store, sale_month, count(*) AS sale_count, {sum_amounts("total_amount")} AS revenue,
           {sum_amounts("cost")} AS cost, {sum_amounts("profit")} AS profit,
           (sum(profit) FILTER (total_amount IS NOT NULL))::DOUBLE
             / nullif(sum(total_amount) FILTER (profit IS NOT NULL), 0)::DOUBLE AS margin
    FROM ({CURRENT_SALES}) GROUP BY ROLLUP (category, hk_store, sale_month) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
    SELECT hk_store,
           (row_number() OVER (PARTITION BY hk_store ORDER BY profit DESC, hk_product))::INTEGER
             AS profit_rank,
           hk_product,
           (SELECT min(product_name) FROM hub_product_sat_detail listed
            WHERE is_actived AND listed.hk_product = sold.hk_product) AS product_name,
           sale_count, revenue, profit
    FROM (SELECT hk_store, hk_product, count(*) AS sale_count, {sum_amounts("total_amount")} AS revenue,
                 {sum_amounts("profit")} AS profit
          FROM ({CURRENT_SALES}) GROUP BY ALL) sold
    QUALIFY profit_rank <= 5
"""

ABC_CLASSES = f"""
    SELECT *, CASE WHEN revenue <= 0 THEN 'C'
                   WHEN 5 * (cumulative_revenue - revenue) < 4 * max(cumulative_revenue) OVER () THEN 'A'
                   WHEN 20 * (cumulative_revenue - revenue) < 19 * max(cumulative_revenue) OVER () THEN 'B'
                   ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER best_first AS revenue_rank,
                 sum(greatest(revenue, 0)) OVER best_first AS cumulative_revenue
          FROM (SELECT hk_product, {sum_amounts("total_amount")} AS revenue FROM ({CURRENT_SALES}) GROUP BY ALL)
          WINDOW best_first AS (ORDER BY revenue DESC, hk_product))
"""

_BASKET_ITEMS = f"""
    SELECT DISTINCT dense_rank() OVER (ORDER BY hk_customer, hk_store, sale_day) AS basket, hk_product
    FROM ({DATED_SALES})
"""

PAIR_AFFINITY = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY hk_product) AS baskets, max(basket) OVER () AS n
        FROM ({_BASKET_ITEMS})
    )
    SELECT a.hk_product AS product_a, b.hk_product AS product_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) * a.n / (a.baskets * b.baskets) AS lift
    FROM members a JOIN members b ON a.basket = b.basket AND a.hk_product < b.hk_product
    GROUP BY a.hk_product, b.hk_product, a.baskets, b.baskets, a.n HAVING count(*) >= 3
"""

FREQUENT_BUNDLES = f"""
    WITH RECURSIVE members AS (SELECT *, max(basket) OVER () AS n FROM ({_BASKET_ITEMS})),
    bundles AS (
        SELECT DISTINCT basket, n, []::VARCHAR[] AS items FROM members
        UNION ALL
        SELECT basket, n, list_append(items, hk_product) FROM bundles JOIN members USING (basket, n)
        WHERE len(items) = 0 OR hk_product > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, hk_product) >= greatest(3, n / 2000)
    )
    SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size,
           count(*) AS basket_count, count(*) / n AS support
    FROM bundles WHERE len(items) > 0 GROUP BY items, n
"""

_SALES_WITH_UNITS = (
    f"SELECT *, {parse_quantity('quantity')} AS units FROM ({DATED_SALES})"
)

MATCHED_RETURNS = f"""
    WITH sales AS (
        SELECT sale.*, coalesce(bk_customer, hk_customer) AS buyer, coalesce(bk_product, hk_product) AS item
        FROM ({_SALES_WITH_UNITS}) sale
        LEFT JOIN hub_customer USING (hk_customer) LEFT JOIN hub_product USING (hk_product)
    )
    SELECT back.transaction_id, hk_customer, hk_product, hk_store, back.sale_day AS return_day,
           -back.units AS returned_units, -total_amount AS refund, bought.transaction_id AS purchase_id,
           bought.sale_day AS purchase_day, bought.units AS bought_units,
           (bought.so_far + sum(back.units) FILTER (bought.units > 0) OVER (
               PARTITION BY buyer, item ORDER BY back.sale_day, back.transaction_id NULLS FIRST,
                 hk_transaction, back.units, total_amount NULLS FIRST
               ROWS UNBOUNDED PRECEDING))::BIGINT AS units_left,
           CASE WHEN bought.units IS NULL THEN 'no_purchase'
                WHEN units_left < 0 THEN 'more_than_bought' ELSE 'matched' END AS finding
    FROM sales back LEFT JOIN LATERAL (
        SELECT transaction_id, sale_day, units, sum(units) OVER () AS so_far FROM sales
        WHERE sales.buyer = back.buyer AND sales.item = back.item
          AND sales.sale_day <= back.sale_day AND sales.units > 0
        ORDER BY sale_day DESC, units DESC, transaction_id DESC NULLS LAST LIMIT 1) bought ON true
    WHERE back.units < 0
"""


def _count_observed_days(first: int, last: int) -> str:
    return f"""(SELECT count(*)::INTEGER FROM generate_series({first}, {last}) days(n)
                WHERE valid_from::DATE + n::INTEGER
                  BETWEEN (SELECT min(sale_day) FROM sales) AND (SELECT max(sale_day) FROM sales))"""


PRICE_EFFECTS = f"""
    WITH sales AS ({_SALES_WITH_UNITS}), compared AS (
        SELECT change.hk_product, valid_from AS changed_at, previous_price, change.price,
               coalesce(sum(units) FILTER (sale_day < valid_from::DATE), 0)::BIGINT AS units_before,
               coalesce(sum(units) FILTER (sale_day >= valid_from::DATE), 0)::BIGINT AS units_after,
               {sum_amounts("if(sale_day < valid_from::DATE, total_amount, 0)")} AS revenue_before,
               {sum_amounts("if(sale_day >= valid_from::DATE, total_amount, 0)")} AS revenue_after,
               any_value({_count_observed_days(-28, -1)}) AS days_before, any_value({_count_observed_days(0, 27)}) AS days_after
        FROM ({PRICE_HISTORY}) change LEFT JOIN sales
          ON sales.hk_product = change.hk_product AND sale_day - valid_from::DATE BETWEEN -28 AND 27
        WHERE previous_price IS NOT NULL
        GROUP BY ALL
    )
    SELECT *, ((units_after - units_before) / nullif(units_after + units_before, 0))
              / ((price - previous_price)::DOUBLE / nullif(price + previous_price, 0)::DOUBLE)
              * if(days_before + days_after = 56, 1, NULL) AS elasticity
    FROM compared
"""
