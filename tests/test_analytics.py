"""Test exact business reports against reference SQL, and approximate reports against exact values."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from starvault.analytics import (
    baskets,
    customers,
    pricing,
    products,
    returns,
    sketches,
    stores,
)
from starvault.analytics import duckdb_sql as sql
from starvault.vault.duckdb_sql import CURRENT_SALES, DATED_SALES
from tests.compare import (
    assert_results_equal,
    run_sql,
    sorted_rows,
    parametrize_sql_pairs,
)
from tests.plain_vault import build_reference_vault
from tests.rows import run, make_sale, create_df_from_tuples, write_tables


@parametrize_sql_pairs(
    (products.profit_rollup, sql.PROFIT_ROLLUP),
    (products.top_products_per_store, sql.TOP_PRODUCTS),
    (products.product_abc_classes, sql.ABC_CLASSES),
    (pricing.price_change_impact, sql.PRICE_EFFECTS),
    (returns.matched_returns, sql.MATCHED_RETURNS),
    (stores.store_monthly_growth, sql.MONTHLY_GROWTH),
    (stores.store_rolling_customers, sql.ROLLING_CUSTOMERS),
    (stores.store_new_returning_customers, sql.NEW_AND_RETURNING),
    (customers.customer_rfm_scores, sql.RFM_SCORES),
    (customers.customer_cohort_retention, sql.COHORT_RETENTION),
    (baskets.product_pair_affinity, sql.PAIR_AFFINITY),
    (baskets.frequent_product_sets, sql.FREQUENT_BUNDLES),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_results_equal(query(spark, data_dir), run_sql(statement, data_dir))


def test_abc_class_boundaries_are_inclusive(spark):
    revenues = {"a": 50, "b": 30, "c": 15, "d": 5, "free": 0, "returned": -9}
    rows = [(key, Decimal(revenue)) for key, revenue in revenues.items()]
    abc_df = products.assign_abc_classes(
        create_df_from_tuples(
            spark, "hk_product string, total_amount decimal(18,2)", rows
        )
    )
    assert [row.abc_class for row in abc_df.orderBy("revenue_rank").collect()] == list(
        "AABCCC"
    )


def test_return_matches_latest_purchase_on_or_before_return_date(spark, tmp_path):
    transactions = {
        "too early": (1, -1),
        "old": (2, 9),
        "new": (5, 2),
        "same day": (5, -2),
        "excess": (6, -10),
    }
    sales = [
        make_sale(
            transaction_id=transaction_id,
            transaction_date=f"1/{day}/2025",
            quantity=str(units),
        )
        for transaction_id, (day, units) in transactions.items()
    ]
    matched_df = returns.matched_returns(
        spark, write_tables(tmp_path, build_reference_vault(sales))
    )
    assert sorted_rows(
        matched_df.select("transaction_id", "purchase_id", "finding")
    ) == [
        ("excess", "new", "more_than_bought"),
        ("same day", "new", "matched"),
        ("too early", None, "no_purchase"),
    ]


def test_renamed_customer_returns_match_only_up_to_purchased_quantity(spark, tmp_path):
    refunds = [
        make_sale(
            transaction_id=f"R{n}",
            quantity="-1",
            customer_name="Ada Stone",
            transaction_date=day,
        )
        for n, day in enumerate(["1/10/2025", "1/10/2025", "1/11/2025"])
    ]
    matched_df = returns.matched_returns(
        spark,
        write_tables(
            tmp_path, build_reference_vault([make_sale(quantity="1"), *refunds])
        ),
    )
    assert sorted_rows(
        matched_df.select("transaction_id", "purchase_id", "units_left", "finding")
    ) == [
        ("R0", "T1", 0, "matched"),
        ("R1", "T1", -1, "more_than_bought"),
        ("R2", "T1", -2, "more_than_bought"),
    ]


def test_price_change_impact_uses_four_week_windows_before_and_after(spark, tmp_path):
    units_by_date = {
        "2/1/2025": 100,
        "2/2/2025": 4,
        "3/1/2025": 2,
        "3/2/2025": 1,
        "3/29/2025": 1,
        "3/30/2025": 100,
    }
    sales = [
        make_sale(transaction_id=day, transaction_date=day, quantity=str(n))
        for day, n in units_by_date.items()
    ]
    sales += [
        make_sale(price=60.0, load_date=run(2)),
        make_sale(price=10.0, load_date=run(4)),
    ]
    impact_df = pricing.price_change_impact(
        spark, write_tables(tmp_path, build_reference_vault(sales))
    )
    metrics_df = impact_df.select(
        "changed_at", "units_before", "units_after", "days_after", "elasticity"
    )
    assert sorted_rows(metrics_df) == [
        (run(2), 6, 2, 28, -1.0),
        (run(4), 3, 101, 27, None),
    ]


def test_tied_values_get_equal_rfm_scores(spark):
    rows = [(f"c{n}", n, 1, Decimal(n // 5)) for n in range(10)]
    schema = (
        "hk_customer string, recency_days int, frequency bigint, spend decimal(38,2)"
    )
    scores_df = customers.compute_rfm_scores(create_df_from_tuples(spark, schema, rows))
    assert [row[4:] for row in sorted_rows(scores_df)] == [
        (5 - n // 2, 1, 1 + n // 5 * 2) for n in range(10)
    ]


def test_approx_customer_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT hk_store, date_trunc('month', sale_day)::DATE AS month,
                   count(*), count(DISTINCT hk_customer)
            FROM ({DATED_SALES}) GROUP BY CUBE (hk_store, month) HAVING count(*) > 0""",
        data_dir,
    )
    expected = {
        (store, month): counts for store, month, *counts in sorted_rows(exact_counts)
    }
    estimates = sorted_rows(sketches.approx_store_customers(spark, data_dir))
    assert len(estimates) == len(expected)
    grains = {
        (True, True): "store_month",
        (True, False): "store",
        (False, True): "month",
    }
    for grain, store, month, sale_count, estimate in estimates:
        expected_sales, expected_customers = expected[store, month]
        assert (grain, sale_count) == (
            grains.get((bool(store), bool(month)), "all"),
            expected_sales,
        )
        assert abs(estimate - expected_customers) <= max(0.05 * expected_customers, 2)


def assert_quantiles(estimates_df, sales: list[tuple]) -> None:
    amounts_by_store = defaultdict(list)
    for store, amount in sorted(row for row in sales if row[1] is not None):
        amounts_by_store[store].append(amount)
    rows = estimates_df.collect()
    assert sorted(row.hk_store for row in rows) == sorted(amounts_by_store)
    for row in rows:
        amounts = amounts_by_store[row.hk_store]
        assert (row.sale_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, rank in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert bisect_right(amounts, row[name]) >= math.floor(
                (rank - 0.005) * len(amounts)
            )
            assert bisect_left(amounts, row[name]) <= math.ceil(
                (rank + 0.005) * len(amounts)
            )


def test_quantiles_are_within_rank_error(spark, data_dir):
    sales = run_sql(f"SELECT hk_store, total_amount FROM ({CURRENT_SALES})", data_dir)
    assert_quantiles(
        sketches.approx_amount_quantiles(spark, data_dir), sorted_rows(sales)
    )


def test_quantiles_are_within_rank_error_when_input_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    sales = [
        ("big", Decimal(round(rng.lognormvariate(8, 2)) - 500) / 100)
        for _ in range(100_000)
    ]
    sales_df = create_df_from_tuples(
        spark, "hk_store string, total_amount decimal(18,2)", sales
    ).repartition(7)
    assert_quantiles(sketches.estimate_amount_quantiles(sales_df), sales)
