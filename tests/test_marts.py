"""Test the mart views, their publication, and incremental refresh of the materialized mart."""

from datetime import date

import pytest

from starvault.marts import duckdb_sql as sql
from starvault.marts import queries, views
from starvault.marts.customer_spend import (
    CUSTOMER_SPEND,
    CUSTOMER_SPEND_CHANGES,
    apply_changes,
    mart_incremental_refresh,
    refresh_customer_spend,
)
from starvault.marts.publish import mart_publish, publish_marts
from starvault.schemas import STAGED_SALES, UNREADABLE_DATES
from starvault.sources.warehouse import create_sandbox
from starvault.staging.batches import get_batch_dates
from starvault.staging.keys import read_keyed_sales, with_keys
from starvault.vault.current import store_sale_bridge
from starvault.vault.load import load_vault
from tests.compare import (
    assert_results_equal,
    get_query_plan,
    run_sql,
    sorted_rows,
    parametrize_sql_pairs,
)
from tests.plain_vault import build_reference_vault
from tests.rows import create_table_df, run, make_sale, write_tables


@parametrize_sql_pairs(
    (queries.dim_customer, sql.CUSTOMER_DIMENSION),
    (queries.dim_store, sql.STORE_DIMENSION),
    (queries.dim_product, sql.PRODUCT_DIMENSION),
    (queries.fact_transaction, sql.TRANSACTIONS),
    (queries.fact_customer, sql.CUSTOMER_SPEND),
    (queries.fact_customer_chrono, sql.CUSTOMER_SPEND_BY_CALENDAR),
    (queries.fact_customer_store, sql.STORE_CUSTOMERS_PER_DATE),
    (queries.fact_product_cost_profit, sql.SALE_COST_AND_PROFIT),
    (queries.track_store_customer, sql.STORE_CUSTOMERS_PER_MONTH),
    (queries.fact_customer_behavior, sql.NAMED_PURCHASES),
    (mart_publish, sql.CONTROL_TOTALS),
    (mart_incremental_refresh, sql.CUSTOMER_SPEND_CHANGES),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_results_equal(query(spark, data_dir), run_sql(statement, data_dir))


@pytest.fixture
def four_dates(tmp_path) -> str:
    dates = ["1/9/2025", "1/10/2025", "soon", None]
    sales = [
        make_sale(transaction_id=f"T{n}", transaction_date=raw_date)
        for n, raw_date in enumerate(dates)
    ]
    return write_tables(tmp_path, build_reference_vault(sales))


def test_first_and_last_dates_in_lexicographic_and_chronological_order(
    spark, four_dates
):
    assert queries.fact_customer(spark, four_dates).first()[3:] == (
        4,
        160,
        "1/10/2025",
        "soon",
    )
    chrono_row = queries.fact_customer_chrono(spark, four_dates).first()
    assert chrono_row[3:] == (4, 160, date(2025, 1, 9), date(2025, 1, 10), 2)


def test_reports_unparseable_dates_but_not_null_dates(spark, four_dates):
    warehouse = create_sandbox(spark, four_dates)
    assert queries.report_misdated_sales(warehouse) == 1
    assert warehouse.read(queries.MISDATED_SALES).first().transaction_date == "soon"


def test_monthly_store_customers_are_sorted_with_nulls_last(spark, odd_dir):
    rows = queries.track_store_customer(spark, odd_dir).toArrow().to_pylist()
    sort_keys = [
        [(row[name] is None, row[name]) for name in ("store_name", "transaction_month")]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[-1][0] == (True, None)


def test_published_views_reflect_new_loads_and_are_isolated_per_warehouse(
    spark, warehouse, odd_dir
):
    def load_sales(*sales):
        load_vault(warehouse, with_keys(create_table_df(spark, STAGED_SALES, sales)))

    def get_total_spent():
        return sorted_rows(
            spark.sql("SELECT total_spent FROM north_mart.fact_customer_view")
        )

    load_sales(make_sale())
    warehouse.use_prefix("north_")
    publish_marts(warehouse)
    store_sale_bridge(warehouse)
    assert get_total_spent() == [(40,)]
    load_sales(
        make_sale(total_amount="35.00", transaction_date="soon", load_date=run(2))
    )
    mart_publish(spark, odd_dir)
    mart_publish(spark, warehouse.root)
    assert get_total_spent() == [(35,)]
    assert "Exchange" not in get_query_plan(
        spark.table("north_mart.fact_transaction_view")
    )
    assert sorted_rows(warehouse.read(UNREADABLE_DATES).select("transaction_date")) == [
        ("soon",)
    ]


def test_incremental_refresh_matches_view_and_changes_are_idempotent(spark, odd_dir):
    warehouse = create_sandbox(spark, odd_dir)
    keyed_sales_df = read_keyed_sales(warehouse.snapshot())
    load_dates = get_batch_dates(keyed_sales_df)
    refresh_customer_spend(warehouse)
    for dates_to_load in (load_dates[:1], load_dates):
        load_vault(
            warehouse, keyed_sales_df, views.FACT_CUSTOMER.sources, dates_to_load
        )
        refresh_customer_spend(warehouse)
        mart_df = warehouse.read(CUSTOMER_SPEND)
        assert_results_equal(mart_df, views.FACT_CUSTOMER.read(warehouse.snapshot()))
        assert_results_equal(
            apply_changes(mart_df, warehouse.read(CUSTOMER_SPEND_CHANGES)), mart_df
        )

    refresh_customer_spend(warehouse)
    assert warehouse.read(CUSTOMER_SPEND_CHANGES).isEmpty()
