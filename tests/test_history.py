"""Test the reports built on satellite history."""

from starvault.history import customers, products, transactions
from starvault.history import duckdb_sql as sql
from starvault.marts.queries import fact_transaction
from starvault.schemas import SAT_PRODUCT
from starvault.sources.warehouse import create_sandbox
from tests.compare import (
    assert_results_equal,
    run_sql,
    sorted_rows,
    parametrize_sql_pairs,
)
from tests.plain_vault import build_reference_vault
from tests.rows import run, make_sale, write_tables


@parametrize_sql_pairs(
    (products.product_price_history, sql.PRICE_HISTORY),
    (products.sale_list_price_at_load, sql.LIST_PRICES_AT_LOAD),
    (products.satellite_compaction, sql.COMPACTED_PRODUCT_SATELLITE),
    (customers.customer_contact_changes, sql.CONTACT_CHANGES),
    (customers.customer_point_in_time, sql.CUSTOMER_MONTH_ENDS),
    (transactions.transaction_amendments, sql.AMENDMENTS),
    (transactions.fact_transaction_as_of, sql.PAST_TRANSACTIONS),
    (transactions.revenue_restatements, sql.RESTATEMENTS),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_results_equal(query(spark, data_dir), run_sql(statement, data_dir))


def test_as_of_query_ignores_later_loads(spark, tmp_path):
    earlier_sales = [make_sale(), make_sale(total_amount="35.00", load_date=run(2))]
    later_sales = [
        make_sale(total_amount="30.00", load_date=run(3)),
        make_sale(transaction_id="T0", load_date=run(3)),
    ]
    expected_df = fact_transaction(
        spark, write_tables(tmp_path / "then", build_reference_vault(earlier_sales))
    )
    current_vault_dir = write_tables(
        tmp_path / "now", build_reference_vault(earlier_sales + later_sales)
    )
    assert_results_equal(
        transactions.fact_transaction_as_of(spark, current_vault_dir, as_of=run(2)),
        expected_df,
    )


def test_price_history_includes_reverted_prices_and_ignores_category_changes(
    spark, tmp_path
):
    versions = [(20.0, "Kitchen"), (20.0, "Home"), (25.0, "Home"), (20.0, "Home")]
    sales = [
        make_sale(price=p, category=c, load_date=run(n))
        for n, (p, c) in enumerate(versions, start=1)
    ]
    history_df = products.product_price_history(
        spark, write_tables(tmp_path, build_reference_vault(sales))
    )
    assert sorted_rows(history_df.select("valid_from", "valid_to", "price_change")) == [
        (run(1), run(3), None),
        (run(3), run(4), 5),
        (run(4), None, -5),
    ]


def test_compaction_preserves_previous_snapshot_and_is_idempotent(spark, odd_dir):
    warehouse = create_sandbox(spark, odd_dir)
    previous_snapshot = warehouse.snapshot()
    compacted_df = products.compact_satellite(warehouse)
    assert_results_equal(warehouse.read(SAT_PRODUCT), compacted_df.drop("merged_rows"))
    assert (
        sum(row.merged_rows for row in compacted_df.collect())
        == previous_snapshot.read(SAT_PRODUCT).count()
    )
    assert {
        row.merged_rows for row in products.compact_satellite(warehouse).collect()
    } == {1}
