"""Tests for hub, link and satellite load rules and the vault runs that use them."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from starvault.marts.views import FACT_TRANSACTION
from starvault.plans import duckdb_sql as runs_sql
from starvault.plans import vault_runs
from starvault.schemas import (
    HUB_CUSTOMER,
    LINK_TRANSACTION,
    SAT_CUSTOMER,
    SAT_PRODUCT,
    SAT_TRANSACTION,
    STAGED_SALES,
    UNREADABLE_AMOUNTS,
    VAULT_TABLES,
)
from starvault.sources.warehouse import Transaction, create_sandbox
from starvault.staging.batches import LateBatchError, get_batch_dates
from starvault.staging.keys import read_keyed_sales, with_keys
from starvault.vault import current, load
from starvault.vault import duckdb_sql as sql
from starvault.vault.changes import build_load_log
from tests import plain_vault
from tests.compare import (
    assert_results_equal,
    run_sql,
    sorted_rows,
    parametrize_sql_pairs,
)
from tests.odd_tables import generate_edge_case_tables
from tests.rows import create_table_df, run, make_sale, to_arrow, write_tables


def load_sales(warehouse, sales, *tables):
    keyed_df = with_keys(create_table_df(warehouse.spark, STAGED_SALES, sales))
    return load.load_vault(warehouse, keyed_df, tables or VAULT_TABLES)


def read_satellite_history(warehouse, satellite, attribute_column: str) -> Counter:
    return Counter(
        sorted_rows(
            warehouse.read(satellite).select(attribute_column, "load_date", "end_date")
        )
    )


@parametrize_sql_pairs(
    (load.load_hub_customer, sql.LOADED_CUSTOMER_HUB),
    (load.load_hub_product, sql.LOADED_PRODUCT_HUB),
    (load.load_hub_store, sql.LOADED_STORE_HUB),
    (load.load_link_transaction, sql.LOADED_LINK),
    (load.load_sat_customer, sql.LOADED_CUSTOMER_SATELLITE),
    (load.load_sat_product, sql.LOADED_PRODUCT_SATELLITE),
    (load.load_sat_store, sql.LOADED_STORE_SATELLITE),
    (load.load_sat_transaction, sql.LOADED_TRANSACTION_SATELLITE),
    (current.sale_bridge, sql.BRIDGED_SALES),
    (vault_runs.vault_first_load, runs_sql.BACKFILLED_TRANSACTIONS),
    (vault_runs.vault_incremental_load, runs_sql.LOAD_LOG),
    (vault_runs.vault_load_restart, runs_sql.LOADED_VAULT_ROWS),
    (vault_runs.vault_rerun_last_batch, runs_sql.RERUN_CHURN),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_results_equal(query(spark, data_dir), run_sql(statement, data_dir))


@pytest.mark.parametrize("seed, split", [(2, 0), (3, 1)])
def test_vault_matches_row_by_row_reference_load(spark, tmp_path, seed, split):
    tables = generate_edge_case_tables(seed)
    warehouse = create_sandbox(spark, write_tables(tmp_path, tables))
    keyed_df = read_keyed_sales(warehouse.snapshot())
    load.load_vault(warehouse, keyed_df, load_dates=get_batch_dates(keyed_df)[:split])
    load.load_vault(warehouse, keyed_df)

    plain_vault.load(tables, tables[STAGED_SALES])
    for table in VAULT_TABLES:
        assert_results_equal(warehouse.read(table), to_arrow(table, tables[table]))


def test_large_link_load_with_recent_key_prefilter_matches_reference_sql(
    spark, filled_dir, monkeypatch
):
    monkeypatch.setattr(load, "LARGE_HUB_BYTES", 0)
    assert_results_equal(
        load.load_link_transaction(spark, filled_dir),
        run_sql(sql.LOADED_LINK, filled_dir),
    )


def test_reverted_value_creates_new_version_and_absent_key_stays_active(warehouse):
    sales = [
        make_sale(email=email, load_date=run(n))
        for n, email in enumerate("xyx", start=1)
    ]
    load_sales(
        warehouse,
        [*sales, make_sale(customer_id="C2", email="z", load_date=run(4))],
        SAT_CUSTOMER,
    )
    assert read_satellite_history(warehouse, SAT_CUSTOMER, "email") == Counter(
        [
            ("x", run(1), run(2)),
            ("y", run(2), run(3)),
            ("x", run(3), None),
            ("z", run(4), None),
        ]
    )


def test_conflicting_versions_in_one_batch_are_end_dated_when_redelivered(warehouse):
    sales = [make_sale(email=email, load_date=run(n)) for n in (1, 2) for email in "xy"]
    load_sales(
        warehouse, [*sales, make_sale(email="x", load_date=run(3))], SAT_CUSTOMER
    )
    assert read_satellite_history(warehouse, SAT_CUSTOMER, "email") == Counter(
        [
            ("x", run(1), run(2)),
            ("y", run(1), run(2)),
            ("x", run(2), None),
            ("y", run(2), run(3)),
        ]
    )


def test_customer_rename_adds_key_and_keeps_old_key_active(warehouse):
    sales = [make_sale(), make_sale(customer_name="Ada Stone", load_date=run(2))]
    load_sales(warehouse, sales, HUB_CUSTOMER, SAT_CUSTOMER)
    assert sorted_rows(warehouse.read(HUB_CUSTOMER).groupBy("customer_id").count()) == [
        ("C1", 2)
    ]
    assert warehouse.read(SAT_CUSTOMER).filter("is_actived").count() == 2


def test_product_with_null_price_is_not_reinserted(warehouse):
    load_sales(
        warehouse,
        [make_sale(price=None, load_date=run(n)) for n in (1, 2)],
        SAT_PRODUCT,
    )
    assert read_satellite_history(warehouse, SAT_PRODUCT, "price") == Counter(
        [(None, run(1), None)]
    )


def test_amount_change_end_dates_transaction_but_customer_change_does_not(warehouse):
    sales = [
        make_sale(),
        make_sale(customer_id="C2", load_date=run(2)),
        make_sale(total_amount="35.00", load_date=run(3)),
    ]
    load_sales(warehouse, sales, LINK_TRANSACTION, SAT_TRANSACTION)
    assert read_satellite_history(
        warehouse, SAT_TRANSACTION, "total_amount"
    ) == Counter([(40, run(1), run(3)), (35, run(3), None)])
    assert (
        warehouse.read(LINK_TRANSACTION).groupBy("hk_customer").count().first()["count"]
        == 2
    )


def test_sale_with_invalid_amount_is_linked_and_quarantined_without_end_dating(
    warehouse,
):
    load_sales(
        warehouse,
        [make_sale(), make_sale(cost="n.a.", load_date=run(2))],
        LINK_TRANSACTION,
        SAT_TRANSACTION,
    )
    assert warehouse.read(LINK_TRANSACTION).count() == 2
    assert read_satellite_history(warehouse, SAT_TRANSACTION, "cost") == Counter(
        [(25, run(1), None)]
    )
    assert sorted_rows(
        warehouse.read(UNREADABLE_AMOUNTS).select("cost", "load_date")
    ) == [("n.a.", run(2))]


def test_multi_pass_backlog_matches_reference_load(warehouse):
    sales = [
        make_sale(email=f"{n // 3}", load_date=run(1) + timedelta(hours=n))
        for n in range(20)
    ]
    assert len(load_sales(warehouse, sales, SAT_CUSTOMER)) == 20
    expected = {}
    plain_vault.load(expected, sales)
    assert_results_equal(
        warehouse.read(SAT_CUSTOMER), to_arrow(SAT_CUSTOMER, expected[SAT_CUSTOMER])
    )


def test_loaded_batches_are_skipped_and_late_batches_are_rejected(warehouse):
    conflicting_sales = [make_sale(email=email, load_date=run(2)) for email in "xy"]
    assert load_sales(warehouse, conflicting_sales, SAT_CUSTOMER) == [run(2)]
    snapshot_before_rerun = warehouse.snapshot()
    assert load_sales(warehouse, conflicting_sales, SAT_CUSTOMER) == []
    with pytest.raises(LateBatchError):
        load_sales(warehouse, [make_sale(load_date=run(1))], SAT_CUSTOMER)
    assert warehouse.snapshot() == snapshot_before_rerun


def test_failed_table_write_rolls_back_entire_load(warehouse, monkeypatch):
    load_sales(warehouse, [make_sale()])
    initial_snapshot = warehouse.snapshot()
    second_batch = [make_sale(transaction_id="T2", customer_id="C2", load_date=run(2))]
    original_new_folder = Transaction.new_folder

    def fail_on_link_write(txn, table):
        if table == LINK_TRANSACTION:
            raise OSError("made-up failure")
        return original_new_folder(txn, table)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "new_folder", fail_on_link_write)
        load_sales(warehouse, second_batch)
    assert warehouse.snapshot() == initial_snapshot

    assert load_sales(warehouse, second_batch) == [run(2)]
    assert (
        warehouse.read(HUB_CUSTOMER).count()
        == warehouse.read(LINK_TRANSACTION).count()
        == 2
    )


def test_closed_partition_files_are_not_rewritten(warehouse):
    load_sales(
        warehouse,
        [make_sale(email="x"), make_sale(email="y", load_date=run(2))],
        SAT_CUSTOMER,
    )
    closed_files = {
        path
        for path in warehouse.read(SAT_CUSTOMER).inputFiles()
        if "part=closed" in path
    }
    load_sales(warehouse, [make_sale(email="z", load_date=run(3))], SAT_CUSTOMER)
    assert closed_files and closed_files < set(
        warehouse.read(SAT_CUSTOMER).inputFiles()
    )


def test_load_rewrites_only_affected_quarter_partitions(warehouse):
    def get_active_files(quarter: str) -> set[str]:
        return {
            path
            for path in warehouse.read(SAT_TRANSACTION).inputFiles()
            if f"active-{quarter}" in path
        }

    q2_start, q3_start, q4_start = (datetime(2024, month, 1) for month in (4, 7, 10))
    initial_sales = [
        make_sale(transaction_id="left alone", load_date=q2_start),
        make_sale(transaction_id="amended", load_date=q3_start),
        make_sale(transaction_id=None, load_date=q4_start),
    ]
    load_sales(warehouse, initial_sales, SAT_TRANSACTION)
    q2_files = get_active_files("2024Q2")

    incremental_sales = [
        make_sale(transaction_id="amended", total_amount="35.00"),
        make_sale(transaction_id=None),
    ]
    load_sales(warehouse, incremental_sales, SAT_TRANSACTION)
    assert (
        q2_files
        and get_active_files("2024Q2") == q2_files
        and not get_active_files("2024Q3")
    )
    expected = plain_vault.build_reference_vault(initial_sales + incremental_sales)[
        SAT_TRANSACTION
    ]
    assert_results_equal(
        warehouse.read(SAT_TRANSACTION), to_arrow(SAT_TRANSACTION, expected)
    )


def test_staged_rows_producing_same_version_are_deduplicated(warehouse):
    load_sales(
        warehouse,
        [make_sale(price=1.001), make_sale(price=1.002, product_id=" p1")],
        SAT_PRODUCT,
    )
    assert read_satellite_history(warehouse, SAT_PRODUCT, "price") == Counter(
        [(1, run(1), None)]
    )


def test_load_refreshes_only_affected_bridge_partitions_and_stale_bridge_is_ignored(
    warehouse,
):
    def get_totals_and_bridge_files():
        sales_df = FACT_TRANSACTION.read(warehouse.snapshot())
        bridge_files = {
            path
            for path in sales_df.inputFiles()
            if f"/{current.SALE_BRIDGE.name}/" in path
        }
        return sorted_rows(sales_df.select("total_amount")), bridge_files

    old_sale = make_sale(
        transaction_id="old", total_amount="10", load_date=datetime(2024, 4, 1)
    )
    load_sales(warehouse, [old_sale, make_sale()], LINK_TRANSACTION, SAT_TRANSACTION)
    current.store_sale_bridge(warehouse)
    totals, files_before = get_totals_and_bridge_files()
    assert totals == [(10,), (40,)]
    load_sales(
        warehouse,
        [make_sale(total_amount="35", load_date=run(2))],
        LINK_TRANSACTION,
        SAT_TRANSACTION,
    )
    totals, files_after = get_totals_and_bridge_files()
    assert totals == [(10,), (35,)] and [
        "2024Q2" in path for path in files_before & files_after
    ] == [True]

    with warehouse.transaction() as txn:
        txn.replace(
            SAT_TRANSACTION, txn.read(SAT_TRANSACTION).filter("total_amount = 10")
        )
    assert get_totals_and_bridge_files() == ([(10,)], set())


def test_load_log_compares_only_changed_folders(warehouse):
    load_sales(warehouse, [make_sale()], LINK_TRANSACTION)
    initial_snapshot = warehouse.snapshot()
    load_sales(
        warehouse, [make_sale(transaction_id="T2", load_date=run(2))], LINK_TRANSACTION
    )
    log_df = build_load_log(initial_snapshot, warehouse.snapshot(), [run(2)])
    assert set(log_df.inputFiles()).isdisjoint(
        initial_snapshot.read(LINK_TRANSACTION).inputFiles()
    )
    assert sorted_rows(log_df.filter("total_rows > 0")) == [
        (LINK_TRANSACTION.name, run(2), 1, 0, 2, 2)
    ]
