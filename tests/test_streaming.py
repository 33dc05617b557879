"""Tests that streaming jobs reach the same final state regardless of input batching or restarts.

Malformed lines are synthetic.
"""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starvault import catalog
from starvault.marts.publish import publish_marts
from starvault.marts.views import FACT_PRODUCT_COST_PROFIT
from starvault.plans.duckdb_sql import LOADED_VAULT_ROWS
from starvault.plans.maintenance import compact_tables
from starvault.plans.replay import replay_late_rows
from starvault.schemas import (
    EXPORT_LINES,
    LINK_TRANSACTION,
    LATE_ROWS,
    REJECTED_LINES,
    STAGED_SALES,
)
from starvault.sources.warehouse import Warehouse, create_sandbox
from starvault.streaming import duckdb_sql as sql
from starvault.streaming import loads, spend, store_days
from starvault.vault.changes import get_vault_rows
from tests import plain_vault
from tests.compare import assert_results_equal, run_sql, sorted_rows
from tests.odd_tables import generate_edge_case_tables
from tests.rows import make_export_lines, record, run, make_sale, to_arrow, write_csv

TABLES = generate_edge_case_tables(seed=1)


def split_into_random_batches(
    rows: list[dict], num_batches: int = 3
) -> list[list[dict]]:
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::num_batches] for start in range(num_batches)]


def write_to_landing(job, landing_dir: Path, rows: list[dict]) -> str:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow(job.source, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return str(landing_dir)


def run_stream_with_restarts(
    job, warehouse: Warehouse, landing_dir: Path, batches: list[list[dict]]
):
    """Restart the stream for each batch using only persisted state, and return the final snapshot."""
    for rows in batches:
        job.catch_up(
            Warehouse(warehouse.spark, warehouse.root),
            write_to_landing(job, landing_dir, rows),
        )
    return warehouse.snapshot()


def test_lines_are_staged_or_quarantined_exactly_once(warehouse, odd_dir, tmp_path):
    snapshot = run_stream_with_restarts(
        loads.STAGE_FILES,
        warehouse,
        tmp_path / "in",
        split_into_random_batches(TABLES[EXPORT_LINES]),
    )
    assert_results_equal(
        loads.count_lines_by_outcome(snapshot), run_sql(sql.LINE_COUNTS, odd_dir)
    )


def test_csv_files_are_staged_incrementally(warehouse, tmp_path):
    landing_dir = tmp_path / "in"
    write_csv(
        landing_dir / "batch=20250309T023000" / "north 1.csv",
        record(),
        "cut",
        record(transaction_id="T2"),
    )
    loads.STAGE_CSV.catch_up(warehouse, str(landing_dir))
    write_csv(
        landing_dir / "batch=20250309T023000" / "south.csv", record(transaction_id="T3")
    )
    write_csv(
        landing_dir / "batch=20250310T023000" / "south.csv",
        "",
        record(transaction_id="T4"),
    )
    write_csv(landing_dir / "batch=20250310T023000" / "_still_uploading.csv", record())
    loads.STAGE_CSV.catch_up(warehouse, str(landing_dir))

    staged_df = warehouse.read(STAGED_SALES).select(
        "transaction_id", "file_name", "line_no", "load_date"
    )
    assert sorted_rows(staged_df) == [
        ("T1", "north 1.csv", 2, run(9)),
        ("T2", "north 1.csv", 4, run(9)),
        ("T3", "south.csv", 2, run(9)),
        ("T4", "south.csv", 3, run(10)),
    ]
    assert sorted_rows(warehouse.read(REJECTED_LINES)) == [
        ("north 1.csv", 3, run(9), "bad_shape", "cut\r")
    ]


def test_batches_arriving_together_are_loaded_separately(spark, odd_dir, tmp_path):
    first_rows = [row for row in TABLES[STAGED_SALES] if row["load_date"] == run(7)]
    later_rows = [row for row in TABLES[STAGED_SALES] if row["load_date"] > run(7)]
    snapshot = run_stream_with_restarts(
        loads.VAULT_LOAD,
        create_sandbox(spark, odd_dir),
        tmp_path / "in",
        [first_rows, [], later_rows],
    )
    assert_results_equal(get_vault_rows(snapshot), run_sql(LOADED_VAULT_ROWS, odd_dir))
    assert_results_equal(
        FACT_PRODUCT_COST_PROFIT.read(snapshot),
        run_sql(sql.LOADED_COST_AND_PROFIT, odd_dir),
    )


def test_views_reflect_stream_updates_and_late_rows_are_replayed_once(
    spark, warehouse, tmp_path
):
    def read_totals():
        return sorted_rows(
            spark.sql(
                "SELECT transaction_id, total_amount FROM live_mart.fact_transaction_view"
            )
        )

    run_stream_with_restarts(
        loads.VAULT_LOAD, warehouse, tmp_path / "in", [[make_sale(load_date=run(2))]]
    )
    warehouse.use_prefix("live_")
    publish_marts(warehouse)
    late_sales = [
        make_sale(total_amount="10"),
        make_sale(transaction_id="T2", load_date=run(2)),
    ]
    run_stream_with_restarts(
        loads.VAULT_LOAD,
        warehouse,
        tmp_path / "in",
        [[*late_sales, make_sale(total_amount="35", load_date=run(3))]],
    )
    assert read_totals() == [("T1", 35)]
    assert sorted_rows(warehouse.read(LATE_ROWS).select("load_date")) == [
        (run(1),),
        (run(2),),
    ]

    replay_late_rows(warehouse, run(4))
    snapshot_after_replay = warehouse.snapshot()
    replay_late_rows(warehouse, run(5))
    assert (
        read_totals() == [("T1", 35), ("T2", 40)]
        and warehouse.snapshot() == snapshot_after_replay
    )


def test_feed_emits_one_staged_row_per_new_key(spark, odd_dir, tmp_path):
    batches = split_into_random_batches(TABLES[STAGED_SALES])
    snapshot = run_stream_with_restarts(
        loads.TRANSACTION_FEED, create_sandbox(spark, odd_dir), tmp_path / "in", batches
    )
    feed_rows = sorted_rows(loads.read_feed(snapshot))

    keyed_rows = map(plain_vault.with_keys, TABLES[STAGED_SALES])
    staged_rows = {
        tuple(row[name] for name in loads.NEW_TRANSACTIONS.columns[:-1])
        for row in keyed_rows
    }
    existing_keys = {row["hk_transaction"] for row in TABLES[LINK_TRANSACTION]}
    assert [row[0] for row in feed_rows] == sorted(
        {row[0] for row in staged_rows} - existing_keys
    )
    assert staged_rows.issuperset(feed_rows)


def test_store_daily_counts_include_late_rows_and_report_undated_rows(
    warehouse, odd_dir, tmp_path
):
    snapshot = run_stream_with_restarts(
        store_days.STORE_DAYS,
        warehouse,
        tmp_path / "in",
        split_into_random_batches(TABLES[STAGED_SALES]),
    )
    assert_results_equal(
        snapshot.read(store_days.STORE_DAILY_CUSTOMERS),
        run_sql(sql.STORE_DAILY_COUNTS, odd_dir),
    )
    invalid_dates = {
        row.transaction_date for row in snapshot.read(store_days.UNDATED_ROWS).collect()
    }
    assert {None, "soon"} <= invalid_dates and "2/29/2024" not in invalid_dates


def test_customer_spend_is_independent_of_arrival_order(warehouse, odd_dir, tmp_path):
    snapshot = run_stream_with_restarts(
        spend.CUSTOMER_SPEND,
        warehouse,
        tmp_path / "in",
        split_into_random_batches(TABLES[STAGED_SALES]),
    )
    assert_results_equal(
        snapshot.read(spend.LIVE_CUSTOMER_SPEND),
        run_sql(sql.DEDUPLICATED_SPEND, odd_dir),
    )


def test_customer_is_removed_from_spend_when_only_sale_is_reassigned(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(spend, "MAX_FOLDERS", 2)
    reassigned_sale = make_sale(customer_id="C2", total_amount="35", load_date=run(2))
    snapshot = run_stream_with_restarts(
        spend.CUSTOMER_SPEND,
        warehouse,
        tmp_path / "in",
        [[make_sale()], [reassigned_sale], [make_sale()]],
    )
    new_customer_key = plain_vault.with_keys(reassigned_sale)["hk_customer"]
    assert sorted_rows(snapshot.read(spend.LIVE_CUSTOMER_SPEND)) == [
        (new_customer_key, 1, 35)
    ]
    assert snapshot.read(spend.TRANSACTION_CHANGELOG).count() == 1


@pytest.mark.parametrize(
    "name, table, measure",
    [
        ("stage_csv", STAGED_SALES, "count(*)"),
        ("stage_files", STAGED_SALES, "count(*)"),
        ("vault_load", LINK_TRANSACTION, "count(*)"),
        ("new_transactions", loads.NEW_TRANSACTIONS, "count(*)"),
        (
            "store_daily_customers",
            store_days.STORE_DAILY_CUSTOMERS,
            "sum(transaction_count)",
        ),
        ("customer_spend", spend.LIVE_CUSTOMER_SPEND, "sum(transaction_count)"),
    ],
)
def test_file_with_old_modification_time_is_loaded_exactly_once(
    warehouse, tmp_path, name, table, measure
):
    job = catalog.STREAMS[name]
    landing_dir = tmp_path / "in"
    for run_number, age_days in ((1, 0), (2, 30)):
        path = landing_dir / f"batch={run(run_number):%Y%m%dT%H%M%S}" / "export"
        line = record(transaction_id=f"T{run_number}")
        write_csv(path, line)
        if job is not loads.STAGE_CSV:
            staged_rows = [
                make_sale(transaction_id=f"T{run_number}", load_date=run(run_number))
            ]
            rows = (
                make_export_lines("a.csv", run(run_number), line)
                if job.source == EXPORT_LINES
                else staged_rows
            )
            pq.write_table(to_arrow(job.source, rows), path)
        os.utime(path, (time.time() - age_days * 86_400,) * 2)
        job.catch_up(warehouse, str(landing_dir))
    job.catch_up(warehouse, str(landing_dir))
    assert warehouse.read(table).selectExpr(measure).first()[0] == 2


def test_feed_consumer_reads_each_key_once_across_compaction(warehouse, tmp_path):
    sales = [make_sale(transaction_id=f"T{n}") for n in range(2)]
    offset = loads.get_latest_offset(
        run_stream_with_restarts(
            loads.TRANSACTION_FEED, warehouse, tmp_path / "in", [sales[:1]]
        )
    )
    run_stream_with_restarts(
        loads.TRANSACTION_FEED, warehouse, tmp_path / "in", [sales]
    )
    assert compact_tables(warehouse, [loads.NEW_TRANSACTIONS], max_folders=0)
    assert sorted_rows(
        loads.read_feed(warehouse.snapshot(), offset).select("transaction_id")
    ) == [("T1",)]


@pytest.mark.parametrize(
    "job", [store_days.STORE_DAYS, spend.CUSTOMER_SPEND], ids=lambda job: job.name
)
def test_small_batch_overwrites_only_one_result_partition(warehouse, tmp_path, job):
    sales = [
        make_sale(
            transaction_id=f"T{n}", customer_id=f"C{n}", transaction_date=f"{n}/9/2025"
        )
        for n in range(1, 7)
    ]
    folders_before = run_stream_with_restarts(
        job, warehouse, tmp_path / "in", [sales]
    ).folders
    folders_after = run_stream_with_restarts(
        job, warehouse, tmp_path / "in", [[make_sale(transaction_id="another")]]
    ).folders
    result_table, state_table = (table.name for table in job.outputs[:2])
    assert (
        len(folders_before[result_table]) > 3
        and len(set(folders_before[result_table]) - set(folders_after[result_table]))
        == 1
    )
    assert set(folders_before[state_table]) < set(folders_after[state_table])


@pytest.mark.parametrize("committed", [False, True])
def test_crash_before_or_after_commit_causes_no_data_loss_or_duplicates(
    warehouse, odd_dir, tmp_path, monkeypatch, committed
):
    job = loads.STAGE_FILES
    first_batch, second_batch = split_into_random_batches(TABLES[EXPORT_LINES], 2)
    run_stream_with_restarts(job, warehouse, tmp_path / "in", [first_batch])
    original_commit = Warehouse._commit

    def simulate_crash(*args):
        if committed:
            original_commit(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_commit", simulate_crash)
        run_stream_with_restarts(job, warehouse, tmp_path / "in", [second_batch])
    job.catch_up(warehouse, str(tmp_path / "in"))
    assert_results_equal(
        loads.count_lines_by_outcome(warehouse.snapshot()),
        run_sql(sql.LINE_COUNTS, odd_dir),
    )
