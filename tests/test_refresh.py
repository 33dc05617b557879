"""Test the pipeline end to end, from CSV files to published marts, through the Python API and the CLI.

Malformed lines are synthetic and failures are simulated.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starvault import catalog, cli
from starvault.plans import maintenance, refresh
from starvault.plans.duckdb_sql import CUSTOMER_SPEND_AFTER_EXPORTS
from starvault.plans.rollback import roll_back
from starvault.schemas import (
    EXPORT_LINES,
    KEYED_SALES,
    REJECTED_LINES,
    STAGED_SALES,
    VAULT_TABLES,
)
from starvault.sources.warehouse import Warehouse, create_sandbox
from starvault.vault.changes import get_vault_rows
from starvault.vault.current import SALE_BRIDGE, has_fresh_bridge
from tests.compare import assert_results_equal, run_sql, sorted_rows
from tests.rows import record, run, write_csv


def query_customer_spend(spark) -> list[tuple]:
    return sorted_rows(
        spark.sql("SELECT customer_id, total_spent FROM mart.fact_customer_view")
    )


def test_refresh_loads_landing_files_into_customer_mart(spark, sample_dir, tmp_path):
    lines = (
        pq.read_table(f"{sample_dir}/{EXPORT_LINES.name}.parquet")
        .sort_by("line_no")
        .to_pylist()
    )
    for line in lines:
        path = tmp_path / f"batch={line['load_date']:%Y%m%dT%H%M%S}" / line["file_name"]
        path.parent.mkdir(exist_ok=True)
        with path.open("ab") as file:
            file.write(f"{line['line_text']}\n".encode())

    warehouse = create_sandbox(spark, sample_dir)
    load_dates = sorted({line["load_date"] for line in lines})
    assert refresh.refresh_warehouse(spark, str(tmp_path), warehouse.root) == load_dates
    mart = spark.table(f"{warehouse.prefix}mart.fact_customer_view")
    assert_results_equal(mart, run_sql(CUSTOMER_SPEND_AFTER_EXPORTS, sample_dir))
    assert refresh.refresh_warehouse(spark, str(tmp_path), warehouse.root) == []


def test_failed_refresh_preserves_snapshot_and_retry_loads_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    first_dir = write_csv(tmp_path / "first" / "a.csv", record())
    second_dir = write_csv(
        tmp_path / "second" / "a.csv", record(total_amount="35"), "cut"
    )
    assert refresh.refresh_warehouse(spark, first_dir, warehouse.root, run(1))
    last_committed = warehouse.snapshot()

    def fail(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(refresh, "merge_batches", fail)
        refresh.refresh_warehouse(spark, second_dir, warehouse.root, run(2))
    assert warehouse.snapshot() == last_committed and query_customer_spend(spark) == [
        ("C1", 40)
    ]

    assert refresh.refresh_warehouse(spark, second_dir, warehouse.root, run(2))
    assert not refresh.refresh_warehouse(spark, second_dir, warehouse.root, run(2))
    assert query_customer_spend(spark) == [("C1", 35)]
    for table in (STAGED_SALES, KEYED_SALES, REJECTED_LINES):
        assert sorted_rows(warehouse.read(table).select("load_date")) == [(run(2),)]


def test_new_warehouse_serves_transaction_view_without_shuffle(
    spark, warehouse, tmp_path
):
    def check_plan_and_query_totals() -> list[tuple]:
        sales = spark.table("mart.fact_transaction_view")
        plan = sales._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan
        return sorted_rows(sales.select("total_amount"))

    for run_number in (1, 2):
        input_dir = write_csv(
            tmp_path / str(run_number) / "a.csv", record(total_amount=run_number)
        )
        refresh.refresh_warehouse(spark, input_dir, warehouse.root, run(run_number))
        assert check_plan_and_query_totals() == [(run_number,)]
    roll_back(warehouse, run(1))
    assert check_plan_and_query_totals() == [(1,)]


def test_backlog_refresh_matches_sequential_refreshes(spark, warehouse, tmp_path):
    sequential_warehouse = Warehouse(spark, str(tmp_path / "one by one"))
    for run_number, email in ((1, "x"), (2, "y")):
        path = tmp_path / "landing" / f"batch={run(run_number):%Y%m%dT%H%M%S}" / "a.csv"
        input_dir = write_csv(
            path, record(email=email), record(total_amount=run_number), "cut"
        )
        refresh.refresh_warehouse(
            spark, input_dir, sequential_warehouse.root, run(run_number)
        )
    refresh.refresh_warehouse(spark, str(tmp_path / "landing"), warehouse.root)
    for table in (STAGED_SALES, KEYED_SALES, REJECTED_LINES, *VAULT_TABLES):
        assert_results_equal(warehouse.read(table), sequential_warehouse.read(table))


def test_input_without_batch_partitions_requires_load_time(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="no load time"):
        refresh.refresh_warehouse(
            spark, write_csv(tmp_path / "in" / "a.csv", record()), warehouse.root
        )


def test_fully_rejected_batch_stays_open_without_blocking_later_batches(
    spark, warehouse, tmp_path
):
    def ingest_batch(run_number: int, *records: str) -> list:
        write_csv(
            tmp_path / "in" / f"batch={run(run_number):%Y%m%dT%H%M%S}" / "a.csv",
            *records,
        )
        return refresh.refresh_warehouse(spark, str(tmp_path / "in"), warehouse.root)

    ingest_batch(1, record())
    before = warehouse.snapshot()
    assert ingest_batch(2, "cut") == [] and refresh.open_runs(warehouse.snapshot()) == [
        run(2)
    ]
    for table in (STAGED_SALES, KEYED_SALES, *VAULT_TABLES):
        assert warehouse.snapshot().folders[table.name] == before.folders[table.name]
    assert ingest_batch(2, record(total_amount="35")) == [
        run(2)
    ] and query_customer_spend(spark) == [("C1", 35)]

    ingest_batch(3, "cut")
    assert ingest_batch(4, record(total_amount="30")) == [run(4)]
    assert ingest_batch(4, record(total_amount="30")) == []
    assert sorted_rows(warehouse.read(REJECTED_LINES).select("load_date")) == [
        (run(3),)
    ]


def test_multiline_customer_name_loads_into_prefixed_mart(spark, warehouse, tmp_path):
    input_dir = write_csv(
        tmp_path / "in" / "a.csv", record(customer_name='"Ada\nQuill"'), '"cut\nshort"'
    )
    cli.main(
        [
            "refresh",
            "--input",
            input_dir,
            "--warehouse",
            warehouse.root,
            "--multiline",
            "--prefix",
            "b_",
        ]
    )
    assert sorted_rows(
        spark.sql("SELECT customer_name FROM b_mart.dim_customer_view")
    ) == [("Ada\nQuill",)]
    assert warehouse.read(REJECTED_LINES).first().line_text == '"cut\nshort"\r'


def test_maintenance_preserves_rows_and_lists_exactly_the_unreferenced_folders(
    spark, warehouse, tmp_path
):
    for run_number in (1, 2, 3):
        input_dir = write_csv(
            tmp_path / str(run_number) / "a.csv", record(total_amount=run_number)
        )
        refresh.refresh_warehouse(spark, input_dir, warehouse.root, run(run_number))
    before = warehouse.snapshot()
    assert maintenance.compact_tables(warehouse, catalog.TABLES, max_folders=2)
    assert_results_equal(get_vault_rows(warehouse.snapshot()), get_vault_rows(before))
    assert has_fresh_bridge(warehouse.snapshot())
    assert (
        warehouse.snapshot().folders[SALE_BRIDGE.name]
        == before.folders[SALE_BRIDGE.name]
    )
    assert not maintenance.compact_tables(
        warehouse, catalog.TABLES, max_folders=0, small_bytes=1
    )

    write_csv(tmp_path / "warehouse" / "kept" / "by" / "hand.csv")
    snapshot = warehouse.snapshot()
    file_uris = (
        path
        for table in filter(snapshot.has, catalog.TABLES)
        for path in snapshot.read(table).inputFiles()
    )
    referenced_files = {Path(path.removeprefix("file://")) for path in file_uris}
    unreferenced_dirs = [
        Path(folder.removeprefix("file:"))
        for folder in maintenance.find_unreferenced_folders(warehouse)
    ]
    unreferenced_files = {
        path for folder in unreferenced_dirs for path in folder.rglob("*.parquet")
    }
    assert (
        unreferenced_files
        and unreferenced_files == set(tmp_path.rglob("*.parquet")) - referenced_files
    )
    assert "hand.csv" not in [folder.name for folder in unreferenced_dirs]


def test_cli_end_to_end_workflow(spark, tmp_path, capsys):
    input_dir = write_csv(
        tmp_path / "exports" / "north.csv", record(), record(transaction_id="T2"), "cut"
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    cli.main(["validate", "--input", input_dir, "--output", str(tmp_path / "verdicts")])
    assert pq.read_table(tmp_path / "verdicts")["rejected_lines"].to_pylist() == [1]

    cli.main(
        [
            "stage",
            "--input",
            input_dir,
            "--load-time",
            "2025-03-01T02:30",
            *warehouse_args,
        ]
    )
    cli.main(["load", *warehouse_args])
    cli.main(
        [
            "refresh",
            "--input",
            input_dir,
            "--load-time",
            "2025-03-02T02:30",
            *warehouse_args,
        ]
    )
    cli.main(["job", "refresh_customer_spend", *warehouse_args])
    cli.main(["report", "dim_store", "--tables", warehouse_args[1]])
    assert "Harbour Shop" in capsys.readouterr().out

    statement = (
        "SELECT total_spent, reason FROM mart.customer_spend, quarantine.rejected_lines"
    )
    cli.main(["sql", statement, *warehouse_args])
    assert "|80.00      |bad_shape|" in capsys.readouterr().out
    for view in ("stg.etl_sale_data", "stg0.etl_sale_data", "vault.link_transaction"):
        assert spark.table(view).count() == 2

    cli.main(["as-of", "2025-03-01T02:30", "--tables", warehouse_args[1]])
    assert "T2" in capsys.readouterr().out


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table hub_store"):
        cli.main(["report", "dim_store", "--tables", str(tmp_path)])
