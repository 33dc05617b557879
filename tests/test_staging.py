"""Tests for staging export lines and exporting staged rows to CSV. Malformed lines are synthetic."""

import hashlib
from pathlib import Path

import pytest

from starvault.schemas import EXPORT_LINES, REJECTED_LINES, SALE_COLUMNS, STAGED_SALES
from starvault.sources.exports import Delivery, find_deliveries
from starvault.sources.warehouse import create_sandbox
from starvault.staging import duckdb_sql as sql
from starvault.staging import load
from starvault.staging.batches import LateBatchError
from starvault.staging.export import (
    to_csv_records,
    get_latest_export_path,
    export_staging,
    staging_csv_export,
)
from starvault.staging.keys import hash_sale_keys, with_keys
from starvault.staging.lines import judge_lines
from starvault.staging.measures import type_sale_measures, with_typed_measures
from tests.compare import (
    assert_results_equal,
    run_sql,
    sorted_rows,
    parametrize_sql_pairs,
)
from tests.rows import (
    HEADER,
    make_export_lines,
    create_table_df,
    record,
    run,
    make_sale,
    write_csv,
)


@parametrize_sql_pairs(
    (load.stage_full_refresh, sql.STRICTLY_STAGED_SALES),
    (load.stage_rejects, sql.REJECTED_LINES),
    (load.stage_file_verdicts, sql.FILE_VALIDATION_RESULTS),
    (load.stage_short_layout, sql.SHORT_LAYOUT_SALES),
    (staging_csv_export, sql.CSV_RECORDS),
    (type_sale_measures, sql.TYPED_MEASURES),
    (hash_sale_keys, sql.SALES_WITH_KEYS),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_results_equal(query(spark, data_dir), run_sql(statement, data_dir))


def test_stage_lines_writes_staging_and_quarantine_tables(spark, data_dir):
    warehouse = create_sandbox(spark, data_dir)
    with warehouse.transaction() as txn:
        load.stage_lines(txn, judge_lines(txn.read(EXPORT_LINES)))
    assert_results_equal(
        warehouse.read(STAGED_SALES), run_sql(sql.ACCEPTED_SALES, data_dir)
    )
    assert_results_equal(
        warehouse.read(REJECTED_LINES), run_sql(sql.REJECTED_LINES, data_dir)
    )


def test_line_validation_reports_first_failing_rule(spark):
    tolerated_record = record(
        customer_name="é" * 100, quantity="two", transaction_date="soon", cost="N/A"
    )
    expected_outcomes = {
        record(): "accepted",
        tolerated_record + "\r": "accepted",
        "\r": "skipped",
        record() + ",": "bad_shape",
        record(customer_name='"Ada', phone="x"): "bad_shape",
        record(customer_name="x" * 101, phone="x"): "too_long",
        record(phone="555-0100", price="free"): "bad_phone",
        HEADER: "bad_phone",
        record(price="1.005", cost="x"): "bad_price",
        record(profit="1e3"): "bad_amount",
    }
    validated_df = judge_lines(
        create_table_df(
            spark, EXPORT_LINES, make_export_lines("a.csv", run(1), *expected_outcomes)
        )
    )
    assert (
        dict(
            validated_df.filter("line_no > 1").select("line_text", "outcome").collect()
        )
        == expected_outcomes
    )


def test_equivalent_amount_formats_produce_same_transaction_key(spark):
    records = [record(total_amount=text) for text in ("40", "40.0", " 040.00")]
    accepted_df = judge_lines(
        create_table_df(
            spark, EXPORT_LINES, make_export_lines("a.csv", run(1), *records)
        )
    ).filter("line_no > 1")
    assert (
        with_keys(accepted_df)
        .select("total_amount", "hk_transaction")
        .distinct()
        .count()
        == 1
    )


def test_keys_ignore_case_and_padding_and_skip_nulls(spark):
    sales = [
        make_sale(customer_id=" C1 ", customer_name=None),
        make_sale(customer_id=None, customer_name=None),
    ]
    keys_df = with_keys(create_table_df(spark, STAGED_SALES, sales)).select(
        "bk_customer", "hk_customer"
    )
    c1_hash = hashlib.md5(b"c1").hexdigest()
    empty_hash = hashlib.md5().hexdigest()
    assert set(sorted_rows(keys_df)) == {(c1_hash, c1_hash), (None, empty_hash)}


def test_unparseable_measures_are_flagged_but_nulls_are_not(spark):
    invalid_sale = make_sale(
        price=float("nan"), quantity=None, transaction_date="2/30/2025", cost="1.005"
    )
    typed_row = with_typed_measures(
        create_table_df(spark, STAGED_SALES, [invalid_sale])
    ).first()
    assert (typed_row.unreadable, typed_row.cost, typed_row.total_amount) == (
        "price,transaction_date,cost",
        None,
        40,
    )


def test_stage_deliveries_overwrites_staging_and_appends_to_quarantine(
    spark, warehouse, tmp_path
):
    for run_number in (1, 2):
        folder = write_csv(
            tmp_path / f"run{run_number}" / "a.csv",
            record(transaction_id=f"T{run_number}"),
            "cut",
        )
        load.stage_deliveries(warehouse, [Delivery(run(run_number), folder)])
    assert sorted_rows(
        warehouse.read(STAGED_SALES).select("transaction_id", "line_no")
    ) == [("T2", 2)]
    assert sorted_rows(warehouse.read(REJECTED_LINES)) == [
        ("a.csv", 3, run(run_number), "bad_shape", "cut\r") for run_number in (1, 2)
    ]


def test_non_utf8_line_is_rejected(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        f"{HEADER}\n{record(customer_name='Éva')}\n".encode("latin-1")
    )
    load.stage_deliveries(warehouse, [Delivery(run(1), str(tmp_path / "in"))])
    assert warehouse.read(STAGED_SALES).isEmpty()
    assert sorted_rows(warehouse.read(REJECTED_LINES).select("reason")) == [
        ("bad_shape",)
    ]


def test_strict_refresh_reports_rejected_files_and_keeps_latest_valid_data(
    spark, warehouse
):
    lines = make_export_lines("old.csv", run(1), record()) + make_export_lines(
        "good.csv", run(2), record(), record()
    )
    lines += make_export_lines(
        "mixed.csv", run(2), record(), "cut"
    ) + make_export_lines("bad.csv", run(3), "cut")
    load.refresh_staging_strict(warehouse, create_table_df(spark, EXPORT_LINES, lines))
    assert (
        sorted_rows(warehouse.read(STAGED_SALES).select("file_name"))
        == [("good.csv",)] * 2
    )
    assert sorted_rows(warehouse.read(load.REJECTED_FILES)) == [
        ("bad.csv", run(3), 0, 1, 2),
        ("mixed.csv", run(2), 1, 1, 3),
    ]

    snapshot_before_rerun = warehouse.snapshot()
    load.refresh_staging_strict(warehouse, create_table_df(spark, EXPORT_LINES, lines))
    assert warehouse.snapshot() == snapshot_before_rerun


def test_strict_refresh_rejects_late_batch(spark, warehouse):
    load.refresh_staging_strict(
        warehouse,
        create_table_df(
            spark, EXPORT_LINES, make_export_lines("a.csv", run(2), record())
        ),
    )
    with pytest.raises(LateBatchError):
        load.refresh_staging_strict(
            warehouse,
            create_table_df(
                spark, EXPORT_LINES, make_export_lines("b.csv", run(1), record())
            ),
        )


def test_exported_files_match_csv_records(spark, odd_dir):
    warehouse = create_sandbox(spark, odd_dir)
    first_path = export_staging(warehouse)
    second_path = export_staging(warehouse)
    assert first_path != second_path == get_latest_export_path(warehouse.snapshot())

    expected = sorted_rows(to_csv_records(warehouse.read(STAGED_SALES)))
    deliveries = find_deliveries(spark, second_path)
    assert [delivery.load_date for delivery in deliveries] == sorted(
        {load_date for load_date, _ in expected}
    )
    for delivery in deliveries:
        written_lines = []
        for path in Path(delivery.folder.removeprefix("file:")).glob("*.csv"):
            header, *lines, trailing_text = path.read_bytes().decode().split("\n")
            assert (header, trailing_text) == (HEADER, "")
            written_lines += lines
        records = [
            text for load_date, text in expected if load_date == delivery.load_date
        ]
        assert sorted(written_lines) == sorted(
            line for text in records for line in text.split("\n")
        )


def test_export_round_trips_through_staging(spark, warehouse):
    sales = [
        make_sale(customer_name=' Ada "A" Quill, Jr '),
        make_sale(transaction_id="#2", email=None, load_date=run(9)),
    ]
    staged_df = create_table_df(spark, STAGED_SALES, sales)
    with warehouse.transaction() as txn:
        txn.replace(STAGED_SALES, staged_df)
    load.stage_deliveries(warehouse, find_deliveries(spark, export_staging(warehouse)))
    columns = ["load_date", *SALE_COLUMNS]
    assert_results_equal(
        warehouse.read(STAGED_SALES).select(columns), staged_df.select(columns)
    )
