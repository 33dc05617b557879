"""Tests for export folders, scratch storage and atomic warehouse commits."""

import gzip
import os
import re
import shutil
from pathlib import Path

import pytest

from starvault.schemas import EXPORT_LINES, Table
from starvault.sources.exports import Delivery, find_deliveries, read_exports
from starvault.sources.multiline import join_quoted_lines
from starvault.sources.scratch import (
    materialize,
    list_scratch_folders,
    get_checkpoint_dir,
)
from starvault.sources.warehouse import (
    ConcurrentModificationError,
    TableNotFoundError,
    open_tables,
    create_sandbox,
)
from tests.compare import get_query_plan, sorted_rows
from tests.rows import (
    make_export_lines,
    create_table_df,
    run,
    create_df_from_tuples,
    write_tables,
)

LEFT = Table("test", "left", ("n int",))
RIGHT = Table("test", "right", ("n int",))


def create_numbers_df(spark, *values):
    return create_df_from_tuples(spark, "n int", [(value,) for value in values])


def read_values(tables, table) -> list[int]:
    return sorted(n for (n,) in tables.read(table).collect())


def collect_export_lines(spark, folder) -> list[tuple]:
    with read_exports(spark, [Delivery(run(1), str(folder))]) as lines_df:
        return sorted(
            map(tuple, lines_df.select("file_name", "line_no", "line_text").collect())
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    texts = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 3000)]
    (tmp_path / "big.csv").write_text("\n".join(texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = collect_export_lines(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [
        ("big.csv", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]


def test_reads_plain_gzipped_and_multipart_exports(spark, tmp_path):
    (tmp_path / "north + south 100%.csv").write_bytes(b"h\r\na\rb\r\n")
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(b"h\nz\n"))
    (tmp_path / "_SUCCESS").write_text("ignored")
    (tmp_path / "pieces.csv").mkdir()
    (tmp_path / "pieces.csv" / "0").write_text("h\np\n")
    (tmp_path / "pieces.csv" / "1").write_text("q\n")
    assert collect_export_lines(spark, tmp_path) == [
        ("north + south 100%.csv", 1, "h\r"),
        ("north + south 100%.csv", 2, "a\rb\r"),
        ("pieces.csv", 1, "h"),
        ("pieces.csv", 2, "p"),
        ("pieces.csv", 3, "q"),
        ("zipped.csv.gz", 1, "h"),
        ("zipped.csv.gz", 2, "z"),
    ]


def test_read_exports_does_not_cache_or_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h\nx\n")
    with read_exports(spark, [Delivery(run(1), str(tmp_path))]) as lines_df:
        assert not re.search(
            "InMemoryRelation|hashpartitioning", get_query_plan(lines_df)
        )


@pytest.mark.parametrize("block_lines", [4, 5, 1000])
def test_multiline_records_are_reassembled_across_blocks(spark, block_lines):
    records = ['a,"b\r\n\nc"', "", '"x""\n""y","\n\n"', 'plain,""', '"\n"\r'] * 3
    lines_df = create_table_df(
        spark,
        EXPORT_LINES,
        make_export_lines("a.csv", run(1), *"\n".join(records).split("\n")),
    )
    joined_rows = join_quoted_lines(lines_df, block_lines).orderBy("line_no").collect()
    assert [row.line_text for row in joined_rows[1:]] == records
    assert [row.line_no for row in joined_rows[:5]] == [1, 2, 5, 6, 10]


def test_find_deliveries_returns_oldest_first(spark, tmp_path):
    for name in ("batch=20250302T023000", "batch=20250301T023000", "notes"):
        (tmp_path / name).mkdir()
    assert [
        delivery.load_date for delivery in find_deliveries(spark, str(tmp_path))
    ] == [run(1), run(2)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(create_numbers_df(spark, 1, 2))
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_checkpoint_dir(spark) in path for path in materialized_df.inputFiles()
    )
    assert sorted_rows(materialized_df) == [(1,), (2,)]
    assert [Path(folder).name for folder in list_scratch_folders(spark)] == [
        spark.sparkContext.applicationId
    ]


def test_transaction_is_atomic_and_isolated(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace(LEFT, create_numbers_df(spark, 1))
    initial_snapshot = warehouse.snapshot()

    with pytest.raises(OSError), warehouse.transaction() as txn:
        txn.append(LEFT, create_numbers_df(spark, 2))
        txn.replace(RIGHT, create_numbers_df(spark, 3))
        assert (read_values(txn, LEFT), read_values(warehouse, LEFT)) == ([1, 2], [1])
        raise OSError("made-up failure")
    assert warehouse.snapshot() == initial_snapshot
    with pytest.raises(TableNotFoundError):
        warehouse.read(RIGHT)

    with warehouse.transaction() as txn:
        txn.replace(LEFT, txn.read(LEFT).selectExpr("n + 10 AS n"))
    assert (read_values(warehouse, LEFT), read_values(initial_snapshot, LEFT)) == (
        [11],
        [1],
    )


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    with warehouse.transaction() as outer_txn:
        outer_txn.replace(LEFT, create_numbers_df(spark, 1))
        with warehouse.transaction() as inner_txn:
            inner_txn.replace(RIGHT, create_numbers_df(spark, 2))
    assert (read_values(warehouse, LEFT), read_values(warehouse, RIGHT)) == ([1], [2])


def test_second_concurrent_commit_to_same_table_fails(spark, warehouse):
    with pytest.raises(
        ConcurrentModificationError
    ), warehouse.transaction() as outer_txn:
        outer_txn.append(LEFT, create_numbers_df(spark, 1))
        with warehouse.transaction() as inner_txn:
            inner_txn.append(LEFT, create_numbers_df(spark, 2))
    assert read_values(warehouse, LEFT) == [2]


def test_sandbox_does_not_modify_source_tables(spark, tmp_path):
    source_dir = write_tables(tmp_path / "tables", {LEFT: [{"n": 1}]})
    sandbox = create_sandbox(spark, source_dir)
    with sandbox.transaction() as txn:
        txn.append(LEFT, create_numbers_df(spark, 2))
    assert read_values(open_tables(spark, sandbox.root), LEFT) == [1, 2]
    assert read_values(open_tables(spark, source_dir), LEFT) == [1]
    assert os.listdir(source_dir) == ["left.parquet"]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    with warehouse.transaction() as txn:
        txn.replace(LEFT, create_numbers_df(spark, 1))
    backup = open_tables(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "backup"))
    )
    assert read_values(backup, LEFT) == [1]
    assert all("/backup/" in path for path in backup.read(LEFT).inputFiles())


def test_partially_written_manifest_is_ignored(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace(LEFT, create_numbers_df(spark, 1))
    commits_dir = Path(warehouse.root.removeprefix("file:")) / "_commits"
    # Simulate an interrupted commit with a truncated draft manifest.
    (commits_dir / "000000000002.json.0.draft").write_text("{")
    assert read_values(warehouse, LEFT) == [1]
