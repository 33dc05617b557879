"""Load export lines into the staging table with line-level or file-level validation."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.functions.values import sum_amounts
from starvault.operators.joins import lookup_join
from starvault.schemas import (
    EXPORT_LINES,
    REJECTED_LINES,
    SALE_COLUMNS,
    STAGED_SALES,
    Table,
)
from starvault.sources.exports import Delivery, format_batch_timestamp, read_exports
from starvault.sources.warehouse import (
    Transaction,
    Warehouse,
    open_tables,
    part_of,
    create_sandbox,
)
from starvault.staging.batches import (
    get_batch_dates,
    mark_batches_completed,
    filter_batches,
    get_pending_batches,
)
from starvault.staging.lines import (
    ACCEPTED,
    REJECTED,
    SHORT_LAYOUT,
    SKIPPED,
    find_files_with_layout,
    judge_lines,
)

log = logging.getLogger(__name__)

REJECTED_FILES = Table(
    "quarantine",
    "refused_files",
    (
        "file_name string",
        "load_date timestamp_ntz",
        "accepted_lines bigint",
        "rejected_lines bigint",
        "first_bad_line_no bigint",
    ),
)


def stage_lines(
    txn: Transaction, validated_df: DataFrame, keep_earlier: bool = False
) -> DataFrame:
    """Write accepted lines to the staging table and append rejected lines to the quarantine table.

    Both are written in a single pass, without a shuffle. With ``keep_earlier``, accepted lines
    are appended to the staging table instead of overwriting it. Returns the staging table.
    """
    # The written rows have the columns of both tables; each table reads only its own.
    routed_df = validated_df.filter(f"NOT {SKIPPED}").selectExpr(
        "file_name",
        "line_no",
        "load_date",
        "outcome AS reason",
        f"IF({REJECTED}, line_text, NULL) AS line_text",
        *(f"IF({ACCEPTED}, {name}, NULL) AS {name}" for name in SALE_COLUMNS),
    )
    partition_col = expr("IF(line_text IS NULL, 'accepted', 'rejected')")
    partitions = {
        part_of(folder): [folder]
        for folder in txn.write_parts(STAGED_SALES, routed_df, partition_col)
    }
    register_folders = txn.attach if keep_earlier else txn.assign
    register_folders(STAGED_SALES, partitions.get("accepted", []))
    txn.attach(REJECTED_LINES, partitions.get("rejected", []))
    if "rejected" in partitions:
        log.warning(
            "some lines were rejected; they are listed in %s",
            txn.newest_folder(REJECTED_LINES),
        )
    return txn.read(STAGED_SALES)


def stage_deliveries(
    warehouse: Warehouse, deliveries: Sequence[Delivery], multiline: bool = False
) -> None:
    """Overwrite the staging table with the accepted lines of the CSV files in the delivered folders."""
    with read_exports(
        warehouse.spark, deliveries, multiline
    ) as lines_df, warehouse.transaction() as txn:
        stage_lines(txn, judge_lines(lines_df))


def stage_short_layout_files(txn: Transaction, lines_df: DataFrame) -> None:
    """Stage only the files whose header has 15 fields; their cost and profit are null."""
    short_layout_df = lookup_join(
        lines_df,
        find_files_with_layout(lines_df, SHORT_LAYOUT),
        ["file_name"],
        "left_semi",
    )
    stage_lines(txn, judge_lines(short_layout_df, SHORT_LAYOUT))


def validate_files(validated_df: DataFrame, each_run: bool = False) -> DataFrame:
    """Return each file's line counts by outcome, control total, and whether a strict load accepts it.

    With ``each_run``, files with the same name in different runs are validated separately.
    """
    accepted_amount = f"IF({ACCEPTED}, CAST(total_amount AS decimal(18,2)), NULL)"
    group_keys = ["file_name", expr("load_date AS run")] if each_run else ["file_name"]
    return validated_df.groupBy(group_keys).agg(
        expr("max(load_date) AS load_date"),
        expr(f"count_if({SKIPPED}) AS skipped_lines"),
        expr(f"count_if({ACCEPTED}) AS accepted_lines"),
        expr(f"count_if({REJECTED}) AS rejected_lines"),
        expr(f"min(IF({REJECTED}, line_no, NULL)) AS first_bad_line_no"),
        expr(f"count_if({REJECTED}) = 0 AS loadable"),
        sum_amounts(accepted_amount).alias("accepted_total"),
    )


def refresh_staging_strict(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Overwrite the staging table once per pending run, loading only fully valid files.

    A file with any invalid line is rejected and recorded in ``refused_files``. A run that would
    leave the table empty keeps the previous contents. Regardless of the number of runs, one pass
    over the lines validates the files and a second loads them.
    """
    with warehouse.transaction() as txn:
        txn.create_if_absent(STAGED_SALES, REJECTED_FILES)
        pending_dates = get_pending_batches(
            txn, STAGED_SALES, get_batch_dates(lines_df)
        )
        folder_by_date = (
            _load_valid_files(txn, filter_batches(lines_df, pending_dates))
            if pending_dates
            else {}
        )
        for load_date in pending_dates:
            if load_date in folder_by_date:
                txn.assign(STAGED_SALES, [folder_by_date[load_date]])
            else:
                log.warning(
                    "run %s loaded no row; staging keeps its content", load_date
                )
        mark_batches_completed(txn, STAGED_SALES, pending_dates)


def _load_valid_files(txn: Transaction, lines_df: DataFrame) -> dict[datetime, str]:
    """Record the rejected files and write the sales from valid files to one folder per run."""
    file_results_df = validate_files(judge_lines(lines_df), each_run=True)
    rejected_df = txn.append(REJECTED_FILES, file_results_df.filter("NOT loadable"))
    if rejected_count := rejected_df.count():
        log.warning(
            "%d files were refused; see %s",
            rejected_count,
            txn.newest_folder(REJECTED_FILES),
        )
    accepted_df = judge_lines(
        lookup_join(lines_df, rejected_df, ["file_name", "load_date"], "left_anti")
    ).filter(ACCEPTED)
    folders = txn.write_parts(
        STAGED_SALES,
        STAGED_SALES.conform(accepted_df),
        format_batch_timestamp("load_date"),
    )
    return {datetime.fromisoformat(part_of(folder)): folder for folder in folders}


def stage_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a strict, file-level full refresh for every export run and return the staging table."""
    warehouse = create_sandbox(spark)
    refresh_staging_strict(warehouse, open_tables(spark, data_dir).read(EXPORT_LINES))
    return warehouse.read(STAGED_SALES)


def stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of invalid export lines, each with its rejection reason."""
    warehouse = create_sandbox(spark)
    validated_df = judge_lines(open_tables(spark, data_dir).read(EXPORT_LINES))
    with warehouse.transaction() as txn:
        txn.append(
            REJECTED_LINES,
            validated_df.filter(REJECTED).withColumnRenamed("outcome", "reason"),
        )
    return warehouse.read(REJECTED_LINES)


def stage_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file before loading it."""
    return validate_files(judge_lines(open_tables(spark, data_dir).read(EXPORT_LINES)))


def stage_short_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from the exports that have no cost and profit columns."""
    warehouse = create_sandbox(spark)
    with warehouse.transaction() as txn:
        stage_short_layout_files(txn, open_tables(spark, data_dir).read(EXPORT_LINES))
    return warehouse.read(STAGED_SALES)
