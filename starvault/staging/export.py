"""Export staged sales as CSV files that a bulk loader, or this library, can read."""

from pyspark.sql import DataFrame, SparkSession

from starvault.functions.records import RFC_4180, join_record
from starvault.functions.values import round_to_cents
from starvault.schemas import SALE_COLUMNS, STAGED_SALES, Table
from starvault.sources.exports import BATCH_FOLDER, format_batch_timestamp
from starvault.sources.warehouse import Snapshot, Warehouse, create_sandbox

# Tracked in the manifest like any other table, but stored as CSV rather than Parquet.
CSV_EXPORT = Table(
    "export",
    "sale_csv",
    ("load_date timestamp_ntz", *(f"{name} string" for name in SALE_COLUMNS)),
)


def to_csv_records(staged_df: DataFrame) -> DataFrame:
    """Return each row's ``load_date`` and the ``line_text`` that :func:`export_staging` writes for it."""
    return _format_for_export(staged_df).select(
        "load_date", join_record(*SALE_COLUMNS).alias("line_text")
    )


def export_staging(warehouse: Warehouse) -> str:
    """Write the staging table as CSV files with headers, one ``batch=<timestamp>`` folder per batch.

    Returns the export folder. :func:`get_latest_export_path` only points to it once the write is
    complete, so consumers never read a partial export.
    """
    with warehouse.transaction() as txn:
        folder = txn.new_folder(CSV_EXPORT)
        formatted_df = _format_for_export(txn.read(STAGED_SALES))
        export_df = formatted_df.withColumn(
            BATCH_FOLDER, format_batch_timestamp("load_date")
        ).drop("load_date")
        export_df.write.partitionBy(BATCH_FOLDER).options(**RFC_4180).csv(
            folder, header=True, encoding="UTF-8"
        )
        txn.assign(CSV_EXPORT, [folder])
    return folder


def get_latest_export_path(snapshot: Snapshot) -> str | None:
    """Return the folder of the latest complete export, or None if there is none."""
    return snapshot.newest_folder(CSV_EXPORT) if snapshot.has(CSV_EXPORT) else None


def _format_for_export(staged_df: DataFrame) -> DataFrame:
    return CSV_EXPORT.conform(staged_df.withColumn("price", round_to_cents("price")))


def staging_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged batches as CSV files and return the record written for each row."""
    warehouse = create_sandbox(spark, data_dir)
    export_staging(warehouse)
    return to_csv_records(warehouse.read(STAGED_SALES))
