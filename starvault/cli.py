"""Load, maintain and query a sales warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starvault import catalog
from starvault.history.transactions import transactions_as_of
from starvault.marts.publish import publish_marts, publish_tables
from starvault.plans import maintenance
from starvault.plans.adoption import VaultValidationError, adopt_vault
from starvault.plans.refresh import open_runs, refresh_warehouse
from starvault.plans.replay import replay_corrections, replay_late_rows
from starvault.plans.rollback import roll_back
from starvault.schemas import CORRECTED_LINES, VAULT_TABLES
from starvault.session import build_session
from starvault.sources.exports import Delivery, read_exports
from starvault.sources.scratch import materialize, list_scratch_folders
from starvault.sources.warehouse import (
    ConcurrentModificationError,
    TableNotFoundError,
    Warehouse,
    open_tables,
)
from starvault.staging.batches import LateBatchError
from starvault.staging.keys import read_keyed_sales
from starvault.staging.lines import judge_lines
from starvault.staging.load import (
    validate_files,
    refresh_staging_strict,
    stage_lines,
    stage_short_layout_files,
)
from starvault.vault.load import load_vault


def _refresh(spark: SparkSession, args: argparse.Namespace) -> list[datetime]:
    """Load a folder of CSV exports into staging and the vault, and publish the marts."""
    loaded_batches = refresh_warehouse(
        spark, args.input, args.warehouse, args.load_time, args.prefix, args.multiline
    )
    if args.load_time in open_runs(Warehouse(spark, args.warehouse).snapshot()):
        raise SystemExit(
            f"starvault: run {args.load_time} has loaded no line; see quarantine.rejected_lines"
        )
    return loaded_batches


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> list[datetime]:
    """Run a refresh for every batch=<timestamp> folder that has not been loaded yet."""
    return refresh_warehouse(
        spark, args.landing, args.warehouse, None, args.prefix, args.multiline
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report whether each CSV export passes strict validation, without loading anything."""
    with read_exports(
        spark, [Delivery(args.load_time, args.input)], args.multiline
    ) as lines:
        return materialize(validate_files(judge_lines(lines)))


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the staging table from a folder of CSV exports, without modifying the vault."""
    warehouse = Warehouse(spark, args.warehouse)
    with read_exports(
        spark, [Delivery(args.load_time, args.input)], args.multiline
    ) as lines:
        if args.take == "whole-files":
            refresh_staging_strict(warehouse, lines)
            return
        with warehouse.transaction() as txn:
            if args.take == "short-files":
                stage_short_layout_files(txn, lines)
            else:
                stage_lines(txn, judge_lines(lines))


def _load(spark: SparkSession, args: argparse.Namespace) -> list[datetime]:
    """Merge pending batches from the staging table into the vault, and publish the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    loaded_batches = load_vault(warehouse, read_keyed_sales(warehouse.snapshot()))
    publish_marts(warehouse)
    return loaded_batches


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the eight vault tables in a folder and register them as the vault, without copying them."""
    adopt_vault(Warehouse(spark, args.warehouse), open_tables(spark, args.tables))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load corrected quarantine lines, or the stream's late-arriving rows if no corrections are given."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.corrections:
        corrections = spark.read.schema(CORRECTED_LINES.schema).parquet(
            args.corrections
        )
        replay_corrections(warehouse, corrections, args.load_time)
    else:
        replay_late_rows(warehouse, args.load_time)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all loads after the given timestamp."""
    roll_back(Warehouse(spark, args.warehouse), args.time)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a mart, report or model without modifying its source tables."""
    return catalog.REPORTS[args.name](spark, args.tables)


def _as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconstruct the transaction fact table as of the given timestamp."""
    return transactions_as_of(open_tables(spark, args.tables), args.time)


def _job(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run a job that stores its result in the warehouse."""
    return catalog.JOBS[args.name](Warehouse(spark, args.warehouse))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream from a landing folder, resuming from the last checkpoint."""
    warehouse = Warehouse(spark, args.warehouse)
    catalog.STREAMS[args.name].start(
        warehouse, args.landing, args.every
    ).awaitTermination()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the catalog views of all stored tables and marts to the latest snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.prefix is not None:
        warehouse.use_prefix(args.prefix)
    publish_tables(warehouse, catalog.TABLES)
    if all(map(warehouse.snapshot().has, VAULT_TABLES)):
        publish_marts(warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a statement over the warehouse, as in: SELECT * FROM mart.fact_customer_view."""
    _publish(spark, args)
    return spark.sql(args.statement)


def _tidy(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    """Compact fragmented tables, and list unreferenced and scratch folders (running jobs may still use them)."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.compact_tables(warehouse, catalog.TABLES)
    return maintenance.find_unreferenced_folders(warehouse) + list_scratch_folders(
        spark
    )


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    shared_options = {
        "--input": {"required": True, "help": "folder of CSV exports"},
        "--landing": {"required": True, "help": "folder in which new data arrives"},
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--tables": {
            "required": True,
            "help": "a warehouse, or a folder of <table>.parquet",
        },
        "--load-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "the run's time stamp (default: now, in UTC); repeat it to retry a run",
        },
        "--multiline": {
            "action": "store_true",
            "help": "let quoted fields hold line breaks",
        },
        "--prefix": {
            "help": "start of the names of the warehouse's SQL databases; it is remembered"
        },
        "--scratch": {
            "help": "shared folder for intermediate tables (default: spark.checkpoint.dir)"
        },
        "--output": {
            "help": "new folder for the result as Parquet (default: print its start)"
        },
        "--conf": {
            "action": "append",
            "default": [],
            "help": "a Spark setting, as KEY=VALUE",
        },
    }
    parser = argparse.ArgumentParser(prog="starvault", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None, prefix=None)
        for option in (*options, "--scratch", "--conf"):
            subparser.add_argument(option, **shared_options[option])
        return subparser

    add_command(
        "refresh",
        _refresh,
        "--input",
        "--warehouse",
        "--load-time",
        "--prefix",
        "--multiline",
    )
    add_command(
        "catch-up", _catch_up, "--landing", "--warehouse", "--prefix", "--multiline"
    )
    add_command(
        "validate", _validate, "--input", "--load-time", "--multiline", "--output"
    )
    stage_parser = add_command(
        "stage", _stage, "--input", "--warehouse", "--load-time", "--multiline"
    )
    stage_parser.add_argument(
        "--take",
        choices=("good-lines", "whole-files", "short-files"),
        default="good-lines",
    )
    add_command("load", _load, "--warehouse")
    add_command("adopt", _adopt, "--tables", "--warehouse")
    replay_parser = add_command("replay", _replay, "--warehouse", "--load-time")
    replay_parser.add_argument(
        "--corrections",
        help="Parquet with file_name, line_no, corrected_at and line_text",
    )
    add_command("roll-back", _roll_back, "--warehouse").add_argument(
        "time", type=datetime.fromisoformat
    )
    add_command("report", _report, "--tables", "--output").add_argument(
        "name", choices=catalog.REPORTS
    )
    add_command("as-of", _as_of, "--tables", "--output").add_argument(
        "time", type=datetime.fromisoformat
    )
    add_command("job", _job, "--warehouse", "--output").add_argument(
        "name", choices=catalog.JOBS
    )
    stream_parser = add_command("stream", _stream, "--landing", "--warehouse")
    stream_parser.add_argument("name", choices=catalog.STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "30 minutes"'
    )
    add_command("publish", _publish, "--warehouse", "--prefix")
    add_command("sql", _sql, "--warehouse", "--output").add_argument("statement")
    add_command("tidy", _tidy, "--warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starvault").setLevel(logging.INFO)
    scratch_conf = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    spark = build_session(
        scratch_conf | dict(setting.split("=", 1) for setting in args.conf)
    )

    try:
        result = args.run(spark, args)
    except (
        FileNotFoundError,
        TableNotFoundError,
        LateBatchError,
        ConcurrentModificationError,
        VaultValidationError,
    ) as exc:
        raise SystemExit(f"starvault: {exc}") from exc

    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
