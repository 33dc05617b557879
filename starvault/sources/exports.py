"""Read delivered CSV exports as numbered lines."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    to_timestamp_ntz,
)

from starvault.functions.values import timestamp_ntz_literal
from starvault.schemas import EXPORT_LINES
from starvault.sources import files
from starvault.sources.multiline import join_quoted_lines
from starvault.sources.scratch import materialize

BATCH_FOLDER = "batch"

# By default a stream ignores files over a week older than the newest one it has seen, and a
# renamed upload keeps its modification time. Set maxFileAge high enough to disable that limit.
STREAM_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}
# At 128 MB per split, this covers a delivery of 128 TB.
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_KEY = ["load_date", "file_path", "file_block_start", "file_block_length"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True, order=True)
class Delivery:
    """A folder of exports and the timestamp of the run that ingests them.

    Each entry in the folder is one export: a single file, or a folder of part files that form the
    export when concatenated in path order. Names starting with ``_`` or ``.`` are ignored.
    """

    load_date: datetime
    folder: str


def format_batch_timestamp(column: str) -> Column:
    """Format a load timestamp for use in folder names, such as ``20250416T023041``."""
    return expr(f"translate(CAST({column} AS string), ' -:', 'T')")


def find_deliveries(spark: SparkSession, landing_dir: str) -> list[Delivery]:
    """List the ``batch=<timestamp>`` folders under ``landing_dir``, oldest first."""
    prefix = f"{BATCH_FOLDER}="
    return sorted(
        Delivery(
            datetime.fromisoformat(name.removeprefix(prefix)), f"{landing_dir}/{name}"
        )
        for name in files.list_folder(spark, landing_dir)
        if name.startswith(prefix)
    )


@contextmanager
def read_exports(
    spark: SparkSession, deliveries: Sequence[Delivery], multiline: bool = False
) -> Iterator[DataFrame]:
    """Read the deliveries' UTF-8 files and yield their :func:`numbered_lines` to a ``with`` block.

    With ``multiline``, quoted fields may contain line breaks, and each row is a complete record.
    """

    def read_delivery(delivery: Delivery) -> DataFrame:
        folder = files.qualify_path(spark, delivery.folder)
        text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        return _with_file_metadata(
            text, timestamp_ntz_literal(delivery.load_date), _path_depth(folder)
        )

    if not deliveries:
        yield spark.sql(EXPORT_LINES.no_rows_sql)
        return
    with numbered_lines(
        reduce(DataFrame.unionByName, map(read_delivery, deliveries))
    ) as lines:
        yield join_quoted_lines(lines) if multiline else lines


def read_export_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the text in ``<landing_dir>/batch=<timestamp>/<file>`` as input for :func:`numbered_lines`.

    When streaming, each export must be a single file that appears atomically, such as by a rename.
    """
    folder = files.qualify_path(spark, landing_dir)
    text = spark.readStream.options(**STREAM_READ_OPTIONS).text(
        f"{folder}/{BATCH_FOLDER}=*", lineSep="\n"
    )
    batch_timestamp = regexp_extract(
        "_metadata.file_path", f"/{BATCH_FOLDER}=([^/]+)/[^/]+$", 1
    )
    load_date = to_timestamp_ntz(batch_timestamp, lit("yyyyMMdd'T'HHmmss[.SSSSSS]"))
    return _with_file_metadata(text, load_date, _path_depth(folder) + 1)


@contextmanager
def numbered_lines(text: DataFrame) -> Iterator[DataFrame]:
    """Yield scanned text as ``export_lines`` rows, each with its file name and line number.

    Large files are read in parallel splits. A line's number is its position in its split plus
    the line count of the preceding splits. A first scan only computes those counts; the text is
    neither cached nor shuffled. If the second scan is split differently, it fails instead of
    assigning wrong line numbers.
    """
    text = text.withColumn("position", monotonically_increasing_id())
    with steady_splits(text.sparkSession):
        offsets = materialize(_get_split_end_offsets(text))
        lines = text.join(
            broadcast(offsets) if offsets.count() <= MAX_BROADCAST_SPLITS else offsets,
            _SPLIT_KEY,
            "left",
        )
        line_no = """IF(last_position - position BETWEEN 0 AND lines - 1, last_no - last_position + position,
                        raise_error('the exports changed while they were read'))"""
        yield EXPORT_LINES.conform(lines.withColumn("line_no", expr(line_no)))


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Pin the minimum partition count so that file splits stay the same across scans.

    By default, Spark sizes splits by the available cores, which change as executors are added or removed.
    The setting is session-wide, so concurrent readers must share one enclosing ``with`` block.
    """
    if spark.conf.get(_MIN_PARTITIONS_CONF, None):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_CONF)


def _path_depth(folder: str) -> int:
    return len([segment for segment in folder.split("/") if segment])


def _with_file_metadata(
    text: DataFrame, load_date: Column, folder_depth: int
) -> DataFrame:
    return text.select(
        load_date.alias("load_date"),
        lit(folder_depth).alias("folder_depth"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
        col("value").alias("line_text"),
    )


def _get_split_end_offsets(text: DataFrame) -> DataFrame:
    """Return each split's export ``file_name`` and the position and line number of its last line."""
    encoded_name = "split(file_path, '/+')[folder_depth]"
    file_window = Window.partitionBy("load_date", "file_name").orderBy(
        "file_path", "file_block_start"
    )
    return (
        text.groupBy(*_SPLIT_KEY, "folder_depth")
        .agg(expr("count(*) AS lines"), expr("max(position) AS last_position"))
        .withColumn(
            "file_name", expr(f"url_decode(replace({encoded_name}, '+', '%2B'))")
        )
        .select(
            *_SPLIT_KEY,
            "file_name",
            "lines",
            "last_position",
            F.sum("lines").over(file_window).alias("last_no"),
        )
    )
