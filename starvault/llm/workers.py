"""Run Python functions on executors over Arrow batches, in slices of bounded size."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_text_udf(
    func: Callable[..., Sequence], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as a UDF over a text column and any additional columns.

    ``func`` receives a list of texts as UTF-8 bytes (empty for nulls) and one list per additional
    column. It returns one value of the SQL type ``return_type`` per text. Each call receives about
    ``slice_bytes`` of text, or one longer text, which bounds its memory usage.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                func(*(column[start:end].to_pylist() for column in columns)), arrow_type
            )
            for start, end in split_by_size(
                pc.binary_length(columns[0]).to_numpy(), slice_bytes
            )
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    udf = make_arrow_udf(process_batch, return_type)
    return lambda text, *extra_cols: udf(
        coalesce(text, lit("")).cast("binary"), *extra_cols
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that can import this library on the workers."""
    _prepare_workers()
    return arrow_udf(func, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Transform each Arrow batch with ``func``, which can import this library on the workers."""
    _prepare_workers()
    return df.mapInArrow(lambda batches: map(func, batches), schema)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges that exceed ``target_size`` by less than their last item's size."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def decode(text: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes, which Spark allows in string columns, with U+FFFD."""
    return text.decode(errors="replace")


def _prepare_workers() -> None:
    """Limit the Arrow batch size and make the library importable on workers, even from a source checkout.

    Several copies of a batch are held off-heap, in the JVM and in Python, so Spark's default size
    would use hundreds of megabytes per executor. An explicit session setting is not overridden.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
