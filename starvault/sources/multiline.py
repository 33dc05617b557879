"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    regexp_count,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starvault.schemas import EXPORT_LINES
from starvault.sources.scratch import materialize

BLOCK_LINES = 100_000

_FILE_KEY = ["load_date", "file_name"]


def join_quoted_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Merge numbered ``lines`` into one row per CSV record, keeping the record's first line number.

    A line starts a record if an even number of quotes precedes it in its file. Each block of lines
    computes its record starts for both initial states, outside and inside quotes; a summary row
    per block then determines which applies. An unbalanced quote merges all lines up to the next
    one into a malformed record, which is split every ``block_lines`` lines so each row fits in a task.
    """
    block_window = (
        Window.partitionBy(*_FILE_KEY, "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts = (
        F.max(when(col("parity") == parity, col("line_no"))).over(block_window)
        for parity in (0, 1)
    )
    annotated_lines = materialize(
        lines.withColumn("block", expr(f"line_no DIV {block_lines}"))
        .withColumn("quotes", regexp_count("line_text", lit('"')))
        .withColumn("parity", (F.sum("quotes").over(block_window) - col("quotes")) % 2)
        .withColumn("latest_start", array(*starts))
    )
    preceding_window = (
        Window.partitionBy(*_FILE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_states = (
        annotated_lines.groupBy(*_FILE_KEY, "block")
        .agg(
            F.sum("quotes").alias("quotes"),
            max_by("latest_start", "line_no").alias("latest_start"),
        )
        .withColumn(
            "inside",
            (zeroifnull(F.sum("quotes").over(preceding_window)) % 2).cast("int"),
        )
        .withColumn(
            "carried_start", F.max(expr("latest_start[inside]")).over(preceding_window)
        )
        .select(*_FILE_KEY, "block", "inside", "carried_start")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    return EXPORT_LINES.conform(
        annotated_lines.join(block_states, [*_FILE_KEY, "block"])
        .withColumn("start", expr("coalesce(latest_start[inside], carried_start)"))
        .groupBy(*_FILE_KEY, "start", expr(f"(line_no - start) DIV {block_lines}"))
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )
