"""Validity periods from ``load_date`` to ``end_date``; a null ``end_date`` means open-ended."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count_if,
    dense_rank,
    explode,
    expr,
)

from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize

# Sort key that orders open-ended periods last, so a plain max finds the latest end.
_PERIOD_END_SQL = (
    "struct(end_date IS NULL AS endless, greatest(end_date, load_date) AS instant)"
)


def _aggregate_by_start(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and start, return the maximum end (``latest``) and that of earlier starts (``reach``).

    Aggregating first limits the window to one row per load, however many duplicates a group has.
    """
    window = Window.partitionBy(*keys).orderBy("load_date")
    return (
        df.groupBy(*keys, "load_date")
        .agg(expr(f"max({_PERIOD_END_SQL}) AS latest"), expr("count(*) AS copies"))
        .withColumn(
            "reach",
            F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )


def merge_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Transitively merge overlapping or adjacent periods within each group (gaps and islands).

    Returns ``keys``, ``load_date``, ``end_date`` and ``merged_rows``. A period that ends before
    it starts is treated as ending at its start.
    """
    running_window = Window.partitionBy(*keys).orderBy("load_date")
    starts_after_gap = expr("NOT reach.endless AND reach.instant < load_date")
    return (
        _aggregate_by_start(df, keys)
        .withColumn("gaps", count_if(starts_after_gap).over(running_window))
        .groupBy(*keys, "gaps")
        .agg(
            expr("min(load_date) AS load_date"),
            expr("IF(max(latest).endless, NULL, max(latest).instant) AS end_date"),
            expr("sum(copies) AS merged_rows"),
        )
        .drop("gaps")
    )


def find_overlapping_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the groups with overlapping validity periods. ``end_date`` is exclusive."""
    return (
        _aggregate_by_start(df.filter("end_date IS NULL OR end_date > load_date"), keys)
        .filter("copies > 1 OR reach.endless OR reach.instant > load_date")
        .select(*keys)
        .distinct()
    )


def max_over_time(periods_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the maximum ``value_col`` in effect per ``key`` at each period boundary (``moment``).

    The value is null where no period is active. Boundaries are numbered, and each period is covered by
    a few aligned blocks of 1, 2, 4, ... boundaries, as in a segment tree. Each boundary then looks up
    one block per level, so n periods cost O(n log n) regardless of overlap.
    """
    time_window = Window.partitionBy(key).orderBy(asc_nulls_last("moment"))
    endpoints_df = materialize(
        periods_df.filter("end_date IS NULL OR end_date > load_date")
        .groupBy(key, "load_date", "end_date")
        .agg(F.max(value_col).alias(value_col))
        .withColumn("moment", explode(array("load_date", "end_date")))
        .withColumn("step", dense_rank().over(time_window))
    )
    blocks_df = materialize(
        endpoints_df.groupBy(key, "load_date", "end_date", value_col)
        .agg(F.min("step").alias("low"), F.max("step").alias("high"))
        .selectExpr("*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level")
        .selectExpr(
            "*",
            "shiftright(low - 1, level) + 1 AS first",
            "shiftright(high, level) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr(key, "level", "explode(array(first, last)) AS block", value_col)
        .groupBy(key, "level", "block")
        .agg(F.max(value_col).alias(value_col))
    )
    boundaries_df = (
        endpoints_df.filter("moment IS NOT NULL")
        .select(key, "moment", "step")
        .distinct()
    )
    probe_df = lookup_join(
        boundaries_df, blocks_df.select(key, "level").distinct(), [key], "inner"
    )
    probe_df = probe_df.withColumn("block", expr("shiftright(step, level)"))
    return (
        lookup_join(probe_df, blocks_df, [key, "level", "block"])
        .groupBy(key, "moment")
        .agg(F.max(value_col).alias(value_col))
    )
