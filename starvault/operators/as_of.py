"""As-of join: match each event to the latest row with the same key as of the event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, struct

from starvault.operators.joins import lookup_join, union_by_name


def join_as_of(
    events_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest ``history_df`` row at or before each event's ``time_col`` as struct ``output_col``.

    Ties go to the greatest row in column order; the struct is null if there is no match. Both
    sides are aggregated to one row per key and ``time_col`` value before the window is applied, so
    with a date as ``time_col`` each window partition has at most one row per day.
    """
    join_keys = [*keys, time_col]
    history_struct = struct(
        time_col, *(column for column in history_df.columns if column not in join_keys)
    )
    matched_history_df = lookup_join(
        history_df, events_df.select(*keys).distinct(), keys, "left_semi"
    )
    event_keys_df = events_df.select(*join_keys, lit(True).alias("asked"))
    as_of_df = (
        union_by_name(
            [
                matched_history_df.select(*join_keys, history_struct.alias(output_col)),
                event_keys_df,
            ]
        )
        .groupBy(*join_keys)
        .agg(F.max(output_col).alias(output_col), bool_or("asked").alias("asked"))
        .withColumn(
            output_col,
            F.max(output_col).over(Window.partitionBy(*keys).orderBy(time_col)),
        )
        .filter("asked")
        .drop("asked")
    )
    return lookup_join(events_df, as_of_df, join_keys)
