"""Global running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from starvault.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a grand total ``<name>_overall`` for each measure.

    ``order_by`` must order the rows without ties. The rows are range-partitioned, and each partition
    offsets its own running sum by the totals of the preceding partitions. Only those totals, one row
    per partition, are shuffled to a single task. Range boundaries come from sampling, so the
    partition assignment is materialized before anything depends on it.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(
            "range",
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_earlier")
                for name in measures
            ),
            *(
                F.sum(name).over(global_window).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(value).over(partition_window) + zeroifnull(f"{name}_earlier")
        for name, value in measures.items()
    }
    temp_cols = ["range", *(f"{name}_earlier" for name in measures)]
    return (
        partitioned_df.join(offsets_df, "range")
        .withColumns(running_totals)
        .drop(*temp_cols)
    )
