"""Approximate heavy-hitter detection on the staged rows, without an exact count of every id."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.functions.text import normalise_text
from starvault.schemas import PARENTS, STAGED_SALES
from starvault.sources.warehouse import open_tables

# A frequent-items sketch that tracks m items overcounts by less than this factor * total rows / m.
_SKETCH_ERROR = 3.5
_SKETCHES_PER_MERGE = 512


def find_heavy_hitters(
    staged: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Return the customer, product and store ids that account for at least ``min_share`` of the rows.

    Each task shuffles only a fixed-size sketch per entity, and the sketches are merged in two
    stages. ``estimated_rows`` never undercounts, so no heavy hitter is missed, and it overcounts
    by at most ``max_error`` of all rows.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR / max_error)
    top_k = min(max_items_tracked, math.ceil(1 / (min_share - max_error)) + 1)
    stack_args = ", ".join(f"'{entity.name}', {entity.id_column}" for entity in PARENTS)
    return (
        staged.selectExpr(f"stack({len(PARENTS)}, {stack_args}) AS (entity, id)")
        .select(
            "entity",
            normalise_text("id").alias("id"),
            expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS shard"),
        )
        .groupBy("entity", "shard")
        .agg(
            expr(f"approx_top_k_accumulate(id, {max_items_tracked}) AS sketch"),
            expr("count(*) AS rows"),
        )
        .groupBy("entity")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(rows) AS rows"),
        )
        .selectExpr(
            "entity",
            "rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (entity_id, estimated_rows)",
        )
        .filter(f"entity_id IS NOT NULL AND estimated_rows >= rows * {min_share}")
        .drop("rows")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids account for 1% or more of the staged rows, such as catch-all accounts."""
    return find_heavy_hitters(open_tables(spark, data_dir).read(STAGED_SALES))
