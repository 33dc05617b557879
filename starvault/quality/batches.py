"""Data quality checks to run on staged batches before they are merged into the vault."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starvault.functions.text import digest, normalise_text
from starvault.functions.values import sum_amounts
from starvault.operators.joins import union_by_name
from starvault.schemas import ENTITIES, PARENTS, SALE_COLUMNS, STAGED_SALES, Entity
from starvault.sources.warehouse import open_tables
from starvault.staging.keys import KEY_COLUMNS, read_keyed_sales
from starvault.staging.measures import with_typed_measures
from starvault.vault.versions import get_source_columns, build_versions


def profile_columns(staged_df: DataFrame) -> DataFrame:
    """Compute exact null, blank and distinct counts and the maximum length per batch and sale column.

    All metrics are derived from value counts computed in a single scan. String metrics are null
    for ``phone`` and ``price``.
    """
    string_exprs = {name: name for name in SALE_COLUMNS}
    string_exprs.update(phone="string(phone)", price="string(IF(price = 0, 0, price))")
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in string_exprs.items())
    value_counts_df = (
        staged_df.selectExpr(
            "load_date",
            f"stack({len(string_exprs)}, {stack_args}) AS (column_name, value)",
        )
        .groupBy("load_date", "column_name", "value")
        .agg(F.expr("count(*) AS row_count"))
    )
    normalised_counts_df = value_counts_df.groupBy(
        "load_date", "column_name", normalise_text("value").alias("normalised")
    ).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("count(value) AS spellings"),
        F.expr("max(length(value)) AS max_length"),
    )
    is_text = "column_name NOT IN ('phone', 'price')"
    return normalised_counts_df.groupBy("load_date", "column_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(IF(normalised IS NULL, row_count, 0)) AS null_count"),
        F.expr("sum(spellings) AS distinct_count"),
        F.expr(
            f"IF({is_text}, sum(IF(normalised = '', row_count, 0)), NULL) AS blank_count"
        ),
        F.expr(f"IF({is_text}, count(normalised), NULL) AS normalised_count"),
        F.expr(f"IF({is_text}, max(max_length), NULL) AS max_length"),
    )


def check_amounts(keyed_df: DataFrame) -> DataFrame:
    """Validate ``total = price * quantity`` and ``profit = total - cost``, returning passed, failed
    and unchecked row counts and the total absolute difference per batch, store and rule.
    """
    gaps_expr = """
        stack(2, 'total', CAST(total_amount - price * quantity AS decimal(30,2)),
                 'profit', CAST(profit - (total_amount - cost) AS decimal(30,2))) AS (rule_name, gap)
    """
    return (
        with_typed_measures(keyed_df)
        .selectExpr("load_date", "hk_store", gaps_expr)
        .groupBy("load_date", "hk_store", "rule_name")
        .agg(
            F.expr("count_if(gap = 0) AS passed_rows"),
            F.expr("count_if(gap <> 0) AS failed_rows"),
            F.expr("count_if(gap IS NULL) AS unchecked_rows"),
            sum_amounts("abs(gap)").alias("absolute_gap"),
        )
    )


def find_version_conflicts(staged_df: DataFrame) -> DataFrame:
    """Return the keys that have more than one ``hash_diff`` within a batch."""

    def get_version_counts(entity: Entity) -> DataFrame:
        # Pre-aggregate parents only: they repeat within a batch, while transactions are mostly unique.
        aggregated_df = staged_df.groupBy(
            "load_date", *get_source_columns(entity)
        ).count()
        counts_df = (
            aggregated_df
            if entity in PARENTS
            else staged_df.withColumn("count", lit(1))
        )
        return build_versions(entity, counts_df).selectExpr(
            f"'{entity.name}' AS entity",
            "load_date",
            f"{entity.close_on} AS match_key",
            "hash_diff",
            "count",
        )

    return (
        union_by_name(map(get_version_counts, ENTITIES))
        .filter("match_key IS NOT NULL")
        .groupBy("entity", "load_date", "match_key")
        .agg(
            F.expr("count(DISTINCT hash_diff) AS version_count"),
            F.expr("sum(count) AS row_count"),
        )
        .filter("version_count > 1")
    )


def find_key_collisions(staged_df: DataFrame) -> DataFrame:
    """Find distinct (id, name) pairs that concatenate to the same string, e.g. ``1``, ``23`` and ``12``, ``3``."""
    stack_args = ", ".join(
        f"'{entity.name}', {', '.join(KEY_COLUMNS[entity.name])}" for entity in PARENTS
    )
    pairs_df = (
        staged_df.selectExpr(
            f"stack({len(PARENTS)}, {stack_args}) AS (entity, id, name)"
        )
        .groupBy(
            "entity",
            coalesce(normalise_text("id"), lit("")).alias("entity_id"),
            coalesce(normalise_text("name"), lit("")).alias("entity_name"),
        )
        .agg(F.expr("count(*) AS row_count"))
        .withColumn("hash_key", digest("entity_id", "entity_name"))
    )
    # Window partitions stay small: a key has at most one pair per split position in its concatenated string.
    pair_count = (
        count("*").over(Window.partitionBy("entity", "hash_key")).alias("pair_count")
    )
    return pairs_df.select(
        "entity", "hash_key", "entity_id", "entity_name", "row_count", pair_count
    ).filter("pair_count > 1")


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged column per batch to detect data drift or broken exports."""
    return profile_columns(open_tables(spark, data_dir).read(STAGED_SALES))


def sale_amount_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistent staged totals and profits per batch and store."""
    return check_amounts(read_keyed_sales(open_tables(spark, data_dir)))


def batch_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with multiple versions in one batch, which results in multiple active satellite rows."""
    return find_version_conflicts(open_tables(spark, data_dir).read(STAGED_SALES))


def hash_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, products or stores whose hash keys collide because the hash input has no delimiter."""
    return find_key_collisions(open_tables(spark, data_dir).read(STAGED_SALES))
