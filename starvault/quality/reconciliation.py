"""Reconcile staged transactions against the stored link table and across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, sort_array

from starvault.functions.values import parse_amount, sum_amounts
from starvault.operators.joins import lookup_join
from starvault.schemas import LINK_TRANSACTION, PARENTS
from starvault.sources.warehouse import open_tables
from starvault.staging.keys import read_keyed_sales


def reconcile(keyed_sales: DataFrame, link: DataFrame) -> DataFrame:
    """Aggregate rows, keys and amounts by batch and status: ``known``, ``no_id``, ``amended`` or ``new``."""
    key_totals = (
        keyed_sales.withColumn("amount", parse_amount("total_amount"))
        .groupBy("load_date", "hk_transaction", "bk_transaction")
        .agg(expr("count(*) AS rows"), expr("sum(amount) AS amount"))
    )
    known_versions = link.selectExpr("hk_transaction", "true AS version_known")
    known_ids = link.selectExpr("bk_transaction", "true AS id_known").distinct()
    status_expr = """
        CASE WHEN version_known THEN 'known'
             WHEN bk_transaction IS NULL THEN 'no_id'
             WHEN id_known THEN 'amended'
             ELSE 'new' END AS status
    """
    return (
        lookup_join(
            lookup_join(key_totals, known_versions, ["hk_transaction"]),
            known_ids,
            ["bk_transaction"],
        )
        .groupBy("load_date", expr(status_expr))
        .agg(
            expr("sum(rows) AS row_count"),
            expr("count(DISTINCT hk_transaction) AS key_count"),
            sum_amounts("amount").alias("staged_total"),
        )
    )


def find_stale_parents(keyed_sales: DataFrame, link: DataFrame) -> DataFrame:
    """Return parent keys in a linked transaction's latest batch that differ from those in the link.

    ``also_confirmed`` is true if that batch also contains the linked key.
    """
    # Pack the three parent keys into one array, and unpivot only the few mismatched rows by entity.
    parent_keys = [entity.key for entity in PARENTS]
    parent_array = f"array({', '.join(parent_keys)})"
    staged_parents = (
        keyed_sales.groupBy("hk_transaction", *parent_keys)
        .agg(expr("max(load_date) AS load_date"))
        .selectExpr("hk_transaction", "load_date", f"{parent_array} AS staged")
    )
    linked_parents = link.selectExpr("hk_transaction", f"{parent_array} AS linked")
    joined = lookup_join(staged_parents, linked_parents, ["hk_transaction"], "inner")

    # A linked key is confirmed if the latest batch containing it is the transaction's latest batch.
    confirmed_exprs = ", ".join(
        f"max(IF(staged[{index}] = linked[{index}], load_date, NULL)) <=> max(load_date)"
        for index in range(len(PARENTS))
    )
    latest = joined.groupBy("hk_transaction").agg(
        expr("max(load_date) AS load_date"),
        expr(f"array({confirmed_exprs}) AS confirmed"),
        expr("bool_or(staged <> linked) AS differs"),
    )
    stack_args = ", ".join(
        f"'{entity.name}', linked[{index}], staged[{index}], load_date, confirmed[{index}]"
        for index, entity in enumerate(PARENTS)
    )
    stack_columns = "entity, linked_key, staged_key, load_date, also_confirmed"
    mismatches = joined.filter("staged <> linked")
    return (
        lookup_join(
            mismatches,
            latest.filter("differs"),
            ["hk_transaction", "load_date"],
            "inner",
        )
        .selectExpr(
            "hk_transaction",
            f"stack({len(PARENTS)}, {stack_args}) AS ({stack_columns})",
        )
        .filter("staged_key <> linked_key")
        .distinct()
    )


def diff_transactions(keyed_sales: DataFrame) -> DataFrame:
    """Return each batch's transactions ``added``, ``changed`` or ``missing`` since the previous batch.

    Each version is counted as new in its own batch and as old in the next, so the two sets can be
    compared without a join or collecting a list per transaction.
    """
    batch_dates = (
        keyed_sales.select("load_date")
        .distinct()
        .agg(sort_array(collect_list("load_date")))
    )
    stacked_versions = (
        keyed_sales.filter("transaction_id IS NOT NULL")
        .withColumn("calendar", batch_dates.scalar())
        .selectExpr(
            "bk_transaction",
            "hk_transaction",
            """stack(2, nullif(load_date, get(calendar, 0)), true,
                        get(calendar, int(array_position(calendar, load_date))), false)
               AS (compared_at, is_new)""",
        )
        .filter("compared_at IS NOT NULL")
    )
    version_flags = stacked_versions.groupBy(
        "compared_at", "bk_transaction", "hk_transaction"
    ).agg(expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new"))
    return (
        version_flags.groupBy("compared_at", "bk_transaction")
        .agg(
            expr("count_if(in_old) AS old_versions"),
            expr("count_if(in_new) AS new_versions"),
            expr("bool_or(in_old <> in_new) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            "compared_at AS load_date",
            "bk_transaction",
            """CASE WHEN old_versions = 0 THEN 'added' WHEN new_versions = 0 THEN 'missing'
                    ELSE 'changed' END AS change_type""",
            "old_versions",
            "new_versions",
        )
    )


def stage_vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each staged batch already exists in the vault, as a pre-load check."""
    tables = open_tables(spark, data_dir)
    return reconcile(read_keyed_sales(tables), tables.read(LINK_TRANSACTION))


def stale_link_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sales that the source has reassigned to another parent. Loads never correct these."""
    tables = open_tables(spark, data_dir)
    return find_stale_parents(read_keyed_sales(tables), tables.read(LINK_TRANSACTION))


def batch_transaction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed from successive exports, including missing sales that stay active in the vault."""
    return diff_transactions(read_keyed_sales(open_tables(spark, data_dir)))
