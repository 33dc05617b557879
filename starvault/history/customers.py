"""Change history and point-in-time snapshots of customer details."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_list, expr, lag, lead, lit, nullif

from starvault.functions.text import normalise_text
from starvault.operators.joins import lookup_join, union_by_name
from starvault.schemas import HUB_CUSTOMER, SAT_CUSTOMER, Table
from starvault.sources.warehouse import Warehouse, open_tables, create_sandbox

CUSTOMER_POINT_IN_TIME = Table(
    "vault",
    "pit_customer",
    (
        "hk_customer string",
        "snapshot_date timestamp_ntz",
        "sat_load_date timestamp_ntz",
        "hash_diff string",
        "valid_rows bigint",
    ),
)


def detect_contact_changes(satellite: DataFrame) -> DataFrame:
    """Find loads where a customer key's set of emails or phones differs from its previous load.

    Values are normalised before comparison, ignoring nulls and blanks. Each group collects only
    the values of a single comparison, so it holds no more than one output row's worth.
    """
    customer_window = Window.partitionBy("hk_customer").orderBy("load_date")
    loads = (
        satellite.select("hk_customer", "load_date")
        .distinct()
        .withColumns(
            {
                "before": lag("load_date").over(customer_window),
                "after": lead("load_date").over(customer_window),
            }
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
    )
    contact_values = (
        lookup_join(satellite, loads, ["hk_customer", "load_date"], "inner")
        .selectExpr(
            "*", "stack(2, 'email', email, 'phone', phone) AS (field_name, raw)"
        )
        .withColumn("value", nullif(normalise_text("raw"), lit("")))
    )
    old_and_new_values = contact_values.selectExpr(
        "hk_customer",
        "field_name",
        "value",
        """stack(2, before, load_date, true, load_date, after, false)
           AS (previous_load_date, changed_at, is_new)""",
    )
    return (
        old_and_new_values.filter(
            "previous_load_date IS NOT NULL AND changed_at IS NOT NULL"
        )
        .groupBy("hk_customer", "field_name", "changed_at", "previous_load_date")
        .agg(
            expr("sort_array(collect_set(IF(is_new, NULL, value))) AS old_values"),
            expr("sort_array(collect_set(IF(is_new, value, NULL))) AS new_values"),
        )
        .filter("old_values <> new_values")
    )


def build_point_in_time_table(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return the version of each customer key that was valid at the end of each month with a load.

    Hub and satellite rows are exploded over the month ends they cover and combined in a single
    aggregation to avoid a range join. The month-end list stays small: one entry per month at most.
    """
    month_ends = (
        satellite.selectExpr(
            "CAST(last_day(date(load_date)) + 1 AS timestamp_ntz) AS month_end"
        )
        .distinct()
        .agg(collect_list("month_end"))
    )
    periods = union_by_name(
        [
            hub.select("hk_customer", "load_date"),
            satellite.selectExpr(
                "hk_customer",
                "load_date",
                "end_date",
                "struct(load_date, hash_diff) AS version",
            ),
        ]
    )
    covered_month_ends = "filter(month_ends, at -> load_date <= at AND (end_date IS NULL OR end_date > at))"
    return (
        periods.withColumn("month_ends", month_ends.scalar())
        .selectExpr(
            "hk_customer", f"explode({covered_month_ends}) AS snapshot_date", "version"
        )
        .groupBy("hk_customer", "snapshot_date")
        .agg(
            expr("max(version).load_date AS sat_load_date"),
            expr("max(version).hash_diff AS hash_diff"),
            expr("count(version) AS valid_rows"),
            expr("bool_or(version IS NULL) AS in_hub"),
        )
        .filter("in_hub")
        .drop("in_hub")
    )


def store_point_in_time(warehouse: Warehouse) -> DataFrame:
    """Rebuild the ``pit_customer`` table and return it."""
    with warehouse.transaction() as txn:
        snapshots = build_point_in_time_table(
            txn.read(HUB_CUSTOMER), txn.read(SAT_CUSTOMER)
        )
        txn.replace(CUSTOMER_POINT_IN_TIME, snapshots)
    return warehouse.read(CUSTOMER_POINT_IN_TIME)


def customer_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of customer email and phone changes, with old and new values."""
    return detect_contact_changes(open_tables(spark, data_dir).read(SAT_CUSTOMER))


def customer_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly point-in-time table of customer versions."""
    return store_point_in_time(create_sandbox(spark, data_dir))
