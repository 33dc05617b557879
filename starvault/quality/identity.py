"""Entity resolution for customers, products and stores that have multiple hash keys in the vault."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.functions.text import normalise_text
from starvault.operators.components import connected_components
from starvault.operators.joins import lookup_join, union_by_name
from starvault.schemas import HUB_CUSTOMER, PARENTS, SAT_CUSTOMER, Entity
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, open_tables

# An email or phone shared by more customer keys than this is treated as a placeholder and ignored.
MAX_KEYS_PER_CONTACT = 10


def find_renames(vault: Snapshot) -> DataFrame:
    """Return business keys that have multiple hash keys, with their first and latest hash key."""

    def read_hub_keys(entity: Entity) -> DataFrame:
        active = (
            vault.read(entity.satellite)
            .filter("is_actived")
            .select(entity.key, "is_actived")
        )
        return (
            vault.read(entity.hub)
            .filter(f"{entity.business_key} IS NOT NULL")
            .join(active.distinct(), entity.key, "left")
            .selectExpr(
                f"'{entity.name}' AS entity",
                f"{entity.business_key} AS business_key",
                f"struct(load_date, {entity.key} AS hash_key) AS arrival",
                "is_actived",
            )
        )

    return (
        union_by_name(map(read_hub_keys, PARENTS))
        .groupBy("entity", "business_key")
        .agg(
            expr("count(*) AS key_count"),
            expr("count(is_actived) AS active_key_count"),
            expr("min(arrival).hash_key AS first_key"),
            expr("min(arrival).load_date AS first_load_date"),
            expr("max(arrival).hash_key AS latest_key"),
            expr("max(arrival).load_date AS latest_load_date"),
        )
        .filter("key_count > 1")
    )


def get_current_records(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return the latest active version for each customer business key, across all of its hash keys.

    Ties are broken by the greatest hash key, then name, email and phone. All values come from the
    selected version; nulls are not filled from other versions.
    """
    latest_per_key = (
        satellite.filter("is_actived")
        .groupBy("hk_customer")
        .agg(
            expr(
                "max(struct(load_date, hk_customer, customer_name, email, phone)) AS version"
            ),
            expr("count(*) AS candidates"),
        )
    )
    return (
        latest_per_key.join(hub.filter("bk_customer IS NOT NULL"), "hk_customer")
        .groupBy("bk_customer")
        .agg(
            expr("max(struct(version, customer_id)) AS best"),
            expr("sum(candidates) AS candidate_rows"),
        )
        .select(
            "bk_customer",
            "best.version.hk_customer",
            "best.customer_id",
            "best.version.customer_name",
            "best.version.email",
            "best.version.phone",
            "best.version.load_date",
            "candidate_rows",
        )
    )


def build_identity_clusters(
    hub: DataFrame,
    satellite: DataFrame,
    max_keys_per_contact: int = MAX_KEYS_PER_CONTACT,
) -> DataFrame:
    """Assign each customer key to a cluster of keys connected by shared ids, emails or phones.

    ``cluster_key`` is the smallest key in the cluster. Keys that share an identifier are linked
    only to the smallest of them, which needs one edge per key instead of one per pair.
    """
    customer_keys = hub.select("hk_customer")
    contacts = (
        satellite.selectExpr(
            "hk_customer", "stack(2, 'email', email, 'phone', phone) AS (kind, raw)"
        )
        .select("hk_customer", "kind", normalise_text("raw").alias("value"))
        .filter("value <> ''")
        .distinct()
        .join(customer_keys, "hk_customer")
    )
    business_keys = hub.selectExpr(
        "hk_customer", "'id' AS kind", "bk_customer AS value"
    ).dropna()
    identifiers = contacts.unionByName(business_keys)
    shared_identifiers = (
        identifiers.groupBy("value", "kind")
        .agg(expr("min(hk_customer) AS first_holder"), expr("count(*) AS holders"))
        .filter(f"holders > 1 AND (kind = 'id' OR holders <= {max_keys_per_contact})")
    )
    edges = lookup_join(identifiers, shared_identifiers, ["value", "kind"], "inner")
    components = materialize(
        connected_components(edges.selectExpr("hk_customer AS a", "first_holder AS b"))
    )
    clusters = components.groupBy("component").agg(
        expr("min(node) AS smallest"), expr("count(*) AS members")
    )
    clustered = lookup_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "hk_customer"
    )
    return customer_keys.join(clustered, "hk_customer", "left").selectExpr(
        "hk_customer",
        "coalesce(smallest, hk_customer) AS cluster_key",
        "coalesce(members, 1) AS cluster_size",
    )


def renamed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, products and stores that have multiple hub keys because of a rename."""
    return find_renames(open_tables(spark, data_dir))


def customer_current_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current record per customer id, even if renames or conflicts leave several active."""
    vault = open_tables(spark, data_dir)
    return get_current_records(vault.read(HUB_CUSTOMER), vault.read(SAT_CUSTOMER))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer keys that belong to the same real-world customer."""
    vault = open_tables(spark, data_dir)
    return build_identity_clusters(vault.read(HUB_CUSTOMER), vault.read(SAT_CUSTOMER))
