"""Cluster-based product recommendations.

Customers are embedded by purchase history and clustered. The full catalogue is ranked by
popularity within each cluster, and each customer is recommended the top-ranked products they have
not bought yet. There are no pairwise customer-product or customer-customer comparisons, so the
cost is linear in the number of purchases.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, lit, row_number

from starvault.functions.digests import DIGEST_CODEC, pack_digests, unpack_digests
from starvault.operators.clustering import fit_centroids, nearest_centroid
from starvault.operators.embedding import embed_owners
from starvault.operators.joins import lookup_join, union_by_name
from starvault.operators.ranking import with_running_totals
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_current_sales

NUM_RECOMMENDATIONS = 10
NUM_CLUSTERS = 20
HOLDOUT_DAYS = 60

# Smooth each cluster with this many pseudo-purchases, distributed by global popularity, so that
# small clusters fall back to the best sellers.
_PRIOR_PURCHASES = 100


def get_distinct_purchases(sales: DataFrame) -> DataFrame:
    """Return distinct customer-product pairs with their ``first_day``, excluding refunds (negative totals)."""
    return materialize(
        sales.filter("(total_amount < 0) IS NOT TRUE")
        .groupBy("hk_customer", "hk_product")
        .agg(expr("min(sale_day) AS first_day"))
    )


def taste_groups(purchases: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each customer a cluster ID, ``taste_group``, from 0 to ``num_clusters`` - 1."""
    edges = purchases.selectExpr("hk_customer AS owner", "hk_product AS item")
    embeddings = materialize(embed_owners(edges))
    centroids = fit_centroids(
        embeddings, col("point"), num_clusters, restarts=1, max_steps=10
    )
    cluster_id = nearest_centroid("point", centroids).alias("taste_group")
    return materialize(embeddings.select(expr("owner AS hk_customer"), cluster_id))


def recommend(
    purchases: DataFrame, assignments: DataFrame, offers: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``offers`` unpurchased products, given their cluster ``assignments``.

    ``score`` is the probability that a purchase in the customer's ``taste_group`` is of that product.
    """
    purchases = pack_digests(purchases, ["hk_customer"])
    assignments = pack_digests(assignments, ["hk_customer"])
    product_counts = purchases.groupBy("hk_customer").agg(
        expr("count(*) AS products_owned")
    )
    buyers = assignments.join(product_counts, "hk_customer")
    enriched = lookup_join(
        purchases.select("hk_customer", "hk_product"), buyers, ["hk_customer"], "inner"
    )
    purchases = materialize(enriched, DIGEST_CODEC)
    # Truncate each cluster's ranking to the depth needed by its customer with the most products.
    rank_limits = purchases.groupBy("taste_group").agg(
        expr(f"max(products_owned) + {offers} AS reach")
    )
    ranked = lookup_join(
        _rank_catalogue(purchases), materialize(rank_limits), ["taste_group"], "inner"
    )
    candidates = materialize(
        ranked.filter("place <= reach").drop("reach"), DIGEST_CODEC
    )
    purchased_ranks = lookup_join(
        purchases, candidates, ["taste_group", "hk_product"], "inner"
    )

    # For a customer with n products, all recommendations fall within the top n + offers ranks, each
    # at most `offers` ranks after an anchor: either rank 0 or the rank of a purchased product.
    anchor_ranks = union_by_name(
        [
            purchased_ranks.filter(f"place <= products_owned + {offers}"),
            assignments.withColumn("place", lit(0)),
        ]
    )
    rank_window = Window.partitionBy("hk_customer").orderBy("place")
    unpurchased_ranks = (
        anchor_ranks.selectExpr("*", f"explode(sequence(0, {offers})) AS behind")
        .groupBy("hk_customer", "taste_group", expr("place + behind AS place"))
        .agg(expr("min(behind) AS behind"))
        .filter("behind > 0")
        .withColumn("offer_rank", row_number().over(rank_window))
        .filter(f"offer_rank <= {offers}")
    )
    recommendations = unpack_digests(
        lookup_join(unpurchased_ranks, candidates, ["taste_group", "place"], "inner"),
        ["hk_customer"],
    )
    return recommendations.select(
        "hk_customer", "offer_rank", "hk_product", "score", "taste_group"
    )


def _rank_catalogue(purchases: DataFrame) -> DataFrame:
    """Return the ``score`` and 1-based rank (``place``) of every product in every cluster."""
    buyer_counts = materialize(
        purchases.groupBy("taste_group", "hk_product").agg(expr("count(*) AS buyers")),
        DIGEST_CODEC,
    )
    cluster_totals = buyer_counts.groupBy("taste_group").agg(
        expr("sum(buyers) AS size")
    )
    totals_array = cluster_totals.agg(
        expr("sort_array(collect_list(struct(taste_group, size)))")
    )
    prior_count = (
        f"{_PRIOR_PURCHASES} * everywhere / aggregate(groups.size, 0L, (a, b) -> a + b)"
    )
    observed_count = "coalesce(try_element_at(by_group, taste_group), 0)"
    scored = (
        buyer_counts.groupBy("hk_product")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(taste_group, buyers))) AS by_group"
            ),
            expr("sum(buyers) AS everywhere"),
        )
        .withColumn("groups", totals_array.scalar())
        .selectExpr("*", f"{prior_count} AS expected")
        .selectExpr("*", "inline(groups)")
        .selectExpr(
            "taste_group",
            "hk_product",
            f"({observed_count} + expected) / (size + {_PRIOR_PURCHASES}) AS score",
            "size(groups) AS group_count",
        )
    )
    sort_keys = ["taste_group", desc("score"), "hk_product"]
    return with_running_totals(scored, sort_keys, {"position": lit(1)}).selectExpr(
        "taste_group",
        "hk_product",
        "score",
        "pmod(position - 1, position_overall DIV group_count) + 1 AS place",
    )


def compute_holdout_accuracy(
    purchases: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    offers: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Measure recall on first-time purchases in the last ``holdout_days``, training on earlier purchases.

    Returns one row for the ``taste_groups`` model and one for the ``best_sellers`` baseline.
    """
    age_days = datediff(purchases.agg(F.max("first_day")).scalar(), "first_day")
    train = purchases.filter(age_days >= holdout_days)
    assignments = taste_groups(train)
    holdout = lookup_join(
        purchases.filter(age_days < holdout_days),
        assignments,
        ["hk_customer"],
        "left_semi",
    )
    methods = {
        "taste_groups": assignments,
        "best_sellers": assignments.withColumn("taste_group", lit(0)),
    }
    return union_by_name(
        holdout.join(
            recommend(train, method_assignments, offers),
            ["hk_customer", "hk_product"],
            "left",
        ).selectExpr(
            f"'{method}' AS method",
            "count(*) AS held_out_purchases",
            "count(offer_rank) AS hits",
            "try_divide(count(offer_rank), count(*)) AS recall",
        )
        for method, method_assignments in methods.items()
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products each customer has not bought yet, ranked by score."""
    purchases = get_distinct_purchases(get_current_sales(open_tables(spark, data_dir)))
    return recommend(purchases, taste_groups(purchases))


def recommendation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommendations with a best-seller baseline on the last 60 days of purchases."""
    return compute_holdout_accuracy(
        get_distinct_purchases(get_current_sales(open_tables(spark, data_dir)))
    )
