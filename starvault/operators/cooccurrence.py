"""Exact co-occurrence counts for frequent pairs and itemsets.

Both operators take ``basket_items_df``: distinct (``basket``, ``item``) rows without nulls. They
scan it several times, so it should be materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from starvault.operators.joins import lookup_join, union_by_name
from starvault.sources.scratch import materialize

ITEMS_PER_TILE = 256
LARGE_BASKET_THRESHOLD = 1024

_ITEMSET_SQL = "array_append(prefix, item)"


def frequent_items(basket_items_df: DataFrame, min_support: int) -> DataFrame:
    """Return each ``item`` that appears in at least ``min_support`` baskets, with its basket count."""
    counts_df = basket_items_df.groupBy("item").agg(expr("count(*) AS baskets"))
    return counts_df.filter(f"baskets >= {min_support}")


def frequent_pairs(
    basket_items_df: DataFrame,
    min_support: int,
    tile_items: int = ITEMS_PER_TILE,
    giant_items: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``pair_baskets`` counts the baskets with both items, ``baskets_a`` and ``baskets_b`` those with each.
    Three optimisations limit row explosion on large baskets without changing the result:

    * Infrequent items cannot be part of a frequent pair and are pruned first.
    * A frequent pair still co-occurs at least once after each item is excluded from its
      ``min_support - 1`` largest baskets (prefix filtering). This is applied to baskets larger than
      ``giant_items``, and only the resulting candidate pairs are looked up in them afterwards.
    * A basket's remaining items are paired in tiles of about ``tile_items``, distributed across tasks.
    """
    items_df, encoded_df = _encode_items(basket_items_df, min_support)
    pairs_df = _count_pairs(encoded_df, min_support, tile_items, giant_items)
    return _decode_pairs(pairs_df, items_df, "item, baskets").selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "pair_baskets",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
    )


def _encode_items(
    basket_items_df: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent items with an integer ``code``, and their dictionary-encoded basket rows.

    Pairs and itemsets far outnumber items, so they are counted by code instead of by long keys.
    """
    items_df = materialize(
        frequent_items(basket_items_df, min_support).withColumn(
            "code", monotonically_increasing_id()
        )
    )
    return items_df, lookup_join(
        basket_items_df, items_df, ["item"], "inner"
    ).selectExpr("basket", "code AS item")


def _decode_pairs(pairs_df: DataFrame, items_df: DataFrame, fields: str) -> DataFrame:
    """Decode each pair into two structs ``a`` < ``b`` containing the items' ``fields``."""
    for side in ("a", "b"):
        lookup_df = items_df.selectExpr(
            f"code AS item_{side}", f"struct({fields}) AS {side}"
        )
        pairs_df = lookup_join(pairs_df, lookup_df, [f"item_{side}"], "inner")
    return pairs_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "pair_baskets"
    )


def _count_pairs(
    basket_items_df: DataFrame, min_support: int, tile_items: int, giant_items: int
) -> DataFrame:
    sizes_df = (
        basket_items_df.groupBy("basket")
        .agg(expr("count(*) AS size"))
        .filter("size > 1")
    )
    basket_items_df = materialize(
        lookup_join(basket_items_df, sizes_df, ["basket"], "inner")
    )

    large_baskets_df = basket_items_df.filter(f"size > {giant_items}")
    if large_baskets_df.isEmpty():
        pairs_df = _count_pairs_by_tile(basket_items_df, tile_items)
    else:
        size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked_df = large_baskets_df.withColumn("rank", row_number().over(size_window))
        excluded_df = ranked_df.filter(f"rank < {min_support}").select("basket", "item")
        candidates_df = _count_pairs_by_tile(
            basket_items_df.join(excluded_df, ["basket", "item"], "anti"), tile_items
        )
        pairs_df = _add_large_basket_counts(
            candidates_df, excluded_df, large_baskets_df, min_support
        )
    return pairs_df.filter(f"pair_baskets >= {min_support}")


def _count_pairs_by_tile(basket_items_df: DataFrame, tile_items: int) -> DataFrame:
    """Count pairs by hashing each basket's items into buckets and pairing two buckets at a time."""
    num_buckets_sql = f"int(ceil(size / {tile_items}))"
    return (
        basket_items_df.selectExpr(
            "basket",
            "item",
            f"pmod(hash(item), {num_buckets_sql}) AS strip",
            f"explode(sequence(0, {num_buckets_sql} - 1)) AS other",
        )
        .selectExpr("*", "least(strip, other) AS low", "greatest(strip, other) AS high")
        .groupBy("basket", "low", "high")
        .agg(
            expr("collect_list(IF(strip = low, item, NULL)) AS low_items"),
            expr("collect_list(IF(strip = high, item, NULL)) AS high_items"),
        )
        .selectExpr(
            "low < high AS two_strips", "explode(low_items) AS one", "high_items"
        )
        .selectExpr("two_strips", "one", "explode(high_items) AS another")
        .filter("two_strips OR one < another")
        .selectExpr("least(one, another) AS item_a", "greatest(one, another) AS item_b")
        .groupBy("item_a", "item_b")
        .agg(expr("count(*) AS pair_baskets"))
    )


def _add_large_basket_counts(
    pairs_df: DataFrame,
    excluded_df: DataFrame,
    large_baskets_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add the co-occurrences that prefix filtering excluded to each candidate pair's count."""
    excluded_by_item_df = excluded_df.groupBy("item").agg(
        expr("collect_list(basket) AS baskets")
    )
    for side in ("a", "b"):
        lookup_df = excluded_by_item_df.selectExpr(
            f"item AS item_{side}", f"baskets AS left_by_{side}"
        )
        pairs_df = lookup_join(pairs_df, lookup_df, [f"item_{side}"])
        pairs_df = pairs_df.withColumn(
            f"left_by_{side}", coalesce(f"left_by_{side}", array())
        )
    # A pair is undercounted by at most the smaller of its two items' excluded basket counts.
    candidates_df = pairs_df.filter(
        f"pair_baskets + least(size(left_by_a), size(left_by_b)) >= {min_support}"
    )
    probe_df = candidates_df.selectExpr(
        "item_a",
        "item_b",
        "pair_baskets AS counted",
        """inline_outer(concat(
             transform(left_by_a, basket -> struct(basket AS basket, item_b AS item)),
             transform(array_except(left_by_b, left_by_a),
                       basket -> struct(basket AS basket, item_a AS item))))""",
    )
    return (
        lookup_join(probe_df, large_baskets_df, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg(expr("max(counted) + count(size) AS pair_baskets"))
    )


def frequent_itemsets(basket_items_df: DataFrame, min_support: int) -> DataFrame:
    """Return every itemset (sorted ``items``) whose ``baskets`` count is at least ``min_support``.

    Pairs are counted as in :func:`frequent_pairs`. Larger itemsets grow by one item per iteration,
    using only frequent pairs: an itemset is a ``prefix`` and a last ``item``, and two itemsets with
    the same prefix form a candidate if their last items are a frequent pair. Candidates are then
    looked up in the baskets containing their prefix. No basket is collected into one row or task.
    """
    items_df, encoded_df = _encode_items(basket_items_df, min_support)
    encoded_df = materialize(encoded_df)
    pairs_df = _count_pairs(
        encoded_df, min_support, ITEMS_PER_TILE, LARGE_BASKET_THRESHOLD
    )
    # Put the less frequent item first to minimise lookups for the many baskets with a popular item.
    pairs_df = materialize(
        _decode_pairs(pairs_df, items_df, "baskets, code").selectExpr(
            "a.code AS last", "b.code AS item", "pair_baskets"
        )
    )
    itemsets_df = pairs_df.selectExpr(
        "array(last) AS prefix", "item", "pair_baskets AS baskets"
    )
    prefix_baskets_df = encoded_df.selectExpr("basket", "array(item) AS prefix")
    levels = [itemsets_df]
    while not (
        candidates_df := materialize(_generate_candidates(itemsets_df, pairs_df))
    ).isEmpty():
        extendable_df = itemsets_df.join(
            candidates_df.selectExpr("prefix AS grown"),
            expr(f"{_ITEMSET_SQL} = grown"),
            "semi",
        )
        prefix_baskets_df = materialize(
            _find_supporting_baskets(
                extendable_df, prefix_baskets_df, encoded_df
            ).selectExpr("basket", f"{_ITEMSET_SQL} AS prefix")
        )
        counts_df = (
            _find_supporting_baskets(candidates_df, prefix_baskets_df, encoded_df)
            .groupBy("prefix", "item")
            .agg(count("*").alias("baskets"))
        )
        itemsets_df = materialize(counts_df.filter(f"baskets >= {min_support}"))
        levels.append(itemsets_df)

    exploded_df = (
        union_by_name(levels)
        .selectExpr(f"{_ITEMSET_SQL} AS codes", "baskets")
        .withColumn("code", explode("codes"))
    )
    decoded_groups = lookup_join(
        exploded_df, items_df.select("code", "item"), ["code"], "inner"
    ).groupBy("codes", "baskets")
    multi_item_df = decoded_groups.agg(
        sort_array(collect_list("item")).alias("items")
    ).select("items", "baskets")
    return items_df.selectExpr("array(item) AS items", "baskets").union(multi_item_df)


def _generate_candidates(itemsets_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    extended_df = lookup_join(
        itemsets_df.selectExpr("prefix", "item AS last"), pairs_df, ["last"], "inner"
    )
    return extended_df.join(itemsets_df, ["prefix", "item"], "semi").selectExpr(
        "array_append(prefix, last) AS prefix", "item"
    )


def _find_supporting_baskets(
    itemsets_df: DataFrame, prefix_baskets_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Join each itemset to every ``basket`` that contains both its prefix and its last item."""
    probe_df = lookup_join(
        prefix_baskets_df, itemsets_df.select("prefix", "item"), ["prefix"], "inner"
    )
    return probe_df.join(basket_items_df, ["basket", "item"], "semi")
