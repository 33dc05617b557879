"""Test the generic operators against brute-force implementations on small random inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, collect_list, dayofmonth

from starvault.operators.as_of import join_as_of
from starvault.operators.clustering import fit_centroids, nearest_centroid
from starvault.operators.components import connected_components
from starvault.operators.cooccurrence import frequent_pairs, frequent_itemsets
from starvault.operators.embedding import embed_owners
from starvault.operators.first_seen import (
    get_new_records,
    get_new_records_large_history,
)
from starvault.operators.joins import lookup_join, upsert
from starvault.operators.periods import (
    max_over_time,
    merge_periods,
    find_overlapping_groups,
)
from starvault.operators.ranking import with_running_totals
from starvault.operators.versioning import (
    MAX_BATCHES,
    deduplicate_batches,
    merge_versions,
)
from starvault.schemas import Table
from tests.compare import assert_results_equal, sorted_rows
from tests.plain_vault import apply_scd2_batch
from tests.rows import create_table_df, run, create_df_from_tuples

VERSIONS_TABLE = Table(
    "test",
    "versions",
    (
        "key string",
        "id string",
        "spelling string",
        "is_actived boolean",
        "load_date timestamp_ntz",
        "end_date timestamp_ntz",
        "hash_diff string",
    ),
)
PERIODS_SCHEMA = "key string, load_date timestamp_ntz, end_date timestamp_ntz"


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lookup_matches_null_keys(spark):
    df = create_df_from_tuples(
        spark, "key string, n int", [("a", 1), (None, 2), ("b", 3)]
    )
    lookup = create_df_from_tuples(
        spark, "key string, label string", [("a", "A"), (None, "none")]
    )
    labelled = lookup_join(df, lookup, ["key"])
    assert set(sorted_rows(labelled)) == {
        ("a", 1, "A"),
        (None, 2, "none"),
        ("b", 3, None),
    }


def test_upsert_applies_changes_idempotently(spark):
    target = create_df_from_tuples(
        spark, "key string, n int", [("a", 1), (None, 2), ("b", 3)]
    )
    rows = [(None, 5, False), ("b", 3, True), ("c", 6, False)]
    changes = create_df_from_tuples(spark, "key string, n int, gone boolean", rows)
    merged = upsert(target, changes, ["key"], deleted="gone")
    assert set(sorted_rows(merged)) == {("a", 1), (None, 5), ("c", 6)}
    assert_results_equal(upsert(merged, changes, ["key"], deleted="gone"), merged)


def test_as_of_join_matches_latest_row_at_or_before_each_event(spark):
    rng = random.Random(0)
    events, history = (
        [
            (rng.choice(["hot", "hot", "cold", None]), rng.randrange(30), n)
            for n in range(size)
        ]
        for size in (80, 25)
    )
    dfs = [
        create_df_from_tuples(spark, "key string, day int, n int", rows)
        for rows in (events, history)
    ]
    joined = join_as_of(*dfs, ["key"], "day", "latest")
    assert {row.n: row.latest for row in joined.collect()} == {
        n: max(
            (row[1:] for row in history if row[0] == key and row[1] <= day),
            default=None,
        )
        for key, day, n in events
    }


def test_get_new_records_prefers_earliest_batch_then_smallest_row(spark):
    schema = "key string, id string, load_date timestamp_ntz"
    incoming = [
        ("old", "x", run(1)),
        ("a", "z", run(1)),
        ("a", "b", run(2)),
        ("b", "b", run(2)),
    ]
    incoming += [("b", None, run(2))] * 2
    new_records = get_new_records(
        create_df_from_tuples(spark, schema, incoming),
        create_df_from_tuples(spark, "key string", [("old",)]),
        "key",
    )
    assert sorted_rows(new_records) == [("a", "z", run(1)), ("b", None, run(2))]


@pytest.mark.parametrize(("max_broadcast", "filtered"), [(3, True), (2, False)])
def test_history_is_filtered_by_semi_join_when_candidates_fit_broadcast_limit(
    spark, max_broadcast, filtered
):
    schema = "key string, load_date timestamp_ntz"
    existing = create_df_from_tuples(
        spark,
        schema,
        [("old", run(1)), ("idle", run(1)), ("undated", None), ("recent", run(3))],
    )
    incoming = create_df_from_tuples(
        spark,
        schema,
        [(key, run(4)) for key in ("old", "undated", "recent", "new", "new")],
    )
    new_records = get_new_records_large_history(
        incoming, existing, "key", dayofmonth("load_date") > 2, max_broadcast
    )
    assert sorted_rows(new_records) == [("new", run(4))]
    assert (
        "LeftSemi, BuildRight"
        in new_records._jdf.queryExecution().executedPlan().toString()
    ) == filtered


@pytest.mark.parametrize("close_on", ["key", "id"])
@pytest.mark.parametrize("batches", [1, 2, 5, MAX_BATCHES])
def test_single_pass_merge_matches_sequential_scd2_loads(spark, close_on, batches):
    rng = random.Random(batches)

    def make_version(load_date, **overrides):
        key_prefix = rng.randrange(60)
        return {
            "key": f"{key_prefix}{rng.choice('kkl')}",
            "id": rng.choice(
                [f"{key_prefix}i", f"{key_prefix}i", f"{key_prefix}j", None]
            ),
            "spelling": rng.choice(["a", "a", "A", None]),
            "is_actived": True,
            "load_date": load_date,
            "end_date": None,
            "hash_diff": rng.choice("xxxxy"),
            **overrides,
        }

    target = [make_version(run(1), is_actived=rng.random() < 0.7) for _ in range(120)]
    target += [dict(row) for row in target[:20]]
    rows_by_batch = {
        run(2 + i): [make_version(run(2 + i)) for _ in range(90)]
        for i in range(batches)
    }
    incoming = create_table_df(
        spark,
        VERSIONS_TABLE,
        [row for rows in rows_by_batch.values() for row in rows]
        + [make_version(run(30))],
    )
    versions = deduplicate_batches(
        incoming.drop("is_actived", "end_date"), list(rows_by_batch)
    )
    merged = merge_versions(
        create_table_df(spark, VERSIONS_TABLE, target),
        versions,
        list(rows_by_batch),
        "key",
        close_on,
    )

    for rows in rows_by_batch.values():
        apply_scd2_batch(target, rows, "key", close_on)
    assert_results_equal(merged, create_table_df(spark, VERSIONS_TABLE, target))


def test_merge_versions_rejects_more_than_max_batches(spark):
    empty = create_table_df(spark, VERSIONS_TABLE, [])
    with pytest.raises(ValueError, match="a pass takes"):
        merge_versions(
            empty, empty, [run(n + 1) for n in range(MAX_BATCHES + 1)], "key", "key"
        )


def test_merge_periods_combines_adjacent_periods_and_preserves_gaps(spark):
    periods = [
        *(
            ("chain", run(1), run(9)),
            ("chain", run(2), run(3)),
            ("chain", run(9), run(10)),
        ),
        *(("gap", run(1), run(2)), ("gap", run(3), None), ("gap", run(5), run(6))),
        *((None, run(4), run(2)), (None, run(4), run(4))),
    ]
    assert set(
        sorted_rows(
            merge_periods(
                create_df_from_tuples(spark, PERIODS_SCHEMA, periods), ["key"]
            )
        )
    ) == {
        ("chain", run(1), run(10), 3),
        ("gap", run(1), run(2), 1),
        ("gap", run(3), None, 2),
        (None, run(4), run(4), 2),
    }


def test_adjacent_and_empty_periods_do_not_overlap(spark):
    periods = [
        *(("touch", run(1), run(2)), ("touch", run(2), None)),
        *(("empty", run(1), None), ("empty", run(2), run(2))),
        *(("copies", run(1), run(2)), ("copies", run(1), run(2))),
        *(("inside", run(1), None), ("inside", run(5), run(6))),
    ]
    overlapping = find_overlapping_groups(
        create_df_from_tuples(spark, PERIODS_SCHEMA, periods), ["key"]
    )
    assert sorted_rows(overlapping) == [("copies",), ("inside",)]


def test_running_totals_continue_across_partitions(spark, uncoalesced):
    rng = random.Random(0)
    rows = [(position, rng.randrange(-5, 20)) for position in range(500)]
    totals = with_running_totals(
        create_df_from_tuples(spark, "position int, n int", rows),
        ["position"],
        {"so_far": col("n")},
    )
    prefix_sums = list(accumulate(n for _, n in rows))
    actual = sorted(sorted_rows(totals.select("position", "so_far", "so_far_overall")))
    assert actual == [
        (position, total, prefix_sums[-1]) for position, total in enumerate(prefix_sums)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (999, 999),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]

    expected: set[frozenset] = set()
    for a, b in edges:
        to_merge = {
            component for component in expected if a in component or b in component
        }
        expected = expected - to_merge | {frozenset({a, b}.union(*to_merge))}
    labelled = connected_components(create_df_from_tuples(spark, "a int, b int", edges))
    components = labelled.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        sorted(c) for c in expected if len(c) > 1
    )
    assert all(label in nodes for label, nodes in components)


def random_baskets(large: int) -> list[list[int]]:
    rng = random.Random(large)
    small_baskets = [
        rng.sample(range(rng.choice([8, 40])), rng.randrange(1, 6)) for _ in range(60)
    ]
    return small_baskets + [
        rng.sample(range(45), rng.randrange(12, 45)) for _ in range(large)
    ]


def create_basket_items_df(spark, baskets):
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    return create_df_from_tuples(spark, "basket int, item int", rows)


@pytest.mark.parametrize(
    "min_baskets, giant_items", [(1, 10), (3, 10), (4, 20), (3, 1000)]
)
def test_pair_counts_are_exact_with_tiled_and_oversized_baskets(
    spark, min_baskets, giant_items
):
    baskets = random_baskets(large=5)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs = frequent_pairs(
        create_basket_items_df(spark, baskets),
        min_baskets,
        tile_items=4,
        giant_items=giant_items,
    )
    item_counts = Counter(item for items in baskets for item in items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert sorted(sorted_rows(pairs)) == sorted(expected)


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets(large=0) + [[1, 2, 3, 4, 5, 30]] * 3
    subsets = (
        s
        for items in baskets
        for size in range(1, 7)
        for s in combinations(sorted(items), size)
    )
    actual = sorted_rows(frequent_itemsets(create_basket_items_df(spark, baskets), 3))
    assert sorted(actual) == sorted(
        (list(items), n) for items, n in Counter(subsets).items() if n >= 3
    )


def test_oversized_basket_of_frequent_items_is_counted_exactly(spark):
    items = list(range(3000))
    baskets = [items, *([item] for item in items * 2), [7, 2900], [7, 2900]]
    basket_items = create_basket_items_df(spark, baskets)
    assert sorted_rows(frequent_pairs(basket_items, 3)) == [(7, 2900, 3, 5, 5)]
    itemsets = frequent_itemsets(basket_items, 3)
    assert itemsets.count() == len(items) + 1
    assert sorted_rows(itemsets.filter("size(items) > 1")) == [([7, 2900], 3)]


def test_max_over_time_handles_overlapping_periods(spark):
    rng = random.Random(0)
    timestamps = [run(day) for day in range(1, 31)]
    periods = [
        (
            key,
            rng.choice(timestamps),
            rng.choice([*timestamps, None]),
            rng.choice([None, *range(50)]),
        )
        for key in range(20)
        for _ in range(2 * key)
    ]
    periods = [
        period for period in periods if period[2] is None or period[2] > period[1]
    ]

    def max_value_at(key, ts):
        active_values = (
            v
            for k, start, end, v in periods
            if k == key and start <= ts < (end or run(31))
        )
        return max(
            (value for value in active_values if value is not None), default=None
        )

    expected = {
        (key, ts, max_value_at(key, ts))
        for key, *bounds, _ in periods
        for ts in bounds
        if ts
    }
    schema = "key int, load_date timestamp_ntz, end_date timestamp_ntz, price int"
    actual = max_over_time(
        create_df_from_tuples(spark, schema, [*periods, (1, run(9), run(2), 99)]),
        "key",
        "price",
    )
    assert Counter(sorted_rows(actual)) == Counter(expected)


def test_centroids_match_means_of_well_separated_clusters(spark):
    points = [
        (10.0 * cluster + offset,) for cluster in range(3) for offset in (-1, 0, 0, 1)
    ]
    df = create_df_from_tuples(spark, "x double", points).withColumn(
        "point", array("x")
    )
    centroids = fit_centroids(df, col("point"), k=3)
    assert np.allclose(centroids, [[0], [10], [20]])
    assert all(
        round(x / 10) == label
        for x, label in df.select("x", nearest_centroid("point", centroids)).collect()
    )


def test_fit_centroids_returns_distinct_points_when_fewer_than_k(spark):
    df = create_df_from_tuples(spark, "x double", [(1.0,), (1.0,), (5.0,)])
    assert fit_centroids(df, array("x"), k=3) == [(1.0,), (5.0,)]


def test_owners_of_related_items_have_similar_embeddings(spark):
    rng = random.Random(0)
    edges = [
        (owner, owner % 2 * 100 + item)
        for owner in range(80)
        for item in rng.sample(range(12), 5)
    ]
    embeddings = embed_owners(
        create_df_from_tuples(spark, "owner int, item int", edges), dimensions=2
    )
    vectors = np.array([row.point for row in embeddings.orderBy("owner").collect()])
    same_cluster = np.equal.outer(np.arange(80) % 2, np.arange(80) % 2)
    assert (vectors @ vectors.T)[same_cluster].min() > (vectors @ vectors.T)[
        ~same_cluster
    ].max()
