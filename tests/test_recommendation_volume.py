"""Test that recommendations avoid shuffling string keys on every pass or the full catalogue per cluster."""

import pytest

from starvault.models import recommendations
from starvault.operators.embedding import embed_owners
from tests.compare import measure_shuffle_bytes


def test_embedding_pass_does_not_shuffle_string_key_per_edge(shuffling):
    edges = shuffling.range(120_000, numPartitions=1).selectExpr(
        "sha2(string(id DIV 10), 512) AS owner",
        "sha2(string(pmod(hash(id), 4000)), 512) AS item",
    )
    assert (
        measure_shuffle_bytes(embed_owners(edges.distinct(), dimensions=2, passes=1))
        < 80 * 120_000
    )


def test_integer_ids_and_string_keys_produce_same_embeddings(spark):
    edges = spark.range(300).selectExpr(
        "md5(string(nullif(id % 40, 0))) AS owner",
        "md5(string(nullif(pmod(hash(id), 25), 0))) AS item",
    )
    from_string_keys, from_integer_ids = (
        dict(
            embed_owners(
                edges.distinct(), dimensions=3, passes=2, max_named=limit
            ).collect()
        )
        for limit in (300, 0)
    )
    assert from_integer_ids == {
        owner: pytest.approx(vector, abs=1e-9)
        for owner, vector in from_string_keys.items()
    }


def test_recommend_shuffles_only_top_ranked_candidates_per_cluster(shuffling):
    df = shuffling.range(2000, numPartitions=1).selectExpr(
        "md5(string(id DIV 2)) AS hk_customer",
        "md5(string(id)) AS hk_product",
        "id DIV 100 AS taste_group",
    )
    assignments = df.drop("hk_product").distinct()
    offers = recommendations.recommend(df.drop("taste_group"), assignments, offers=1)
    assert measure_shuffle_bytes(offers) < 10 * 20 * 2000
    assert offers.count() == 1000
