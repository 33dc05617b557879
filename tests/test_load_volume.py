"""Test that vault loads keep shuffle and storage bytes per row low."""

import pytest

from starvault.functions.digests import pack_digests, unpack_digests
from starvault.operators.versioning import merge_versions
from starvault.schemas import SAT_TRANSACTION
from starvault.sources import files
from tests.compare import measure_shuffle_bytes
from tests.rows import run, create_df_from_tuples

ROW_COUNT = 10_000


@pytest.fixture
def stored(shuffling):
    overrides = {
        "hk_transaction": "md5(string(id))",
        "hash_diff": "md5(string(-id))",
        "is_actived": "true",
        "load_date": "'2024-01-01'",
        "end_date": "NULL",
        "transaction_id": "id",
    }
    select_exprs = (
        f"{overrides.get(name, 1)} AS {name}" for name in SAT_TRANSACTION.columns
    )
    return SAT_TRANSACTION.conform(
        shuffling.range(ROW_COUNT, numPartitions=2).selectExpr(*select_exprs)
    )


def test_packing_halves_digest_size_and_round_trips_without_collisions(spark):
    texts = [
        "61" * 16,
        "a" * 16,
        "ab" * 16,
        "AB" * 16,
        "20" * 16,
        "a" * 31 + "\n",
        "é" * 16,
        "",
        " ",
        None,
    ]
    df = create_df_from_tuples(
        spark, "text string, key string", [(text, text) for text in texts]
    )
    packed_by_text = dict(pack_digests(df, ["key"]).collect())
    assert [
        text for text, key in packed_by_text.items() if key and len(key) == 16
    ] == texts[:5:2]
    assert len(set(map(repr, packed_by_text.values()))) == len(texts)
    assert dict(unpack_digests(pack_digests(df, ["key"]), ["key"]).collect()) == dict(
        zip(texts, texts)
    )


def test_mostly_unchanged_batch_does_not_shuffle_full_existing_rows(stored):
    incoming_df = stored.filter("transaction_id % 2 = 0").selectExpr(
        "* EXCEPT (is_actived, load_date, end_date, hash_diff)",
        "IF(transaction_id < 10, md5(hash_diff), hash_diff) AS hash_diff",
        "2 AS sent_in",
    )
    merged_df = merge_versions(
        stored, incoming_df, [run(1)], "hk_transaction", "transaction_id"
    )
    assert measure_shuffle_bytes(merged_df) < 120 * ROW_COUNT
    assert dict(merged_df.groupBy("is_actived").count().collect()) == {
        True: ROW_COUNT,
        False: 5,
    }


def test_stored_digests_are_smaller_than_hex_strings(spark, warehouse, stored):
    with warehouse.transaction() as txn:
        txn.replace(SAT_TRANSACTION, stored)
    assert (
        files.size(spark, warehouse.snapshot().newest_folder(SAT_TRANSACTION))
        < 48 * ROW_COUNT
    )
