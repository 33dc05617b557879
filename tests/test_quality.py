"""Test the data quality checks on staged batches and the stored vault."""

import random
from collections import Counter

from starvault.quality import (
    batches,
    completeness,
    hashes,
    identity,
    integrity,
    reconciliation,
)
from starvault.quality import duckdb_sql as sql
from starvault.quality.heavy_keys import approx_heavy_keys, find_heavy_hitters
from starvault.schemas import PARENTS, SAT_STORE, SAT_TRANSACTION, STAGED_SALES
from starvault.staging.keys import with_keys
from tests.compare import (
    assert_results_equal,
    run_sql,
    sorted_rows,
    parametrize_sql_pairs,
)
from tests.plain_vault import build_reference_vault
from tests.rows import create_table_df, run, make_sale, write_tables


@parametrize_sql_pairs(
    (batches.staging_column_profile, sql.COLUMN_PROFILE),
    (batches.sale_amount_checks, sql.AMOUNT_CHECKS),
    (batches.batch_version_conflicts, sql.VERSION_CONFLICTS),
    (batches.hash_key_collisions, sql.KEY_COLLISIONS),
    (reconciliation.batch_transaction_diff, sql.TRANSACTION_DIFF),
    (reconciliation.stale_link_parents, sql.STALE_PARENTS),
    (reconciliation.stage_vault_reconciliation, sql.RECONCILIATION),
    (integrity.vault_integrity_audit, sql.INTEGRITY_VIOLATIONS),
    (hashes.vault_hash_mismatches, sql.HASH_MISMATCHES),
    (completeness.vanished_sales, sql.MISSING_SALES),
    (completeness.sale_reporting_lag, sql.ARRIVAL_LAGS),
    (identity.renamed_entities, sql.RENAMES),
    (identity.customer_current_record, sql.CURRENT_CUSTOMER_RECORDS),
    (identity.customer_identity_clusters, sql.IDENTITY_CLUSTERS),
)
def test_result_matches_reference_sql(spark, data_dir, query, statement):
    assert_results_equal(query(spark, data_dir), run_sql(statement, data_dir))


def test_detects_concatenation_collisions_and_ignores_case_and_whitespace_variants(
    spark,
):
    pairs = [("1", "23"), ("12", "3"), (" 12", "3 "), ("A", "b"), ("a", "B")]
    staged = create_table_df(
        spark,
        STAGED_SALES,
        [make_sale(store_id=id_, store_name=name) for id_, name in pairs],
    )
    collisions = batches.find_key_collisions(staged).drop("hash_key")
    assert sorted_rows(collisions) == [
        ("store", "1", "23", 1, 2),
        ("store", "12", "3", 2, 2),
    ]


def test_sale_absent_from_one_batch_is_reported_missing_then_added(spark):
    sales = [
        make_sale(),
        make_sale(transaction_id=None, load_date=run(2)),
        make_sale(load_date=run(3)),
    ]
    sales += [make_sale(load_date=run(4)), make_sale(quantity="3", load_date=run(4))]
    diff = reconciliation.diff_transactions(
        with_keys(create_table_df(spark, STAGED_SALES, sales))
    )
    assert sorted_rows(diff.drop("bk_transaction")) == [
        (run(2), "missing", 1, 0),
        (run(3), "added", 0, 1),
        (run(4), "changed", 1, 2),
    ]


def test_valid_vault_passes_all_integrity_checks(spark, tmp_path):
    sales = [
        make_sale(),
        make_sale(email="new@post.example", total_amount="35.00", load_date=run(2)),
    ]
    checks = integrity.vault_integrity_audit(
        spark, write_tables(tmp_path, build_reference_vault(sales))
    ).collect()
    assert [check.violations for check in checks] == [0] * 31


def test_hash_check_flags_edited_rows_and_ignores_amount_formatting(spark, tmp_path):
    format_variants = [
        make_sale(transaction_id=text, total_amount=text, cost="25.0")
        for text in ("40", "40.5", "040")
    ]
    colliding = [
        make_sale(product_id=id_, product_name=name)
        for id_, name in (("1", "23"), ("12", "3"))
    ]
    vault = build_reference_vault([*colliding, *format_variants])
    vault[SAT_STORE][0]["location"] = "edited by hand"
    vault[SAT_TRANSACTION][0]["cost"] += 1
    mismatches = hashes.vault_hash_mismatches(
        spark, write_tables(tmp_path, {**vault, STAGED_SALES: format_variants[2:]})
    )
    assert sorted_rows(mismatches.select("entity", "effect")) == [
        ("product", "key_collision"),
        ("store", "new_version"),
        ("transaction", "new_key"),
    ]


def test_reports_all_missing_sales_regardless_of_day_coverage(spark, tmp_path):
    days = {"old": "1/2/2024", "thinned": "2/1/2025", "lost": "2/2/2025"}
    stored = [
        make_sale(transaction_id=f"{label} {n}", transaction_date=days[label])
        for label in days
        for n in range(2)
    ]
    staged = [
        make_sale(transaction_id=" THINNED 0", load_date=run(3)),
        make_sale(transaction_id="lost 0"),
    ]
    missing_sales = completeness.vanished_sales(
        spark,
        write_tables(tmp_path, {**build_reference_vault(stored), STAGED_SALES: staged}),
    )
    assert sorted_rows(
        missing_sales.select("transaction_id", "repeated_share", "day_covered")
    ) == [
        ("lost 0", 0, True),
        ("lost 1", 0, True),
        ("old 0", 0, False),
        ("old 1", 0, False),
        ("thinned 1", 0.5, True),
    ]


def test_amendment_does_not_increase_reporting_lag(spark, tmp_path):
    original = make_sale(transaction_date="2/27/2025")
    tables_dir = write_tables(
        tmp_path,
        build_reference_vault(
            [original, {**original, "cost": "1.00", "load_date": run(30)}]
        ),
    )
    assert sorted_rows(
        completeness.sale_reporting_lag(spark, tables_dir).select("max_lag_days")
    ) == [(2,)]


def test_identity_clusters_link_shared_contacts_transitively_and_ignore_placeholders(
    spark, tmp_path
):
    linked_sales = [
        make_sale(
            customer_id=f"C{n}", email=f"{n // 2}@post.example", phone=(n + 1) // 2
        )
        for n in range(9)
    ]
    placeholder_sales = [
        make_sale(customer_id=f"W{n}", email=" None@shop.example", phone=None)
        for n in range(11)
    ]
    clusters = identity.customer_identity_clusters(
        spark,
        write_tables(tmp_path, build_reference_vault(linked_sales + placeholder_sales)),
    )
    assert Counter(row.cluster_size for row in clusters.collect()) == {9: 9, 1: 11}


def assert_heavy_hitters(estimates, ids: dict[str, list]) -> None:
    approx_counts = {
        (row.entity, row.entity_id): row.estimated_rows for row in estimates.collect()
    }
    num_rows = len(ids["customer"])
    exact_counts = Counter(
        (entity, id_.strip(" ").lower())
        for entity in ids
        for id_ in ids[entity]
        if id_ is not None
    )
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * num_rows
    } <= set(approx_counts)
    assert all(
        exact_counts[key] >= 0.009 * num_rows
        and abs(n - exact_counts[key]) <= 0.001 * num_rows
        for key, n in approx_counts.items()
    )


def test_heavy_hitter_estimates_are_within_error_bound(spark, data_dir):
    columns = ", ".join(f"{entity.id_column} AS {entity.name}" for entity in PARENTS)
    ids = run_sql(f"SELECT {columns} FROM etl_sale_data", data_dir).to_pydict()
    assert_heavy_hitters(approx_heavy_keys(spark, data_dir), ids)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    customers = (
        [None] * 9000 + [" C0"] * 3000 + ["one percent"] * 600 + ["too few"] * 530
    )
    customers += [f"rare{n}" for n in range(60_000 - len(customers))]
    rng.shuffle(customers)
    staged = create_table_df(
        spark, STAGED_SALES, [{"customer_id": id_} for id_ in customers]
    ).repartition(5)
    assert_heavy_hitters(find_heavy_hitters(staged), {"customer": customers})
