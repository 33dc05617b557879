"""Test correction replay, rollback and vault adoption. The malformed input is synthetic."""

import pytest

from starvault import cli
from starvault.marts.customer_spend import CUSTOMER_SPEND, refresh_customer_spend
from starvault.plans import duckdb_sql as sql
from starvault.plans import replay, rollback
from starvault.plans.adoption import FAULTY_KEYS, VaultValidationError, adopt_vault
from starvault.plans.refresh import refresh_warehouse
from starvault.schemas import (
    CORRECTED_LINES,
    HUB_CUSTOMER,
    HUB_STORE,
    REJECTED_LINES,
    SAT_CUSTOMER,
    Table,
)
from starvault.sources.warehouse import open_tables
from starvault.staging.batches import LateBatchError
from starvault.vault.changes import get_changed_rows, get_vault_rows
from tests.compare import (
    assert_results_equal,
    run_sql,
    sorted_rows,
    parametrize_sql_pairs,
)
from tests.plain_vault import build_reference_vault
from tests.rows import (
    record,
    run,
    make_sale,
    create_df_from_tuples,
    write_csv,
    write_tables,
)


@parametrize_sql_pairs(
    (replay.quarantine_replay, sql.REPLAYED_VAULT_ROWS),
    (rollback.vault_rollback, sql.RESTORED_VAULT_ROWS),
)
def test_result_matches_reference_sql(spark, data_dir, query, statement):
    assert_results_equal(query(spark, data_dir), run_sql(statement, data_dir))


def deliver_and_refresh(
    warehouse, landing_dir, records_by_run: dict[int, list[str]]
) -> list:
    for run_number, records in records_by_run.items():
        write_csv(
            landing_dir
            / f"batch={run(run_number):%Y%m%dT%H%M%S}"
            / f"{run_number}.csv",
            *records,
        )
    return refresh_warehouse(
        warehouse.spark, str(landing_dir), warehouse.root, prefix="mended_"
    )


def test_correction_expires_only_versions_older_than_its_batch(
    spark, warehouse, tmp_path
):
    def make_line(customer_id: str, email: str) -> str:
        return record(customer_id=customer_id, email=email)

    records_by_run = {
        1: [make_line("A", "a1")],
        2: ["cut", "cut", "cut", "cut", make_line("B", "b2")],
        3: [make_line("C", "c3")],
    }
    deliver_and_refresh(warehouse, tmp_path / "in", records_by_run)
    corrected_lines = [
        make_line("A", "a fixed"),
        make_line("B", "b fixed"),
        make_line("C", "c fixed"),
        "still cut",
        make_line("B", "sound"),
    ]
    rows = [
        ("2.csv", line_no, run(4), text)
        for line_no, text in enumerate(corrected_lines, start=2)
    ]
    corrections = create_df_from_tuples(
        spark,
        CORRECTED_LINES.schema,
        [*rows, ("2.csv", 5, run(3), make_line("D", "older try"))],
    )
    with pytest.raises(LateBatchError):
        replay.replay_corrections(warehouse, corrections, run(3))

    replay.replay_corrections(warehouse, corrections, run(5))
    after_first_replay = warehouse.snapshot()
    replay.replay_corrections(warehouse, corrections, run(6))
    assert get_changed_rows(after_first_replay, warehouse.snapshot()).isEmpty()
    emails = dict(warehouse.read(SAT_CUSTOMER).select("email", "is_actived").collect())
    assert emails == {
        "a1": False,
        "a fixed": True,
        "b2": True,
        "b fixed": True,
        "c3": True,
    }
    assert sorted_rows(warehouse.read(REJECTED_LINES).select("line_no", "reason")) == [
        (5, "bad_shape")
    ]
    unused = warehouse.read(replay.UNUSED_CORRECTIONS).select("line_no", "reason")
    assert sorted_rows(unused) == [(5, "bad_shape"), (6, "no_such_line")]

    rollback.roll_back(warehouse, run(4))
    assert (
        warehouse.read(REJECTED_LINES).count() == 4
        and warehouse.read(replay.REPLAYED_LINES).isEmpty()
    )


def test_corrected_export_replaces_rolled_back_batch(spark, warehouse, tmp_path):
    def refresh_and_query_spend() -> list[tuple]:
        refresh_customer_spend(warehouse)
        view = spark.table("mended_mart.fact_customer_view")
        return sorted_rows(
            view.union(warehouse.read(CUSTOMER_SPEND)).select("total_spent")
        )

    deliver_and_refresh(
        warehouse,
        tmp_path / "in",
        {1: [record()], 2: [record(total_amount="999"), "cut"]},
    )
    refresh_customer_spend(warehouse)
    cli.main(["roll-back", run(1).isoformat(), "--warehouse", warehouse.root])
    restored = warehouse.snapshot()
    rollback.roll_back(warehouse, run(1))
    assert warehouse.snapshot() == restored and refresh_and_query_spend() == [(40,)] * 2
    assert warehouse.read(REJECTED_LINES).isEmpty()
    assert sorted_rows(warehouse.read(rollback.ROLLBACK_LOG).drop("restore_to")) == [
        ("link_transaction", 1, 0),
        ("link_transaction_sat_detail", 1, 1),
    ]
    assert deliver_and_refresh(
        warehouse, tmp_path / "in", {2: [record(total_amount="35")]}
    ) == [run(2)]
    assert refresh_and_query_spend() == [(35,)] * 2


def test_adoption_rejects_entire_vault_on_invalid_key_or_schema(
    spark, warehouse, tmp_path
):
    def write_and_adopt(name: str, tables: dict) -> None:
        adopt_vault(
            warehouse, open_tables(spark, write_tables(tmp_path / name, tables))
        )

    write_and_adopt("sound", build_reference_vault([make_sale()]))
    new_vault = build_reference_vault([make_sale(), make_sale(transaction_id="T2")])
    with pytest.raises(
        VaultValidationError, match="hub_customer has 1 null or repeated"
    ) as exc_info:
        write_and_adopt(
            "keys",
            {**new_vault, HUB_CUSTOMER: new_vault[HUB_CUSTOMER] * 2, HUB_STORE: [{}]},
        )
    assert list(exc_info.value.faults) == ["hub_customer", "hub_store"]
    duplicate_key = new_vault[HUB_CUSTOMER][0]["hk_customer"]
    assert sorted_rows(warehouse.read(FAULTY_KEYS)) == [
        ("hub_customer", duplicate_key, 2),
        ("hub_store", None, 1),
    ]
    with pytest.raises(
        VaultValidationError, match="hub_store lacks bk_store string, hk_store string"
    ):
        write_and_adopt(
            "columns", {**new_vault, Table("vault", "hub_store", ("hk_store int",)): []}
        )
    assert get_vault_rows(warehouse.snapshot()).count() == 8
