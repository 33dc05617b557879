"""Test that reading all marts together joins the link to its satellite only once."""

from starvault.marts import publish
from starvault.schemas import LINK_TRANSACTION
from starvault.sources.warehouse import create_sandbox
from tests.compare import measure_shuffle_bytes


def test_control_totals_reuse_cached_sales_when_link_spans_directories(
    shuffling, sample_dir, monkeypatch
):
    warehouse = create_sandbox(shuffling, sample_dir)
    link_df = warehouse.read(LINK_TRANSACTION)
    with warehouse.transaction() as txn:
        txn.assign(LINK_TRANSACTION, [])
        for bucket in range(3):
            txn.append(
                LINK_TRANSACTION,
                link_df.filter(f"pmod(hash(hk_transaction), 3) = {bucket}"),
            )
    publish.publish_marts(warehouse)

    def collect_plan_metrics(totals_df):
        leaves = totals_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        node_names = [leaves.apply(n).nodeName() for n in range(leaves.size())]
        return node_names.count("InMemoryRelation"), measure_shuffle_bytes(totals_df)

    monkeypatch.setattr(publish, "materialize", collect_plan_metrics)
    cached_scan_count, shuffle_bytes = publish.compute_control_totals(warehouse)
    assert cached_scan_count == 6
    assert shuffle_bytes < 400 * link_df.count()
    assert not shuffling.catalog.isCached(
        f"{publish.get_mart_database(warehouse)}.fact_transaction_view"
    )
