"""Registry of the reports, jobs, streams and tables that the CLI can run or query by name."""

from starvault import schemas
from starvault.analytics import (
    baskets,
    customers,
    pricing,
    products,
    returns,
    sketches,
    stores,
)
from starvault.history import customers as customer_history
from starvault.history import products as product_history
from starvault.history import transactions as transaction_history
from starvault.marts import customer_spend
from starvault.marts import queries as marts
from starvault.models import (
    anomalies,
    costs,
    forecast,
    recommendations,
    returning,
    segments,
)
from starvault.plans import adoption, replay, rollback, vault_runs
from starvault.quality import (
    batches,
    completeness,
    hashes,
    heavy_keys,
    identity,
    integrity,
    reconciliation,
)
from starvault.staging import export, load, measures
from starvault.streaming import loads, spend, store_days
from starvault.vault import current


def _index_by_name(*functions):
    return {function.__name__: function for function in functions}


# Functions that take (spark, location) and return a DataFrame without modifying the tables at location.
REPORTS = _index_by_name(
    marts.dim_customer,
    marts.dim_store,
    marts.dim_product,
    marts.fact_transaction,
    marts.fact_customer,
    marts.fact_customer_chrono,
    marts.fact_customer_store,
    marts.fact_product_cost_profit,
    marts.track_store_customer,
    marts.fact_customer_behavior,
    load.stage_file_verdicts,
    measures.type_sale_measures,
    vault_runs.vault_incremental_load,
    vault_runs.vault_load_restart,
    vault_runs.vault_rerun_last_batch,
    replay.quarantine_replay,
    batches.staging_column_profile,
    batches.sale_amount_checks,
    batches.batch_version_conflicts,
    batches.hash_key_collisions,
    heavy_keys.approx_heavy_keys,
    reconciliation.batch_transaction_diff,
    reconciliation.stale_link_parents,
    reconciliation.stage_vault_reconciliation,
    integrity.vault_integrity_audit,
    hashes.vault_hash_mismatches,
    completeness.vanished_sales,
    completeness.sale_reporting_lag,
    identity.renamed_entities,
    identity.customer_current_record,
    identity.customer_identity_clusters,
    product_history.product_price_history,
    product_history.sale_list_price_at_load,
    customer_history.customer_contact_changes,
    transaction_history.transaction_amendments,
    transaction_history.revenue_restatements,
    products.profit_rollup,
    products.top_products_per_store,
    products.product_abc_classes,
    pricing.price_change_impact,
    returns.matched_returns,
    stores.store_monthly_growth,
    stores.store_rolling_customers,
    stores.store_new_returning_customers,
    customers.customer_rfm_scores,
    customers.customer_cohort_retention,
    baskets.product_pair_affinity,
    baskets.frequent_product_sets,
    sketches.approx_store_customers,
    sketches.approx_amount_quantiles,
    segments.customer_segments,
    returning.customer_return_model,
    forecast.store_revenue_forecast,
    forecast.forecast_accuracy,
    costs.missing_cost_estimates,
    recommendations.product_recommendations,
    recommendations.recommendation_accuracy,
    anomalies.sale_anomaly_scores,
)

# Functions that take a warehouse and write their results to it.
JOBS = _index_by_name(
    current.store_sale_bridge,
    customer_spend.refresh_customer_spend,
    marts.report_misdated_sales,
    export.export_staging,
    customer_history.store_point_in_time,
    product_history.compact_satellite,
    sketches.store_customer_sketches,
    segments.segment_customers,
    returning.predict_returns,
    anomalies.review_sales,
)

STREAMS = {
    job.name: job
    for job in (
        loads.STAGE_CSV,
        loads.STAGE_FILES,
        loads.VAULT_LOAD,
        loads.TRANSACTION_FEED,
        store_days.STORE_DAYS,
        spend.CUSTOMER_SPEND,
    )
}

TABLES = (
    schemas.STAGED_SALES,
    schemas.KEYED_SALES,
    *schemas.VAULT_TABLES,
    current.SALE_BRIDGE,
    schemas.REJECTED_LINES,
    schemas.UNREADABLE_AMOUNTS,
    schemas.UNREADABLE_DATES,
    schemas.LATE_ROWS,
    schemas.RECEIVED_KEYS,
    replay.REPLAYED_LINES,
    replay.REPLAYED_ROWS,
    replay.UNUSED_CORRECTIONS,
    rollback.ROLLBACK_LOG,
    adoption.FAULTY_KEYS,
    load.REJECTED_FILES,
    marts.MISDATED_SALES,
    customer_spend.CUSTOMER_SPEND,
    customer_spend.CUSTOMER_SPEND_CHANGES,
    customer_history.CUSTOMER_POINT_IN_TIME,
    sketches.CUSTOMER_SKETCHES,
    anomalies.PRODUCT_BASELINES,
    anomalies.STORE_OFFSETS,
    loads.NEW_TRANSACTIONS,
    *store_days.STORE_DAYS.outputs,
    *spend.CUSTOMER_SPEND.outputs,
)
