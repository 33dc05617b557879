"""Detect anomalous sales using robust z-scores against product and store baselines.

Baselines use the median and interquartile range, so outliers do not distort them. Estimates for
products with few sales are shrunk toward their category, and those for small categories toward
the global baseline. A per-store offset then adjusts for each store's typical residual.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.functions.values import parse_quantity
from starvault.operators.joins import lookup_join
from starvault.schemas import Table
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, Transaction, Warehouse, create_sandbox
from starvault.vault.current import get_current_products, get_current_sales

REVIEW_THRESHOLD = 3.5


@dataclass(frozen=True)
class _Signal:
    """A sale metric checked for anomalies. ``min_spread`` floors its spread so small deviations score low."""

    name: str
    value: str
    min_spread: float


_SIGNALS = (
    _Signal("quantity", "ln(abs(double(quantity)))", 0.5),
    _Signal("discount", "discount", 0.1),
    _Signal("margin", "margin", 0.08),
)

# Prior strength: at this many sales, a group's own statistics and its parent's have equal weight.
_PRIOR_SALES = 10
# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
_QUANTILE_ACCURACY = 200

PRODUCT_BASELINES = Table(
    "model",
    "product_sale_norms",
    (
        "hk_product string",
        *(
            f"{signal.name}_{stat} double"
            for signal in _SIGNALS
            for stat in ("usual", "spread")
        ),
    ),
)
STORE_OFFSETS = Table(
    "model",
    "store_sale_shifts",
    ("hk_store string", *(f"{signal.name}_shift double" for signal in _SIGNALS)),
)


def compute_sale_signals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each sale's ``quantity``, ``discount`` off list price and ``margin``, or null if unknown.

    Sales without a list price fall back to the product's current price.
    """
    enriched = lookup_join(sales, products, ["hk_product"]).withColumn(
        "quantity", parse_quantity("quantity")
    )
    list_total = "double(coalesce(price, current_price)) * quantity"
    return enriched.selectExpr(
        "transaction_id",
        "hk_transaction",
        "hk_product",
        "hk_store",
        "category",
        "quantity",
        f"1 - try_divide(double(total_amount), {list_total}) AS discount",
        "try_divide(double(coalesce(total_amount - cost, profit)), double(total_amount)) AS margin",
    )


def fit_baselines(txn: Transaction, signals: DataFrame) -> None:
    """Fit and write the product baselines and each store's offset from them."""
    txn.replace(PRODUCT_BASELINES, _compute_product_baselines(signals))
    with_baselines = lookup_join(signals, txn.read(PRODUCT_BASELINES), ["hk_product"])
    txn.replace(
        STORE_OFFSETS,
        with_baselines.groupBy("hk_store").agg(*map(_store_offset, _SIGNALS)),
    )


def score_sales(
    model: Snapshot, signals: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Add a signed robust z-score for each signal to every sale.

    ``anomaly_score`` is the largest of the three absolute scores. Sales at or above ``threshold`` are
    flagged ``needs_review``, and ``reason`` gives the direction and signal, e.g. ``high_discount``.
    """
    with_baselines = lookup_join(signals, model.read(PRODUCT_BASELINES), ["hk_product"])
    z_scores = (
        f"({signal.value} - {signal.name}_usual - nvl({signal.name}_shift, 0))"
        f" / {signal.name}_spread AS {signal.name}_score"
        for signal in _SIGNALS
    )
    score_structs = ", ".join(
        f"struct(nvl(abs({signal.name}_score), 0) AS size,"
        f" IF({signal.name}_score > 0, 'high_{signal.name}', 'low_{signal.name}') AS reason)"
        for signal in _SIGNALS
    )
    return (
        lookup_join(with_baselines, model.read(STORE_OFFSETS), ["hk_store"])
        .selectExpr(*signals.columns, *z_scores)
        .selectExpr("*", f"greatest({score_structs}) AS worst")
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.size AS anomaly_score",
            f"worst.size >= {threshold} AS needs_review",
            f"IF(worst.size >= {threshold}, worst.reason, NULL) AS reason",
        )
    )


def _compute_product_baselines(signals: DataFrame) -> DataFrame:
    rollup_stats = materialize(
        signals.rollup("category", "hk_product").agg(
            expr("bit_count(grouping_id()) AS height"),
            expr(f"struct({', '.join(map(_signal_stats_sql, _SIGNALS))}) AS profile"),
        )
    )
    product_stats = rollup_stats.filter("height = 0").selectExpr(
        "hk_product", "category", "profile AS own"
    )
    category_stats = rollup_stats.filter("height = 1").selectExpr(
        "category", "profile AS peers"
    )
    global_stats = rollup_stats.filter("height = 2").select("profile")
    baseline_exprs = []
    for signal in _SIGNALS:
        spread = f"greatest({_shrinkage_estimate_sql(f'{signal.name}.spread')}, {signal.min_spread})"
        baseline_exprs += [
            f"{_shrinkage_estimate_sql(f'{signal.name}.usual')} AS {signal.name}_usual"
        ]
        baseline_exprs += [f"{spread} AS {signal.name}_spread"]
    return (
        lookup_join(product_stats, category_stats, ["category"])
        .withColumn("everything", global_stats.scalar())
        .selectExpr("hk_product", *baseline_exprs)
    )


def _signal_stats_sql(signal: _Signal) -> str:
    quartiles = f"approx_percentile({signal.value}, array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY})"
    spread = f"({quartiles}[2] - {quartiles}[0]) / {_STANDARD_NORMAL_IQR}"
    weight = _shrinkage_weight_sql(signal.value)
    return f"struct({quartiles}[1] AS usual, {spread} AS spread, {weight} AS trust) AS {signal.name}"


def _shrinkage_estimate_sql(stat_path: str) -> str:
    """Build SQL that shrinks a product's statistic toward the category and global estimates."""
    signal = stat_path.split(".")[0]
    estimate = f"everything.{stat_path}"
    for level in ("peers", "own"):
        weight = f"{level}.{signal}.trust"
        estimate = (
            f"({weight} * nvl({level}.{stat_path}, 0) + (1 - {weight}) * {estimate})"
        )
    return estimate


def _store_offset(signal: _Signal):
    residual = f"{signal.value} - {signal.name}_usual"
    median = f"approx_percentile({residual}, 0.5, {_QUANTILE_ACCURACY})"
    return expr(f"{_shrinkage_weight_sql(residual)} * {median} AS {signal.name}_shift")


def _shrinkage_weight_sql(value_expr: str) -> str:
    return f"count({value_expr}) / (count({value_expr}) + {_PRIOR_SALES})"


def review_sales(warehouse: Warehouse) -> DataFrame:
    """Fit and save baselines from the current sales, then score those same sales."""
    with warehouse.transaction() as txn:
        signals = materialize(
            compute_sale_signals(get_current_sales(txn), get_current_products(txn))
        )
        fit_baselines(txn, signals)
    return score_sales(warehouse.snapshot(), signals)


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale for an anomalous quantity, discount or margin, and flag outliers for review."""
    return review_sales(create_sandbox(spark, data_dir))
