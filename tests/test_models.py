"""Test the ML models against NumPy reference fits, synthetic patterns and held-out purchases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starvault.analytics.duckdb_sql import CUSTOMER_ACTIVITY
from starvault.models import (
    anomalies,
    costs,
    forecast,
    recommendations,
    returning,
    segments,
)
from starvault.models.duckdb_sql import COST_ESTIMATES
from starvault.sources.warehouse import Warehouse, create_sandbox
from starvault.vault.duckdb_sql import CURRENT_SALES, DATED_SALES
from tests.compare import assert_results_equal, run_sql, sorted_rows
from tests.plain_vault import build_reference_vault
from tests.rows import make_sale, create_df_from_tuples, write_tables

PURCHASES_SCHEMA = "hk_customer string, hk_product string, first_day date"
TRAINING_SCHEMA = "recency_days int, frequency bigint, returned boolean"


def query_dated_sales(data_dir: str, columns: str) -> list[tuple]:
    return sorted_rows(run_sql(f"SELECT {columns} FROM ({DATED_SALES})", data_dir))


def test_cost_estimates_match_reference_sql(spark, data_dir):
    assert_results_equal(
        costs.missing_cost_estimates(spark, data_dir), run_sql(COST_ESTIMATES, data_dir)
    )


def test_forecast_matches_least_squares_fit_of_daily_revenue(spark, data_dir):
    revenue = defaultdict(Counter)
    for store, day, amount in query_dated_sales(
        data_dir, "hk_store, sale_day, total_amount"
    ):
        revenue[store][day.toordinal()] += amount or 0
    latest_day = max((max(days) for days in revenue.values()), default=0)

    def design_matrix(days):
        return np.column_stack(
            [(days - latest_day) / 1000, *(days % 7 == weekday for weekday in range(7))]
        )

    expected, scale = {}, {}
    for store, daily_revenue in revenue.items():
        past, future = np.arange(min(daily_revenue), latest_day + 1), np.arange(
            latest_day + 1, latest_day + 15
        )
        if len(past) >= 28:
            series = np.array([float(daily_revenue[day]) for day in past])
            predicted = (
                design_matrix(future) @ np.linalg.lstsq(design_matrix(past), series)[0]
            )
            scale[store] = np.abs(series).mean()
            expected.update(
                {
                    (store, day): (value, len(past))
                    for day, value in zip(future, predicted)
                }
            )

    rows = sorted_rows(forecast.store_revenue_forecast(spark, data_dir))
    assert len(rows) == len(expected)
    for store, day, value, history_days in rows:
        expected_row = expected[store, day.toordinal()]
        assert (value, history_days) == pytest.approx(
            expected_row, rel=1e-7, abs=1e-7 * scale[store]
        )


def test_backtest_error_is_zero_for_stable_seasonality_and_reflects_level_shift(spark):
    def revenue(store: str, day: int) -> Decimal:
        return Decimal(
            10 * (day % 7) + day + (500 if store == "break" and day >= 56 else 0)
        )

    store_days = [(store, day) for store in ("steady", "break") for day in range(70)]
    rows = [
        (store, date(2025, 1, 1) + timedelta(day), revenue(store, day))
        for store, day in store_days
    ]
    rows += [
        ("steady", date(2025, 1, 5), None),
        ("too young", date(2025, 2, 20), Decimal(5)),
    ]
    sales = create_df_from_tuples(
        spark, "hk_store string, sale_day date, total_amount decimal(18,2)", rows
    )
    errors = {row.hk_store: row for row in forecast.backtest(sales).collect()}
    assert {
        store: row.forecast_error for store, row in errors.items()
    } == pytest.approx({"steady": 0, "break": 500}, abs=1e-6)
    mean = sum(revenue("steady", day) for day in range(56)) / 56
    flat_error = sum(abs(revenue("steady", day) - mean) for day in range(56, 70)) / 14
    assert errors["steady"].flat_error == pytest.approx(float(flat_error))


def test_backtest_scores_last_two_weeks_despite_sales_gap(spark):
    amounts = [(day, 100) for day in range(50)] + [(day, 500) for day in range(56, 70)]
    rows = [
        ("store", date(2025, 1, 1) + timedelta(days=day), Decimal(amount))
        for day, amount in amounts
    ]
    sales = create_df_from_tuples(
        spark, "hk_store string, sale_day date, total_amount decimal(18,2)", rows
    )
    errors = forecast.backtest(sales).first()
    assert (errors.mean_revenue, errors.flat_error) == pytest.approx(
        (500, 500 - 5000 / 56)
    )


def fit_reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return the intercept and weights."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    ridge = np.diag([0, 1, 1]) * 2 * returning.PENALTY
    weights = np.zeros(3)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(
            labels
        ) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def test_return_probabilities_match_reference_logistic_regression(spark, filled_dir):
    visits = defaultdict(set)
    for customer, day in query_dated_sales(filled_dir, "hk_customer, sale_day"):
        visits[customer].add(day.toordinal())
    latest_day = max(map(max, visits.values()))

    def compute_features(days, as_of):
        observed_days = [day for day in days if day <= as_of]
        return as_of - max(observed_days), len(observed_days)

    train_visits = [days for days in visits.values() if min(days) <= latest_day - 90]
    labels = np.array([max(days) > latest_day - 90 for days in train_visits])
    intercept, *weights = fit_reference_logistic_regression(
        np.log1p([compute_features(days, latest_day - 90) for days in train_visits]),
        labels,
    )

    warehouse = create_sandbox(spark, filled_dir)
    scored = returning.predict_returns(warehouse)
    rows = sorted_rows(scored)
    assert [row[0] for row in rows] == sorted(visits)
    for customer, *features, probability in rows:
        assert tuple(features) == compute_features(visits[customer], latest_day)
        log_odds = intercept + np.log1p(features) @ weights
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-6)

    loaded_model = returning.ReturnModel.load(
        Warehouse(spark, warehouse.root).snapshot()
    )
    assert_results_equal(loaded_model.score(scored.drop("return_probability")), scored)


@pytest.mark.parametrize(
    "examples, probability",
    [
        ([], None),
        ([(3, 1, True), (9, 2, True)], 1),
        ([(3, 1, False)], 0),
        (
            [(3, 1, True), (3, 1, False), (3, 1, False), (3, 1, False)],
            pytest.approx(0.25),
        ),
    ],
)
def test_return_model_handles_degenerate_training_sets(spark, examples, probability):
    model = returning.ReturnModel.fit(
        create_df_from_tuples(spark, TRAINING_SCHEMA, examples)
    )
    assert (
        model.score(create_df_from_tuples(spark, TRAINING_SCHEMA, [(50, 5, None)]))
        .first()
        .return_probability
        == probability
    )


def squared_centroid_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def min_inertia(points: np.ndarray, num_clusters: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(30):
        labels = rng.integers(num_clusters, size=len(points))
        for _ in range(40):
            labels = squared_centroid_distances(points, labels).argmin(axis=1)
        inertias.append(squared_centroid_distances(points, labels).min(axis=1).sum())
    return min(inertias)


def test_segments_have_low_inertia_and_saved_model_reproduces_them(spark, filled_dir):
    warehouse = create_sandbox(spark, filled_dir)
    segmented = segments.segment_customers(warehouse)
    assert_results_equal(
        segmented.drop("segment"), run_sql(CUSTOMER_ACTIVITY, filled_dir)
    )

    rows = sorted_rows(segmented)
    log_rfm = np.log1p(
        [
            [recency, frequency, max(float(spend), 0)]
            for _, recency, frequency, spend, _ in rows
        ]
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == set(range(segments.NUM_SEGMENTS))
    distances = squared_centroid_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * min_inertia(
        points, segments.NUM_SEGMENTS
    )

    loaded_model = segments.Segmentation.load(
        Warehouse(spark, warehouse.root).snapshot()
    )
    assert_results_equal(loaded_model.assign(segmented.drop("segment")), segmented)


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    sales = [
        make_sale(transaction_id=f"T{n}", customer_id=f"C{n}", total_amount=f"{n % 2}")
        for n in range(6)
    ]
    segmented = segments.customer_segments(
        spark, write_tables(tmp_path, build_reference_vault(sales))
    )
    assert sorted_rows(segmented.select("spend", "segment").distinct()) == [
        (0, 0),
        (1, 1),
    ]


@pytest.mark.parametrize(
    "query",
    [
        segments.customer_segments,
        returning.customer_return_model,
        forecast.forecast_accuracy,
        recommendations.product_recommendations,
        anomalies.sale_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_recommends_top_unpurchased_products_in_customer_cluster(spark):
    rng = random.Random(0)
    baskets = {
        f"c{n}": rng.sample(range(14), rng.choice([1, 2, 3, 12, 14])) for n in range(30)
    }
    clusters = {customer: rng.randrange(3) for customer in baskets}
    purchases = [
        (customer, f"p{item:02}", None)
        for customer, items in baskets.items()
        for item in items
    ]
    assignments = create_df_from_tuples(
        spark, "hk_customer string, taste_group int", list(clusters.items())
    )
    offers = recommendations.recommend(
        create_df_from_tuples(spark, PURCHASES_SCHEMA, purchases), assignments, offers=4
    )

    global_counts = Counter(product for _, product, _ in purchases)
    expected = []
    for customer in baskets:
        cluster_counts = Counter(
            product
            for buyer, product, _ in purchases
            if clusters[buyer] == clusters[customer]
        )
        candidates = sorted(
            p for p in global_counts if (customer, p, None) not in purchases
        )
        candidates.sort(
            key=lambda product: -cluster_counts[product]
            - 100 * global_counts[product] / len(purchases)
        )
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(candidates[:4], start=1)
        ]
    assert sorted(
        sorted_rows(offers.select("hk_customer", "offer_rank", "hk_product"))
    ) == sorted(expected)


def test_recommendations_beat_best_sellers_on_held_out_purchases(spark):
    rng = random.Random(0)
    purchases = [
        (
            f"c{customer}",
            f"p{customer % 5}-{item}",
            date(2025, 1, 1) + timedelta(days=rng.randrange(240)),
        )
        for customer in range(400)
        for item in rng.sample(range(16), 8)
    ]
    accuracy = recommendations.compute_holdout_accuracy(
        create_df_from_tuples(spark, PURCHASES_SCHEMA, purchases)
    )
    recall = {row.method: row.recall for row in accuracy.collect()}
    assert recall["taste_groups"] > 0.75 and recall["best_sellers"] < 0.3


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_accuracy_covers_all_held_out_purchases_of_known_customers(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    holdout_sql = f"""
        WITH bought AS (
            SELECT hk_customer, max(min(sale_day)) OVER () - min(sale_day) AS age
            FROM ({CURRENT_SALES}) WHERE coalesce(total_amount, 0) >= 0 GROUP BY hk_customer, hk_product
        )
        SELECT * FROM bought
        WHERE age < 60 AND hk_customer IN (SELECT hk_customer FROM bought WHERE age >= 60)
    """
    rows = recommendations.recommendation_accuracy(spark, tables_dir).collect()
    assert [row.held_out_purchases for row in rows] == [
        run_sql(holdout_sql, tables_dir).num_rows
    ] * 2
    assert all(row.hits <= row.held_out_purchases for row in rows)


def test_recommendations_exclude_purchased_products_on_edge_case_data(spark, odd_dir):
    purchases_sql = f"SELECT hk_customer, hk_product FROM ({CURRENT_SALES}) WHERE coalesce(total_amount, 0) >= 0"
    purchases = set(sorted_rows(run_sql(purchases_sql, odd_dir)))
    offers = recommendations.product_recommendations(spark, odd_dir).select(
        "hk_customer", "hk_product"
    )
    offer_rows = sorted_rows(offers)
    assert (
        offer_rows
        and len(set(offer_rows)) == len(offer_rows)
        and not purchases.intersection(offer_rows)
    )


def test_flags_injected_anomalies_but_not_usual_store_discount(spark, tmp_path):
    rng = random.Random(0)

    def generate_sale(
        transaction_id, store=0, product=0, units=None, discount=0.0, margin=0.4
    ):
        units = units or rng.randrange(1, 4) * (30 if product == 1 else 1)
        total = 20 * units * (1 - discount - (0.3 if store == 1 else 0))
        cost = total * (1 - margin + rng.uniform(-0.03, 0.03))
        amounts = {
            "total_amount": f"{total:.2f}",
            "cost": f"{cost:.2f}",
            "profit": f"{total - cost:.2f}",
        }
        ids = {
            "transaction_id": transaction_id,
            "store_id": f"S{store}",
            "product_id": f"P{product}",
        }
        return make_sale(**ids, quantity=f"{units}", **amounts)

    sales = [generate_sale(f"T{n}", store=n % 5, product=n % 3) for n in range(450)]
    sales += [
        generate_sale("bulk", units=60),
        generate_sale("giveaway", discount=0.8),
        generate_sale("loss", margin=-0.5),
    ]
    scores = anomalies.sale_anomaly_scores(
        spark, write_tables(tmp_path, build_reference_vault(sales))
    )
    assert scores.count() == len(sales)
    assert dict(
        scores.filter("needs_review").select("transaction_id", "reason").collect()
    ) == {
        "bulk": "high_quantity",
        "giveaway": "high_discount",
        "loss": "low_margin",
    }


def test_every_edge_case_sale_has_finite_anomaly_score(spark, odd_dir):
    scores = [
        row.anomaly_score
        for row in anomalies.sale_anomaly_scores(spark, odd_dir).collect()
    ]
    assert len(scores) == run_sql(CURRENT_SALES, odd_dir).num_rows
    assert np.isfinite(scores).all()
