"""Predict each customer's probability of a repeat purchase."""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from starvault.sources.scratch import materialize
from starvault.sources.warehouse import Snapshot, Warehouse, create_sandbox
from starvault.vault.current import get_dated_sales

HORIZON_DAYS = 90
# L2 regularization strength: the objective is mean log loss plus this factor times the sum of squared weights.
PENALTY = 0.005

_FEATURES = ("recency_days", "frequency")
_MODEL_KEY = "model:customer_return"


@dataclass(frozen=True)
class ReturnModel:
    """A logistic regression on ln(1 + recency_days) and ln(1 + frequency).

    If the training data has a single class, ``weights`` is None and ``constant`` holds that
    label. If the training data is empty, ``constant`` is None as well.
    """

    weights: list[float] | None = None
    intercept: float = 0.0
    constant: float | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> "ReturnModel":
        """Fit on customers with ``recency_days``, ``frequency`` and a boolean ``returned`` label."""
        # Both features are day counts, so any number of customers aggregates to a small weighted dataset.
        weighted_examples = materialize(
            examples.groupBy(*_FEATURES, expr("double(returned) AS label")).agg(
                expr("double(count(*)) AS weight")
            )
        )
        variation_checks = [
            f"min({name}) < max({name}) AS {name}" for name in ("label", *_FEATURES)
        ]
        summary = weighted_examples.selectExpr(
            "min(label) AS any_label", *variation_checks
        ).first()
        if not summary["label"]:
            return cls(constant=summary["any_label"])

        # A constant feature's optimal weight is 0, so zero it out to keep the solver stable.
        features = ", ".join(
            f"log1p({name})" if summary[name] else "0D" for name in _FEATURES
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=2 * PENALTY,
            standardization=False,
            tol=1e-12,
            maxIter=200,
        )
        model = estimator.fit(
            weighted_examples.withColumn(
                "features", array_to_vector(expr(f"array({features})"))
            )
        )
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``return_probability`` to customers with ``recency_days`` and ``frequency`` columns."""
        if self.weights is None:
            return customers.withColumn(
                "return_probability", lit(self.constant).cast("double")
            )
        terms = (
            f"{weight!r}D * log1p({name})"
            for weight, name in zip(self.weights, _FEATURES)
        )
        inverse_odds = f"exp(-({self.intercept!r}D + {' + '.join(terms)}))"
        return customers.withColumn(
            "return_probability", expr(f"1 / (1 + {inverse_odds})")
        )

    def save(self, warehouse: Warehouse) -> None:
        with warehouse.transaction() as txn:
            txn.properties[_MODEL_KEY] = asdict(self)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "ReturnModel":
        return cls(**snapshot.properties[_MODEL_KEY])


def customers_as_of(visits: DataFrame, days_ago: int) -> DataFrame:
    """Compute point-in-time features for customers seen by the cutoff, ``days_ago`` days before the
    latest date in ``visits``. The ``returned`` label marks those who bought again after the cutoff.
    """
    latest_date = visits.agg(F.max("sale_day")).scalar()
    return (
        visits.withColumn("age", datediff(latest_date, "sale_day") - days_ago)
        .groupBy("hk_customer")
        .agg(
            expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            expr("count_if(age >= 0) AS frequency"),
            expr("bool_or(age < 0) AS returned"),
        )
        .filter("frequency > 0")
    )


def predict_returns(
    warehouse: Warehouse, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit on repeat purchases in the last ``horizon_days``, save the model and score all customers."""
    visits = materialize(
        get_dated_sales(warehouse.snapshot())
        .select("hk_customer", "sale_day")
        .distinct()
    )
    ReturnModel.fit(customers_as_of(visits, horizon_days)).save(warehouse)
    return ReturnModel.load(warehouse.snapshot()).score(
        customers_as_of(visits, 0).drop("returned")
    )


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days."""
    return predict_returns(create_sandbox(spark, data_dir))
