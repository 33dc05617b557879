"""Customer segmentation on recency, frequency and spend (RFM)."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from starvault.analytics.customers import compute_customer_activity
from starvault.operators.clustering import Centroid, fit_centroids, nearest_centroid
from starvault.sources.warehouse import Snapshot, Warehouse, create_sandbox
from starvault.vault.current import get_dated_sales

NUM_SEGMENTS = 5

_FEATURES = (
    "log1p(recency_days)",
    "log1p(frequency)",
    "log1p(double(greatest(spend, 0)))",
)
_MODEL_KEY = "model:customer_segments"


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the RFM features and the segment centroids in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[Centroid]

    @classmethod
    def fit(
        cls, activity_df: DataFrame, num_segments: int = NUM_SEGMENTS
    ) -> "Segmentation":
        """Standardise the log-transformed features and cluster them with k-means."""
        means_sql = ", ".join(f"coalesce(avg({x}), 0)" for x in _FEATURES)
        stddevs_sql = ", ".join(
            f"IF(min({x}) < max({x}), stddev_pop({x}), 0)" for x in _FEATURES
        )
        stats = activity_df.selectExpr(
            f"array({means_sql})", f"array({stddevs_sql})"
        ).first()
        return cls(
            *stats,
            fit_centroids(activity_df, _standardise_features(*stats), num_segments),
        )

    def assign(self, activity_df: DataFrame) -> DataFrame:
        """Assign each customer to the nearest ``segment``, including customers unseen in training."""
        return (
            activity_df.withColumn(
                "point", _standardise_features(self.means, self.deviations)
            )
            .withColumn("segment", nearest_centroid("point", self.centres))
            .drop("point")
        )

    def save(self, warehouse: Warehouse) -> None:
        with warehouse.transaction() as txn:
            txn.properties[_MODEL_KEY] = asdict(self)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "Segmentation":
        return cls(**snapshot.properties[_MODEL_KEY])


def _standardise_features(means: list[float], stddevs: list[float]) -> Column:
    standardised = (
        f"({feature} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for feature, mean, stddev in zip(_FEATURES, means, stddevs)
    )
    return expr(f"array({', '.join(standardised)})")


def segment_customers(warehouse: Warehouse) -> DataFrame:
    """Fit and save the segmentation model, and return every customer with their segment."""
    activity_df = compute_customer_activity(get_dated_sales(warehouse.snapshot()))
    Segmentation.fit(activity_df).save(warehouse)
    return Segmentation.load(warehouse.snapshot()).assign(activity_df)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments, numbered from most to least recently active."""
    return segment_customers(create_sandbox(spark, data_dir))
