"""Customer segmentation using k-means on recency, frequency and revenue."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.marts.customers import customer_activity
from orderlake.sources.scratch import materialize

MEASURES = ("recency_days", "order_count", "revenue")


def segment_customers(facts: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Return each customer's RFM measures and zero-based segment ID.

    The measures are long-tailed, so they are log-transformed and standardized before clustering.
    """
    activity = materialize(customer_activity(facts), "customer-activity")
    if activity.isEmpty():
        return activity.withColumn("segment", F.lit(0))
    log_measures = F.array(
        [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in MEASURES]
    )
    features = activity.withColumn("logarithms", array_to_vector(log_measures))
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    features = scaler.fit(features).transform(features)
    # The block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features).transform(features).select(*activity.columns, "segment")
