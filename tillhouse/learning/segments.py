"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.reports.customers import buyers
from tillhouse.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "spend")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each buyer to one of `num_segments` segments, numbered from 1 by ascending centroid spend.

    Features are log-transformed and standardized so that neither differences in scale nor a few
    outliers dominate the clustering.
    """
    buyer_summary = materialize(buyers(orders))
    (max_order_date,) = buyer_summary.agg(F.max("last_order_date")).first()
    recency = datediff(lit(max_order_date).cast("date"), "last_order_date")
    customers = buyer_summary.withColumn("recency_days", recency).select(
        "customer_id", *RFM_COLUMNS
    )
    if max_order_date is None:
        return customers.withColumn("segment", lit(1))

    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    stats = customers.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    # Only the row solver handles having fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3, solver="row").fit(
        features_df
    )
    centroid_spends = [
        centroid[RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
