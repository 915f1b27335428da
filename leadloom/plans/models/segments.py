"""Behavioural segmentation of all identified visitors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    log1p,
    stddev_pop,
)

from leadloom.operators.sessions import has_campaign, has_user
from leadloom.schemas import GA4, USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize, scratch_folder

_FEATURE_COLUMNS = ("feed_rows", "active_days", "tagged_share", "ga4_share")


def visitor_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, attempts: int = 2
) -> DataFrame:
    """Cluster visitors with k-means on row count, active days, campaign exposure and GA4 share.

    Selects the lowest-cost model from ``attempts`` runs. Segments are numbered least to most active.
    """
    visitors = materialize(
        _aggregate_user_features(Warehouse(spark, data_dir).sessions())
    )
    if visitors.isEmpty():
        return visitors.withColumn("segment", lit(0))

    feature_vector = _standardize_features(visitors).alias("features")
    with scratch_folder(spark) as scratch:
        # Most visitors share their feature values, so aggregate duplicates into weighted rows.
        training = visitors.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("weight"))
        training = materialize(training, scratch).select(feature_vector, "weight")
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(k=segments, weightCol="weight", solver="row")
        models = [kmeans.setSeed(seed).fit(training) for seed in range(attempts)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(visitors.select("*", feature_vector))
    return predictions.select(
        USER_ID_COLUMN,
        *_FEATURE_COLUMNS,
        get(segment_ids, "prediction").alias("segment"),
    )


def _aggregate_user_features(sessions: DataFrame) -> DataFrame:
    return (
        sessions.filter(has_user())
        .groupBy(USER_ID_COLUMN)
        .agg(
            count("*").alias("feed_rows"),
            count_distinct("day").alias("active_days"),
            (count_if(has_campaign()) / count("*")).alias("tagged_share"),
            (count_if(col("source_system") == GA4) / count("*")).alias("ga4_share"),
        )
    )


def _standardize_features(visitors: DataFrame) -> Column:
    """Return a vector of feature z-scores, log-scaling counts first. Constant features become 0."""
    features = [
        log1p("feed_rows"),
        log1p("active_days"),
        col("tagged_share"),
        col("ga4_share"),
    ]
    stats = visitors.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return array_to_vector(array(*scaled))
