"""Segment patients by hospital utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, log1p

from wardlens.plans.patients import ACTIVITY_COUNTS, patient_activity
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Source


def patient_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each patient's activity counts and segment, numbered from 0 in order of increasing utilization.

    Segments are k-means clusters of ln(1 + count). Many patients share the same five counts, so the model
    is fitted on the distinct combinations, each weighted by its number of patients.
    """
    count_cols = list(ACTIVITY_COUNTS)
    patients_df = materialize(
        patient_activity(spark, source).select("patient_id", *count_cols)
    )
    if patients_df.isEmpty():
        return patients_df.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*map(log1p, count_cols))).alias("features")
    train_df = patients_df.groupBy(*count_cols).count().select(feature_vector, "count")
    # The default solver fails if there are fewer distinct points than segments.
    model = KMeans(
        k=segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3, solver="row"
    ).fit(train_df)

    utilization = [float(centroid.sum()) for centroid in model.clusterCenters()]
    clusters_by_utilization = sorted(
        range(len(utilization)), key=utilization.__getitem__
    )
    segment = (
        array_position(lit(clusters_by_utilization), col("prediction")) - 1
    ).cast("int")
    return model.transform(patients_df.select("*", feature_vector)).select(
        "patient_id", *count_cols, segment.alias("segment")
    )
