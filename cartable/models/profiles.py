"""Clustering of similar écoles for peer comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log, stddev_pop, struct

from cartable.functions.aggregates import varies
from cartable.operators.cleaning import deduplicate_by_key
from cartable.sources.scratch import materialise


def cluster_schools(
    records: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each école's latest record with a k-means `profile` based on social index, enrolment and class size.

    Enrolment and class size are log-transformed, and all three features are standardised to give them equal weight.
    """
    latest_df = materialise(
        deduplicate_by_key(
            records, ["uai"], ["annee", "ips_indice", "nombre_eleves", "class_size"]
        )
    )
    features = (F.col("ips_indice"), log("nombre_eleves"), log("class_size"))
    stats = latest_df.agg(
        *(struct(varies(col), avg(col), stddev_pop(col)) for col in features)
    ).first()
    scaled_features = [
        (col - mean) / std
        for col, (has_variance, mean, std) in zip(features, stats)
        if has_variance
    ]
    if not scaled_features:
        return latest_df.withColumn("profile", lit(0))
    features_df = latest_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="profile"
    ).fit(features_df)
    return model.transform(features_df).select(*latest_df.columns, "profile")
