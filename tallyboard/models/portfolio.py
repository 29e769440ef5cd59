"""Cluster similar projects for portfolio reviews."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from tallyboard.models.features import assemble_features
from tallyboard.sources.scratch import materialize
from tallyboard.sources.tables import Location, read_table
from tallyboard.workitem import is_done

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def group_projects(items_df: DataFrame, clusters: int) -> DataFrame:
    """Return each project's item count, completion rate, overdue rate and ``cluster_no``.

    Runs k-means on the log item count and the two rates, each standardized to unit variance.
    """
    item_count = count("*")
    projects_df = items_df.groupBy("projectid").agg(
        item_count.alias("item_count"),
        (count_if(is_done()) / item_count).alias("done_share"),
        (count_if("overdue") / item_count).alias("overdue_share"),
    )
    projects_df = materialize(projects_df, "projects")
    features = [log("item_count"), col("done_share"), col("overdue_share")]
    stats_df = projects_df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats_df.first())
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return projects_df.withColumn("cluster_no", lit(0))
    features_df = assemble_features(projects_df, scaled_features)
    k_means = KMeans(k=clusters, seed=1, tol=0.01, predictionCol="cluster_no")
    return k_means.fit(features_df).transform(features_df).drop("features")


def cluster_projects(
    spark: SparkSession, location: Location, clusters: int = 4
) -> DataFrame:
    """Cluster projects by size, completion rate and overdue rate."""
    return group_projects(read_table(spark, location, "workitem"), clusters)
