"""Cluster municipalities into peer groups with a similar industry mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from recorte.frames import create_empty_df, create_local_df
from recorte.labour.industry import jobs_by_division
from recorte.workspace import broadcast_if_small, run_concurrently, materialize

NUM_DIVISIONS = 100
MIN_JOBS = 20
NUM_INITIALIZATIONS = 3


def cluster_municipalities(links: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return the `cluster` and centroid `distance` of each municipality with at least `MIN_JOBS` jobs.

    A municipality's profile is each division's share of its year-end jobs across all years. Profiles are clustered with
    k-means, keeping the best of several initializations. Identical profiles share a cluster, and no cluster is empty
    unless there are fewer distinct profiles than clusters. Clusters are numbered from 1 in order of their smallest
    municipality code.
    """
    profiles = materialize(_build_industry_profiles(links))
    # Deduplicate profiles into weighted points, sorted so that their order is independent of input partitioning.
    points = profiles.groupBy("profile").agg(
        count("*").alias("weight"), F.min("id_municipio").alias("first")
    )
    points = materialize(points.orderBy("first"))
    target_k = min(num_clusters, points.count())
    if target_k == 0:
        return create_empty_df(
            links.sparkSession,
            "id_municipio string, jobs long, cluster int, distance double",
        )

    assignments, actual_k = _with_centroid_distance(_k_means(points, target_k))
    while actual_k < target_k:
        outlier = assignments.agg(max_by("first", struct("distance", "first"))).first()[
            0
        ]
        reassigned = assignments.withColumn(
            "group", when(col("first") == outlier, 0).otherwise(col("cluster"))
        )
        assignments, actual_k = _with_centroid_distance(reassigned)
    return profiles.join(assignments, "profile").select(
        "id_municipio", "jobs", "cluster", "distance"
    )


def _build_industry_profiles(links: DataFrame) -> DataFrame:
    by_division = map_from_entries(
        collect_list(struct(col("division").cast("int"), "jobs"))
    )

    def job_share(division: Column) -> Column:
        return coalesce(col("by_division")[division] / col("jobs"), lit(0.0))

    return (
        jobs_by_division(links, "id_municipio")
        .groupBy("id_municipio")
        .agg(F.sum("jobs").alias("jobs"), by_division.alias("by_division"))
        .filter(col("jobs") >= MIN_JOBS)
        .select(
            "id_municipio",
            "jobs",
            transform(sequence(lit(0), lit(NUM_DIVISIONS - 1)), job_share).alias(
                "profile"
            ),
        )
    )


def _k_means(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add each point's k-means label as `group`. There may be fewer than `num_clusters` distinct labels."""
    if num_clusters == 1:
        return points.withColumn("group", lit(0))
    vectors = points.withColumn("features", array_to_vector("profile"))
    make_estimator = partial(
        KMeans, k=num_clusters, maxIter=100, weightCol="weight", predictionCol="group"
    )
    fit_tasks = [
        partial(make_estimator(seed=seed).fit, vectors)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(points.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def _with_centroid_distance(points: DataFrame) -> tuple[DataFrame, int]:
    """Return the points with their `cluster` number and centroid `distance`, and the number of clusters."""
    coordinates = (
        points.select(
            "group", "weight", "first", posexplode("profile").alias("division", "share")
        )
        .groupBy("group", "division")
        .agg(
            (F.sum(col("weight") * col("share")) / F.sum("weight")).alias("mean"),
            F.min("first").alias("first"),
        )
    )
    centroid = sort_array(collect_list(struct("division", "mean")))["mean"]
    groups = sorted(
        coordinates.groupBy("first", "group").agg(centroid.alias("mean")).collect()
    )
    centroids = create_local_df(
        points.sparkSession,
        "group int, cluster int, mean array<double>",
        group=[row.group for row in groups],
        cluster=range(1, len(groups) + 1),
        mean=[row.mean for row in groups],
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    joined = points.select("profile", "weight", "first", "group").join(
        broadcast_if_small(centroids, len(groups)), "group"
    )
    return joined.withColumn(
        "distance", sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    ), len(groups)
