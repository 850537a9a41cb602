"""Cluster patients by the problems they report."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.problem_sets import map_problems
from caregauge.questionnaire import PROBLEMS
from caregauge.sources.storage import materialize


def problem_profile_clusters(
    visits: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster patients with k-means on the fraction of their ``problem_visits`` that report each problem.

    ``distance`` is the Euclidean distance from a patient to their cluster's centroid.
    """
    patients = visits.groupBy("patient_id").agg(
        F.expr("count(*) AS problem_visits"),
        map_problems("avg({ticked})").alias("shares"),
    )
    patients = materialize(patients, "profiles")
    if patients.isEmpty():
        assignments = patients.withColumn("cluster_id", F.lit(0))
    else:
        vectors = patients.withColumn("features", array_to_vector("shares"))
        # Unlike the block solver, the row solver handles fewer distinct vectors than clusters.
        kmeans = KMeans(
            predictionCol="cluster_id",
            k=num_clusters,
            seed=seed,
            tol=0.01,
            solver="row",
        )
        assignments = kmeans.fit(vectors).transform(vectors)

    # The model's centroids lag its assignments by one iteration, so recompute them (one row per cluster).
    means_sql = ", ".join(f"avg(shares[{problem.position}])" for problem in PROBLEMS)
    centroids = assignments.groupBy("cluster_id").agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    squared_diffs = "zip_with(shares, centre, (share, middle) -> (share - middle) * (share - middle))"
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "patient_id",
        "problem_visits",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )
