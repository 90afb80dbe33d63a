"""Cluster jobs into profiles by core count, memory and duration, as a basis for cloud queues."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    log2,
    zeroifnull,
)

from clustercost.sources.editions import new_edition
from clustercost.sources.scratch import materialize, write_and_read_back

# Maps each centroid coordinate to its source job column. Coordinates are on a log2 scale.
CENTROID_FEATURES = {
    "centre_cores": "num_cores",
    "centre_mem": "mem_gb",
    "centre_secs": "walltime_secs",
}
GRID_STEPS_PER_DOUBLING = 4


def learn_job_profiles(
    jobs: DataFrame, model_dir: str, num_profiles: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each job to its nearest profile and save the profiles' centroids and job counts.

    Only jobs with positive cores, memory and duration are included. K-means runs on the weighted
    cells of a fine grid, so the cost per iteration doesn't grow with the number of jobs. The saved
    centroids are the exact means of their assigned jobs.
    """
    valid_jobs = jobs.filter(
        " AND ".join(f"{name} > 0" for name in CENTROID_FEATURES.values())
    )
    points = valid_jobs.select(
        "id", *(log2(name).alias(name) for name in CENTROID_FEATURES.values())
    )
    means = (
        avg(name).alias(centroid_col)
        for centroid_col, name in CENTROID_FEATURES.items()
    )
    agg_exprs = (*means, count("*").alias("jobs"))
    grid_cols = (
        floor(col(name) * GRID_STEPS_PER_DOUBLING).alias(name)
        for name in CENTROID_FEATURES.values()
    )
    cells = materialize(
        points.groupBy(*grid_cols).agg(*agg_exprs).orderBy(*CENTROID_FEATURES.values()),
        "profile-grid",
    )
    assigned = points.withColumn(
        "profile_no", _nearest_centroid(_fit_centroids(cells, num_profiles, seed))
    )
    centroids = assigned.groupBy("profile_no").agg(*agg_exprs)
    with new_edition(jobs.sparkSession, model_dir) as version_path:
        stored_centroids = write_and_read_back(centroids, version_path)
    return assigned.join(broadcast(stored_centroids), "profile_no").select(
        "id", "profile_no", *CENTROID_FEATURES
    )


def _fit_centroids(cells: DataFrame, num_profiles: int, seed: int) -> list[list[float]]:
    first_cells = cells.select(*CENTROID_FEATURES).take(num_profiles + 1)
    if len(first_cells) <= num_profiles:
        return sorted(map(list, first_cells)) or [[0.0] * len(CENTROID_FEATURES)]
    weighted_points = cells.select(
        array_to_vector(array(*CENTROID_FEATURES)).alias("features"), "jobs"
    )
    model = KMeans(
        k=num_profiles, weightCol="jobs", maxIter=100, tol=0.01, seed=seed
    ).fit(weighted_points)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(CENTROID_FEATURES.values(), centroid)
        )

    distances = expr(f"array({', '.join(map(squared_distance_sql, centroids))})")
    return zeroifnull((array_position(distances, array_min(distances)) - 1).cast("int"))
