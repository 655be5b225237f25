"""Climate types: k-means over each series' twelve monthly mean temperatures."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count_if,
    desc,
    floor,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    map_entries,
    sqrt,
    struct,
    transform,
    transform_keys,
    when,
    zip_with,
)

from tallymark.operators.ranking import add_running_totals
from tallymark.operators.readings import SERIES_KEYS
from tallymark.sources.scratch import snapshot

_MONTHS = 12
# Each iteration reduces the total squared error, so only rounding could cause this limit to be hit.
_MAX_ITERATIONS = 10_000
# Squared distances below this are floating-point noise from averaging identical profiles.
_EPSILON = 1e-18

# Centroids of the non-empty clusters, keyed by cluster id: at most k vectors of length twelve.
Centroids = dict[int, list[float]]


def compute_monthly_profiles(observations: DataFrame) -> DataFrame:
    """Compute the ``profile`` of monthly means across years for series with all twelve months."""
    month = col("month")
    means = (avg(when(month == i + 1, col("tavg"))) for i in range(_MONTHS))
    return (
        observations.withColumn("month", F.month("obs_date"))
        .groupBy(*SERIES_KEYS)
        .agg(array(*means).alias("profile"))
        .filter(forall("profile", isnotnull))
    )


def cluster(profiles: DataFrame, k: int = 6, tolerance: float = 0.02) -> DataFrame:
    """Assign each profile a ``cluster_id`` and compute its ``distance`` to the centroid.

    Lloyd's algorithm is initialized with ``k`` equal-sized buckets ordered by mean temperature,
    which Spark's k-means does not support. The result needs no random seed and is never worse than
    those buckets. At most a ``tolerance`` fraction of profiles end up closer to another centroid.
    Empty clusters are reseeded with the farthest profile, so all ``k`` are used if the data allows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    profile_snapshot = snapshot(profiles)
    max_reassigned = tolerance * profile_snapshot.count
    clustered_df, centroids = _run_kmeans(
        _assign_initial_clusters(profile_snapshot.df, profile_snapshot.count, k),
        max_reassigned,
    )
    while (empty_ids := set(range(k)) - set(centroids)) and (
        outlier := _find_farthest_profile(clustered_df)
    ):
        clustered_df, centroids = _run_kmeans(
            _assign_clusters(
                profile_snapshot.df, centroids | {min(empty_ids): outlier}
            ),
            max_reassigned,
        )
    return clustered_df.select(
        *SERIES_KEYS, "cluster_id", sqrt("error").alias("distance")
    )


def _assign_initial_clusters(profiles: DataFrame, count: int, k: int) -> DataFrame:
    """Split the profiles, ordered by mean, into ``k`` near-equal buckets, larger buckets first."""
    with_mean_df = profiles.withColumn("warmth", _array_sum("profile") / _MONTHS)
    ranked_df = add_running_totals(with_mean_df, ["warmth", *SERIES_KEYS], place=lit(1))
    size, remainder = divmod(count, k)
    index = col("place") - 1
    bucket = greatest(
        floor(index / (size + 1)), floor((index - remainder) / max(size, 1))
    )
    return snapshot(
        ranked_df.select(*profiles.columns, bucket.cast("int").alias("cluster_id"))
    ).df


def _run_kmeans(start: DataFrame, max_reassigned: float) -> tuple[DataFrame, Centroids]:
    """Run k-means from the assignment in ``start``, adding each profile's squared ``error``."""
    assigned_df, (centroids, _) = start, _compute_centroids(start, "cluster_id")
    for _ in range(_MAX_ITERATIONS):
        assigned_centroid = _centroids_to_map(centroids)[col("cluster_id")]
        scored_df = assigned_df.withColumns(
            {
                "error": _squared_distance(assigned_centroid),
                "nearest": _nearest_centroid(centroids),
            }
        )
        should_reassign = col("nearest.error") < col("error")
        next_centroids, n_reassigned = _compute_centroids(
            scored_df, "nearest.cluster_id", should_reassign
        )
        if n_reassigned <= max_reassigned:
            return scored_df, centroids
        assigned_df = _assign_clusters(start, centroids)
        centroids = next_centroids
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} iterations")


def _compute_centroids(
    rows: DataFrame, cluster_col: str, condition: Column | bool = False
) -> tuple[Centroids, int]:
    """Return each cluster's centroid and the total number of rows matching ``condition``."""
    mean = array(*(avg(get("profile", month)) for month in range(_MONTHS)))
    clusters = rows.groupBy(cluster_col).agg(mean, count_if(lit(condition))).collect()
    return {cluster_id: centroid for cluster_id, centroid, _ in clusters}, sum(
        n for _, _, n in clusters
    )


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids)["cluster_id"])


def _find_farthest_profile(scored_df: DataFrame) -> list[float] | None:
    candidates_df = scored_df.filter(col("nearest.error") > _EPSILON)
    farthest = candidates_df.orderBy(desc("nearest.error"), "profile").first()
    return farthest and farthest["profile"]


def _nearest_centroid(centroids: Centroids) -> Column:
    def score_centroid(entry: Column) -> Column:
        return struct(
            _squared_distance(entry["value"]).alias("error"),
            entry["key"].alias("cluster_id"),
        )

    return array_min(
        transform(map_entries(_centroids_to_map(centroids)), score_centroid)
    )


def _centroids_to_map(centroids: Centroids) -> Column:
    literal = from_json(lit(json.dumps(centroids)), "map<string, array<double>>")
    return transform_keys(literal, lambda key, _: key.cast("int"))


def _squared_distance(centroid: Column) -> Column:
    return _array_sum(zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)))


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
