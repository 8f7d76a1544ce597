"""Segment users by the distribution of their activity across themes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from footfall.functions.events import is_non_empty
from footfall.operators.joins import join_lookup
from footfall.operators.ordered import with_row_index
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe, materialize

MAX_CLUSTERING_ATTEMPTS = 10


def segment_users(events: DataFrame, num_segments: int) -> DataFrame:
    """Return each user's ``events`` count, k-means ``segment`` and ``distance`` to the segment centroid.

    Users are clustered by profile: the share of their events in each theme.
    """
    valid_events = events.filter(
        is_non_empty("event_subject") & is_non_empty("event_theme")
    )
    theme_counts = checkpoint_dataframe(
        valid_events.groupBy("event_subject", "event_theme").count()
    )
    users = _cluster(checkpoint_dataframe(_build_profiles(theme_counts)), num_segments)
    return _with_distances(checkpoint_dataframe(users), theme_counts)


def _build_profiles(theme_counts: DataFrame) -> DataFrame:
    """Return ``event_subject``, ``events`` and ``profile``, a sparse vector struct with one dimension per theme."""
    theme_index = materialize(
        with_row_index(theme_counts.select("event_theme").distinct(), "axis"),
        "theme-axes",
    )
    profile = struct(
        lit(0).alias("type"),
        lit(theme_index.count()).alias("size"),
        col("counts.axis").alias("indices"),
        transform("counts.count", lambda count: count / col("events")).alias("values"),
    )
    return (
        join_lookup(theme_counts, theme_index, ["event_theme"])
        .groupBy("event_subject")
        .agg(
            F.sum("count").alias("events"),
            sort_array(collect_list(struct("axis", "count"))).alias("counts"),
        )
        .select("event_subject", "events", profile.alias("profile"))
    )


def _cluster(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Return ``event_subject``, ``events`` and ``segment``, retrying k-means with a new seed if a cluster is empty."""
    k = len(profiles.select("profile").distinct().take(num_segments))
    if k < 2:
        return profiles.select("event_subject", "events", lit(0).alias("segment"))
    # A JSON round trip is the only built-in way to convert a struct to a sparse vector.
    parsed = from_json(
        to_json(struct("profile")), StructType().add("profile", VectorUDT())
    )
    features = checkpoint_dataframe(
        profiles.select("event_subject", "events", parsed["profile"].alias("features"))
    )
    for seed in range(MAX_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=1e-3,
            predictionCol="segment",
        )
        model = kmeans.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features).select(
                "event_subject", "events", "segment"
            )
    raise RuntimeError(
        f"k-means left a segment empty in each of {MAX_CLUSTERING_ATTEMPTS} attempts"
    )


def _with_distances(users: DataFrame, theme_counts: DataFrame) -> DataFrame:
    """Add each user's Euclidean ``distance`` to their segment centroid, without densifying the profile."""
    share = col("count") / col("events")
    centroid = col("centre")
    user_themes = join_lookup(theme_counts, users, ["event_subject"])
    segment_sizes = users.groupBy("segment").agg(F.count("*").alias("members"))
    share_sums = user_themes.groupBy("segment", "event_theme").agg(
        F.sum(share).alias("sum")
    )
    centroids = join_lookup(share_sums, segment_sizes, ["segment"]).select(
        "segment", "event_theme", (col("sum") / col("members")).alias("centre")
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(centroid * centroid).alias("squared_length")
    )
    active_sq_dist = F.sum((share - centroid) * (share - centroid))
    inactive_sq_dist = greatest(
        F.max("squared_length") - F.sum(centroid * centroid), lit(0.0)
    )
    return (
        join_lookup(
            user_themes,
            join_lookup(centroids, squared_norms, ["segment"]),
            ["segment", "event_theme"],
        )
        .groupBy("event_subject", "events", "segment")
        .agg(sqrt(active_sq_dist + inactive_sq_dist).alias("distance"))
    )


def user_behaviour_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster users into segments (five by default) by the distribution of their activity across themes."""
    return segment_users(read_table(spark, data_dir, "event_history"), num_segments)
