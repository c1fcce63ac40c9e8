"""K-means clustering of devices by their share of application time per category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.operators.frames import aggregate
from wattloom.operators.levels import collect_per_level
from wattloom.plans.extracts import Extracts
from wattloom.plans.panel import Usage
from wattloom.sources.scratch import materialize

NUM_CLUSTERS = 6

# Clustering has converged once at most this fraction of devices would be reassigned to a closer centroid.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_PASSES = 100

Centroid = Sequence[float]


def build_usage_profiles(usage: Usage) -> DataFrame:
    """Build each device's ``profile``, an array of its share of app time per category.

    Negative totals are treated as 0, and devices with no app time are omitted.
    """

    def sum_time_by_category(extracts: Extracts) -> DataFrame:
        events = usage.events("app", extracts).where("dt IS NOT NULL")
        totals = aggregate(
            events, ["guid", "sw_category"], spent="sum(frgnd_proc_duration_ms)"
        ).where("spent > 0")
        category_map_expr = "map_from_entries(collect_list((sw_category, spent)))"
        return aggregate(totals, ["guid"], spent=category_map_expr, total="sum(spent)")

    time_df = usage.extracts.per_device(sum_time_by_category)
    time_df, _ = run_concurrently(
        usage.spark, lambda: materialize(time_df, "app_times"), usage.check
    )
    categories = sorted(
        row[0]
        for row in collect_per_level(
            time_df.selectExpr("explode(map_keys(spent))").distinct()
        )
    )
    share_exprs = [
        f"coalesce(spent[{sql.text(category)}], 0) / total" for category in categories
    ]
    return time_df.selectExpr("guid", f"{sql.array(share_exprs, 'double')} AS profile")


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Replace ``profile`` with a k-means ``cluster_id`` and the ``distance`` to that cluster's mean.

    No cluster is empty, and there are fewer than ``n_clusters`` only if there are too few distinct profiles. MLlib
    guarantees neither, so its result is checked and refined with further iterations where needed.
    """
    profiles = profiles.persist()
    try:
        if profiles.isEmpty():
            return profiles.selectExpr(
                "* EXCEPT (profile)", "0 AS cluster_id", "0D AS distance"
            )
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        initial = (
            KMeans(k=n_clusters, seed=seed, maxIter=_MAX_PASSES, tol=1e-3)
            .fit(vectors)
            .clusterCenters()
        )
        centroids, means = _run_lloyd_iterations(
            profiles, [centroid.tolist() for centroid in initial], n_clusters
        )
    finally:
        profiles.unpersist()
    assigned_df = profiles.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} AS cluster_id"
    )
    return assigned_df.selectExpr(
        "* EXCEPT (profile)",
        f"sqrt({_squared_distances_sql(means)}[cluster_id]) AS distance",
    )


def _run_lloyd_iterations(
    profiles: DataFrame, centroids: list[Centroid], n_clusters: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Run Lloyd's algorithm. Return the centroids used for the final assignment and the resulting cluster means."""
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        assigned_df = profiles.selectExpr(
            "profile", f"{_nearest_centroid_sql(centroids)} AS cluster_id"
        )
        summary_df = aggregate(
            assigned_df,
            ["cluster_id"],
            n_members="count(*)",
            n_moved=(
                f"count_if(cluster_id <> {_nearest_centroid_sql(prev_centroids)})"
                if prev_centroids
                else "count(*)"
            ),
            mean=sql.array(
                [f"avg(profile[{index}])" for index in range(len(centroids[0]))],
                "double",
            ),
            mixed="min(profile) < max(profile)",
            outermost=f"max_by(profile, {_squared_distances_sql(centroids)}[cluster_id])",
        )
        clusters = sorted(summary_df.collect())
        if sum(row.n_moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row.n_members for row in clusters
        ):
            return prev_centroids, centroids
        # Reseed empty clusters from the farthest members of others. Ids then change, so reassignments are not counted.
        new_centroids = [row.outermost for row in clusters if row.mixed][
            : n_clusters - len(clusters)
        ]
        prev_centroids = (
            centroids if len(clusters) == len(centroids) and not new_centroids else None
        )
        centroids = [row.mean for row in clusters] + new_centroids
    raise RuntimeError(f"the clusters did not settle in {_MAX_PASSES} passes")


def _squared_distances_sql(centroids: Sequence[Centroid]) -> str:
    points = ", ".join(
        f"array({', '.join(map(sql.number, centroid))})" for centroid in centroids
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, typical) -> (own - typical) * (own - typical))"
    )
    return f"transform(array({points}), centre -> aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _nearest_centroid_sql(centroids: Sequence[Centroid]) -> str:
    return f"array_min(transform({_squared_distances_sql(centroids)}, (gap, id) -> named_struct('gap', gap, 'id', id))).id"
