"""Cluster visitors by behaviour, e.g. into bouncers, form abandoners and returning members.

A visitor's profile is a feature vector of their ``log1p`` activity counts. Most visitors share a
profile with many others, so k-means runs on the distinct profiles, weighted by visitor count.
MLlib's k-means ignores weights during initialization and would waste its few centroids on outlier
bots. All restarts share each pass over the profiles, and only their centroids are collected.
"""

import json
import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    from_json,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from funnelworks.operators.aggregates import conditional_counts
from funnelworks.plans.traffic import FORM_VIEWS, SITE_VIEW, STEP_EVENTS
from funnelworks.runtime import checkpoint

logger = logging.getLogger(__name__)

ACTIVITIES = {
    "site_views": [SITE_VIEW],
    "form_views": FORM_VIEWS,
    "registrations_started": [STEP_EVENTS["reg_started"]],
    "codes_sent": [STEP_EVENTS["otp_sent"]],
    "registrations_completed": [STEP_EVENTS["reg_completed"]],
    "booking_views": ["booking page view"],
    "help_views": ["help page view"],
}

NUM_CLUSTERS = 6
NUM_RESTARTS = 8
SEED = 7

# Iteration stops once no restart's cost improves by more than this fraction.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100

# Target number of events per task, since each task deduplicates its events in memory.
EVENTS_PER_TASK = 500_000

# A visitor's events go to the same partition if their IDs differ only in this many low-order bits.
_NEIGHBOUR_BITS = 12


def count_visitor_activity(
    events: DataFrame, events_per_task: int = EVENTS_PER_TASK
) -> DataFrame:
    """Count each visitor's distinct ``events``, in total and per activity.

    The partition count scales with the input to keep task size bounded. Partitioning by visitor and
    event ID range co-locates duplicates while spreading a bot's events across all partitions.
    """
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(events.count() / events_per_task))
    visitor_events = events.where("visitor_id IS NOT NULL").select(
        "visitor_id", "event_id", "event_name"
    )
    bucketed = visitor_events.withColumn(
        "id_range", shiftright("event_id", _NEIGHBOUR_BITS)
    )
    deduplicated = bucketed.repartition(
        num_partitions, "visitor_id", "id_range"
    ).distinct()
    conditions = {
        activity: col("event_name").isin(*names)
        for activity, names in ACTIVITIES.items()
    }
    return conditional_counts(
        deduplicated, {"events": "true", **conditions}, ["visitor_id"]
    )


def fit_centroids(
    activity: DataFrame, clusters: int = NUM_CLUSTERS, max_passes: int = MAX_ITERATIONS
) -> list[list[float]]:
    """Fit k-means to the visitor profiles and return the centroids, from least to most active."""
    profile_counts = activity.groupBy(*ACTIVITIES).count()
    points = checkpoint(
        profile_counts.select(_feature_vector().alias("profile"), "count")
    )
    centroid_sets = _init_centroids(points, clusters)
    if not centroid_sets.size:
        return [[0.0] * len(ACTIVITIES)]

    dims = range(len(ACTIVITIES))
    weighted_mean = array(
        *(expr(f"sum(count * profile[{dim}]) / sum(count)") for dim in dims)
    )
    cost = expr("sum(count * array_min(distances))")
    costs = np.full(NUM_RESTARTS, np.inf)
    for _ in range(max_passes):
        prev_costs, costs = costs, np.zeros(NUM_RESTARTS)
        by_cluster = _compute_distances(points, centroid_sets).groupBy(
            "attempt", _nearest_centroid()
        )
        for restart, cluster, centroid, cluster_cost in by_cluster.agg(
            weighted_mean, cost
        ).collect():
            centroid_sets[restart, cluster] = centroid
            costs[restart] += cluster_cost
        if np.allclose(prev_costs, costs, rtol=TOLERANCE):
            break
    else:
        logger.warning("the centres still moved after %d passes", max_passes)
    return sorted(centroid_sets[costs.argmin()].tolist(), key=sum)


def assign_clusters(activity: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add a ``cluster`` column with the index of the centroid nearest to each visitor's profile."""
    profile = [log1p(name) for name in ACTIVITIES]
    distances = (
        sum((x - y) ** 2 for x, y in zip(profile, centroid)) for centroid in centroids
    )
    with_distances = activity.withColumn("distances", array(*distances))
    return with_distances.select(
        *activity.columns, _nearest_centroid().alias("cluster")
    )


def _init_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    """Choose initial centroids for each restart using weighted k-means++ over all profiles.

    Each profile gets an exponential sampling key with its weight as the rate, so taking the minimum
    gives a weighted sample. The keys are derived from a hash to keep task retries deterministic.
    """
    centroid_sets = np.zeros((NUM_RESTARTS, 0, len(ACTIVITIES)))
    weight = expr("count * coalesce(array_min(distances), 1)")
    for cluster in range(clusters):
        hashed = xxhash64(lit(SEED), lit(cluster), "attempt", "profile")
        sampling_key = -log((pmod(hashed, lit(1 << 53)) + 1) / (1 << 53)) / weight
        candidates = (
            _compute_distances(points, centroid_sets)
            .where(weight > 0)
            .groupBy("attempt")
        )
        if not (
            samples := sorted(candidates.agg(min_by("profile", sampling_key)).collect())
        ):
            break
        centroid_sets = np.concatenate(
            [centroid_sets, [[profile] for _, profile in samples]], axis=1
        )
    return centroid_sets


def _compute_distances(points: DataFrame, centroid_sets: np.ndarray) -> DataFrame:
    """Return a row per point and restart (``attempt``) with squared ``distances`` to centroids."""
    centroids = from_json(
        lit(json.dumps(centroid_sets.tolist())), "array<array<array<double>>>"
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, value) -> (own - value) * (own - value))"
    )
    distances = (
        f"transform(centres, centre -> aggregate({squared_diffs}, 0D, (a, b) -> a + b))"
    )
    exploded = points.select("*", posexplode(centroids).alias("attempt", "centres"))
    return exploded.withColumn("distances", expr(distances))


def _feature_vector() -> Column:
    return array(*map(log1p, ACTIVITIES))


def _nearest_centroid() -> Column:
    return array_position("distances", array_min("distances")).cast("int") - 1
