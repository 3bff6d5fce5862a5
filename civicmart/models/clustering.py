"""K-means clustering of counties by economic features.

MLlib's k-means runs once, and its initialisation depends on how the data is partitioned. This
implementation aggregates the points into a bounded grid, runs multiple restarts on the grid, and
refines the best result on the full dataset. It is deterministic and needs only a few passes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions.logic import all_not_null
from civicmart.functions.numbers import clamp
from civicmart.models.features import ECONOMIC_FEATURES, county_features, standardise
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse

# Grid cells widen away from the mean. With 17 per feature, four features give at most 17**4 cells.
_CELLS_PER_STDDEV = 3
_MAX_CELL_INDEX = 8

_NUM_RESTARTS = 24
_MAX_ITERATIONS_PER_RESTART = 100
# Refinement stops once at most this fraction of the points would be reassigned.
_CONVERGENCE_THRESHOLD = 0.008
# Squared distances below this, in standardised units, are treated as rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-24


def county_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clusters: int = 5,
) -> DataFrame:
    """Cluster counties by GDP per capita, income, prices and employment.

    Only counties with all four features in the latest years are included.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    features_df = county_features(warehouse.read("dim_geo"), warehouse.histories())
    complete_df = checkpoint(features_df.filter(all_not_null(*ECONOMIC_FEATURES)))
    return k_means(
        standardise(complete_df, ECONOMIC_FEATURES),
        "geo_id",
        ECONOMIC_FEATURES,
        clusters,
    )


def k_means(
    points_df: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``cluster`` and its ``distance`` from the cluster mean.

    Clusters are numbered from 1 in order of their smallest key. Features must be standardised, and
    the input cheap to rescan. Returns fewer than ``k`` clusters only with fewer distinct points.
    """
    centres = _initialise_centres(points_df, features, k)
    if not len(centres):
        return points_df.select(
            key, F.lit(1).alias("cluster"), F.lit(0.0).alias("distance")
        )

    centres, means, _ = _assign_clusters(points_df, key, features, centres, centres)
    # Each iteration reduces the sum of squared distances, so the loop terminates.
    while True:
        outlier = (
            _farthest_point(points_df, key, features, means) if len(means) < k else []
        )
        candidates = np.array([*means, *outlier])
        next_centres, next_means, reassignment_rate = _assign_clusters(
            points_df, key, features, candidates, centres
        )
        if reassignment_rate <= _CONVERGENCE_THRESHOLD and not outlier:
            break
        centres, means = next_centres, next_means

    cluster = _nearest_centre(features, centres)
    distance = F.sqrt(
        F.element_at(_squared_distances(features, means), F.col("cluster"))
    )
    return points_df.withColumn("cluster", cluster).select(
        key, "cluster", distance.alias("distance")
    )


def _assign_clusters(
    points_df: DataFrame,
    key: str,
    features: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assign each point to its nearest centre in a single pass.

    Returns the centres of non-empty clusters, ordered by smallest key; the cluster means; and the
    fraction of points whose assignment differs from that under ``prev_centres``.
    """
    cluster_stats = (
        points_df.withColumn("cluster", _nearest_centre(features, centres))
        .groupBy("cluster")
        .agg(
            F.min(key).alias("first_key"),
            F.array(*map(F.avg, features)).alias("mean"),
            F.count("*").alias("points"),
            F.count_if(
                F.col("cluster") != _nearest_centre(features, prev_centres)
            ).alias("moved"),
        )
        .collect()
    )
    cluster_stats.sort(key=lambda row: row.first_key)
    reassignment_rate = sum(row.moved for row in cluster_stats) / sum(
        row.points for row in cluster_stats
    )
    non_empty_centres = centres[[row.cluster - 1 for row in cluster_stats]]
    return (
        non_empty_centres,
        np.array([row.mean for row in cluster_stats]),
        reassignment_rate,
    )


def _farthest_point(
    points_df: DataFrame, key: str, features: Sequence[str], centres: np.ndarray
) -> list[list[float]]:
    """Find the point farthest from its nearest centre, to reseed an empty cluster.

    Returns an empty list if every point coincides with a centre.
    """
    min_sq_distance = F.array_min(_squared_distances(features, centres))
    farthest = (
        points_df.filter(min_sq_distance > _SQUARED_DISTANCE_EPSILON)
        .sort(F.desc(min_sq_distance), key)
        .select(*features)
        .take(1)
    )
    return [list(point) for point in farthest]


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    def build_distance_sql(centre: np.ndarray) -> str:
        diffs = [
            f"({name} - ({value:.17e}))"
            for name, value in zip(features, centre, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})")


def _nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 1-based index of the nearest centre. Tie-breaking ignores centre order."""
    order = np.lexsort(centres.T)
    distances = _squared_distances(features, centres[order])
    nearest_idx = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit((order + 1).tolist()), nearest_idx)


def _initialise_centres(
    points_df: DataFrame, features: Sequence[str], k: int
) -> np.ndarray:
    """Return the best centres from several k-means++ runs on grid cells weighted by point count."""
    cell_indices = [
        clamp(
            F.rint(F.asinh(name) * _CELLS_PER_STDDEV), -_MAX_CELL_INDEX, _MAX_CELL_INDEX
        )
        for name in features
    ]
    grid_df = points_df.groupBy(*cell_indices).agg(F.count("*"), *map(F.avg, features))
    cells = np.array(sorted(grid_df.collect()))
    if not len(cells):
        return cells
    weights = cells[:, len(features)]
    cell_means = cells[:, len(features) + 1 :]
    rng = np.random.default_rng(0)
    runs = [_run_lloyd(cell_means, weights, k, rng) for _ in range(_NUM_RESTARTS)]
    return min(runs, key=lambda run: run[0])[1]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from one k-means++ initialisation and return the cost and centres."""

    def compute_sq_distances(centres: Sequence[np.ndarray]) -> np.ndarray:
        return np.stack(
            [
                np.einsum("ij,ij->i", points - centre, points - centre)
                for centre in centres
            ]
        )

    centres, sampling_weights = [], weights
    while len(centres) < k and sampling_weights.any():
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = weights * compute_sq_distances(centres).min(axis=0)

    labels = None
    for _ in range(_MAX_ITERATIONS_PER_RESTART):
        prev_labels = labels
        labels = compute_sq_distances(centres).argmin(axis=0)
        if np.array_equal(prev_labels, labels):
            break
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return weights @ compute_sq_distances(centres).min(axis=0), np.array(centres)
