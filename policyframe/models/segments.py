"""Claim segmentation using k-means on claim amount, premium and recovery ratio.

Lloyd's algorithm runs on the full dataset until the centroids converge. Initialization needs many
iterations and restarts, so it runs on a fixed-size grid of aggregated claims instead.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import clamp, ratio

FEATURE_COLUMNS = ("log_amount", "log_premium", "recovered_share")
MOST_PASSES = 100

# Grid cells are 0.25 standard deviations wide, clamped at +/-4 standard deviations: at most 33^3 cells.
_CELLS_PER_DEVIATION, _OUTERMOST_CELL = 4, 16
_RESTARTS, _GRID_PASSES = 8, 30
# Maximum centroid shift at convergence, as a fraction of the distance between the two closest centroids.
_CONVERGENCE_TOLERANCE = 0.03


def segment_claims(
    claims: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return claims with valid amounts and their ``segment``, numbered from 1 by ascending claim amount."""
    valid_df = claims.filter(
        "claim_amount > 0 AND premium > 0 AND recovery_amount BETWEEN 0 AND claim_amount"
    )
    features = [
        F.log("claim_amount"),
        F.log("premium"),
        ratio(F.col("recovery_amount"), F.col("claim_amount")),
    ]
    features_df = _standardize(
        valid_df.withColumns(dict(zip(FEATURE_COLUMNS, features, strict=True)))
    )
    cells, weights = _aggregate_to_grid(features_df)
    if not len(cells):
        return valid_df.withColumn("segment", F.lit(1))
    centroids = _refine_centroids(
        features_df,
        _fit_initial_centroids(cells, weights, num_segments, seed),
        num_segments,
    )
    return features_df.select(
        *claims.columns, _nearest_cluster_id(centroids).alias("segment")
    )


def _standardize(df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = (
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev(name)))
        for name in FEATURE_COLUMNS
    )
    scaled_cols = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            FEATURE_COLUMNS, df.agg(*stats).first(), strict=True
        )
    }
    return df.withColumns(scaled_cols)


def _aggregate_to_grid(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and row count of each non-empty grid cell, in deterministic order."""
    bins = [F.rint(F.col(name) * _CELLS_PER_DEVIATION) for name in FEATURE_COLUMNS]
    keys = [clamp(bin_index, -_OUTERMOST_CELL, _OUTERMOST_CELL) for bin_index in bins]
    cell_rows = sorted(
        df.groupBy(*keys).agg(*map(F.avg, FEATURE_COLUMNS), F.count("*")).collect()
    )
    cell_stats = np.array(cell_rows, dtype=float).reshape(-1, 2 * len(keys) + 1)
    return cell_stats[:, len(keys) : -1], cell_stats[:, -1]


def _fit_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, num_segments: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs, capped at the number of cells."""
    rng = np.random.default_rng(seed)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = [], weights
        while len(centroids) < num_segments and sampling_weights.any():
            centroids.append(
                rng.choice(cells, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * _squared_distances(
                cells, np.array(centroids)
            ).min(axis=1)
        centroids = np.array(centroids)
        for _ in range(_GRID_PASSES):
            member_weights = (
                np.eye(len(centroids))[
                    _squared_distances(cells, centroids).argmin(axis=1)
                ].T
                * weights
            )
            member_weights = member_weights[member_weights.any(axis=1)]
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = [run_kmeans() for _ in range(_RESTARTS)]
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(cells, centroids).min(axis=1),
    )


def _refine_centroids(
    df: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, splitting clusters while there are fewer than ``num_segments``."""
    agg_exprs = [
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*(F.max(name) - F.min(name) for name in FEATURE_COLUMNS)),
    ]
    for _ in range(MOST_PASSES):
        cluster_stats = sorted(
            df.groupBy(_nearest_cluster_id(centroids)).agg(*agg_exprs).collect()
        )
        means, widths = (
            np.array([row[index] for row in cluster_stats]) for index in (1, 2)
        )
        if len(means) < num_segments and widths.any():
            means = _split_widest_cluster(means, widths)
        elif len(means) == len(centroids) and _has_converged(centroids, means):
            return means[np.argsort(means[:, 0])]
        centroids = means
    raise ArithmeticError(
        f"The segments have not settled after {MOST_PASSES} passes over the claims."
    )


def _split_widest_cluster(means: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Replace the widest cluster's centroid with two centroids slightly offset along its widest axis."""
    widest, axis = np.unravel_index(widths.argmax(), widths.shape)
    offset = np.eye(len(FEATURE_COLUMNS))[axis] * widths.max() / 100
    return np.vstack(
        [
            np.delete(means, widest, axis=0),
            means[widest] - offset,
            means[widest] + offset,
        ]
    )


def _has_converged(centroids: np.ndarray, updated: np.ndarray) -> bool:
    sq_dists = _squared_distances(centroids, centroids)[
        np.triu_indices(len(centroids), 1)
    ]
    return ((updated - centroids) ** 2).sum(
        axis=1
    ).max() <= _CONVERGENCE_TOLERANCE**2 * sq_dists.min(initial=np.inf)


def _nearest_cluster_id(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to each row."""

    def squared_distance(centroid: list[float]) -> Column:
        offsets = [
            F.col(name) - coord
            for name, coord in zip(FEATURE_COLUMNS, centroid, strict=True)
        ]
        return sum(offset * offset for offset in offsets)

    distances = F.array(*map(squared_distance, centroids.tolist()))
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
