"""Cluster reports into peer groups using k-means on loans, deposits and equity as shares of assets.

K-means is sensitive to initialization, and each run on the full data costs many scans. The shares lie in the unit
cube, so initializations are evaluated on a fixed-size histogram and only the best is refined on all reports.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.measures import clipped
from quarterbook.functions.sql import exprs
from quarterbook.sources.store import Store

CENTROIDS_TABLE = "peer_group_centres"
SHARE_COLUMNS = {
    "loan_share": "lnlsnet",
    "deposit_share": "depdom",
    "equity_share": "eq",
}

_BINS_PER_DIMENSION = 32
_NUM_INITS = 12
_MAX_ITERATIONS_PER_INIT = 100

# Refinement stops once at most this fraction of reports would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.005

_MEAN_SHARE_EXPRS = [f"avg({share}) AS {share}" for share in SHARE_COLUMNS]


def compute_balance_sheet_shares(panel: DataFrame) -> DataFrame:
    """Compute the three shares, clipped to [0, 1], for reports with positive assets and no null amounts."""
    valid_df = panel.filter(
        " AND ".join(
            [
                "asset > 0",
                *(f"{amount} IS NOT NULL" for amount in SHARE_COLUMNS.values()),
            ]
        )
    )
    share_exprs = (
        f"{clipped(f'try_divide({amount}, asset)', 0, 1)} AS {share}"
        for share, amount in SHARE_COLUMNS.items()
    )
    return valid_df.selectExpr(*KEY, *share_exprs)


def train(panel: DataFrame, store: Store, num_clusters: int = 6) -> None:
    """Fit and save ``num_clusters`` centroids, or fewer if there are not enough distinct points."""
    points_df = compute_balance_sheet_shares(panel)
    grouped_by_bin = points_df.groupBy(
        *exprs(*(f"floor({share} * {_BINS_PER_DIMENSION})" for share in SHARE_COLUMNS))
    )
    histogram = (
        grouped_by_bin.agg(*exprs(*_MEAN_SHARE_EXPRS, "count(*) AS reports"))
        .selectExpr(*SHARE_COLUMNS, "reports")
        .toArrow()
    )
    bin_stats = np.column_stack(
        [
            column.to_numpy()
            for column in histogram.sort_by([(s, "ascending") for s in SHARE_COLUMNS])
        ]
    )
    centroids = (
        _refine_centroids(
            points_df,
            _select_initial_centroids(
                bin_stats[:, :-1], bin_stats[:, -1], num_clusters
            ),
            num_clusters,
        )
        if len(bin_stats)
        else bin_stats[:, :-1]
    )
    centroids = centroids[np.lexsort(centroids.T[::-1])]
    centroid_columns = {
        "peer_group": pa.array(range(len(centroids)), pa.int32()),
        **dict(zip(SHARE_COLUMNS, centroids.T)),
    }
    store.replace(
        CENTROIDS_TABLE, store.spark.createDataFrame(pa.table(centroid_columns))
    )


def assign_peer_groups(panel: DataFrame, store: Store) -> DataFrame:
    """Return each report's shares and the ``peer_group`` of its nearest saved centroid."""
    centroids = np.array(
        [row[1:] for row in sorted(store.read(CENTROIDS_TABLE).collect())]
    )
    return compute_balance_sheet_shares(panel).selectExpr(
        "*", f"{_nearest_centroid_expr(centroids)}.peer_group AS peer_group"
    )


def _nearest_centroid_expr(centroids: np.ndarray) -> str:
    """Build a SQL expression for a struct of the nearest centroid's squared ``distance`` and ``peer_group``."""
    distance_exprs = (
        " + ".join(
            f"({share} - {coord!r}D) * ({share} - {coord!r}D)"
            for share, coord in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids.tolist() or [[0.0] * len(SHARE_COLUMNS)]
    )
    candidates = (
        f"named_struct('distance', {distance}, 'peer_group', {cluster_id})"
        for cluster_id, distance in enumerate(distance_exprs)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _refine_centroids(
    points_df: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all reports until convergence, with one aggregation per iteration.

    Each iteration lowers the error, which guarantees convergence. An empty cluster is reseeded at the point
    farthest from its centroid.
    """
    prev_centroids = None
    while True:
        prev_cluster_expr = (
            "NULL"
            if prev_centroids is None
            else f"{_nearest_centroid_expr(prev_centroids)}.peer_group"
        )
        assigned_df = points_df.selectExpr(
            "*",
            f"{_nearest_centroid_expr(centroids)} AS nearest",
            f"{prev_cluster_expr} AS before",
        )
        clusters = sorted(
            assigned_df.groupBy("nearest.peer_group")
            .agg(
                *exprs(
                    *_MEAN_SHARE_EXPRS,
                    "count(*) AS reports",
                    "count_if(NOT before <=> nearest.peer_group) AS moved",
                    "max(nearest.distance) AS reach",
                    " OR ".join(
                        f"min({share}) < max({share})" for share in SHARE_COLUMNS
                    )
                    + " AS divisible",
                )
            )
            .collect()
        )
        means = np.array(
            [[cluster[share] for share in SHARE_COLUMNS] for cluster in clusters]
        )
        if len(clusters) < num_clusters and any(
            cluster.divisible for cluster in clusters
        ):
            widest_cluster = max(
                (cluster for cluster in clusters if cluster.divisible),
                key=lambda cluster: cluster.reach,
            )
            cluster_df = assigned_df.filter(
                f"nearest.peer_group = {widest_cluster.peer_group}"
            )
            farthest_point = (
                cluster_df.orderBy("nearest.distance", *SHARE_COLUMNS, ascending=False)
                .selectExpr(*SHARE_COLUMNS)
                .first()
            )
            prev_centroids = None
            centroids = np.vstack([means, farthest_point])
        elif sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.reports for cluster in clusters
        ):
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, means


def _select_initial_centroids(
    bins: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    rng = np.random.default_rng(0)
    candidates = (
        _cluster_histogram_bins(bins, weights, min(num_clusters, len(bins)), rng)
        for _ in range(_NUM_INITS)
    )
    return min(
        candidates,
        key=lambda centroids: weights
        @ _compute_squared_distances(bins, centroids).min(axis=1),
    )


def _cluster_histogram_bins(
    bins: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007) on the histogram bins."""
    centroids = np.empty((0, bins.shape[1]))
    sampling_weights = weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(bins, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _compute_squared_distances(bins, centroids).min(
            axis=1
        )
    for _ in range(_MAX_ITERATIONS_PER_INIT):
        membership = (
            np.eye(len(centroids))[
                _compute_squared_distances(bins, centroids).argmin(axis=1)
            ]
            * weights[:, None]
        )
        membership = membership[:, membership.any(axis=0)]
        prev_centroids = centroids
        centroids = membership.T @ bins / membership.sum(axis=0)[:, None]
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def _compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
