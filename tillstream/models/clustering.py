"""K-means clustering that produces the same centroids regardless of input partitioning and row order."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

_POINTS_PER_TASK = 25_000
_MAX_TASKS = 10_000
# MLlib fails if initialization samples fewer than k centroids, which can happen with the default of 2 steps.
_SAMPLING_STEPS = 4


def fit_kmeans(
    points: DataFrame, keys: Sequence[str], k: int, **kmeans_params: object
) -> KMeansModel | None:
    """Fit up to `k` clusters to distinct `features` vectors, weighted by the `weight` column.

    Returns None if `k` or the number of points is less than 2.

    Initial centroids are sampled by row position within each partition. To make this independent of
    file layout and cluster size, points are repartitioned and sorted by their unique `keys`, with a
    partition count that depends only on the row count.
    """
    num_points = points.count()
    if min(k, num_points) < 2:
        return None
    kmeans = KMeans(
        k=min(k, num_points),
        weightCol="weight",
        initSteps=_SAMPLING_STEPS,
        **kmeans_params,
    )
    num_partitions = min(num_points // _POINTS_PER_TASK + 1, _MAX_TASKS)
    return kmeans.fit(
        points.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
