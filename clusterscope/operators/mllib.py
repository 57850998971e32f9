"""K-means with Spark MLlib: single fits, best-of-n restarts, and fits for many k.

MLlib's K-means (k-means|| start, Lloyd iterations) runs fully distributed;
only the k centroids return to the Spark driver.  Restarts differ by seed and
the fit with the lowest training cost (sum of squared distances) wins.  Fits
for different k or seeds are independent jobs; a bounded thread pool submits
them concurrently to the shared session so small fits overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from clusterscope.operators.assign import Centroids

# Settings of the restarted fits: centroid-movement tolerance 1e-4, at most 20
# iterations, 5 steps of k-means|| initialisation.
RESTART_TOL = 1e-4
RESTART_MAX_ITER = 20
RESTART_INIT_STEPS = 5


@dataclass(frozen=True)
class Fit:
    k: int
    seed: int
    cost: float
    centroids: Centroids


def ml_input(vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """The vectors as an MLlib ``VectorUDT`` column named ``features``."""
    return vectors.select(array_to_vector(features_col).alias("features"))


def fit(data: DataFrame, k: int, seed: int, tol: float = RESTART_TOL,
        max_iter: int = RESTART_MAX_ITER, init_steps: int = RESTART_INIT_STEPS) -> Fit:
    """One MLlib fit on ``data`` (a ``features`` vector column)."""
    model: KMeansModel = KMeans(k=k, seed=seed, tol=tol, maxIter=max_iter,
                                initSteps=init_steps, featuresCol="features").fit(data)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    return Fit(k, seed, float(model.summary.trainingCost),
               Centroids(list(range(len(centers))), centers))


def fit_many(data: DataFrame, ks: Sequence[int], runs: int = 10, seed: int = 0,
             parallelism: int = 4, **settings) -> dict[int, Fit]:
    """Best of ``runs`` seeded fits for every k (lowest training cost wins).

    ``data`` should be persisted by the caller; fits are submitted from at
    most ``parallelism`` driver threads.
    """
    jobs = [(k, seed + r) for k in ks for r in range(runs)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = list(pool.map(lambda job: fit(data, job[0], job[1], **settings), jobs))
    best: dict[int, Fit] = {}
    for f in fits:
        if f.k not in best or f.cost < best[f.k].cost:
            best[f.k] = f
    return best
