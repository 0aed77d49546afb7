"""Unsupervised clustering of patients into clinical profiles, based on the ``features`` vector column.

Spark ML's initialization depends on row order, so both fits first hash-partition the patients into ``buckets`` sorted
partitions, one task each. The same patients, seed and bucket count then give the same fit regardless of file layout
or Spark cluster. Increase ``buckets`` to use more cores; like changing the seed, this may change the local optimum.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import evaluate_once
from wardlens.functions.vectors import dot
from wardlens.operators.vectors import vectors_to_arrays
from wardlens.runtime import (
    collect_bounded,
    materialize,
    run_concurrently,
    create_small_dataframe,
)

NUM_BUCKETS = 32


def repartition_by_patient(patients: DataFrame, buckets: int) -> DataFrame:
    return materialize(
        patients.repartition(buckets, "patient_id").sortWithinPartitions("patient_id")
    )


def cluster_patients(
    patients: DataFrame,
    num_clusters: int = 4,
    seed: int = 42,
    num_starts: int = 3,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Replace ``features`` with a k-means ``cluster`` and the ``distance`` to that cluster's centroid.

    Runs ``num_starts`` seeded fits and keeps the lowest-cost one, since a single fit can waste a centroid on a few
    outliers. Clusters are numbered from 1 in order of their lowest patient id.
    """
    spark = patients.sparkSession
    points = repartition_by_patient(patients, buckets)
    models = run_concurrently(
        spark,
        lambda offset: KMeans(k=num_clusters, seed=seed + offset, maxIter=100).fit(
            points
        ),
        range(num_starts),
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    means = assignments.groupBy("prediction").agg(
        F.min("patient_id").alias("lowest_id"),
        Summarizer.mean(F.col("features")).alias("centre"),
    )
    sorted_means = sorted(
        collect_bounded(means, num_clusters, "clusters"), key=lambda row: row.lowest_id
    )
    centroids = create_small_dataframe(
        spark,
        [
            (row.prediction, cluster, row.centre.toArray().tolist())
            for cluster, row in enumerate(sorted_means, start=1)
        ],
        "prediction int, cluster int, centre array<double>",
    )
    distance = "sqrt(aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term))"
    with_centroids = vectors_to_arrays(assignments).join(
        F.broadcast(centroids), "prediction"
    )
    return with_centroids.selectExpr(
        "* EXCEPT (prediction, point, centre)", f"{distance} AS distance"
    )


@dataclass(frozen=True, eq=False)
class Mixture:
    """The weight, mean and covariance of each Gaussian component (profile), in descending order of weight."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def _log_joint(self, profile: int) -> Column:
        """Return the log of weight times density at ``point``, up to a constant shared by all profiles.

        Zero-variance directions are excluded, as they are during fitting.
        """
        variances, axes = np.linalg.eigh(self.covariances[profile])
        mask = variances > np.finfo(float).eps * variances.max() * len(variances)
        whitening = (axes[:, mask] / np.sqrt(variances[mask])).T
        squares = (
            F.pow(dot("point", row, -row @ self.means[profile]), 2) for row in whitening
        )
        return (
            float(np.log(self.weights[profile]) - np.log(variances[mask]).sum() / 2)
            - sum(squares, F.lit(0.0)) / 2
        )

    def memberships(self, patients: DataFrame) -> DataFrame:
        """Return one row per patient and 1-based ``profile``, with its posterior ``membership`` and ``most_likely``.

        Posteriors are computed in log space. Spark's implementation applies a lower bound to the densities, which
        gives a uniform posterior to a patient far from all profiles.
        """
        log_joints = F.array(*map(self._log_joint, range(len(self.weights))))
        return (
            vectors_to_arrays(patients)
            .select("*", evaluate_once(logs=log_joints))
            .selectExpr(
                "* EXCEPT (point, logs)",
                "transform(logs, log -> exp(log - array_max(logs))) AS odds",
            )
            .selectExpr("*", "posexplode(odds) AS (place, share)")
            .selectExpr(
                "* EXCEPT (odds, place, share)",
                "place + 1 AS profile",
                "share / aggregate(odds, 0D, (sum, term) -> sum + term) AS membership",
                "place + 1 = array_position(odds, 1D) AS most_likely",
            )
        )


def fit_mixture(
    patients: DataFrame, profiles: int = 4, seed: int = 42, buckets: int = NUM_BUCKETS
) -> Mixture:
    points = repartition_by_patient(patients, buckets)
    model = GaussianMixture(k=profiles, seed=seed, tol=1e-3 * points.count()).fit(
        points
    )
    means, covariances = zip(
        *(
            (gaussian.mean.toArray(), gaussian.cov.toArray())
            for gaussian in model.gaussians
        )
    )
    order = np.argsort(-np.array(model.weights), kind="stable")
    return Mixture(
        *(np.array(values)[order] for values in (model.weights, means, covariances))
    )
