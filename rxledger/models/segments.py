"""Cluster brands by their gross-to-net deduction rates."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.frames import with_columns, aggregate_by
from rxledger.functions.scratch import checkpoint, materialise
from rxledger.operators.revenue import DEDUCTION_COLUMNS

RATE_COLUMNS = ("govt_rate", "commercial_rate", "chargeback_rate", "return_rate")
BRANDS_PER_TASK = 1_000_000


def deduction_profiles(fact: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute the four deductions as fractions of gross revenue for each brand in ``brands``, over its invoiced sales."""
    rate_exprs = {
        rate: f"double(sum({column})) / double(sum(gross_revenue))"
        for rate, column in zip(RATE_COLUMNS, DEDUCTION_COLUMNS)
    }
    return aggregate_by(
        fact.filter("gross_revenue > 0"), ["brand_id"], **rate_exprs
    ).join(brands, "brand_id", "left_semi")


def segment_brands(
    profiles: DataFrame, segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each brand a ``segment`` with k-means, numbered in ascending order of total deduction rate.

    k-means can converge to a local optimum, so the best of ``num_runs`` fits is used. Initialisation depends
    on partitioning and row order, so rows are first partitioned and sorted by brand id for reproducibility.
    """
    profiles = materialise(profiles)
    num_brands = profiles.count()
    if not num_brands:
        return with_columns(profiles, segment="0")

    sorted_profiles = profiles.repartition(
        num_brands // BRANDS_PER_TASK + 1, "brand_id"
    ).sortWithinPartitions("brand_id")
    points = checkpoint(
        sorted_profiles.select(
            array_to_vector(F.array(*RATE_COLUMNS)).alias("features")
        )
    )
    fits = run_concurrently(
        profiles.sparkSession,
        *(partial(_fit_kmeans, points, segments, seed) for seed in range(num_runs)),
    )
    _, centroids = min(fits)

    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({rate} - {value}D, 2)" for rate, value in zip(RATE_COLUMNS, centroid)
        )

    distances_expr = f"array({', '.join(map(squared_distance, centroids))})"
    return with_columns(
        profiles,
        segment=f"int(array_position({distances_expr}, array_min({distances_expr})) - 1)",
    )


def _fit_kmeans(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Return the cost and centroids of one k-means run, rounded because the last digits depend on summation order."""
    # Each extreme outlier can consume one initialisation step, and only the row solver handles fewer points than clusters.
    model = KMeans(
        k=segments, seed=seed, initSteps=segments, solver="row", maxIter=100, tol=1e-6
    ).fit(points)
    centroids = [centroid.round(10).tolist() for centroid in model.clusterCenters()]
    return float(f"{model.summary.trainingCost:.9g}"), sorted(
        centroids, key=lambda centroid: (sum(centroid), centroid)
    )
