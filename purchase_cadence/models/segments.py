"""K-means segmentation of buyers by the length, regularity and number of their purchase gaps."""

import logging
import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.operators.gaps import purchase_gaps
from purchase_cadence.operators.summary import ZERO_TOLERANCE, summarize_intervals
from purchase_cadence.scaling.limits import repartition_across_cores
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.outputs import Outputs, publish

log = logging.getLogger(__name__)

FEATURES = ("ln(median)", "cv", "ln(n)")
# Grid cells are a sixth of a standard deviation wide near the mean and widen outwards; there are 49 per feature.
CELLS_PER_STD, OUTERMOST_CELL = 6, 24
RESTARTS = 24
MAX_CELL_STEPS, MAX_BUYER_STEPS = 50, 20
# Centroid shifts below this threshold, in standard deviations, reassign very few buyers.
CONVERGENCE_TOLERANCE = 0.005

Point = tuple[float, ...]


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and segment centroids in standardized units, shortest median gap first."""

    centre: Point
    spread: Point
    segment_means: tuple[Point, ...] = ()

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Assign each row of `build_buyer_features` to the `segment` with the nearest centroid."""
        return buyers.withColumn("segment", self.nearest()["segment"].cast("long"))

    def scaled_features(self) -> list[Column]:
        """Return the features as z-scores, or 0 for features with no variance in the training data."""
        return [
            (F.expr(feature) - mean) / std if std > ZERO_TOLERANCE else F.lit(0.0)
            for feature, mean, std in zip(FEATURES, self.centre, self.spread)
        ]

    def nearest(self) -> Column:
        """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""
        features = self.scaled_features()
        distances = [
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in self.segment_means
        ]
        candidates = [
            F.struct(d.alias("distance"), F.lit(i).alias("segment"))
            for i, d in enumerate(distances)
        ]
        return F.array_min(F.array(*candidates))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model, superseding any earlier one at `path`."""
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(list(self.centre)).alias("centre"),
            F.lit(list(self.spread)).alias("spread"),
            F.lit([list(centroid) for centroid in self.segment_means]).alias(
                "segment_means"
            ),
        )
        publish(spark, path, segment_model=model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read the model stored at `path`."""
        row = Outputs(spark, path).read("segment_model").first()
        return cls(
            tuple(row.centre), tuple(row.spread), tuple(map(tuple, row.segment_means))
        )


def build_buyer_features(purchases: DataFrame, min_gaps: int = 3) -> DataFrame:
    """Compute the count `n`, `median` and `cv` of each buyer's purchase gaps across all categories."""
    summary = summarize_intervals(
        purchase_gaps(purchases, ["user_id"]),
        group_cols="user_id",
        min_samples=min_gaps,
    )
    return materialize(summary.select("user_id", "n", "median", "cv"))


def fit_segments(buyers: DataFrame, n_segments: int = 4) -> SegmentModel:
    """Fit segments to the output of `build_buyer_features`.

    Buyers are first binned into a bounded grid, on which many restarts are cheap and do not
    depend on partitioning. The best restart is then refined by Lloyd's algorithm on all buyers.
    """
    scaling_aggs = (
        F.array(*(F.coalesce(agg(F.expr(x)), F.lit(0.0)) for x in FEATURES))
        for agg in (F.avg, F.stddev_pop)
    )
    model = SegmentModel(*map(_round_point, buyers.agg(*scaling_aggs).first()))
    model = replace(
        model, segment_means=_fit_initial_centroids(buyers, model, n_segments)
    )
    for _ in range(MAX_BUYER_STEPS):
        updates, extra_centroid = _run_lloyd_step(buyers, model, n_segments)
        if extra_centroid is None and all(
            math.dist(*update) < CONVERGENCE_TOLERANCE for update in updates
        ):
            return replace(
                model,
                segment_means=tuple(old for _, old in updates) or model.segment_means,
            )
        centroids = [new for new, _ in updates] + (
            [extra_centroid] if extra_centroid else []
        )
        model = replace(model, segment_means=tuple(sorted(centroids)))
    log.warning(
        "The segments were still moving after %d passes over the buyers.",
        MAX_BUYER_STEPS,
    )
    return model


def cluster_cells(
    flat_points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list[Point]]:
    """Run weighted k-means once with k-means++ initialization, and return the cost and centroids."""
    points = flat_points.reshape(len(weights), -1)
    rng = np.random.default_rng(seed)

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_squared_distances(centroids).min(axis=1)
    for _ in range(MAX_CELL_STEPS):
        labels = compute_squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        prev_centroids, centroids = (
            centroids,
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(prev_centroids, centroids):
            break
    else:
        log.warning(
            "A k-means restart was still moving after %d steps.", MAX_CELL_STEPS
        )
    return float(weights @ compute_squared_distances(centroids).min(axis=1)), sorted(
        map(tuple, centroids.tolist())
    )


def _round_point(point: list[float]) -> Point:
    """Round coordinates to remove floating-point differences caused by task completion order."""
    return tuple(round(value, 9) for value in point)


def _fit_initial_centroids(
    buyers: DataFrame, model: SegmentModel, k: int
) -> tuple[Point, ...]:
    features = model.scaled_features()
    max_index = F.lit(OUTERMOST_CELL)
    cell_indices = [
        F.rint(F.asinh(feature) * CELLS_PER_STD).cast("int") for feature in features
    ]
    cell = F.array(
        *(F.greatest(F.least(index, max_index), -max_index) for index in cell_indices)
    )
    restart_result = apply_to_rows(
        cluster_cells,
        "struct<cost: double, means: array<array<double>>>",
        F.flatten("cells.point"),
        "cells.weight",
        F.lit(k),
        "seed",
    )
    restarts = (
        buyers.groupBy(cell.alias("cell"))
        .agg(
            F.array(*(F.round(F.avg(x), 9) for x in features)).alias("point"),
            F.count("*").alias("weight"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "point", "weight"))).alias(
                "cells"
            )
        )
        .where(F.size("cells") > 0)
        .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(RESTARTS))))
    )
    best_result = (
        repartition_across_cores(restarts, "seed").agg(F.min(restart_result)).first()[0]
    )
    return (
        tuple(map(_round_point, best_result.means))
        if best_result
        else ((0.0,) * len(FEATURES),)
    )


def _run_lloyd_step(
    buyers: DataFrame, model: SegmentModel, k: int
) -> tuple[list[tuple[Point, Point]], Point | None]:
    """Return sorted (new, old) centroid pairs, and the farthest point as an extra centroid if there are fewer than `k`."""
    features = model.scaled_features()
    aggs = [F.array(*map(F.avg, features)).alias("mean")]
    if len(model.segment_means) < k:
        aggs.append(
            F.max(
                F.struct("nearest.distance", F.array(*features).alias("point"))
            ).alias("worst")
        )
    segments = (
        buyers.withColumn("nearest", model.nearest())
        .groupBy("nearest.segment")
        .agg(*aggs)
        .collect()
    )
    updates = sorted(
        (_round_point(row.mean), model.segment_means[row.segment]) for row in segments
    )
    farthest = max((row.worst for row in segments if "worst" in row), default=None)
    return updates, (
        _round_point(farthest.point)
        if farthest and farthest.distance > ZERO_TOLERANCE**2
        else None
    )
