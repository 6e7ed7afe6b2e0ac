"""Forecasts a buyer's next purchase gap as a learned blend of their recent median gap and the category median."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.numbers import sorted_median
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, purchase_gaps
from purchase_cadence.scaling.joins import join_lookup, null_safe_join
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.outputs import Outputs, publish

RECENT_GAPS = 9
# The buyer's own median gets a weight of 0, 1/8, ... or 1. Eighths keep floating-point sums exact in any order.
BLEND_WEIGHT_STEPS = 8
# The error pooled across categories acts as a prior, weighted as this many gaps within a category.
POOLED_PRIOR_WEIGHT = 30


@dataclass(frozen=True)
class GapForecaster:
    """Holds one row per `category` with its `baseline_days` and a map `trust` from history depth to blend weight.

    The row with a null category is fitted on all training gaps and is the fallback for unseen categories.
    """

    parameters: DataFrame

    def predict(self, gaps: DataFrame) -> DataFrame:
        """Add `baseline_days` and `predicted_days` to rows of `gaps_with_history`."""
        category_params = self.parameters.select(
            "category", F.struct("baseline_days", "trust").alias("_rule")
        )
        fallback_params = (
            category_params.where(F.col("category").isNull())
            .agg(F.first("_rule"))
            .scalar()
        )
        baseline = F.coalesce("_rule.baseline_days", F.lit(1.0))
        weight = F.try_element_at("_rule.trust", "depth")
        return (
            join_lookup(gaps, category_params, ["category"], "left")
            .withColumn("_rule", F.coalesce("_rule", fallback_params))
            .withColumns(
                {
                    "baseline_days": baseline,
                    "predicted_days": F.coalesce(_blend(baseline, weight), baseline),
                }
            )
            .drop("_rule")
        )

    def save(self, path: str) -> None:
        """Save the model, replacing any earlier one at `path`."""
        publish(self.parameters.sparkSession, path, gap_forecaster=self.parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read the model stored at `path`."""
        return cls(Outputs(spark, path).read("gap_forecaster"))


def gaps_with_history(purchases: DataFrame) -> DataFrame:
    """Return each purchase gap with `recent_days`, the median of the buyer's preceding `depth` gaps in the category."""
    history_window = Window.partitionBy(*BUYER_CATEGORY_KEYS).orderBy("order_date")
    lagged_gaps = F.array(
        *(
            F.lag("interval_days", offset + 1).over(history_window)
            for offset in range(RECENT_GAPS)
        )
    )
    depth = F.least(F.row_number().over(history_window) - 1, F.lit(RECENT_GAPS))
    return materialize(
        purchase_gaps(purchases, carry=["line_id"])
        .withColumns(
            {
                "depth": depth,
                "_recent": F.slice(F.sort_array(lagged_gaps, asc=False), 1, depth),
            }
        )
        .withColumn("recent_days", sorted_median(F.col("_recent")))
        .select(
            "line_id",
            *BUYER_CATEGORY_KEYS,
            "order_date",
            "interval_days",
            "depth",
            "recent_days"
        )
    )


def fit_forecaster(training: DataFrame) -> GapForecaster:
    """Select the blend weight that minimises absolute error on `training`, per category and history depth."""
    gap_counts = materialize(
        training.groupBy("category", "depth", "recent_days", "interval_days").count()
    )
    category_rollup = F.explode(F.array("category", F.lit(None)))
    baselines = materialize(
        gap_counts.withColumn("category", category_rollup)
        .groupBy("category")
        .agg(F.percentile("interval_days", 0.5, F.col("count")).alias("baseline_days"))
    )
    error = F.col("count") * F.abs(
        F.col("interval_days") - _blend(F.col("baseline_days"), F.col("trust"))
    )
    pooled_window = Window.partitionBy("depth", "trust")
    pooled_error = F.sum("error").over(pooled_window) / F.sum("n").over(pooled_window)
    blend_weights = (
        join_lookup(gap_counts.where("depth > 0"), baselines, ["category"])
        .withColumn(
            "trust",
            F.explode(
                F.lit(
                    [
                        step / BLEND_WEIGHT_STEPS
                        for step in range(BLEND_WEIGHT_STEPS + 1)
                    ]
                )
            ),
        )
        .withColumn("category", category_rollup)
        .groupBy("category", "depth", "trust")
        .agg(F.sum(error).alias("error"), F.sum("count").alias("n"))
        .withColumn("error", F.col("error") + POOLED_PRIOR_WEIGHT * pooled_error)
        .repartition("category")
        .groupBy("category", "depth")
        .agg(F.min(F.struct("error", "trust"))["trust"].alias("trust"))
        .groupBy("category")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("depth", "trust")))
            ).alias("trust")
        )
    )
    return GapForecaster(null_safe_join(baselines, blend_weights, ["category"], "left"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the forecast count `n` and the mean absolute error of the model and of the baseline."""
    return forecasts.selectExpr(
        "count(*) AS n",
        "avg(abs(interval_days - predicted_days)) AS model_error_days",
        "avg(abs(interval_days - baseline_days)) AS baseline_error_days",
    )


def _blend(baseline: Column, weight: Column) -> Column:
    return baseline + weight * (F.col("recent_days") - baseline)
