"""Reproducible samples of purchase gaps and bootstrap confidence intervals."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators import sampling
from purchase_cadence.operators.gaps import purchase_gaps
from purchase_cadence.queries.common import read_category_distribution, read_gaps
from purchase_cadence.sources.tables import read_table


def capped_gap_sample(
    spark: SparkSession, data_dir: str, max_n: int = 5000
) -> DataFrame:
    """Uniformly sample up to `max_n` gaps per category, with the category's total gap count in `n_gaps`."""
    gaps = read_gaps(spark, data_dir, ["line_id"]).select(
        "line_id", "category", "interval_days"
    )
    return sampling.sample_per_group(gaps, "category", max_n).withColumnRenamed(
        "group_size", "n_gaps"
    )


def buyer_sample_intervals(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return all gaps for a `fraction` of buyers. Sampling complete purchase histories keeps the gaps accurate."""
    sampled_purchases = sampling.sample_buyers(
        read_table(spark, data_dir, "purchases"), fraction
    )
    gaps = purchase_gaps(sampled_purchases, carry=["line_id"], read_once=True)
    return gaps.select("line_id", "user_id", "category", "interval_days")


def bootstrap_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each category's mean and median gap."""
    return sampling.bootstrap_confidence_intervals(
        read_category_distribution(spark, data_dir, min_samples=30)
    )
