"""Two-sample comparisons of whole-day intervals, computed from value counts rather than pairs of intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import unbounded_window
from purchase_cadence.operators.summary import compute_statistics_by_grain
from purchase_cadence.scaling.limits import repartition_across_cores
from purchase_cadence.scaling.ordering import with_row_index
from purchase_cadence.scaling.workspace import materialize

# Wide enough for any count, and narrow enough that the product of two counts is still exact.
EXACT_COUNT_TYPE = "decimal(18, 0)"


def rank_sum_test(
    df: DataFrame, keys: Sequence[str], value_col: str, is_a: Column, is_b: Column
) -> DataFrame:
    """Run the tie-corrected Mann-Whitney U test on each group that contains both samples.

    Columns: the keys, `n_a`, `n_b`, `u_stat`, `a_longer` (the probability that an A value exceeds a B value,
    with ties counted as half) and `z_score`. `value_col` should have bounded cardinality.
    """
    cumulative_b = F.sum("b").over(Window.partitionBy(*keys).orderBy(value_col))
    n_pairs = F.col("n_a").cast("double") * F.col("n_b")
    n_total = (F.col("n_a") + F.col("n_b")).cast("double")
    variance = n_pairs / 12 * (n_total + 1 - F.col("_ties") / (n_total * (n_total - 1)))
    return (
        df.where(is_a | is_b)
        .groupBy(*keys, value_col)
        .agg(F.count_if(is_a).alias("a"), F.count_if(is_b).alias("b"))
        .withColumn("_beaten", cumulative_b - F.col("b") / 2)
        .groupBy(*keys)
        .agg(
            F.sum("a").alias("n_a"),
            F.sum("b").alias("n_b"),
            F.expr("sum(a * _beaten)").alias("u_stat"),
            F.expr("sum(pow(a + b, 3) - (a + b))").alias("_ties"),
            F.count("*").alias("_lengths"),
        )
        .where("n_a > 0 AND n_b > 0")
        .withColumn("a_longer", F.col("u_stat") / n_pairs)
        .withColumn(
            "z_score",
            F.when(
                F.col("_lengths") > 1,
                (F.col("u_stat") - n_pairs / 2) / F.sqrt(variance),
            ),
        )
        .drop("_ties", "_lengths")
    )


def compute_quarterly_drift(intervals: DataFrame, min_samples: int = 2) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance and its location between consecutive quarters of each category."""
    quarter = F.trunc(F.col("order_date").cast("date"), "quarter")
    current_and_baseline_rows = F.expr("""inline(array(
            struct(quarter AS quarter_start, count AS a, 0L AS b),
            struct(add_months(quarter, 3) AS quarter_start, 0L AS a, count AS b)))""")
    counts = (
        intervals.groupBy("category", quarter.alias("quarter"), "interval_days")
        .count()
        .select("category", "interval_days", current_and_baseline_rows)
    )
    return (
        _compute_cdf_distances(counts, ["category", "quarter_start"])
        .where(F.least("n_a", "n_b") >= min_samples)
        .withColumnsRenamed({"n_a": "n", "n_b": "n_before"})
        .drop("shift_days")
    )


def compute_category_distances(intervals: DataFrame, min_samples: int = 2) -> DataFrame:
    """Compute pairwise Kolmogorov-Smirnov and earth mover's distances between the categories' intervals.

    The result has one row per pair, so the cost is quadratic in the number of categories. Only histograms
    are paired, so the pairwise cost does not grow with the number of intervals.
    """
    histograms = (
        intervals.groupBy("category", "interval_days")
        .count()
        .groupBy("category")
        .agg(
            F.sum("count").alias("n"),
            F.collect_list(F.struct("interval_days", "count")).alias("bars"),
        )
        .where(F.col("n") >= min_samples)
    )
    indexed_histograms = with_row_index(
        materialize(histograms).orderBy("category"), "place"
    )
    max_index = indexed_histograms.agg(F.max("place")).scalar()
    is_a = F.col("place") < F.col("partner")
    pair_histograms = (
        indexed_histograms.withColumn("_last", max_index)
        .select(
            "category",
            "place",
            "bars",
            F.explode(F.sequence(F.lit(1), "_last")).alias("partner"),
        )
        .where("partner != place")
        .withColumns(
            {
                "place_a": F.least("place", "partner"),
                "place_b": F.greatest("place", "partner"),
            }
        )
    )
    counts = (
        repartition_across_cores(pair_histograms, "place_a", "place_b")
        .select("place_a", "place_b", "category", is_a.alias("is_a"), F.inline("bars"))
        .withColumns(
            {"a": F.expr("IF(is_a, count, 0)"), "b": F.expr("IF(is_a, 0, count)")}
        )
    )
    category_names = F.min("category").alias("category_a"), F.max("category").alias(
        "category_b"
    )
    return _compute_cdf_distances(
        counts, ["place_a", "place_b"], *category_names
    ).select("category_a", "category_b", "n_a", "n_b", "ks_distance", "shift_days")


def compare_channels(intervals: DataFrame, min_samples: int = 2) -> DataFrame:
    """Summarize intervals per `channel` and category, with the category's `pooled_median` across all channels."""
    stats = compute_statistics_by_grain(
        intervals, {"own": ["channel", "category"], "pooled": ["category"]}, min_samples
    )
    pooled_median = F.max(F.when(F.col("grain") == "pooled", F.col("median"))).over(
        Window.partitionBy("category")
    )
    return (
        stats.withColumn("pooled_median", pooled_median)
        .where(F.col("grain") == "own")
        .select("channel", "category", "n", "mean", "median", "pooled_median")
    )


def _compute_cdf_distances(
    counts: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compare the empirical CDFs of two samples given as counts `a` and `b` by `interval_days`.

    Differences are cross-multiplied into integers so that floating-point error cannot break ties.
    """
    window = Window.partitionBy(*keys).orderBy("interval_days")
    cumulative_a, cumulative_b = (
        F.sum(sample).over(window).cast(EXACT_COUNT_TYPE) for sample in "ab"
    )
    n_a, n_b = (F.sum(sample).over(unbounded_window(window)) for sample in "ab")
    step_columns = {
        "n_a": n_a,
        "n_b": n_b,
        "_apart": F.abs(
            cumulative_a * n_b.cast(EXACT_COUNT_TYPE)
            - cumulative_b * n_a.cast(EXACT_COUNT_TYPE)
        ),
        "_width": F.lead("interval_days").over(window) - F.col("interval_days"),
    }
    n_pairs = F.first("n_a").cast("double") * F.first("n_b")
    scaled_cdf_diff = F.col("_apart").cast("double")
    return (
        counts.withColumns(step_columns)
        .groupBy(*keys)
        .agg(
            *extra_aggregates,
            F.first("n_a").alias("n_a"),
            F.first("n_b").alias("n_b"),
            F.try_divide(F.max(scaled_cdf_diff), n_pairs).alias("ks_distance"),
            F.max_by(
                "interval_days", F.struct("_apart", -F.col("interval_days"))
            ).alias("at_days"),
            F.try_divide(F.sum(scaled_cdf_diff * F.col("_width")), n_pairs).alias(
                "shift_days"
            ),
        )
    )
