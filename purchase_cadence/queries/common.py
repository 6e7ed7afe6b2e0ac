"""Input readers shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators.distribution import Distribution, distribution_of
from purchase_cadence.operators.gaps import purchase_gaps
from purchase_cadence.sources.tables import read_order_history, read_table


def read_gaps(
    spark: SparkSession, data_dir: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the gaps in the `purchases` table, with `passthrough_cols` from the purchase that ends each gap."""
    return purchase_gaps(
        read_table(spark, data_dir, "purchases"), carry=passthrough_cols
    )


def read_order_gaps(spark: SparkSession, data_dir: str, product_col: str) -> DataFrame:
    """Return gaps per customer and product from the order schema. Skewed customers are detected from `orders` alone."""
    customers = read_table(spark, data_dir, "orders").selectExpr("o_custkey AS user_id")
    return purchase_gaps(
        read_order_history(spark, data_dir, product_col),
        ["user_id", product_col],
        sized_by=customers,
    )


def read_category_distribution(
    spark: SparkSession, data_dir: str, min_samples: int = 2
) -> Distribution:
    """Return the distribution of purchase gaps by category."""
    return distribution_of(
        read_gaps(spark, data_dir), "category", min_samples=min_samples
    )
