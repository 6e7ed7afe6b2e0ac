"""Readers for Parquet tables in a data directory, and adapters from external schemas to the purchase schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import (
    all_not_null,
    require_columns,
    with_column_no_pushdown,
)
from purchase_cadence.functions.dates import parse_date
from purchase_cadence.scaling.joins import join_lookup

FILE_POSITION_COLS = ("file_id", "file_row")
INVOICE_COLUMN_MAPPING = {
    "user_id": "customer_id",
    "order_no": "invoice_no",
    "item_name": "description",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `file_id` and `file_row` as a stable tiebreaker for rows with no id. `df` must come straight from Parquet."""
    position_cols = F.xxhash64("_metadata.file_name"), F.col("_metadata.row_index")
    return df.withColumns(dict(zip(FILE_POSITION_COLS, position_cols)))


def adapt_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Add string copies of columns, using a target-to-source `column_mapping`. Nulls are preserved."""
    require_columns(df, column_mapping.values())
    return df.withColumns(
        {
            target: F.col(source).cast("string")
            for target, source in column_mapping.items()
        }
    )


def adapt_invoices(invoice_lines_df: DataFrame) -> DataFrame:
    """Add the purchase columns to invoice lines. An unparseable `invoice_date` gives a null `order_date`."""
    require_columns(
        invoice_lines_df, [*INVOICE_COLUMN_MAPPING.values(), "invoice_date"]
    )
    adapted_df = adapt_columns(invoice_lines_df, INVOICE_COLUMN_MAPPING)
    return with_column_no_pushdown(
        adapted_df, "order_date", parse_date(F.col("invoice_date"))
    )


def build_order_history(
    lineitem_df: DataFrame, orders_df: DataFrame, part_df: DataFrame, product_col: str
) -> DataFrame:
    """Build purchases from a normalised order schema: `user_id`, `order_date` and the part's type or brand.

    Returns one row per order and product. Duplicate lines would only add zero-length gaps, and deduplicating
    before the join keeps a very large order from skewing one task.
    """
    products_df = part_df.where(all_not_null(product_col)).select(
        F.col("p_partkey").alias("l_partkey"), product_col
    )
    baskets_df = (
        join_lookup(
            lineitem_df.select("l_orderkey", "l_partkey"), products_df, ["l_partkey"]
        )
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(F.collect_set(product_col).alias("products"))
    )
    user_orders_df = baskets_df.join(
        orders_df.where(all_not_null("o_custkey", "o_orderdate")), "o_orderkey"
    ).select(
        F.col("o_custkey").alias("user_id"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("order_date"),
        "products",
    )
    return user_orders_df.select(
        "user_id", "order_date", F.explode("products").alias(product_col)
    )


def read_order_history(
    spark: SparkSession, data_dir: str, product_col: str
) -> DataFrame:
    """Read the `lineitem`, `orders` and `part` tables from `data_dir` and apply `build_order_history`."""
    return build_order_history(
        *(read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")),
        product_col,
    )
