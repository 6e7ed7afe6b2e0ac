"""Deterministically shuffle rows into equal-sized shards by permuting their row indices.

Rows are indexed 0 to n - 1 in key order. A keyed Feistel network permutes a rectangular domain of just over n values,
and any result of n or more is re-encrypted ("cycle walking"; Black and Rogaway, 2002). The mapping is a bijection, so
shard sizes differ by at most one row and slots are contiguous, without sorting or counting any shard.
Uses only the DataFrame API.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import require_columns
from purchase_cadence.scaling.ordering import with_row_index

FEISTEL_ROUNDS = 8


def shuffle_into_shards(
    df: DataFrame, n_shards: int, *, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace the columns `shard` (zero-based) and `slot` (the row's position within its shard).

    The assignment depends on the seed and the data, not on input order or partitioning. Every row gets a unique
    position: null keys are indexed first, ties on the key are broken by a content hash, and exact duplicates are
    indexed consecutively. Empty input gives empty output. The rows are range-partitioned once, so pass only the
    columns you need.
    """
    require_columns(df, [key_col])
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    keyed_df = df.select(F.col(key_col).alias("key"), F.struct("*").alias("row"))
    # Only exact duplicates tie on `key` and `content`; `source` lets the sort spread them across tasks.
    tiebreakers = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "source": F.spark_partition_id(),
    }
    sorted_df = (
        keyed_df.withColumns(tiebreakers).orderBy("key", *tiebreakers).select("row")
    )
    indexed_df = with_row_index(sorted_df, "number", start=0)
    shuffled_df = indexed_df.select(
        "row", permute_index(F.col("number"), indexed_df.count(), seed).alias("place")
    )
    row_with_shard = F.col("row").withField(
        "shard", (F.col("place") % n_shards).cast("int")
    )
    return shuffled_df.select(
        row_with_shard.withField(
            "slot", _integer_divide(F.col("place"), n_shards)
        ).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def permute_index(index: Column, n: int, seed: int) -> Column:
    """Map `index` through the permutation of 0 to `n` - 1 determined by `seed`."""
    height = math.isqrt(max(n - 1, 0)) + 1
    width = max(-(-n // height), 1)

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = _integer_divide(value, width)
        right = value % width
        return (
            right * height
            + (
                left
                + F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(height))
            )
            % height
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, feistel_round
        )

    def cycle_walk(value: Column) -> Column:
        # A walk visits each out-of-range value at most once. There are fewer than sqrt(n) such values,
        # which also bounds the number of rows that need cycle walking.
        attempts = F.sequence(F.lit(0), F.lit(height * width - n))
        in_range_value = F.aggregate(
            attempts, value, lambda acc, _: F.when(acc < n, acc).otherwise(encrypt(acc))
        )
        return F.when(value < n, value).otherwise(in_range_value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
        index.cast("long"),
        feistel_round,
        cycle_walk,
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
