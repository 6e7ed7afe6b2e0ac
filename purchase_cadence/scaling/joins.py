"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from purchase_cadence.functions.columns import quoted_col
from purchase_cadence.scaling.limits import (
    get_broadcast_threshold,
    get_shuffle_partitions,
)
from purchase_cadence.scaling.workspace import materialize

HASH_ENTRY_BYTES = 32
FIELD_BYTES = 8
SALTS_PER_PARTITION = 4
SKEW_SAMPLE_RATE = 0.01


@dataclass(frozen=True)
class SizedLookup:
    """A materialized lookup `table` and its size. Pass one to `join_lookup` to reuse it without recomputation."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Materialize a table, collecting its row count and estimated size during the write."""
        observation = Observation()
        row_bytes = sum(
            map(_estimate_field_bytes, table.schema), F.lit(HASH_ENTRY_BYTES)
        )
        df = materialize(
            table.observe(
                observation,
                F.count("*").alias("n_rows"),
                F.sum(row_bytes).alias("n_bytes"),
            )
        )
        metrics = observation.get
        return cls(df, metrics["n_rows"], metrics["n_bytes"] or 0)

    @classmethod
    def from_arrow(cls, spark: SparkSession, table: pa.Table) -> Self:
        """Create a lookup from an Arrow table on the driver without triggering a Spark job."""
        return cls(
            spark.createDataFrame(table),
            len(table),
            table.nbytes + HASH_ENTRY_BYTES * len(table),
        )

    def select(self, *columns: Column | str) -> Self:
        """Select a subset of columns, optionally aliased. The measured size remains an upper bound."""
        return replace(self, table=self.table.select(*columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedLookup,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` with one or a few rows per key, with the same semantics as `null_safe_join`.

    The lookup is materialized and measured. If it is within the broadcast threshold, it is broadcast to avoid
    shuffling `df`. Otherwise both sides are shuffled, and hot keys are salted across multiple tasks.
    """
    lookup = lookup if isinstance(lookup, SizedLookup) else SizedLookup.of(lookup)
    if lookup.n_bytes <= get_broadcast_threshold(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup.table), keys, how)
    return _salted_join(df, lookup.table, keys, how)


def row_distribution_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows, including duplicates, and is stable across task retries.

    The hash uses a row's values and input partition ID, but not its position within the partition,
    which can differ between attempts. At most one partition's worth of rows share a value.
    """
    atomic_cols = [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(*atomic_cols, F.spark_partition_id())


def _estimate_field_bytes(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, ArrayType | StructType | MapType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(FIELD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + FIELD_BYTES


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each key salted in proportion to its sampled frequency, replicating its lookup rows per salt."""
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    key_counts = materialize(
        df.select(key_hash)
        .sample(SKEW_SAMPLE_RATE, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    salt_count = F.floor(
        F.col("count") * total_salts / key_counts.agg(F.sum("count")).scalar()
    ).alias("_ways")
    # Relative key frequencies sum to one, so at most total_salts / 2 keys pass the filter.
    hot_keys = F.broadcast(
        materialize(key_counts.select("_key_hash", salt_count).where("_ways > 1"))
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .fillna({"_ways": 1})
        )

    salted_df = with_salt_count(df).select(
        *df.columns, F.pmod(row_distribution_hash(df), "_ways").alias("_salt")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1)).alias("_salt")
    replicated_lookup = with_salt_count(lookup).select(*lookup.columns, exploded_salt)
    return null_safe_join(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
