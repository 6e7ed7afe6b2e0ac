import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from purchase_cadence.llm.sharding import (
    permute_index,
    shuffle_into_shards,
    write_shards,
)
from purchase_cadence.scaling.limits import settings
from tests.comparing import get_physical_plan
from tests.llm.corpora import documents, edge_case_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def permutation(spark, n, seed=0):
    return (
        spark.range(n)
        .select(permute_index(F.col("id"), n, seed))
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 101, 10_001])
def test_cycle_walking_produces_permutation_of_any_size(spark, n):
    assert sorted(permutation(spark, n)) == list(range(n))


@pytest.mark.parametrize("n", [7, 1003])
def test_shard_assignments_match_reference_feistel_network(spark, n):
    height = math.ceil(math.sqrt(n))
    width = math.ceil(n / height)

    def round_key(round_num, right, state=42):
        """Reproduce Spark's xxhash64, which hashes values in order and seeds each with the previous hash."""
        for value, n_bytes in ((5, 4), (round_num, 4), (right, 8)):
            state = xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), state)
        return state - 2**64 * (state >= 2**63)

    def permute(index):
        for round_num in range(1, 9):
            left, right = divmod(index, width)
            index = right * height + (left + round_key(round_num, right)) % height
        return index if index < n else permute(index)

    sharded = sorted(
        shuffle_into_shards(spark.range(n), 4, key_col="id", seed=5).collect()
    )
    assert [(row.slot, row.shard) for row in sharded] == [
        divmod(permute(index), 4) for index in range(n)
    ]


def test_permutation_is_pseudorandom_and_seed_dependent(spark):
    first, second = (permutation(spark, 20_001, seed) for seed in (0, 1))
    correlations = np.corrcoef([first, second, np.arange(20_001), np.roll(first, 1)])[
        0, 1:
    ]
    assert np.abs(correlations).max() < 0.03
    assert np.bincount(np.diff(first) % 40) == pytest.approx([500] * 40, abs=100)


def test_permuted_indices_stay_in_range_for_large_tables(spark):
    n = 10**13 + 7
    permuted = (
        spark.range(n - 2000, n)
        .select(permute_index(F.col("id"), n, 0))
        .toArrow()[0]
        .to_numpy()
    )
    assert len(set(permuted)) == 2000
    assert 0 <= permuted.min() < n / 100 < permuted.max() < n


def test_edge_case_rows_get_unique_positions_independent_of_input_order(spark):
    rows = edge_case_rows()
    with settings(spark, NO_COALESCING):
        sharded_df, reversed_df = (
            shuffle_into_shards(documents(spark, data), 3)
            for data in (rows, rows[::-1])
        )
    assert sharded_df.columns == [*documents(spark, []).columns, "shard", "slot"]
    assert Counter(row[:2] for row in sharded_df.collect()) == Counter(rows)
    assert sorted(3 * row.slot + row.shard for row in sharded_df.collect()) == list(
        range(len(rows))
    )
    assert set(sharded_df.collect()) == set(reversed_df.collect())
    assert shuffle_into_shards(sharded_df, 2).columns == sharded_df.columns
    assert "Python" not in get_physical_plan(sharded_df)


def test_duplicate_rows_are_indexed_across_multiple_partitions(spark):
    with settings(spark, NO_COALESCING):
        sharded_df = shuffle_into_shards(
            spark.range(0, 8000, 1, 16).selectExpr("7L AS doc_id"), 4
        )
    assert (
        max(
            size
            for _, size in sharded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 2000
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with settings(spark, NO_COALESCING):
        write_shards(
            shuffle_into_shards(spark.range(100), 3, key_col="id"),
            str(tmp_path / "shards"),
        )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
