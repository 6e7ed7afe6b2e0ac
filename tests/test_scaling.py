from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from purchase_cadence.scaling.joins import SizedLookup, join_lookup, null_safe_join
from purchase_cadence.scaling.limits import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, settings
from purchase_cadence.scaling.ordering import (
    MAX_SERIES_LENGTH_COL,
    SEQUENCE_NUMBER_COL,
    PREVIOUS_TIME_COL,
    sequence_rows,
    with_row_index,
)
from purchase_cadence.scaling.slicing import SLICE_COL, slice_skewed_groups
from purchase_cadence.scaling.workspace import (
    CHECKPOINT_DIR_KEY,
    new_work_dir,
    get_checkpoint_dir,
)
from tests.building import PURCHASE_SCHEMA, make_dirty_purchases, table
from tests.comparing import assert_same_rows, get_physical_plan

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and time, differing only by id."""
    ids_df = spark.range(90_000, numPartitions=24)
    return ids_df.selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS key", "IF(id % 3 = 0, 0, id) AS time"
    )


def test_small_tables_and_balanced_groups_are_not_sliced(spark, skewed):
    assert slice_skewed_groups(skewed, ["key"], ["time", "id"]) is None
    with settings(spark, {TASK_ROWS_KEY: "5000"}):
        assert (
            slice_skewed_groups(skewed.where("key >= 0"), ["key"], ["time", "id"])
            is None
        )


def test_slices_are_bounded_and_ordered_with_tied_times(spark, skewed):
    with settings(spark, {TASK_ROWS_KEY: "5000"}):
        sliced_df = slice_skewed_groups(skewed, ["key"], ["time", "id"])
    slices = (
        sliced_df.dropna()
        .groupBy("key", SLICE_COL)
        .agg(F.count("*"), F.min("id"), F.max("id"))
        .orderBy(SLICE_COL)
        .collect()
    )
    assert {row.key for row in slices} == {-1}
    assert sum(row[2] for row in slices) == 30_000
    assert max(row[2] for row in slices) < 3000
    bounds = [bound for row in slices for bound in row[3:]]
    assert bounds == sorted(bounds)


def test_duplicate_rows_are_split_across_slices_and_numbered_consecutively(
    spark, skewed
):
    with settings(spark, {TASK_ROWS_KEY: "5000", **NO_COALESCING}):
        numbered_df = sequence_rows(skewed.drop("id"), "key", [], "time").withColumn(
            "task", F.spark_partition_id()
        )
        duplicates_pdf = numbered_df.toPandas().query("key == -1")
    assert sorted(duplicates_pdf[SEQUENCE_NUMBER_COL]) == list(range(1, 30_001))
    assert duplicates_pdf[PREVIOUS_TIME_COL].isna().sum() == 1
    assert duplicates_pdf.task.value_counts().max() < 15_000


def test_physical_plan_stays_small_with_many_slices(spark, skewed):
    with settings(spark, {TASK_ROWS_KEY: "10"}):
        sliced_df = slice_skewed_groups(skewed, ["key"], ["time", "id"]).where(
            F.col(SLICE_COL).isNotNull()
        )
    assert len(get_physical_plan(sliced_df)) < 10_000
    assert sliced_df.select(SLICE_COL).distinct().count() > 900


def test_slicing_multiple_hot_keys_uses_single_join_and_codegen(spark, skewed):
    df = skewed.selectExpr(
        "*",
        "IF(id % 3 = 1, NULL, string(key)) AS name",
        "IF(id % 7 = 0, NULL, -id / 8) AS at",
    )
    with settings(spark, {TASK_ROWS_KEY: "500"}):
        sliced_df = slice_skewed_groups(df, ["name"], ["at", "id"])
    assert get_physical_plan(sliced_df).count("Join") == 1
    assert "lambdafunction" not in get_physical_plan(sliced_df)
    sliced_pdf = sliced_df.toPandas().fillna({"name": "null"}).sort_values(["at", "id"])
    assert (sliced_pdf[SLICE_COL].notna() == sliced_pdf.name.isin(["-1", "null"])).all()
    for _, group in sliced_pdf.dropna(subset=SLICE_COL).groupby("name"):
        assert group[SLICE_COL].is_monotonic_increasing
        assert group[SLICE_COL].value_counts().max() < 1000


def test_lookup_is_sized_and_materialized_in_one_job_and_reused(spark):
    spark.sparkContext.setJobGroup("lookup", "Counts the jobs of a test")
    lookup = SizedLookup.of(spark.range(10).selectExpr("id AS key", "'abc' AS name"))
    for _ in range(3):
        join_lookup(spark.range(5).toDF("key"), lookup.select("key"), ["key"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("lookup")) == 1
    assert (lookup.n_rows, lookup.n_bytes) == (10, 510)
    assert (
        SizedLookup.of(spark.range(9).groupBy("id").count().where("count > 1")).n_bytes
        == 0
    )


def test_sequence_rows_matches_window_functions(spark, either_plan):
    df = table(spark, PURCHASE_SCHEMA, make_dirty_purchases()).withColumn(
        "weight", F.col("line_id") % 3 + 1
    )
    window = Window.partitionBy("user_id", "category").orderBy(
        F.asc_nulls_last("order_date"), "line_id"
    )
    max_length = F.max(
        F.when(F.col("category").isNotNull(), F.col(SEQUENCE_NUMBER_COL))
    ).over(Window.partitionBy("user_id"))
    for weight_col, count_expr in ((None, F.count("*")), ("weight", F.sum("weight"))):
        expected_df = df.withColumns(
            {
                SEQUENCE_NUMBER_COL: count_expr.over(window),
                PREVIOUS_TIME_COL: F.lag("order_date").over(window),
            }
        )
        actual_df = sequence_rows(
            df, "user_id", ["category"], "order_date", ["line_id"], weight_col
        )
        assert_same_rows(
            actual_df, expected_df.withColumn(MAX_SERIES_LENGTH_COL, max_length)
        )


def test_row_index_is_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCING):
        indexed_df = with_row_index(spark.range(1000).orderBy(F.desc("id")), "place")
    assert [tuple(row) for row in indexed_df.collect()] == [
        (999 - n, n + 1) for n in range(1000)
    ]
    assert with_row_index(spark.range(0), "place").count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_null_safe_join(spark, either_plan, how):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 40) AS key")
    lookup_df = table(
        spark,
        "key bigint, name string",
        [(None, "none"), *((key, str(key)) for key in range(20, 60))],
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


def test_oversized_lookup_skips_broadcast_and_splits_hot_key_across_partitions(
    spark, skewed
):
    lookup_df = spark.range(-1, 5000).toDF("key")
    with settings(spark, {BROADCAST_BYTES_KEY: "1000", **NO_COALESCING}):
        joined_df = join_lookup(skewed.drop("id"), lookup_df, ["key"])
        hot_key_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == -1))
            .collect()
        )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max(row[1] for row in hot_key_counts) < 15_000


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)
