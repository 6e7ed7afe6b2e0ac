"""Check that large-data plans return the same results when shuffle output is lost during execution."""

import time

import pytest

from purchase_cadence.queries.intervals import intervals_by_category
from purchase_cadence.queries.summaries import summary_reported_waits
from purchase_cadence.scaling.limits import settings
from tests.building import FORCE_LARGE_DATA_CONF
from tests.comparing import assert_same_rows
from tests.losses import losing_shuffle_output


def test_shuffle_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        return batches

    shuffled_df = (
        spark.range(100, numPartitions=2)
        .mapInArrow(count_task_runs, "id long")
        .repartition(2, "id")
    )
    shuffled_df.collect()
    shuffled_df.collect()
    assert task_runs.value == 2
    with losing_shuffle_output(spark):
        spark.range(1, numPartitions=1).foreach(lambda _: time.sleep(0.5))
    assert len(shuffled_df.collect()) == 100
    assert task_runs.value == 4


@pytest.mark.parametrize("query", [intervals_by_category, summary_reported_waits])
def test_shuffle_loss_does_not_change_results(spark, messy_dir, query):
    with settings(spark, FORCE_LARGE_DATA_CONF), losing_shuffle_output(spark):
        recovered_rows = [row.asDict() for row in query(spark, messy_dir).collect()]
    assert_same_rows(query(spark, messy_dir), recovered_rows)
