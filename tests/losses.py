"""Simulate executor loss in a local session by discarding shuffle output."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

POLL_SECONDS = 0.005
# Spark aborts a stage after four consecutive failures, so inject at most one failure per job.
JOBS_PER_FAILURE = 2


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly discard all shuffle output while jobs run in the block, forcing Spark to recompute it.

    The block must not leave any new RDDs persisted, since executor loss would discard those too.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    initial_rdd_ids = set(sc._jsc.getPersistentRDDs())

    def inject_failures() -> int:
        n_failures = next_job_id = 0
        while not stop_event.wait(POLL_SECONDS):
            if (
                active_job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_job_id:
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                n_failures = n_failures + 1
                next_job_id = active_job_id + JOBS_PER_FAILURE
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result() > 0
    assert set(sc._jsc.getPersistentRDDs()) <= initial_rdd_ids
