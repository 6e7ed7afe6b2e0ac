"""Split a backfill into batches so that a long-running load can stop and resume between them."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import is_true
from purchase_cadence.functions.dates import timestamp_ntz_lit


def split_into_time_batches(
    df: DataFrame, time_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` equal-length ranges of `time_col`, oldest first. Nulls go in the last batch.

    Boundaries depend only on the minimum and maximum timestamps, so a resumed load produces the same batches.
    """
    ts = F.col(time_col).cast("timestamp_ntz")
    min_ts, max_ts = df.agg(F.min(ts), F.max(ts)).first()
    boundaries = [
        min_ts and min_ts + (max_ts - min_ts) * index / num_batches
        for index in range(1, num_batches)
    ]
    is_before = [
        F.lit(False),
        *(is_true(ts < timestamp_ntz_lit(boundary)) for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.where(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]
