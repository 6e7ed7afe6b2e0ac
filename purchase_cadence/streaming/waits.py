"""Incrementally maintain the long waits in each purchase history, at a cost independent of history length.

A history is one buyer's purchases in one category. It is stored as a single row with its first and last timestamps,
which is enough to process any purchase outside that range. The waits within the range are partitioned by buyer and by
the quarter in which they ended. They are read only for late-arriving rows, from the row's event time onward, to find
the wait it splits. Waits below the minimum length are not stored, since splitting can only shorten them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.functions.dates import weekly_date_sequence
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, aggregate_purchase_days
from purchase_cadence.scaling.concurrency import side_by_side
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.store import (
    CHANGE_COL,
    SIGN_COL,
    Batch,
    Store,
    partition_by_hash,
    partition_by_hash_and_quarter,
)

WAIT_KEY = (*BUYER_CATEGORY_KEYS, "since", "until")
WAIT_PARTITIONING = {
    "histories": partition_by_hash(*BUYER_CATEGORY_KEYS),
    "waits": partition_by_hash_and_quarter("until", *BUYER_CATEGORY_KEYS),
}


def update_waits(batch: Batch, purchases_df: DataFrame, min_days: int) -> DataFrame:
    """Add purchases to a store that uses `WAIT_PARTITIONING`, and return the removed (`SIGN_COL` -1) and added (1) waits.

    A wait runs from `since` to `until`, which is null for the open wait after a history's last purchase. Closed waits
    are tracked only if they last at least `min_days`, which must be the same in every batch. Rows with a null buyer,
    category or timestamp are ignored, and adding the same purchases again is a no-op.
    """
    if min_days < 1:
        raise ValueError("A wait must last at least one day to be kept.")
    days_df = _with_history_bounds(
        batch.store, aggregate_purchase_days(purchases_df).drop("day", "n_rows")
    )
    # Treat the periods before and after a history as unbounded waits. For a new history, the two are identical.
    unbounded_waits = F.array_distinct(
        F.array(_wait(None, F.col("began_at")), _wait(F.col("latest_at"), None))
    )
    candidates_df = days_df.select("*", F.inline(unbounded_waits))
    if batch.store.latest().number:
        candidates_df = candidates_df.unionByName(
            _join_late_days_to_waits(batch.store, days_df)
        )
    changes_df = materialize(
        _split(candidates_df.where(_overlaps_interval("since", "until")), min_days)
    )

    closed_waits_df = changes_df.where(all_not_null("until")).withColumn(
        CHANGE_COL, F.when(F.col(SIGN_COL) < 0, "delete").otherwise("insert")
    )
    histories_df = days_df.groupBy(*BUYER_CATEGORY_KEYS).agg(
        F.min(F.least("began_at", "first_at")).alias("began_at"),
        F.max(F.greatest("latest_at", "last_at")).alias("latest_at"),
        F.when(F.count("began_at") == 0, "insert")
        .otherwise("update")
        .alias(CHANGE_COL),
    )
    side_by_side(
        purchases_df.sparkSession,
        lambda: batch.upsert("waits", closed_waits_df.drop(SIGN_COL), WAIT_KEY),
        lambda: batch.upsert("histories", histories_df, BUYER_CATEGORY_KEYS),
    )
    return changes_df


def _with_history_bounds(store: Store, days_df: DataFrame) -> DataFrame:
    """Add the history's `began_at` and `latest_at` to each purchase day.

    Each key has at most one row per calendar day, which bounds join skew even for a shared buyer ID.
    """
    if not store.latest().number:
        return materialize(
            days_df.withColumns(dict.fromkeys(["began_at", "latest_at"], _time(None)))
        )
    days_df = materialize(days_df)
    histories_df = store.read(
        "histories", BUYER_CATEGORY_KEYS, parts=store.parts_of("histories", days_df)
    )
    return materialize(days_df.join(histories_df, list(BUYER_CATEGORY_KEYS), "left"))


def _join_late_days_to_waits(store: Store, days_df: DataFrame) -> DataFrame:
    """Join the purchase days that fall within their history's bounds to the stored waits they could split."""
    late_days = SizedLookup.of(
        days_df.where(
            all_not_null("began_at") & _overlaps_interval("began_at", "latest_at")
        )
    )
    end_dates_df = late_days.table.withColumn(
        "until", F.explode(weekly_date_sequence(F.col("first_at"), F.col("latest_at")))
    )
    return join_lookup(
        store.read("waits", WAIT_KEY, parts=store.parts_of("waits", end_dates_df)),
        late_days,
        BUYER_CATEGORY_KEYS,
    )


def _split(overlaps_df: DataFrame, min_days: int) -> DataFrame:
    """Split each wait at its new purchase days, retracting the original and emitting the subintervals."""
    window = Window.partitionBy(*WAIT_KEY).orderBy("first_at")
    since = F.col("since")
    until = F.col("until")
    is_last = F.col("_next").isNull()
    wait_changes = F.array(
        _wait(F.coalesce("_previous", since), F.col("first_at")).withField(
            SIGN_COL, F.lit(1)
        ),
        F.when(is_last, _wait(F.col("last_at"), until).withField(SIGN_COL, F.lit(1))),
        F.when(is_last, _wait(since, until).withField(SIGN_COL, F.lit(-1))),
    )
    lag_lead_cols = {
        "_previous": F.lag("last_at").over(window),
        "_next": F.lead("first_at").over(window),
    }
    return (
        overlaps_df.withColumns(lag_lead_cols)
        .select(*BUYER_CATEGORY_KEYS, F.inline(wait_changes))
        .where(
            since.isNotNull()
            & (until.isNull() | (since + timedelta(days=min_days) <= until))
        )
    )


def _overlaps_interval(start_col: str, end_col: str) -> Column:
    """Check whether a purchase day overlaps the interval strictly between two columns. Null means unbounded."""
    return F.expr(
        f"({start_col} IS NULL OR last_at > {start_col}) AND ({end_col} IS NULL OR first_at < {end_col})"
    )


def _wait(since: Column | None, until: Column | None) -> Column:
    return F.struct(_time(since).alias("since"), _time(until).alias("until"))


def _time(value: Column | None) -> Column:
    return F.lit(value).cast("timestamp_ntz")
