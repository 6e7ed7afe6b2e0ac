"""Check that every query with an SQL definition matches DuckDB's result for that SQL."""

import importlib
from pkgutil import iter_modules

import pytest

from purchase_cadence import queries
from purchase_cadence.queries import (
    follow_ups,
    influences,
    intervals,
    loading,
    profiles,
    retention,
    summaries,
    upkeep,
)
from purchase_cadence.scaling.limits import settings
from tests.building import FORCE_LARGE_DATA_CONF
from tests.comparing import assert_same_rows, connect_duckdb, sql_rows

MODULES = [
    importlib.import_module(f".{name}", queries.__name__)
    for _, name, _ in iter_modules(queries.__path__)
]
SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module in MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}
QUERIES_WITH_LARGE_DATA_PLAN = [
    follow_ups.cross_category_waits,
    follow_ups.item_switching_on_return,
    influences.stock_up_effect,
    intervals.intervals_by_category,
    intervals.intervals_by_user,
    intervals.event_return_intervals,
    intervals.order_level_intervals,
    intervals.repeat_buyers,
    loading.csv_file_validation,
    profiles.repeat_threshold_sweep,
    retention.cohort_return_rates,
    retention.next_purchase_due,
    retention.return_survival_curve,
    summaries.gap_by_purchase_number,
    summaries.segment_summary_rollup,
    summaries.summary_global,
    summaries.summary_reported_waits,
    upkeep.amendments_merge,
    upkeep.interval_changes_after_amendments,
    upkeep.interval_table_incremental,
]


def assert_query_matches_sql(spark, query, data_dir):
    expected = sql_rows(connect_duckdb(data_dir), SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_data(spark, query, sample_dir):
    assert_query_matches_sql(spark, query, sample_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_dirty_data(spark, query, messy_dir):
    assert_query_matches_sql(spark, query, messy_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_LARGE_DATA_PLAN)
def test_matches_sql_with_split_groups_and_salted_joins(spark, query, messy_dir):
    with settings(spark, FORCE_LARGE_DATA_CONF):
        assert_query_matches_sql(spark, query, messy_dir)
