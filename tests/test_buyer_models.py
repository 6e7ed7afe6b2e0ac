"""Test recommendations and spend forecasts: derived columns against SQL, models against baselines on a holdout."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchase_cadence.functions.dates import timestamp_ntz_lit
from purchase_cadence.models import buy_again, spend
from purchase_cadence.models.cells import (
    INTERCEPT_TERM,
    linear_spline_terms,
    fit_logistic_regression,
    fit_poisson_regression,
)
from purchase_cadence.queries import models
from tests.building import PURCHASE_SCHEMA, day, make_dirty_purchases, table
from tests.comparing import assert_same_rows, connect_duckdb, rows_of, sql_rows

CUTOFF, HORIZON = day(300), timedelta(days=40)


@pytest.fixture(scope="module")
def messy(spark):
    extremes = [(2**62, 1e300), (1, math.inf), (1, math.nan), (1, 5e-324)]
    rows = make_dirty_purchases()
    rows += [
        rows[0]
        | {"user_id": str(p), "order_date": day(9), "quantity": q, "unit_price": p}
        for q, p in extremes
    ]
    return table(spark, PURCHASE_SCHEMA, rows)


def test_regressions_recover_known_coefficients(spark):
    features = spark.range(40_000).selectExpr(
        "id % 16 / 4 AS x", "-1 + 0.5 * x - greatest(x - 2, 0) AS margin", "id"
    )
    expected = dict(
        zip([INTERCEPT_TERM, *linear_spline_terms("x", 2)], [-0.1, 0.5, -1])
    )
    poisson_df = features.selectExpr(
        "x", "1 + id % 3 AS exposure", "exposure * exp(margin) AS outcome"
    )
    logistic_df = features.selectExpr(
        "x", "(id + 8) / 40000 < 1 / (1 + exp(-margin)) AS outcome"
    )
    assert fit_poisson_regression(
        poisson_df, ["x"], linear_spline_terms("x", 2), 1e-6
    ).coefficients == pytest.approx(expected, abs=1e-5)
    assert fit_logistic_regression(
        logistic_df, ["x"], linear_spline_terms("x", 2), 1e-6
    ).coefficients == pytest.approx(expected, abs=2e-3)


def test_recommendations_are_past_purchases_and_beat_frequency_baseline(
    spark, sample_dir, tmp_path
):
    recommendations = rows_of(
        models.buy_again_recommendations(spark, sample_dir, output_dir=str(tmp_path))
    )
    reference_sql = """
        SELECT user_id, row_number() OVER (buyer ORDER BY n_times DESC, last_at DESC, item_name) AS item_rank,
               count(*) OVER buyer AS n_items, item_name, bought_again
        FROM (SELECT user_id, item_name, count(DISTINCT order_date) FILTER (is_past) AS n_times,
                     max(order_date) FILTER (is_past) AS last_at, NOT bool_and(is_past) AS bought_again
              FROM (SELECT *, order_date < '2025-10-01' AS is_past FROM purchases)
              WHERE user_id IS NOT NULL AND item_name IS NOT NULL AND order_date < '2025-10-31' GROUP BY ALL)
        WHERE n_times > 0 WINDOW buyer AS (PARTITION BY user_id)"""
    candidates = sql_rows(connect_duckdb(sample_dir), reference_sql)
    baseline = [row for row in candidates if row["item_rank"] <= 3]

    def select_sorted(rows, *names):
        return sorted(tuple(row[name] for name in names) for row in rows)

    assert select_sorted(
        recommendations, "user_id", "item_rank", "n_items"
    ) == select_sorted(baseline, "user_id", "item_rank", "n_items")
    recommended_items, candidate_items = (
        set(select_sorted(rows, "user_id", "item_name", "bought_again"))
        for rows in (recommendations, candidates)
    )
    assert recommended_items <= candidate_items
    assert len(recommended_items) == len(recommendations)
    gains = [
        sum(row["bought_again"] / row["item_rank"] for row in rows)
        for rows in (recommendations, baseline)
    ]
    assert gains[0] > 1.04 * gains[1]
    assert list(spark.read.parquet(str(tmp_path / "quality")).first()) == pytest.approx(
        gains
    )


def test_recommendations_ignore_future_and_duplicate_rows(messy):
    def build_recommendations(purchases):
        candidates = buy_again.build_item_candidates(purchases, CUTOFF, HORIZON)
        return buy_again.rank_top_items(
            candidates, buy_again.fit_buy_again(candidates), 2
        ).drop("bought_again")

    past_purchases = messy.where(F.col("order_date") < timestamp_ntz_lit(CUTOFF))
    assert_same_rows(
        build_recommendations(messy),
        build_recommendations(past_purchases.union(past_purchases).repartition(5)),
    )


def test_spend_forecasts_beat_optimally_scaled_recent_spend(
    spark, sample_dir, tmp_path
):
    forecasts = models.buyer_spend_forecast(spark, sample_dir, output_dir=str(tmp_path))
    reference_sql = """
        SELECT user_id, sum(amount) FILTER (day < 0) AS past_spend,
               sum(amount * (day BETWEEN -90 AND -1)::INT) AS recent_spend,
               sum(amount * (day BETWEEN 0 AND 89)::INT) AS actual_spend
        FROM (SELECT *, quantity * unit_price AS amount, order_date::DATE - DATE '2025-10-01' AS day FROM purchases)
        WHERE user_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
        GROUP BY user_id HAVING past_spend > 0"""
    assert_same_rows(
        forecasts.drop("predicted_spend"),
        sql_rows(connect_duckdb(sample_dir), reference_sql),
    )
    recent, actual, predicted = np.sqrt([row[2:] for row in forecasts.collect()]).T
    scaled_recent = recent * (recent @ actual) / (recent @ recent)
    errors = [
        np.mean((sqrt_spend - actual) ** 2)
        for sqrt_spend in (predicted, recent, scaled_recent)
    ]
    assert errors[0] < 0.9 * errors[2]
    assert list(spark.read.parquet(str(tmp_path / "quality")).first()) == pytest.approx(
        [len(actual), *errors[:2]]
    )


def test_spend_forecasts_are_finite_and_ignore_future_rows(messy, either_plan):
    def collect_forecasts(purchases):
        features = spend.build_spend_features(purchases, CUTOFF, HORIZON)
        return sorted(
            spend.forecast_spend(features, spend.fit_spend_model(features))
            .drop("actual_spend")
            .collect()
        )

    forecasts = collect_forecasts(messy)
    assert forecasts == collect_forecasts(
        messy.where(F.col("order_date") < timestamp_ntz_lit(CUTOFF))
    )
    assert all(0 <= row.predicted_spend < math.inf for row in forecasts)
    assert {"1e+300", "5e-324", "inf", "nan"} & {row.user_id for row in forecasts} == {
        "1e+300",
        "5e-324",
    }
