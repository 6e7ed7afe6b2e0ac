import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchase_cadence.functions.dates import timestamp_ntz_lit
from purchase_cadence.models import forecast, habits, propensity, segments
from purchase_cadence.models.mixture import fit_mixtures
from purchase_cadence.operators.distribution import distribution_of
from purchase_cadence.operators.retention import count_wait_outcomes
from purchase_cadence.queries import models
from purchase_cadence.sources.tables import read_table
from tests import brute_force
from tests.building import day, purchases_table, table, waits_table
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    rows_of,
    sql_rows,
)

BUYER_SCHEMA = "user_id string, n bigint, median double, cv double"
HORIZON = timedelta(days=60)


def columns(result, *names):
    rows = result if isinstance(result, list) else rows_of(result)
    return [np.array([row[name] for row in rows]) for name in names]


def normal_densities(values, means, stds):
    return (
        np.exp(-0.5 * ((values[:, None] - means) / stds) ** 2)
        / (stds * math.sqrt(2 * math.pi))
        + 1e-300
    )


def best_two_component_bic(gaps, restarts=40):
    """Return the lowest BIC of a two-component Gaussian mixture fitted by EM with random restarts."""
    rng = np.random.default_rng(0)
    values, counts = np.unique(gaps, return_counts=True)
    best_log_likelihood = -math.inf
    for _ in range(restarts):
        weights = np.full(2, 0.5)
        means = rng.choice(gaps, 2)
        stds = 0.5 + rng.random(2) ** 3 * gaps.std()
        for _ in range(60):
            joint = weights * normal_densities(values, means, stds)
            best_log_likelihood = max(
                best_log_likelihood, counts @ np.log(joint.sum(axis=1))
            )
            soft_counts = (
                joint / joint.sum(axis=1, keepdims=True) * counts[:, None] + 1e-200
            )
            weights = soft_counts.sum(axis=0) / len(gaps)
            means = values @ soft_counts / soft_counts.sum(axis=0)
            stds = np.maximum(
                0.5,
                np.sqrt(
                    (soft_counts * (values[:, None] - means) ** 2).sum(axis=0)
                    / soft_counts.sum(axis=0)
                ),
            )
    return 5 * math.log(len(gaps)) - 2 * best_log_likelihood


def test_weibull_fits_maximize_likelihood(spark, sample_dir):
    outcomes = rows_of(count_wait_outcomes(read_table(spark, sample_dir, "purchases")))
    fits = models.weibull_return_fit(spark, sample_dir).collect()
    assert fits
    for fit in fits:
        category_rows = [row for row in outcomes if row["category"] == fit.category]
        days, n_returned, n_censored = columns(
            category_rows, "interval_days", "n_returned", "n_unfinished"
        )
        log_scaled_days = np.log(days / fit.scale_days)
        exposure = (n_returned + n_censored) * np.exp(fit.shape * log_scaled_days)
        assert (fit.n_gaps, fit.n_unfinished) == (n_returned.sum(), n_censored.sum())
        assert exposure.sum() == pytest.approx(fit.n_gaps, rel=1e-9)
        assert (exposure - n_returned) @ log_scaled_days == pytest.approx(
            fit.n_gaps / fit.shape, rel=1e-9
        )
        assert math.exp(
            -((fit.median_days / fit.scale_days) ** fit.shape)
        ) == pytest.approx(0.5)


def test_mixtures_recover_known_components(spark):
    rng = np.random.default_rng(1)
    trimodal_gaps = np.concatenate(
        [
            rng.normal(mean, 4, size)
            for mean, size in ((30, 2500), (60, 1500), (90, 1000))
        ]
    )
    gaps = waits_table(
        spark,
        {"three": trimodal_gaps.round().astype(int), "flat": [28] * 100},
        "bigint",
    )
    components = fit_mixtures(distribution_of(gaps, "category")).orderBy(
        "category", "component"
    )
    weights, means, stds = columns(components, "weight", "mean_days", "std_days")
    assert weights == pytest.approx([1, 0.5, 0.3, 0.2], abs=0.005)
    assert means == pytest.approx([28, 30, 60, 90], abs=0.4)
    assert stds == pytest.approx([0.5, 4, 4, 4], abs=0.3)


def test_mixture_bic_is_correct_and_no_worse_than_random_restarts(
    spark, sample_dir, sample_gaps
):
    components = rows_of(models.gap_mixture_model(spark, sample_dir))
    gaps_by_category = {
        name: gaps
        for name, gaps in brute_force.samples_by(sample_gaps, "category").items()
        if len(gaps) >= 100
    }
    assert {row["category"] for row in components} == set(gaps_by_category)
    for category, gaps in gaps_by_category.items():
        category_rows = [row for row in components if row["category"] == category]
        weights, means, stds, bic = columns(
            category_rows, "weight", "mean_days", "std_days", "bic"
        )
        log_likelihood = np.log(normal_densities(gaps, means, stds) @ weights).sum()
        assert (weights.sum(), weights @ means) == pytest.approx((1, gaps.mean()))
        assert bic == pytest.approx(
            (3 * len(category_rows) - 1) * math.log(len(gaps)) - 2 * log_likelihood
        )
        assert bic[0] <= best_two_component_bic(gaps) + 0.01 * len(gaps)


def test_segments_are_compact_stable_and_ordered(spark, sample_dir):
    rows = rows_of(models.buyer_cadence_segments(spark, sample_dir))
    median, cv, n, segment = columns(rows, "median", "cv", "n", "segment")
    features = np.column_stack([np.log(median), cv, np.log(n)])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_centroid_distances(labels):
        return np.stack(
            [
                ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in np.unique(labels)
            ]
        )

    costs = []
    for labels in np.random.default_rng(0).integers(4, size=(30, len(points))):
        for _ in range(50):
            labels = squared_centroid_distances(labels).argmin(axis=0)
        costs.append(squared_centroid_distances(labels).min(axis=0).sum())
    assert squared_centroid_distances(segment)[
        segment, np.arange(len(points))
    ].sum() <= 1.02 * min(costs)
    assert (
        squared_centroid_distances(segment).argmin(axis=0) == segment
    ).mean() >= 0.99
    assert (np.diff([points[segment == k, 0].mean() for k in range(4)]) > 0).all()
    assert_same_rows(
        models.buyer_cadence_segments(spark, sample_dir), rows, tolerance=0
    )


@pytest.mark.parametrize(
    ("medians", "expected"),
    [
        ([], []),
        ([7, 7], [0, 0]),
        ([30, 7, 30], [1, 0, 1]),
        ([7, 7.001, 7.002, 900], [0, 1, 2, 3]),
    ],
)
def test_segmentation_handles_very_few_buyers(spark, tmp_path, medians, expected):
    buyers = table(
        spark,
        BUYER_SCHEMA,
        [(str(user_idx), 3, median, 0.1) for user_idx, median in enumerate(medians)],
    )
    segments.fit_segments(buyers).save(spark, str(tmp_path))
    assignments = segments.SegmentModel.load(spark, str(tmp_path)).assign(buyers)
    assert [row.segment for row in assignments.collect()] == expected


def test_gap_forecasts_beat_category_median_on_holdout(spark, sample_dir, sample_gaps):
    rows = rows_of(models.next_gap_forecast(spark, sample_dir))
    training_gaps = [
        row for row in sample_gaps if row["order_date"] < datetime(2025, 7, 1)
    ]
    medians = {
        category: np.median(gaps)
        for category, gaps in brute_force.samples_by(training_gaps, "category").items()
    }
    global_median = np.median([row["gap"] for row in training_gaps])
    actual, baseline, predicted = columns(
        rows, "actual_days", "baseline_days", "predicted_days"
    )
    assert len(rows) == len(sample_gaps) - len(training_gaps)
    assert list(baseline) == [
        medians.get(row["category"], global_median) for row in rows
    ]
    assert predicted.min() >= 1
    assert np.abs(actual - predicted).mean() < 0.95 * np.abs(actual - baseline).mean()
    assert_same_rows(models.next_gap_forecast(spark, sample_dir), rows, tolerance=0)


def test_gap_forecasts_have_no_target_leakage(spark):
    histories = {
        ("ann", "A"): [0, 7, 14, 21, 28],
        ("bo", "A"): [0, 7, 14, 21, 99],
        ("cy", "new"): [30, 33],
    }
    gaps = forecast.gaps_with_history(purchases_table(spark, histories))
    is_training = F.col("order_date") < timestamp_ntz_lit(day(25))
    for training_gaps, expected in ((gaps.where(is_training), 7), (gaps.limit(0), 1)):
        predictions = forecast.fit_forecaster(training_gaps).predict(
            gaps.where(~is_training)
        )
        assert [row.predicted_days for row in predictions.collect()] == [expected] * 3


def test_propensity_beats_recency_baseline_on_holdout(spark, sample_dir):
    scored = models.return_propensity(spark, sample_dir)
    reference_sql = """SELECT user_id, category, count(DISTINCT order_date) FILTER (order_date < '2025-10-01') AS n_visits,
                      (epoch_us(TIMESTAMP '2025-10-01') - epoch_us(max(order_date) FILTER (order_date < '2025-10-01')))
                          // 86400000000 AS days_since,
                      bool_or(order_date >= '2025-10-01' AND order_date < '2025-11-30') AS returned
               FROM purchases WHERE user_id || category IS NOT NULL GROUP BY user_id, category HAVING n_visits > 0"""
    assert_same_rows(
        scored.drop("probability"), sql_rows(connect_duckdb(sample_dir), reference_sql)
    )
    assert_same_rows(models.return_propensity(spark, sample_dir), scored, tolerance=0)

    probability, days_since, returned = columns(
        scored, "probability", "days_since", "returned"
    )
    metrics = index_by_key(propensity.evaluate_propensity(scored), "predictor")
    assert metrics["model"]["auc"] == pytest.approx(
        brute_force.roc_auc(probability, returned), abs=1e-4
    )
    assert metrics["baseline"]["auc"] == pytest.approx(
        brute_force.roc_auc(-days_since, returned)
    )
    assert metrics["model"]["squared_error"] == pytest.approx(
        ((probability - returned) ** 2).mean()
    )
    assert metrics["model"]["auc"] > metrics["baseline"]["auc"]
    assert metrics["model"]["squared_error"] < metrics["baseline"]["squared_error"]


def test_propensity_training_ignores_future_rows(spark, messy_dir):
    purchases = read_table(spark, messy_dir, "purchases")
    past_purchases = purchases.where(F.col("order_date") < timestamp_ntz_lit(day(300)))
    full_data_model, past_data_model = (
        propensity.fit_return_model(df, day(300), HORIZON)
        for df in (purchases, past_purchases)
    )
    assert full_data_model == past_data_model


def test_propensity_defaults_to_one_half_without_training_rows(spark):
    purchases = purchases_table(spark, {("ann", "A"): [0]})
    model = propensity.fit_return_model(purchases, day(5), HORIZON)
    scored = model.score(propensity.build_return_features(purchases, day(5), HORIZON))
    assert scored.first().probability == pytest.approx(0.5)


def test_hmm_flags_cadence_changes_but_not_skipped_purchases(spark):
    rng = np.random.default_rng(4)
    gap_patterns = {
        "weekly": [7] * 20,
        "monthly": [30] * 20,
        "skipper": [7] * 9 + [14] + [7] * 10,
        "changer": [7] * 12 + [30] * 8,
    }
    histories = {
        (f"{name} {user_idx}", "Pantry"): np.cumsum(
            [0, *(gaps * rng.uniform(0.85, 1.15, len(gaps))).round()]
        )
        for name, gaps in gap_patterns.items()
        for user_idx in range(15)
    }
    sequences = habits.build_gap_sequences(
        purchases_table(spark, histories | {("ann", "Kites"): [0, 5]})
    )
    labeled_gaps = rows_of(
        habits.label_cadence_states(sequences, habits.fit_cadence_hmm(sequences))
    )
    assert len(labeled_gaps) == 60 * 20 + 1
    changes = [row for row in labeled_gaps if row["is_change"]]
    expected = {
        (user, day(days[13]))
        for (user, _), days in histories.items()
        if user.startswith("changer")
    }
    assert {(row["user_id"], row["order_date"]) for row in changes} == expected
    assert [row["rhythm_days"] for row in changes] == pytest.approx([30] * 15, rel=0.05)


def test_hmm_recovers_states_and_change_points_from_noisy_gaps(spark):
    """Half of the buyers switch cadence once if their category has more than one. 5% of purchases are skipped."""
    rng = np.random.default_rng(7)
    cadence_params = {
        "one": ([180], 20),
        "two": ([7, 14], 1.5),
        "three": ([30, 60, 90], 5),
    }
    histories, true_change_points = {}, {}
    for category, (cadences, noise_std) in cadence_params.items():
        for user_idx in range(120):
            old_cadence, new_cadence = rng.permutation(cadences)[
                [0, -1 if user_idx % 2 else 0]
            ]
            change_point = rng.integers(8, 22)
            mean_gaps = np.where(
                np.arange(30) < change_point, old_cadence, new_cadence
            ) * rng.choice([1, 2], 30, p=[0.95, 0.05])
            histories[str(user_idx), category] = np.cumsum(
                [0, *np.maximum(rng.normal(mean_gaps, noise_std).round(), 1)]
            )
            if old_cadence != new_cadence:
                true_change_points[str(user_idx), category] = change_point
    sequences = habits.build_gap_sequences(purchases_table(spark, histories))
    model = habits.fit_cadence_hmm(sequences)
    for row in model.collect():
        fitted_cadences = [math.exp(state.level) - 0.5 for state in row.rhythms]
        assert fitted_cadences == pytest.approx(
            cadence_params[row.category][0], rel=0.08
        )

    changes = rows_of(habits.label_cadence_states(sequences, model).where("is_change"))
    assert "one" not in {row["category"] for row in changes}
    true_positives = 0
    for row in changes:
        key = row["user_id"], row["category"]
        true_positives += (
            key in true_change_points
            and abs(
                [*map(day, histories[key])].index(row["order_date"])
                - 1
                - true_change_points[key]
            )
            <= 2
        )
    assert true_positives >= 0.9 * max(len(changes), len(true_change_points))


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (models.habit_change_model, "purchases"),
        (models.club_habit_changes, "club_orders"),
    ],
)
def test_every_gap_is_assigned_a_well_separated_category_state(
    spark, sample_dir, tmp_path, query, source
):
    labeled_gaps = index_by_key(query(spark, sample_dir, str(tmp_path)), "line_id")
    gaps = brute_force.gap_rows(rows_of(read_table(spark, sample_dir, source)))
    assert {line_id: row["interval_days"] for line_id, row in labeled_gaps.items()} == {
        row["line_id"]: row["gap"] for row in gaps
    }
    saved_model = spark.read.parquet(str(tmp_path / "rhythms")).select(
        "category", "rhythms.level"
    )
    levels_by_category = dict(saved_model.collect())
    assert all(
        (np.diff(levels) >= math.log(habits.MIN_RATIO)).all()
        for levels in levels_by_category.values()
    )
    for row in labeled_gaps.values():
        assert math.isclose(
            math.log(row["rhythm_days"] + 0.5),
            levels_by_category[row["category"]][row["rhythm"]],
        )
    assert sum(row["is_change"] for row in labeled_gaps.values()) < 0.05 * len(
        labeled_gaps
    )
