import numpy as np
import pytest

from purchase_cadence.operators.influences import compute_stock_up_elasticities
from purchase_cadence.operators.retention import expected_returns, count_wait_outcomes
from purchase_cadence.operators.spellings import normalize_spellings
from tests.building import PURCHASE_SCHEMA, day, purchases_table, table


def test_stock_up_elasticity_controls_for_household_size(spark):
    rows = []
    for household_size in (1, 2, 5):
        quantities = household_size * np.tile([1, 2, 4], 5)
        for category, gaps in (
            ("lasts", 6 * quantities // household_size),
            ("spoils", np.full(15, 20 // household_size)),
        ):
            day_offsets = gaps.cumsum() - gaps
            rows += [
                {
                    "user_id": str(household_size),
                    "category": category,
                    "order_date": day(offset),
                    "quantity": quantity,
                }
                for offset, quantity in zip(day_offsets.tolist(), quantities.tolist())
            ]
    result = compute_stock_up_elasticities(
        table(spark, PURCHASE_SCHEMA, rows)
    ).collect()
    assert {row.category: row.elasticity for row in result} == pytest.approx(
        {"lasts": 1, "spoils": 0}
    )


def test_fixed_cadence_returns_are_forecast_in_correct_week(spark):
    histories = {("ann", "A"): [0, 20, 40], ("bo", "A"): [5, 25], ("cy", "A"): [18, 38]}
    forecast = expected_returns(
        count_wait_outcomes(purchases_table(spark, histories)), weeks=4
    )
    assert sorted(forecast.drop("category").collect()) == [
        (1, 2, 1),
        (2, 2, 0),
        (3, 2, 1),
        (4, 2, 0),
    ]


def test_normalize_spellings_uses_most_frequent_variant_and_is_accent_sensitive(spark):
    names = ["Café", "Café", "CAFÉ ", "Cafe\N{COMBINING ACUTE ACCENT}", "Cafe", None]
    normalized_df = normalize_spellings(
        table(spark, "category string", [(name,) for name in names])
    )
    assert [row.category for row in normalized_df.collect()] == ["Café"] * 4 + [
        "Cafe",
        None,
    ]
