"""Test boundary conditions and options for labels and features against hand-computed results."""

import pytest

from tests.comparing import assert_rows
from tests.made_up import before_end, line, table
from tillworks.analytics import churn, coupons, features, lines, trips
from tillworks.operators.tabulation import create_local_table


@pytest.fixture
def purchases(spark):
    rows = [
        line(1, 10, 10, before_end(days=72, hours=12)),
        line(1, 11, 5, before_end(days=41, hours=12)),
        line(1, 11, 10, before_end(days=41, hours=12)),
        line(1, 12, 2),
        line(2, 20, 8, before_end(weeks=12)),
        line(2, 21, 4, before_end(days=20, hours=23)),
        line(3, 30, 6, before_end(weeks=8)),
        line(3, 31, 1, before_end(days=21)),
        line(4, 40, 3, before_end(weeks=4)),
    ]
    return table(spark, "transaction_lines", rows)


def test_churn_begins_after_exactly_21_full_days(purchases):
    labels = churn.with_churn(features.shoppers(purchases)).drop("last_purchase")
    assert_rows(labels, [(1, 0, 0), (2, 20, 0), (3, 21, 1), (4, 28, 1)])
    assert (
        churn.with_churn(features.shoppers(purchases), 28).filter("churn = 1").count()
        == 1
    )


def test_frequency_counts_lines_and_basket_size_is_average_spend(purchases):
    matrix = churn.build_model_matrix(purchases).select(
        "household_id", *churn.MODEL_FEATURES
    )
    assert_rows(
        matrix,
        [(1, 27.0, 4, 9.0), (2, 12.0, 2, 6.0), (3, 7.0, 2, 3.5), (4, 3.0, 1, 3.0)],
    )


def test_as_of_cutoff_applies_to_features_but_not_label(purchases):
    matrix = churn.build_model_matrix(purchases, as_of=before_end(weeks=8)).select(
        "household_id", "churn", "total_spend"
    )
    assert_rows(matrix, [(1, 0, 10.0), (2, 0, 8.0), (3, 1, 6.0), (4, 1, 0.0)])


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [(1, 0.5, 1.0), (2, 0.0, 0.0), (3, 0.0, 0.0)]),
        ({"missing_as_zero": True}, [(1, 0.5, 1.0), (2, -1.0, -1.0), (3, 0.0, 0.0)]),
        ({"unit": "basket"}, [(1, 0.5, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0)]),
        ({"weeks": 2}, [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 0.0, 0.0)]),
    ],
)
def test_trend_windows_include_start_and_exclude_end(purchases, options, expected):
    trends = features.household_trends(purchases, **options)
    assert_rows(trends.select("household_id", "spend_trend", "visit_trend"), expected)


def test_trip_gaps_use_calendar_days(purchases):
    cadence = trips.household_cadence(trips.get_shopping_days(purchases))
    assert_rows(
        cadence.select("household_id", "trips", "median_gap"),
        [(1, 3, 36.0), (2, 2, 63.0), (3, 2, 35.0)],
    )


def test_churn_signals_compare_order_values_exactly(spark):
    past = [
        line(household, basket, 0.1, before_end(days=30))
        for household in (1, 2, 3, 4)
        for basket in (1, 2, 3)
    ]
    recent = [
        line(1, 4, 0.1),
        line(2, 4, 0.09),
        *(line(4, basket, 0.01) for basket in (4, 5, 6)),
    ]
    signals = features.compute_churn_signals(
        table(spark, "transaction_lines", past + recent)
    )
    assert_rows(
        signals.select("household_id", "signal"),
        [(1, "weak"), (2, "strong"), (3, "strong"), (4, "none")],
    )


def test_left_join_enrichment_keeps_unmatched_lines(spark, purchases):
    dimensions = table(spark, "products", [{"product_id": 1}]), table(
        spark, "demographics", [{"household_id": 2}]
    )
    assert [
        lines.enrich_lines(purchases, *dimensions, how).count()
        for how in ("inner", "left")
    ] == [2, 9]


def test_multi_product_coupon_does_not_inflate_redemption_count(spark):
    coupons_df = table(
        spark,
        "coupons",
        [{"coupon_upc": 7, "product_id": n, "campaign_id": 9 - n} for n in (1, 2, 3)],
    )
    redemptions_df = table(
        spark,
        "coupon_redemptions",
        [{"household_id": 1, "coupon_upc": 7, "campaign_id": 6}] * 2,
    )
    assert_rows(
        coupons.coupon_performance(coupons_df, redemptions_df, high_use_above=1),
        [(7, 3, 6, 2, 1, True)],
    )


def test_opportunities_support_custom_success_rate_range(spark):
    rows = [(1, 3, 50.0), (2, 9, 99.0), (3, 20, 100.0), (4, 30, 49.0)]
    success_df = create_local_table(
        spark, rows, "product_id long, coupons_offered long, success_pct double"
    )
    assert_rows(
        coupons.get_opportunities_in_range(success_df, 50, 100).select(
            "product_id", "rank"
        ),
        [(2, 1), (1, 2)],
    )
