"""Test the campaign, promotion, product and store analyses against hand-computed results."""

from datetime import date, datetime

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows, get_reference_sql
from tests.made_up import before_end, line, table
from tillworks.analytics import (
    attribution,
    campaigns,
    coupons,
    products,
    segments,
    traffic,
)
from tillworks.operators import distributions
from tillworks.operators.tabulation import create_local_table
from tillworks.plans import datasets, extracts, households, marketing
from tillworks.sources.schemas import SCHEMAS

pytestmark = pytest.mark.background


def make_table(spark, name: str, *rows: tuple):
    return create_local_table(spark, rows, SCHEMAS[name])


@pytest.mark.parametrize("shift", [10, 100])
def test_results_are_invariant_to_week_offset(spark, awkward_tables, shift, tmp_path):
    tables = made_up.awkward_tables()
    for name in ("transaction_lines", "promotions"):
        tables[name] = [row | {"week": row["week"] + shift} for row in tables[name]]
    shifted_dir = made_up.write_tables(tmp_path, **tables)

    for job in (households.promotion_reliance, marketing.promotion_sales_lift):
        assert_matches_sql(
            job(spark, shifted_dir), awkward_tables, get_reference_sql(job)
        )
    reach_dfs = [
        datasets.approx_category_reach(spark, path).filter("week = 0")
        for path in (shifted_dir, awkward_tables)
    ]
    assert_rows(reach_dfs[0].drop("baskets"), reach_dfs[1].drop("baskets").collect())


def test_outlier_does_not_increase_bin_count(spark, tmp_path):
    discounts = {"retail_disc": 0.1, "coupon_disc": 0.1, "coupon_match_disc": 0.1}
    rows = [line(sales=sales, **discounts) for sales in (1, 2, 3, 4, 5, 6, 7, 100_001)]
    histograms = extracts.discount_histograms(
        spark, made_up.write_tables(tmp_path, transaction_lines=rows)
    )
    bins = histograms.filter("amount = 'sales_value'").select("upper_edge", "units")
    assert_rows(bins, [(25_001.0, 7), (50_001.0, 0), (75_001.0, 0), (100_001.0, 1)])


def test_large_histogram_has_one_row_per_bin(at_scale):
    bins = distributions.column_histograms(at_scale.range(2), ["id"], 120_001)
    summary = bins.selectExpr(
        "count(*)", "count(DISTINCT bin)", "max(bin)", "sum(units)"
    )
    assert_rows(summary, [(120_001, 120_001, 120_001, 2)])


def test_win_back_flags_unfinished_campaigns_and_keeps_campaigns_without_lapsed_households(
    spark,
):
    visits = [(1, 1, 1), (1, 6, 10), (2, 1, 1), (2, 12, 31), (3, 5, 20)]
    lines = table(
        spark,
        "transaction_lines",
        [
            line(household, at=datetime(2023, month, day))
            for household, month, day in visits
        ],
    )
    periods = {
        1: ((2023, 6, 1), (2023, 6, 30)),
        2: ((2023, 12, 20), (2024, 1, 20)),
        3: ((2023, 1, 5), (2023, 2, 5)),
    }
    descriptions = [
        (campaign_id, "Type B", date(*start), date(*end))
        for campaign_id, (start, end) in periods.items()
    ]
    exposures_df = make_table(spark, "campaigns", (1, 1), (1, 1), (2, 2))
    expected = [(1, 1, 1, 1, 0, 100.0, 0.0, True), (2, 1, 1, 2, 0, 100.0, 0.0, False)]
    expected += [(3, 0, 0, 0, 0, None, None, False)]
    assert_rows(
        campaigns.compute_win_back(
            lines,
            exposures_df,
            make_table(spark, "campaign_descriptions", *descriptions),
        ),
        expected,
    )


def test_coupon_response_deduplicates_exposures_and_ignores_untargeted_redemptions(
    spark,
):
    demographics_df = table(
        spark, "demographics", [{"household_id": n, "kids_count": "0"} for n in (1, 2)]
    )
    exposures_df = make_table(spark, "campaigns", (1, 1), (1, 1), (1, 1), (1, 2))
    coupons_df = make_table(spark, "coupons", (7, 1, 1), (8, 1, 2))
    redemptions_df = make_table(
        spark, "coupon_redemptions", (1, 7, 1, None), (2, 8, 2, None)
    )
    assert_rows(
        segments.compute_coupon_response(
            demographics_df, exposures_df, coupons_df, redemptions_df
        ),
        [("kids", "No Kids", 2, 1, 50.0, 0.5)],
    )


def test_brand_switching_uses_daily_majority_brand(spark):
    brands = [
        {"product_id": n, "brand": b, "product_category": "MILK"}
        for n, b in enumerate(["National", "Private"])
    ]
    baskets = [[0], [0, 1], [1, 1, 0], [1], [0]]
    rows = [
        line(at=datetime(2023, 1, day), product_id=n)
        for day, basket in enumerate(baskets, 1)
        for n in basket
    ]
    result_df = products.compute_brand_switching(
        table(spark, "transaction_lines", rows), table(spark, "products", brands)
    )
    assert_rows(result_df, [("MILK", 2, 1, 2, 1, 50.0, 50.0)])


def test_previous_rank_uses_only_preceding_calendar_month(spark):
    sales = [
        (2022, 12, 1, 5),
        (2022, 12, 2, 4),
        (2022, 12, 3, 3),
        (2023, 1, 3, 9),
        (2023, 1, 1, 8),
        (2023, 3, 1, 1),
    ]
    rows = [
        line(sales=amount, at=datetime(year, month, 9), product_id=n)
        for year, month, n, amount in sales
    ]
    ranked_df = products.get_monthly_best_sellers(
        table(spark, "transaction_lines", rows), k=2
    )
    expected = [
        (12, 1, 1, None),
        (12, 2, 2, None),
        (1, 3, 1, None),
        (1, 1, 2, 1),
        (3, 1, 1, None),
    ]
    assert_rows(
        ranked_df.selectExpr(
            "month(month)", "product_id", "sales_rank", "previous_rank"
        ),
        expected,
    )


def test_store_peak_hours_count_trips_not_lines(spark):
    rows = (
        [line(basket=1)] * 5
        + [line(basket=n, at=before_end(hours=1)) for n in (2, 3, 4)]
        + [line(store_id=2)]
    )
    peak_hours_df = traffic.get_store_peak_hours(
        table(spark, "transaction_lines", rows), k=1
    )
    assert_rows(peak_hours_df, [(1, 7, 21, 3, 75.0, 1), (2, 7, 22, 1, 100.0, 1)])


def test_attribution_splits_line_sales_between_overlapping_coupons(spark):
    redemption_date = made_up.END.date()
    lines = table(
        spark,
        "transaction_lines",
        [line(sales=3), line(sales=4, product_id=2), line(sales=-3)],
    )
    coupons_df = make_table(
        spark, "coupons", (7, 1, 1), (7, 1, 1), (7, 2, 1), (8, 1, 1), (9, 5, 1)
    )
    redemption_keys = [(1, 7), (1, 7), (1, 8), (1, 9), (1, 10), (2, 7)]
    redemptions_df = make_table(
        spark,
        "coupon_redemptions",
        *(
            (household, coupon, 1, redemption_date)
            for household, coupon in redemption_keys
        ),
    )
    result_df = attribution.attribute_redemptions(
        redemptions_df, coupons_df, lines
    ).select("coupon_upc", "status", "attributed_sales")
    unmatched = [
        (9, "no_product", 0.0),
        (10, "unknown_coupon", 0.0),
        (7, "no_visit", 0.0),
    ]
    assert_rows(result_df, [(7, "matched", 5.5), (8, "matched", 1.5), *unmatched])


def test_empty_tier_falls_back_to_wider_range(spark):
    schema = "product_id long, coupons_offered long, coupons_redeemed long, success_pct double"
    success_df = create_local_table(spark, [(1, 5, 2, 40.0), (2, 5, 4, 80.0)], schema)
    products_df = table(
        spark,
        "products",
        [{"product_id": 1, "product_category": "MILK", "brand": "Private"}],
    )
    result_df = coupons.build_optimisation_lists(
        success_df, products_df, table(spark, "transaction_lines", [line(sales=1234.5)])
    )
    labels = ("MILK: Unknown (Private)", "$1,234")
    expected = [("improvement", True, *labels), ("strategic", False, *labels)]
    assert_rows(
        result_df.select("list_name", "fallback", "product_label", "sales_label"),
        expected,
    )
