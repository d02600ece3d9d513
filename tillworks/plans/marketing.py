"""Jobs for coupon, campaign and promotion analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    attribution,
    campaigns,
    coupons,
    personalisation,
    promotions,
)
from tillworks.operators.distributions import column_histograms, describe_columns
from tillworks.operators.ordering import limit_per_group
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.sinks import OutputSink

_COUPON_TABLES = ("coupons", "coupon_redemptions")


def coupon_analysis_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each coupon's product coverage and redemptions, counting each redemption once rather than per product.

    Writes this table, its overview, product and department success rates, and campaign redemption rates.
    """
    offers, redemptions, products, descriptions = read_tables(
        spark, input_dir, *_COUPON_TABLES, "products", "campaign_descriptions"
    )
    sink = OutputSink(spark, output_dir)

    def write_coupon_metrics() -> DataFrame:
        performance = sink.write(
            "coupon_performance", coupons.coupon_performance(offers, redemptions)
        )
        sink.write("coupon_overview", coupons.coupon_overview(performance))
        return performance

    def write_product_metrics() -> dict[str, DataFrame]:
        success_rates = materialize(
            coupons.compute_product_success(offers, redemptions)
        )
        return sink.write_all(
            product_coupon_success=lambda: coupons.with_tiers(success_rates),
            department_coupon_success=lambda: coupons.compute_department_success(
                success_rates, products
            ),
        )

    def write_campaign_metrics() -> DataFrame:
        return sink.write(
            "campaign_redemption_rates",
            campaigns.compute_redemption_rates(offers, redemptions, descriptions),
        )

    return in_parallel(
        spark, write_coupon_metrics, write_product_metrics, write_campaign_metrics
    )[0]


def coupon_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise coupon product coverage and the number of coupons redeemed at least once."""
    return coupons.coupon_overview(
        coupons.compute_coupon_usage(*read_tables(spark, input_dir, *_COUPON_TABLES))
    )


def product_coupon_success(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of each product's coupons redeemed at least once, and rank products within four tiers.

    Writes the success rates, their summary and histogram, and the product count and opportunities for each tier.
    """
    sink = OutputSink(spark, output_dir)
    success_rates = coupons.compute_product_success(
        *read_tables(spark, input_dir, *_COUPON_TABLES)
    )
    tiered_products = sink.write(
        "product_coupon_success", coupons.with_tiers(success_rates)
    )
    sink.write_all(
        tier_counts=lambda: coupons.tier_counts(tiered_products),
        success_summary=lambda: describe_columns(tiered_products, ["success_pct"]),
        success_histogram=lambda: column_histograms(
            tiered_products, ["success_pct"], 20
        ),
        opportunities=lambda: limit_per_group(
            tiered_products, "tier_rank", "tier", coupons.OPPORTUNITIES_PER_TIER
        ),
    )
    return tiered_products


def coupon_opportunities(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the top products for coupon optimisation, widening the success rate range if the default has no matches."""
    offers, redemptions, products, lines = read_tables(
        spark, input_dir, *_COUPON_TABLES, "products", "transaction_lines"
    )
    return coupons.build_optimisation_lists(
        materialize(coupons.compute_product_success(offers, redemptions)),
        products,
        lines,
    )


def coupon_sales_attribution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute redemptions to eligible purchases without double-counting sales.

    Writes the attributed redemptions, totals by coupon and campaign, and a quarantine table of unmatched redemptions.
    """
    offers, redemptions, lines = read_tables(
        spark, input_dir, *_COUPON_TABLES, "transaction_lines"
    )
    sink = OutputSink(spark, output_dir)
    attributed = sink.write(
        "traced_redemptions",
        attribution.attribute_redemptions(redemptions, offers, lines),
    )
    sink.write_all(
        sales_by_coupon=lambda: attribution.aggregate_attributed_sales(
            attributed, "coupon_upc"
        ),
        sales_by_campaign=lambda: attribution.aggregate_attributed_sales(
            attributed, "campaign_id"
        ),
        quarantine=lambda: attribution.get_unattributed_redemptions(
            redemptions, attributed
        ),
    )
    return attributed


def personal_coupon_selection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Type A campaign mailings with the 16 coupons that best match each recipient's prior purchases."""
    tables = read_tables(
        spark,
        input_dir,
        "transaction_lines",
        "campaigns",
        "campaign_descriptions",
        "coupons",
    )
    mailings = personalisation.select_coupons(*tables)
    return (
        OutputSink(spark, output_dir)
        .write("mailings", mailings, "campaign_id")
        .select(*mailings.columns)
    )


def product_coupon_drilldown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report coupons, redemptions and redeeming households for each product that has a coupon."""
    return coupons.build_product_drilldown(
        *read_tables(spark, input_dir, *_COUPON_TABLES)
    )


def department_coupon_success(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank departments by coupon redemption success, and write the count of products with no department."""
    offers, redemptions, products = read_tables(
        spark, input_dir, *_COUPON_TABLES, "products"
    )
    success_rates = materialize(coupons.compute_product_success(offers, redemptions))
    return in_parallel(
        spark,
        lambda: coupons.compute_department_success(success_rates, products),
        lambda: OutputSink(spark, output_dir).write(
            "department_coverage", coupons.department_coverage(success_rates, products)
        ),
    )[0]


def campaign_redemption_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank campaigns by redemptions per coupon offered, and compare the campaign types."""
    return campaigns.compute_redemption_rates(
        *read_tables(spark, input_dir, *_COUPON_TABLES, "campaign_descriptions")
    )


def campaign_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each campaign's reach, coupon count, duration and type-level reach, and write their means and extremes."""
    tables = read_tables(
        spark, input_dir, "campaigns", "campaign_descriptions", "coupons"
    )
    reach = materialize(campaigns.campaign_reach(*tables))
    OutputSink(spark, output_dir).write(
        "reach_extremes", campaigns.reach_extremes(reach)
    )
    return reach


def campaign_type_exposures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count exposures and households reached per campaign type."""
    return campaigns.compute_reach_by_type(
        *read_tables(spark, input_dir, "campaigns", "campaign_descriptions")
    )


def campaign_spend_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each campaign's spend uplift by difference-in-differences between recipients and all other shoppers."""
    tables = read_tables(
        spark, input_dir, "transaction_lines", "campaigns", "campaign_descriptions"
    )
    return campaigns.compute_spend_uplift(*tables)


def campaign_win_back(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare reactivation of lapsed recipients and lapsed non-recipients for each campaign."""
    return campaigns.compute_win_back(
        *read_tables(
            spark, input_dir, "transaction_lines", "campaigns", "campaign_descriptions"
        )
    )


def promotion_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count placements by location, channel, week and store, and write the mean, max and min for weeks and stores."""
    activity = materialize(
        promotions.promotion_activity(read_table(spark, input_dir, "promotions"))
    )
    OutputSink(spark, output_dir).write(
        "activity_extremes", promotions.activity_extremes(activity)
    )
    return activity


def top_sellers_promoted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which of the 100 best-selling products were promoted at least once."""
    return promotions.top_sellers_promoted(
        *read_tables(spark, input_dir, "transaction_lines", "promotions")
    )


def promotion_sales_lift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each promoted product's sales in store-weeks with and without a placement."""
    return promotions.compute_sales_lift(
        *read_tables(spark, input_dir, "transaction_lines", "promotions")
    )
