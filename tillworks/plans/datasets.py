"""Dataset-level loading, data quality and summary jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    campaigns,
    estimates,
    products,
    promotions,
    quality,
    segments,
    summaries,
)
from tillworks.analytics.summaries import LineTotals, totals_as_lines
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import load_tables, read_table, read_tables
from tillworks.sources.sinks import OutputSink

_ACTIVITY_TABLES = (
    "transaction_lines",
    "campaigns",
    "coupons",
    "coupon_redemptions",
    "promotions",
)
_HOUSEHOLD_TABLES = (
    "transaction_lines",
    "demographics",
    "campaigns",
    "coupons",
    "coupon_redemptions",
)


def load_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all eight tables with their declared schemas and report each table's size and distinct key count."""
    return quality.summarise_tables(load_tables(spark, input_dir))


def data_quality_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column for nulls, zeros and distinct values, and count duplicate rows.

    Writes the profile with column types, the values of coded columns and the uncategorised products.
    """
    tables = load_tables(spark, input_dir)
    outputs = OutputSink(spark, output_dir).write_all(
        column_profile=lambda: quality.profile_tables(tables),
        coded_values=lambda: quality.coded_values(tables),
        uncategorised_products=lambda: tables["products"].filter(
            "product_category IS NULL"
        ),
    )
    return outputs["column_profile"].drop("column_type")


def coded_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows per value of the week and demographic columns, to detect undocumented codes."""
    return quality.coded_values(
        load_tables(spark, input_dir, list(quality.CODED_COLUMNS))
    )


def join_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure fan-out and row loss for common joins, as a check before aggregating over them."""
    return quality.audit_join_fanout(load_tables(spark, input_dir))


def household_presence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each household's rows per table, for selecting audiences such as shoppers never sent a campaign."""
    return quality.compute_household_coverage(
        load_tables(spark, input_dir, _HOUSEHOLD_TABLES)
    )


def household_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the overlap between shoppers, households with demographics, campaign recipients and coupon redeemers."""
    return quality.household_overlap(household_presence(spark, input_dir))


def sales_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate line counts and sales by day, week and month, with monthly coupon redemptions."""
    lines, redemptions = read_tables(
        spark, input_dir, "transaction_lines", "coupon_redemptions"
    )
    return summaries.sales_series(LineTotals.of(lines), redemptions)


def activity_distributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise activity per basket, household, coupon and promoted product using exact quantiles."""
    tables = load_tables(spark, input_dir, _ACTIVITY_TABLES)
    totals = LineTotals.of(tables["transaction_lines"])
    counts = summaries.compute_activity_frequencies(
        tables, totals, summaries.DESCRIBED_MEASURES
    )
    return summaries.activity_distributions(counts)


def summary_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute histograms of line and basket values and of campaign, coupon and promotion activity."""
    tables = load_tables(spark, input_dir, [*_ACTIVITY_TABLES, "campaign_descriptions"])
    totals = LineTotals.of(tables["transaction_lines"])
    counts = summaries.compute_activity_frequencies(
        tables, totals, summaries.HISTOGRAM_BINS
    )
    return summaries.compute_activity_histograms(materialize(counts))


def dataset_summary_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise all tables in one row of headline metrics and write the supporting detail tables."""
    tables = load_tables(spark, input_dir)
    sink = OutputSink(spark, output_dir)
    totals = LineTotals.of(tables["transaction_lines"]).stored()
    placements = tables["promotions"]
    by_household = totals_as_lines(totals.by_household)
    by_product = totals_as_lines(totals.by_product_and_value)
    coverage = quality.compute_household_coverage(
        tables | {"transaction_lines": by_household}
    )

    def write_summaries() -> dict[str, DataFrame]:
        measures = [*summaries.DESCRIBED_MEASURES, *summaries.HISTOGRAM_BINS]
        counts = materialize(
            summaries.compute_activity_frequencies(tables, totals, measures)
        )
        return sink.write_all(
            headline=lambda: summaries.headline(tables, totals, counts),
            activity_distributions=lambda: summaries.activity_distributions(counts),
            summary_histograms=lambda: summaries.compute_activity_histograms(counts),
        )

    def write_details() -> dict[str, DataFrame]:
        return sink.write_all(
            sales_series=lambda: summaries.sales_series(
                totals, tables["coupon_redemptions"]
            ),
            demographic_profile=lambda: segments.demographic_profile(
                tables["demographics"], by_household
            ),
            catalog_mix=lambda: products.catalog_mix(tables["products"]),
            campaign_reach=lambda: campaigns.campaign_reach(
                tables["campaigns"], tables["campaign_descriptions"], tables["coupons"]
            ),
            promotion_activity=lambda: promotions.promotion_activity(placements),
            household_overlap=lambda: quality.household_overlap(coverage),
            top_sellers_promoted=lambda: promotions.top_sellers_promoted(
                by_product, placements
            ),
        )

    outputs, _ = in_parallel(spark, write_summaries, write_details)
    return outputs["headline"]


def approx_category_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct households and baskets per category and week, with overall totals as week 0.

    Writes the weekly sketches, which ``estimates.estimate_reach_between`` uses to estimate reach for any week range.
    """
    sketches = estimates.weekly_category_sketches(
        *read_tables(spark, input_dir, "transaction_lines", "products")
    )
    return estimates.estimate_category_reach(
        OutputSink(spark, output_dir).write("weekly_category_sketches", sketches)
    )


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of line and basket value per store and across all stores."""
    return estimates.estimate_value_quantiles(
        read_table(spark, input_dir, "transaction_lines")
    )
