"""Jobs that build row-level tables for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import campaigns, coupons, lines
from tillworks.functions.numbers import cents
from tillworks.operators.distributions import (
    build_frequency_table,
    histogram,
    unpivot_values,
    sturges_bins,
)
from tillworks.operators.sampling import sample_rows
from tillworks.runtime import materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.schemas import MONEY_COLUMNS
from tillworks.sources.sinks import OutputSink


def enriched_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transaction lines inner-joined with product attributes and household demographics."""
    tables = read_tables(
        spark, input_dir, "transaction_lines", "products", "demographics"
    )
    return OutputSink(spark, output_dir).write(
        "enriched_transactions", lines.enrich_lines(*tables)
    )


def campaign_exposures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write campaign exposures inner-joined with campaign descriptions and household demographics."""
    tables = read_tables(
        spark, input_dir, "campaigns", "campaign_descriptions", "demographics"
    )
    return OutputSink(spark, output_dir).write(
        "campaign_exposures", campaigns.exposures(*tables)
    )


def redemption_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write redemptions joined to every product their coupon covers.

    The join fans out, so do not use this table to count redemptions.
    """
    tables = read_tables(
        spark, input_dir, "coupon_redemptions", "coupons", "products", "demographics"
    )
    return OutputSink(spark, output_dir).write(
        "redemption_details", coupons.redemption_details(*tables)
    )


def unit_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the loyalty and non-loyalty unit price of each transaction line."""
    return lines.compute_unit_prices(read_table(spark, input_dir, "transaction_lines"))


def fully_discounted_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lines where the sales value and all three discounts are non-zero, plus kept and removed row counts."""
    all_lines = read_table(spark, input_dir, "transaction_lines")
    sink = OutputSink(spark, output_dir)
    discounted_lines = sink.write(
        "fully_discounted_lines", lines.filter_lines_with_all_discounts(all_lines)
    )
    sink.write("filter_counts", lines.filter_counts(all_lines, discounted_lines))
    return discounted_lines


def discount_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a histogram of each monetary column for fully discounted lines, binned by Sturges' rule."""
    discounted_lines = lines.filter_lines_with_all_discounts(
        read_table(spark, input_dir, "transaction_lines")
    )
    amounts_in_cents = discounted_lines.select(
        *(cents(column).alias(column) for column in MONEY_COLUMNS)
    )
    counts = materialize(
        build_frequency_table(
            unpivot_values(amounts_in_cents, [], MONEY_COLUMNS, "amount"), ["amount"]
        )
    )
    return histogram(counts, ["amount"], sturges_bins(counts, ["amount"]), unit=100)


def promotion_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 200,000 placements, or all rows if there are fewer."""
    return sample_rows(read_table(spark, input_dir, "promotions"))
