"""Jobs that compare purchasing behavior across income, age and family segments."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import quality, segments
from tillworks.operators.ordering import limit_per_group
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.sinks import OutputSink


def _read_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, input_dir, "transaction_lines", "products", "demographics"
    )


def demographic_product_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return category penetration: the share of each segment's households that buy each category.

    Also writes this table, the top categories, demographic coverage, household segments and their sizes, popular
    products and categories, the kids penetration gap, and spending, department sales and brand share by segment.
    """
    (lines, products, demographics), sink = _read_inputs(spark, input_dir), OutputSink(
        spark, output_dir
    )
    households = segments.household_segments(demographics)

    def write_category_tables(purchases: DataFrame) -> DataFrame:
        penetration = sink.write(
            "category_penetration", segments.category_penetration(purchases)
        )
        sink.write_all(
            top_categories=lambda: limit_per_group(
                penetration, "penetration_rank", "dimension", segments.TOP_CATEGORIES
            ),
            kids_penetration_gap=lambda: segments.kids_penetration_gap(penetration),
        )
        return penetration

    def write_purchase_tables() -> DataFrame:
        product_cols = ("product_category", "department", "brand")
        purchases = materialize(
            segments.aggregate_purchases(lines, products, demographics, *product_cols)
        )
        popular_items = segments.get_popular_items(
            lines, products, demographics, purchases
        )
        return in_parallel(
            spark,
            lambda: write_category_tables(purchases),
            lambda: sink.write("popular_products_and_categories", popular_items),
            lambda: sink.write(
                "segment_spending", segments.segment_spending(purchases)
            ),
            lambda: sink.write(
                "department_by_segment", segments.department_by_segment(purchases)
            ),
            lambda: sink.write(
                "brand_share_by_segment", segments.compute_brand_share(purchases)
            ),
        )[0]

    def write_demographic_tables() -> dict[str, DataFrame]:
        return sink.write_all(
            demographic_coverage=lambda: quality.demographic_coverage(
                lines, demographics
            ),
            household_segments=lambda: households,
            segment_sizes=lambda: segments.segment_sizes(households),
        )

    return in_parallel(spark, write_purchase_tables, write_demographic_tables)[0]


def demographic_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and mean spend of profiled households by age, income, size, children and home ownership."""
    return segments.demographic_profile(
        *read_tables(spark, input_dir, "demographics", "transaction_lines")
    )


def segment_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the households in each income, age and family segment."""
    return segments.segment_sizes(
        segments.household_segments(read_table(spark, input_dir, "demographics"))
    )


def popular_products_and_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 products by sales and the top 10 categories by buyer count among profiled households."""
    inputs = _read_inputs(spark, input_dir)
    return segments.get_popular_items(
        *inputs, segments.aggregate_purchases(*inputs, "product_category")
    )


def kids_penetration_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank categories by the difference in penetration between households with and without children."""
    purchases = materialize(
        segments.aggregate_purchases(
            *_read_inputs(spark, input_dir), "product_category"
        )
    )
    return segments.kids_penetration_gap(
        segments.category_penetration(purchases, ["kids"])
    )


def segment_spending(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare mean and median household spend and quantity across segments."""
    return segments.segment_spending(
        segments.aggregate_purchases(*_read_inputs(spark, input_dir))
    )


def segment_cell_spending(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean household spend for each combination of income, age and family segment."""
    return segments.compute_cross_segment_spend(
        segments.aggregate_purchases(*_read_inputs(spark, input_dir))
    )


def department_by_segment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank departments by sales within each segment.

    Writes the top departments per segment, and the six largest departments pivoted by family segment.
    """
    ranked = materialize(
        segments.department_by_segment(
            segments.aggregate_purchases(*_read_inputs(spark, input_dir), "department")
        )
    )
    OutputSink(spark, output_dir).write_all(
        top_departments=lambda: limit_per_group(
            ranked, "segment_rank", "dimension", segments.TOP_DEPARTMENTS
        ),
        department_mix=lambda: segments.department_mix(ranked),
    )
    return ranked


def brand_share_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the market share of national and private brands within each income and family segment."""
    return segments.compute_brand_share(
        segments.aggregate_purchases(*_read_inputs(spark, input_dir), "brand")
    )


def coupon_response_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return coupon response rates by segment for campaign targeting."""
    tables = read_tables(
        spark, input_dir, "demographics", "campaigns", "coupons", "coupon_redemptions"
    )
    return segments.compute_coupon_response(*tables)


def basket_rules_by_segment(
    spark: SparkSession, input_dir: str, min_support: float = 0.05
) -> DataFrame:
    """Mine category association rules within each income, age and family segment, for tailoring product bundles."""
    return segments.mine_segment_rules(*_read_inputs(spark, input_dir), min_support)
