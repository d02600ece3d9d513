"""Coupon coverage and redemption.

A coupon can cover thousands of products and a redemption does not identify the product bought, so joining the two
tables fans out redemptions. Redemptions are therefore pre-aggregated to one row per coupon, except in
``redemption_details``, where the fan-out is intended.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    when,
)

from tillworks.analytics.lines import sum_sales_cents, with_product_attributes
from tillworks.functions.labels import money_label, product_label
from tillworks.functions.numbers import cents_to_dollars, percent, rounded_percent
from tillworks.operators.distributions import describe, build_frequency_table
from tillworks.operators.joins import many_to_many_join
from tillworks.operators.ordering import global_rank, rank_within_groups, top_k
from tillworks.operators.sampling import number_duplicates
from tillworks.operators.tabulation import (
    fill_on_spine,
    create_level_table,
    union_with_label,
)
from tillworks.runtime import lookup_side, materialize
from tillworks.sources.schemas import DEMOGRAPHIC_ANSWERS, PRODUCT_ATTRIBUTES

# Minimum success rate (percentage of a product's coupons redeemed) for each tier.
SUCCESS_TIERS = {"High": 100, "Good": 75, "Average": 25, "Under": 0}

# Number of products per tier in the opportunities list.
OPPORTUNITIES_PER_TIER = {"Under": 10, "Average": 10, "High": 5}

# (primary, fallback) success rate ranges for each optimisation list. The fallback applies if the primary is empty.
OPTIMISATION_LISTS = {
    "improvement": ((0, 25), (0, 50)),
    "strategic": ((25, 75), (50, 100)),
}


def _count_redemptions_per_coupon(redemptions: DataFrame) -> DataFrame:
    return redemptions.groupBy("coupon_upc").agg(count("*").alias("redemptions"))


def get_coupon_offers(campaigns: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return exposures to campaigns that have coupons."""
    return campaigns.join(
        lookup_side(coupons.select("campaign_id").distinct()), "campaign_id"
    )


def compute_coupon_usage(coupons: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Compute each coupon's ``products_covered``, lowest ``campaign_id`` and ``redemptions`` (0 if none)."""
    coverage = coupons.groupBy("coupon_upc").agg(
        count_distinct("product_id").alias("products_covered"),
        F.min("campaign_id").alias("campaign_id"),
    )
    return fill_on_spine(
        coverage,
        _count_redemptions_per_coupon(redemptions),
        ["coupon_upc"],
        ["redemptions"],
    )


def coupon_performance(
    coupons: DataFrame, redemptions: DataFrame, high_use_above: int = 50
) -> DataFrame:
    """Rank the output of ``compute_coupon_usage`` by redemptions and flag high-use coupons."""
    usage = compute_coupon_usage(coupons, redemptions)
    ranked = global_rank(
        usage, [], [desc("redemptions"), "coupon_upc"], "redemption_rank"
    )
    return ranked.withColumn("high_use", col("redemptions") > high_use_above)


def coupon_overview(usage: DataFrame) -> DataFrame:
    """Summarise the output of ``compute_coupon_usage`` as one row of product coverage and redemption metrics."""
    return usage.selectExpr(
        "count(*) AS coupons",
        "avg(products_covered) AS mean_products",
        "max(products_covered) AS max_products",
        "avg(IF(products_covered = 1, 100, 0)) AS single_product_pct",
        "avg(IF(products_covered > 1, 100, 0)) AS multi_product_pct",
        "count_if(redemptions > 0) AS redeemed_coupons",
        "avg(IF(redemptions > 0, 100, 0)) AS redeemed_pct",
        "coalesce(sum(redemptions), 0) AS total_redemptions",
        "avg(redemptions) AS mean_redemptions",
    )


def compute_product_success(
    coupons: DataFrame, redemptions: DataFrame, min_coupons: int = 3
) -> DataFrame:
    """Count coupons and campaigns offered and redeemed per product, and compute its coupon success rate.

    Products with fewer than ``min_coupons`` coupons are excluded.
    """
    return (
        coupons.join(
            lookup_side(_count_redemptions_per_coupon(redemptions)),
            "coupon_upc",
            "left",
        )
        .selectExpr(
            "product_id",
            "redemptions",
            "stack(2, true, coupon_upc, false, campaign_id) AS (is_coupon, id)",
        )
        .groupBy("product_id", "is_coupon", "id")
        .agg(expr("count(redemptions) > 0 AS was_redeemed"))
        .groupBy("product_id")
        .agg(
            expr("count_if(is_coupon) AS coupons_offered"),
            expr("count_if(is_coupon AND was_redeemed) AS coupons_redeemed"),
            expr("count_if(NOT is_coupon) AS campaigns_offered"),
            expr("count_if(NOT is_coupon AND was_redeemed) AS campaigns_redeemed"),
        )
        .filter(col("coupons_offered") >= min_coupons)
        .withColumn("success_pct", percent("coupons_redeemed", "coupons_offered"))
    )


def with_tiers(success_rates: DataFrame) -> DataFrame:
    """Add ``tier`` and ``tier_rank`` (by descending coupons offered) to the output of ``compute_product_success``."""
    tier = coalesce(
        *(
            when(col("success_pct") >= min_pct, name)
            for name, min_pct in SUCCESS_TIERS.items()
        )
    )
    ranked = global_rank(
        success_rates.withColumn("tier", tier),
        ["tier"],
        [desc("coupons_offered"), "product_id"],
    )
    return ranked.selectExpr(*success_rates.columns, "tier", "int(rank) AS tier_rank")


def tier_counts(tiered_products: DataFrame) -> DataFrame:
    """Count products per tier, including empty tiers, with the total below the 'Good' tier on every row."""
    counts = tiered_products.groupBy("tier").agg(
        count("*").alias("products"),
        count_if(col("success_pct") < SUCCESS_TIERS["Good"]).alias("below_good"),
    )
    tiers = create_level_table(
        tiered_products.sparkSession, "tier", list(SUCCESS_TIERS)
    )
    filled = fill_on_spine(tiers, counts, ["tier"], ["products", "below_good"])
    return filled.withColumn("below_good", expr("sum(below_good) OVER ()"))


def get_opportunities_in_range(
    success_rates: DataFrame, lower_pct: float, upper_pct: float, k: int = 8
) -> DataFrame:
    """Return the top ``k`` products by coupons offered with a success rate in ``[lower_pct, upper_pct)``.

    Useful as a fallback when a standard tier is empty.
    """
    in_range = success_rates.filter(
        (col("success_pct") >= lower_pct) & (col("success_pct") < upper_pct)
    )
    return top_k(in_range, k, [desc("coupons_offered"), "product_id"])


def build_optimisation_lists(
    success_rates: DataFrame, products: DataFrame, lines: DataFrame, k: int = 8
) -> DataFrame:
    """Return the top ``k`` products for each of the ``OPTIMISATION_LISTS``, with their sales.

    ``success_rates`` should be the materialized output of ``compute_product_success``.
    """

    def select_top_products(
        primary_range: tuple[float, float], fallback_range: tuple[float, float]
    ) -> DataFrame:
        use_fallback = get_opportunities_in_range(
            success_rates, *primary_range, k
        ).isEmpty()
        top_products = get_opportunities_in_range(
            success_rates, *(fallback_range if use_fallback else primary_range), k
        )
        return top_products.withColumn("fallback", lit(use_fallback))

    selected = materialize(
        union_with_label(
            "list_name",
            {
                name: select_top_products(*ranges)
                for name, ranges in OPTIMISATION_LISTS.items()
            },
        )
    )
    sales = (
        lines.join(broadcast(selected), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(sum_sales_cents())
    )
    enriched = with_product_attributes(
        selected, products, "product_category", "product_type", "brand"
    )
    return fill_on_spine(enriched, sales, ["product_id"], ["cents"]).select(
        "list_name",
        col("rank").alias("list_rank"),
        "product_id",
        "fallback",
        "coupons_offered",
        "coupons_redeemed",
        "success_pct",
        product_label().alias("product_label"),
        cents_to_dollars("cents").alias("sales"),
        money_label(cents_to_dollars("cents"), 0).alias("sales_label"),
    )


def compute_department_success(
    success_rates: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute mean, median and pooled product success rates per department, ranked by the pooled rate."""
    counts = build_frequency_table(
        with_product_attributes(success_rates, products, "department").filter(
            "department IS NOT NULL"
        ),
        ["department"],
        "success_pct",
        redeemed=col("coupons_redeemed"),
        available=col("coupons_offered"),
    )
    return (
        describe(
            counts,
            ["department"],
            {"median_pct": 0.5},
            redeemed=F.sum("redeemed"),
            available=F.sum("available"),
        )
        .selectExpr(
            "department",
            "units AS products",
            "mean AS mean_pct",
            "median_pct",
            "redeemed",
            "available",
        )
        .withColumn("pooled_pct", rounded_percent("redeemed", "available", 1))
        .withColumn("above_half", col("pooled_pct") > 50)
        .withColumn(
            "success_rank", rank_within_groups([], desc("pooled_pct"), "department")
        )
    )


def department_coverage(success_rates: DataFrame, products: DataFrame) -> DataFrame:
    """Count the rated products and those excluded from ``compute_department_success`` for having a null department."""
    return with_product_attributes(success_rates, products, "department").selectExpr(
        "count(*) AS products", "count_if(department IS NULL) AS without_department"
    )


def build_product_drilldown(coupons: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Compute coupon count, maximum coupon coverage, redemptions and distinct redeemers per product with coupons.

    Distinct household counts are not additive across coupons. A product's count is that of its top coupon (the one
    with the most households) plus the households that redeemed only its other coupons. This keeps the coupon with the
    largest fan-out out of the many-to-many join.
    """
    usage = redemptions.groupBy("coupon_upc").agg(
        count("*").alias("redemptions"), count_distinct("household_id").alias("users")
    )
    product_coupons = lookup_side(coupons.groupBy("product_id", "coupon_upc").count())
    coverage = product_coupons.groupBy("coupon_upc").agg(count("*").alias("width"))
    product_stats = materialize(
        product_coupons.join(
            lookup_side(coverage.join(usage, "coupon_upc", "left")), "coupon_upc"
        )
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("coupon_rows"),
            count("*").alias("coupons"),
            F.max("width").alias("widest_coupon"),
            expr("coalesce(sum(redemptions), 0) AS redemptions"),
            count("users").alias("redeemed_coupons"),
            F.max("users").alias("leading_users"),
            max_by("coupon_upc", "users").alias("leading_upc"),
        )
    )
    other_coupons = materialize(
        product_coupons.join(product_stats.filter("redeemed_coupons > 1"), "product_id")
        .filter("coupon_upc != leading_upc")
        .select("product_id", "coupon_upc", "leading_upc")
    )
    redeemers = lookup_side(redemptions.select("coupon_upc", "household_id").distinct())
    additional_redeemers = (
        many_to_many_join(other_coupons, redeemers, "coupon_upc")
        .join(
            redeemers.withColumnRenamed("coupon_upc", "leading_upc"),
            ["leading_upc", "household_id"],
            "left_anti",
        )
        .groupBy("product_id")
        .agg(count_distinct("household_id").alias("further_users"))
    )
    return (
        product_stats.join(additional_redeemers, "product_id", "left")
        .withColumn(
            "redeeming_households",
            expr("coalesce(leading_users, 0) + coalesce(further_users, 0)"),
        )
        .drop("leading_upc", "leading_users", "further_users")
    )


def redemption_details(
    redemptions: DataFrame,
    coupons: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    """Join each redemption by a household with demographics to every catalog product its coupon covers."""
    numbered_redemptions = number_duplicates(
        redemptions, "redemption_copy"
    ).withColumnRenamed("campaign_id", "redemption_campaign_id")
    numbered_coupons = number_duplicates(coupons, "coupon_copy").withColumnRenamed(
        "campaign_id", "coupon_campaign_id"
    )
    return (
        many_to_many_join(
            numbered_redemptions.join(demographics, "household_id"),
            numbered_coupons,
            "coupon_upc",
        )
        .join(products, "product_id")
        .select(
            "household_id",
            "coupon_upc",
            "redemption_date",
            "redemption_campaign_id",
            "coupon_campaign_id",
            "product_id",
            *PRODUCT_ATTRIBUTES,
            *DEMOGRAPHIC_ANSWERS,
        )
    )
