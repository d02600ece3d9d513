"""Purchase analysis by income, age and family segment, limited to merchandise bought by households with demographics.

Transaction lines are pre-aggregated per household before the demographics join. This limits skew: a household's row
count in the join is bounded by the size of the product hierarchy, however many lines it has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    when,
)

from tillworks.analytics.baskets import association_rules, item_support
from tillworks.analytics.coupons import get_coupon_offers
from tillworks.analytics.lines import filter_merchandise, sum_sales_cents
from tillworks.functions.labels import (
    AGE_SEGMENTS,
    INCOME_SEGMENTS,
    NO_KIDS,
    UNKNOWN,
    WITH_KIDS,
    age_segment,
    income_segment,
    kids_segment,
)
from tillworks.functions.numbers import cents_to_dollars, exact_product, percent
from tillworks.operators.distributions import describe_columns
from tillworks.operators.joins import count_rows_by_key
from tillworks.operators.ordering import rank_within_groups, top_k
from tillworks.operators.tabulation import (
    level_counts,
    pivot_table,
    row_count,
    percent_of_group,
    union_with_label,
)
from tillworks.runtime import materialize

DIMENSIONS = ("income", "age", "kids")
PROFILED_DEMOGRAPHICS = (
    "age",
    "income",
    "household_size",
    "kids_count",
    "home_ownership",
)

# Number of top categories and departments to report per segment, keyed by dimension.
TOP_CATEGORIES = {"income": 5, "age": 8, "kids": 10}
TOP_DEPARTMENTS = {"income": 5, "kids": 8}

_SEGMENT_KEYS = ("dimension", "segment")


def household_segments(demographics: DataFrame) -> DataFrame:
    """Assign each household to an ``income``, ``age`` and ``kids`` segment."""
    return demographics.select(
        "household_id",
        income_segment("income").alias("income"),
        age_segment("age").alias("age"),
        kids_segment("kids_count").alias("kids"),
    )


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Compute the count and percentage of households per segment, including 'Unknown'."""
    return (
        level_counts(segments, DIMENSIONS, "households")
        .selectExpr("attribute AS dimension", "level AS segment", "households")
        .withColumn("pct", percent_of_group("households", "dimension"))
    )


def demographic_profile(demographics: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute household count, shopper count and mean spend per level of the ``PROFILED_DEMOGRAPHICS``.

    Percentages use all profiles as the denominator. Home ownership is often missing, so it uses non-null values only.
    """
    household_spend = lines.groupBy("household_id").agg(sum_sales_cents())
    level_stats = level_counts(
        demographics.join(household_spend, "household_id", "left"),
        PROFILED_DEMOGRAPHICS,
        "households",
        count("cents").alias("shoppers"),
        cents_to_dollars(avg("cents")).alias("mean_spend"),
    )
    pct = when(
        expr("attribute = 'home_ownership'"),
        percent_of_group("households", "attribute"),
    ).otherwise(percent("households", row_count(demographics)))
    return level_stats.select(
        "attribute",
        "level",
        "households",
        pct.alias("pct"),
        "level_rank",
        "shoppers",
        "mean_spend",
    )


def aggregate_purchases(
    lines: DataFrame, products: DataFrame, demographics: DataFrame, *attributes: str
) -> DataFrame:
    """Sum ``cents`` and ``quantity`` by profiled household and product attributes, and join the household's segments.

    The analyses below accept the result as ``purchases`` at any grain that includes the attribute they need.
    """
    return (
        filter_merchandise(lines, products, *attributes)
        .groupBy("household_id", *attributes)
        .agg(sum_sales_cents(), F.sum("quantity").alias("quantity"))
        .join(household_segments(demographics), "household_id")
    )


def category_penetration(
    purchases: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute sales, buyers and penetration (percent of a segment's purchasing households) per segment and category."""
    segment_counts = _aggregate_by_segment(purchases, dimensions).selectExpr(
        *_SEGMENT_KEYS, "households AS segment_households"
    )
    return (
        _aggregate_by_segment(purchases, dimensions, "product_category")
        .join(broadcast(segment_counts), list(_SEGMENT_KEYS))
        .select(
            *_SEGMENT_KEYS,
            "product_category",
            "quantity",
            "sales",
            col("households").alias("buyers"),
            "segment_households",
            percent("households", "segment_households").alias("penetration_pct"),
            rank_within_groups(
                _SEGMENT_KEYS, desc("households"), "product_category"
            ).alias("penetration_rank"),
        )
    )


def kids_penetration_gap(penetration: DataFrame, k: int = 10) -> DataFrame:
    """Compute each category's penetration among households with kids minus its penetration among those without.

    The top and bottom ``k`` categories are flagged as ``extreme``.
    """
    segment_aggs = [
        F.max(when(col("segment") == segment, col(column))).alias(f"{prefix}_{suffix}")
        for prefix, segment in (("with", WITH_KIDS), ("without", NO_KIDS))
        for suffix, column in (("buyers", "buyers"), ("size", "segment_households"))
    ]
    # Scaling the gap by both segment sizes gives an integer, so equal gaps tie without floating-point error.
    scaled_gap = exact_product("with_buyers", "without_size") - exact_product(
        "without_buyers", "with_size"
    )
    return (
        penetration.filter("dimension = 'kids'")
        .groupBy("product_category")
        .agg(*segment_aggs)
        .fillna(0)
        .withColumns(
            {
                size_col: expr(f"greatest(max({size_col}) OVER (), 1)")
                for size_col in ("with_size", "without_size")
            }
        )
        .select(
            "product_category",
            percent("with_buyers", "with_size").alias("with_kids_pct"),
            percent("without_buyers", "without_size").alias("no_kids_pct"),
            percent(
                scaled_gap.cast("double"), expr("double(with_size) * without_size")
            ).alias("gap"),
            rank_within_groups([], scaled_gap.desc(), "product_category").alias(
                "gap_rank"
            ),
        )
        .withColumn(
            "extreme", expr(f"gap_rank <= {k:d} OR gap_rank > count(*) OVER () - {k:d}")
        )
    )


def compute_cross_segment_spend(purchases: DataFrame) -> DataFrame:
    """Compute household count and mean sales for each observed combination of known income, age and kids segments."""
    return (
        _aggregate_by_household(purchases)
        .filter((col("income") != UNKNOWN) & (col("age") != UNKNOWN))
        .groupBy(*DIMENSIONS)
        .agg(
            count("*").alias("households"),
            cents_to_dollars(avg("cents")).alias("mean_sales"),
        )
    )


def segment_spending(purchases: DataFrame) -> DataFrame:
    """Compute mean and median household sales and quantity per segment.

    ``cell_mean_sales`` is the unweighted mean over the segment's rows in ``compute_cross_segment_spend``.
    """
    household_totals = materialize(_aggregate_by_household(purchases))
    cross_segment_means = (
        _explode_segments(
            compute_cross_segment_spend(household_totals), DIMENSIONS, "mean_sales"
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(avg("mean_sales").alias("cell_mean_sales"))
    )
    segment_households = _explode_segments(
        household_totals, DIMENSIONS, "cents", "quantity"
    )
    return (
        describe_columns(
            segment_households, ["cents", "quantity"], _SEGMENT_KEYS, {"median": 0.5}
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.max("units").alias("households"),
            expr("max(IF(measure = 'cents', mean, NULL)) / 100 AS mean_sales"),
            expr("max(IF(measure = 'cents', median, NULL)) / 100 AS median_sales"),
            expr("max(IF(measure = 'quantity', mean, NULL)) AS mean_quantity"),
            expr("max(IF(measure = 'quantity', median, NULL)) AS median_quantity"),
        )
        .join(broadcast(cross_segment_means), list(_SEGMENT_KEYS), "left")
    )


def department_by_segment(purchases: DataFrame) -> DataFrame:
    """Compute sales, quantity and household count per segment and department, with segment and overall sales ranks."""
    # Every household is in exactly one kids segment, so those rows add up to the overall sales.
    overall_cents = F.sum(expr("IF(dimension = 'kids', cents, 0)")).over(
        Window.partitionBy("department")
    )
    return (
        _aggregate_by_segment(purchases, DIMENSIONS, "department")
        .withColumn("overall_cents", overall_cents)
        .select(
            *_SEGMENT_KEYS,
            "department",
            "sales",
            "quantity",
            "households",
            rank_within_groups(_SEGMENT_KEYS, desc("cents"), "department").alias(
                "segment_rank"
            ),
            expr(
                "dense_rank() OVER (ORDER BY overall_cents DESC, department) AS overall_rank"
            ),
        )
    )


def department_mix(departments: DataFrame, k: int = 6) -> DataFrame:
    """Pivot sales by kids segment for the top ``k`` departments in ``department_by_segment``, filling nulls with 0."""
    top_departments = departments.filter(
        f"dimension = 'kids' AND overall_rank <= {k:d}"
    )
    pivoted = pivot_table(
        top_departments,
        ["department", "overall_rank"],
        "segment",
        "sales",
        [WITH_KIDS, NO_KIDS],
    )
    return pivoted.withColumnsRenamed(
        {WITH_KIDS: "with_kids_sales", NO_KIDS: "no_kids_sales"}
    )


def compute_brand_share(
    purchases: DataFrame, dimensions: Sequence[str] = ("income", "kids")
) -> DataFrame:
    """Compute each brand's sales, buyer count and percentage of branded sales per segment."""
    return _aggregate_by_segment(purchases, dimensions, "brand").select(
        *_SEGMENT_KEYS,
        "brand",
        "sales",
        "households",
        percent_of_group("cents", *_SEGMENT_KEYS).alias("share_pct"),
    )


def compute_coupon_response(
    demographics: DataFrame,
    campaigns: DataFrame,
    coupons: DataFrame,
    redemptions: DataFrame,
) -> DataFrame:
    """Compute the response rate and redemptions per offer among each segment's coupon recipients.

    An offer is a deduplicated (household, campaign) pair for a campaign with coupons. Only redemptions that match an
    offer count as responses.
    """
    event_tables = {
        "sent": get_coupon_offers(campaigns, coupons),
        "redeemed": redemptions,
    }
    recipients = (
        count_rows_by_key(event_tables, ["household_id", "campaign_id"])
        .filter("sent > 0")
        .groupBy("household_id")
        .agg(count("*").alias("offers"), F.sum("redeemed").alias("redemptions"))
        .join(household_segments(demographics), "household_id")
    )
    return (
        _explode_segments(recipients, DIMENSIONS, "offers", "redemptions")
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            count("*").alias("recipients"),
            expr("count_if(redemptions > 0) AS redeemers"),
            expr("avg(IF(redemptions > 0, 100, 0)) AS response_pct"),
            expr("sum(redemptions) / sum(offers) AS redemptions_per_offer"),
        )
    )


def get_popular_items(
    lines: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
    purchases: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` products by sales and the top ``k`` categories in ``purchases`` by buyer count.

    Products with a null category, department or brand are excluded from the product ranking.
    """
    attributes = ["product_category", "department", "brand"]
    buyer_count = count("*").alias("households")
    product_sales = (
        lines.groupBy("household_id", "product_id")
        .agg(sum_sales_cents(), F.sum("quantity").alias("quantity"))
        .join(demographics, "household_id", "left_semi")
        .groupBy("product_id")
        .agg(*_sum_measures(), buyer_count)
    )
    classified_products = filter_merchandise(
        product_sales, products, *attributes
    ).dropna()
    top_products = top_k(classified_products, k, [desc("cents"), "product_id"], "place")
    household_categories = _aggregate_by_household(
        purchases.filter("product_category IS NOT NULL"), "product_category"
    )
    category_totals = household_categories.groupBy("product_category").agg(
        *_sum_measures(), buyer_count
    )
    top_categories = top_k(
        category_totals, k, [desc("households"), "product_category"], "place"
    )
    return union_with_label(
        "ranking", {"product": top_products, "category": top_categories}
    ).selectExpr(
        "ranking",
        "place",
        "product_id",
        *attributes,
        "quantity",
        "cents / 100 AS sales",
        "households",
    )


def mine_segment_rules(
    lines: DataFrame, products: DataFrame, demographics: DataFrame, min_support: float
) -> DataFrame:
    """Mine category ``association_rules`` per segment, using only the lines of that segment's households."""
    basket_items = (
        filter_merchandise(lines, products)
        .groupBy("household_id", "basket_id")
        .agg(collect_set("product_category").alias("items"))
        .join(household_segments(demographics), "household_id")
        .withColumn("item", explode("items"))
    )
    # Segment names are unique across dimensions, so each segment can be mined as a separate item_level.
    baskets = materialize(
        _explode_segments(basket_items, DIMENSIONS, "basket_id", "item")
        .groupBy("dimension", col("segment").alias("item_level"), "basket_id")
        .agg(collect_set("item").alias("items"))
        .filter("size(items) >= 2")
    )
    basket_counts = materialize(
        baskets.groupBy("dimension", "item_level").agg(
            count("*").alias("segment_baskets")
        )
    )
    support_thresholds = dict.fromkeys(
        [*INCOME_SEGMENTS, *AGE_SEGMENTS, WITH_KIDS, NO_KIDS], min_support
    )
    rules = association_rules(
        baskets, materialize(item_support(baskets)), support_thresholds
    ).join(broadcast(basket_counts), "item_level")
    metric_cols = (
        "baskets",
        "segment_baskets",
        "support",
        "confidence",
        "lift",
        "lift_rank",
    )
    return rules.selectExpr(
        "dimension", "item_level AS segment", "antecedent", "consequent", *metric_cols
    )


def _sum_measures() -> list[Column]:
    return [F.sum("cents").alias("cents"), F.sum("quantity").alias("quantity")]


def _aggregate_by_household(purchases: DataFrame, *attributes: str) -> DataFrame:
    return purchases.groupBy("household_id", *DIMENSIONS, *attributes).agg(
        *_sum_measures()
    )


def _explode_segments(
    df: DataFrame, dimensions: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot the dimension columns into (dimension, segment) rows, dropping unknown segments."""
    return df.unpivot(list(keep_cols), list(dimensions), *_SEGMENT_KEYS).filter(
        col("segment") != UNKNOWN
    )


def _aggregate_by_segment(
    purchases: DataFrame, dimensions: Sequence[str], *attributes: str
) -> DataFrame:
    """Aggregate distinct households, sales and quantity by segment and attributes, dropping null attribute values."""
    non_null_purchases = (
        purchases.dropna(subset=attributes) if attributes else purchases
    )
    return (
        _explode_segments(
            _aggregate_by_household(non_null_purchases, *attributes),
            dimensions,
            *attributes,
            "cents",
            "quantity",
        )
        .groupBy(*_SEGMENT_KEYS, *attributes)
        .agg(count("*").alias("households"), *_sum_measures())
        .withColumn("sales", cents_to_dollars("cents"))
    )
