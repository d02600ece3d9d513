"""Attribute sales of eligible products to coupon redemptions.

Redemptions do not record the purchased product, so each is matched to its household's same-day purchases of products
eligible for the coupon. When several redemptions match a line, its sales are split evenly to avoid double counting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, to_date, when

from tillworks.functions.numbers import cents
from tillworks.operators.joins import many_to_many_join, possible_matches
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import lookup_side, materialize

_OFFER_KEYS = ["coupon_upc", "campaign_id"]
_HOUSEHOLD_DAY_KEYS = ["household_id", "redemption_date"]
_REDEMPTION_KEYS = ["household_id", *_OFFER_KEYS, "redemption_date"]


def attribute_redemptions(
    redemptions_df: DataFrame, coupons_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return each distinct dated redemption with its row count, ``status``, matched line count and attributed sales."""
    dated_df = materialize(
        _count_redemptions(redemptions_df.filter("redemption_date IS NOT NULL"))
    )
    is_sale = col("sales_value") > 0
    purchases_df = materialize(
        lines_df.withColumn("redemption_date", to_date("transaction_timestamp"))
        .transform(possible_matches, dated_df, _HOUSEHOLD_DAY_KEYS)
        .join(
            lookup_side(dated_df.select(*_HOUSEHOLD_DAY_KEYS).distinct()),
            _HOUSEHOLD_DAY_KEYS,
            "left_semi",
        )
        .groupBy(*_HOUSEHOLD_DAY_KEYS, "product_id")
        .agg(
            count_if(is_sale).alias("lines"),
            F.sum(when(is_sale, cents("sales_value"))).alias("cents"),
        )
    )
    coupon_products_df = materialize(
        coupons_df.select(*_OFFER_KEYS, "product_id").distinct()
    )
    offers_df = coupon_products_df.groupBy(*_OFFER_KEYS).agg(
        count("*").alias("covered_products")
    )
    visits_df = purchases_df.groupBy(*_HOUSEHOLD_DAY_KEYS).agg(
        count("*").alias("bought_products")
    )
    with_counts_df = materialize(
        dated_df.join(lookup_side(offers_df), _OFFER_KEYS, "left").join(
            lookup_side(visits_df), _HOUSEHOLD_DAY_KEYS, "left"
        )
    )
    matches_df = (
        _join_matching_sales(
            with_counts_df, purchases_df.filter("lines > 0"), coupon_products_df
        )
        .withColumn(
            "claims",
            count("*").over(Window.partitionBy(*_HOUSEHOLD_DAY_KEYS, "product_id")),
        )
        .groupBy(*_REDEMPTION_KEYS)
        .agg(
            F.sum("lines").alias("matched_lines"),
            expr("sum(cents / claims) / 100 AS attributed_sales"),
        )
    )
    status_expr = """CASE
        WHEN covered_products IS NULL THEN 'unknown_coupon'
        WHEN bought_products IS NULL THEN 'no_visit'
        WHEN matched_lines IS NULL THEN 'no_product'
        ELSE 'matched'
    END AS status"""
    return (
        with_counts_df.join(matches_df, _REDEMPTION_KEYS, "left")
        .selectExpr(
            *_REDEMPTION_KEYS,
            "redemptions",
            status_expr,
            "matched_lines",
            "attributed_sales"
        )
        .fillna(0, ["matched_lines", "attributed_sales"])
    )


def _join_matching_sales(
    redemptions_df: DataFrame, sales_df: DataFrame, coupon_products_df: DataFrame
) -> DataFrame:
    """Join each redemption to the eligible products its household purchased that day.

    Each redemption joins first to the smaller product set (purchased or eligible), then to the other. This limits join
    fan-out on hot keys, such as a card shared across a chain, which has very many redemptions and products per day.
    """
    day_key = struct(*_HOUSEHOLD_DAY_KEYS).alias("day")
    offer_key = struct(*_OFFER_KEYS).alias("offer")
    day_first_df = redemptions_df.filter("bought_products <= covered_products").select(
        *_REDEMPTION_KEYS, day_key
    )
    offer_first_df = redemptions_df.filter("bought_products > covered_products").select(
        *_REDEMPTION_KEYS, offer_key
    )
    day_candidates_df = many_to_many_join(
        day_first_df, sales_df.select(day_key, "product_id", "lines", "cents"), "day"
    )
    offer_candidates_df = many_to_many_join(
        offer_first_df, coupon_products_df.select(offer_key, "product_id"), "offer"
    )
    return union_by_name(
        day_candidates_df.drop("day").join(
            coupon_products_df, [*_OFFER_KEYS, "product_id"], "left_semi"
        ),
        offer_candidates_df.drop("offer").join(
            sales_df, [*_HOUSEHOLD_DAY_KEYS, "product_id"]
        ),
    )


def aggregate_attributed_sales(attribution_df: DataFrame, group_key: str) -> DataFrame:
    """Sum redemptions and attributed sales by coupon or campaign."""
    return attribution_df.groupBy(group_key).agg(
        *(F.sum(column).alias(column) for column in ("redemptions", "attributed_sales"))
    )


def get_unattributed_redemptions(
    redemptions_df: DataFrame, attribution_df: DataFrame
) -> DataFrame:
    """Return undated and unmatched redemptions with a ``reason`` column."""
    undated_df = _count_redemptions(
        redemptions_df.filter("redemption_date IS NULL")
    ).withColumn("reason", lit("undated"))
    unmatched_df = attribution_df.filter("status != 'matched'").withColumnRenamed(
        "status", "reason"
    )
    return union_by_name(undated_df, unmatched_df.select(*undated_df.columns))


def _count_redemptions(redemptions_df: DataFrame) -> DataFrame:
    return redemptions_df.groupBy(*_REDEMPTION_KEYS).agg(
        count("*").alias("redemptions")
    )
