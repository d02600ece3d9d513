"""Personalised coupon selection and product recommendations based on household purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from tillworks.analytics.features import COUPONS_PER_SELECTION, SELECTIVE_CAMPAIGN_TYPE
from tillworks.analytics.lines import sum_sales_cents
from tillworks.operators.grouping import aggregate_in_chunks
from tillworks.operators.joins import many_to_many_join
from tillworks.operators.ordering import global_rank, top_k_per_group
from tillworks.operators.overlaps import top_k_sets_by_weight, compute_set_reach
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import materialize

_OFFER_KEYS = ["campaign_id", "coupon_upc"]
_RECIPIENT_KEYS = ["campaign_id", "household_id"]


def select_coupons(
    lines: DataFrame,
    campaigns: DataFrame,
    descriptions: DataFrame,
    coupons: DataFrame,
    k: int = COUPONS_PER_SELECTION,
) -> DataFrame:
    """Select the top ``k`` coupons for each recipient of a selective campaign, by pre-campaign spend on covered products.

    Ties go to the coupon with more prior buyers. All coupon-recipient pairs are scored within tasks, and only the top
    ``k`` are emitted as rows. Each coupon's or household's products are held in one array, bounded by the catalog size.
    """
    selective_campaigns = descriptions.filter(
        (col("campaign_type") == SELECTIVE_CAMPAIGN_TYPE) & isnotnull("start_date")
    )
    starts = selective_campaigns.select("campaign_id", "start_date").distinct()
    # There are few campaigns, so inline them as a local relation to avoid rescanning the source in each plan below.
    starts = starts.sparkSession.createDataFrame(starts.toArrow(), starts.schema)
    offers = materialize(
        aggregate_in_chunks(
            coupons.join(starts, "campaign_id", "left_semi"),
            _OFFER_KEYS,
            _get_covered_products,
        )
    )
    covered_products = offers.selectExpr(
        "group AS campaign_id", "explode(items) AS product_id"
    )
    histories = _materialize_prior_purchases(
        lines, covered_products.join(starts, "campaign_id")
    )
    buyer_counts = materialize(compute_set_reach(offers, histories)).selectExpr(
        "(group, set_id) AS offer", "reach AS priority"
    )
    offers_with_priority = materialize(
        offers.withColumn("offer", struct("group", "set_id")).join(
            buyer_counts, "offer"
        )
    )
    recipients = materialize(
        campaigns.join(starts, "campaign_id", "left_semi")
        .selectExpr("bigint(campaign_id) AS group", "bigint(household_id) AS owner")
        .distinct()
        .join(histories, ["group", "owner"], "left")
        .withColumns(
            {column: coalesce(column, array()) for column in ("items", "weights")}
        )
    )
    return top_k_sets_by_weight(offers_with_priority, recipients, k).selectExpr(
        "group AS campaign_id",
        "owner AS household_id",
        "set_id AS coupon_upc",
        "rank AS coupon_rank",
        "weight / 100 AS prior_spend",
        "priority AS prior_buyers",
    )


def _get_covered_products(coupons: DataFrame) -> DataFrame:
    offer_keys = expr("bigint(campaign_id) AS group"), expr(
        "bigint(coupon_upc) AS set_id"
    )
    return coupons.groupBy(*offer_keys).agg(
        expr("collect_set(nvl2(coupon_upc, bigint(product_id), NULL)) AS items")
    )


def _materialize_prior_purchases(
    lines: DataFrame, covered_products: DataFrame, most_broadcast: int = 500_000
) -> DataFrame:
    """Materialize pre-campaign spend in cents on each covered product purchased, per campaign and household."""
    campaigns_by_product = materialize(
        covered_products.select("product_id", "campaign_id", "start_date")
        .distinct()
        .groupBy("product_id")
        .agg(collect_list(struct("campaign_id", "start_date")).alias("campaigns"))
    )
    n_products, max_start_date = campaigns_by_product.selectExpr(
        "count(*)", "string(max(array_max(campaigns.start_date)))"
    ).first()
    if n_products <= most_broadcast:
        # Broadcast to avoid a shuffle by product, which would lose the household partitioning and skew on popular products.
        campaigns_by_product = broadcast(campaigns_by_product)
    sales = lines.filter("sales_value > 0").selectExpr(
        "household_id",
        "product_id",
        "sales_value",
        "to_date(transaction_timestamp) AS day",
    )
    purchases_agg = expr(
        "collect_list(struct(bigint(product_id) AS product_id, cents)) AS bought"
    )

    def aggregate_by_campaign(chunk: DataFrame, *part_columns: str) -> DataFrame:
        return (
            chunk.join(campaigns_by_product, "product_id")
            .select(*chunk.columns, inline("campaigns"))
            .filter("day < start_date")
            .groupBy(*_RECIPIENT_KEYS, *part_columns, "product_id")
            .agg(sum_sales_cents())
            .groupBy(*_RECIPIENT_KEYS, *part_columns)
            .agg(purchases_agg)
        )

    prior_sales = sales.filter(col("day") < lit(max_start_date).cast("date"))
    # Each line fans out to one group per campaign covering its product, so halve the chunk size.
    histories = materialize(
        aggregate_in_chunks(
            prior_sales, ["household_id"], aggregate_by_campaign, weight=2, part="part"
        )
    )
    if "part" in histories.columns:
        skewed_histories = (
            histories.filter("part IS NOT NULL")
            .select(*_RECIPIENT_KEYS, inline("bought"))
            .groupBy(*_RECIPIENT_KEYS, "product_id")
            .agg(F.sum("cents").alias("cents"))
            .groupBy(*_RECIPIENT_KEYS)
            .agg(purchases_agg)
        )
        histories = union_by_name(
            histories.filter("part IS NULL"), materialize(skewed_histories)
        )
    return histories.selectExpr(
        "bigint(campaign_id) AS group",
        "bigint(household_id) AS owner",
        "bought.product_id AS items",
        "bought.cents AS weights",
    )


def recommend_products(
    lines: DataFrame,
    pair_rules: DataFrame,
    min_confidence: float = 0.05,
    k: int = 10,
    most_broadcast: int = 2_000_000,
) -> DataFrame:
    """Recommend the top ``k`` products each household has not yet bought, ranked by association rule confidence.

    ``pair_rules`` is the output of ``mine_product_rules``; only rules with lift above 1 are used. ``because_of`` is the
    antecedent of a product's best rule. Up to ``most_broadcast`` rules are broadcast, which avoids shuffling the
    candidates. Larger rule sets are matched to purchases with a tiled many-to-many join.
    """
    both_directions_expr = """stack(2,
        product_1, product_2, confidence_1_to_2,
        product_2, product_1, confidence_2_to_1
    ) AS (because_of, product_id, confidence)"""
    directed_rules = pair_rules.filter("lift > 1").selectExpr(
        both_directions_expr, "lift"
    )
    filtered_rules = materialize(
        directed_rules.filter(col("confidence") >= min_confidence)
    )
    # The same ordering determines a candidate's best rule and its rank, so candidates only need the rule's global rank.
    rules = materialize(
        global_rank(
            filtered_rules,
            [],
            [desc("confidence"), "product_id", "because_of"],
            "place",
        )
    )
    # Self-rules have rank 0, ahead of every real rule, to flag candidates the household has already bought.
    self_rules = rules.selectExpr(
        "product_id AS because_of", "product_id", "0L AS place"
    ).distinct()
    rule_lookup = materialize(
        union_by_name(rules.select(*self_rules.columns), self_rules)
    )
    purchases = lines.selectExpr("household_id", "product_id AS because_of")

    def select_top_candidates(matched_rules: DataFrame) -> DataFrame:
        candidates = (
            matched_rules.filter("place > 0 OR household_id IS NOT NULL")
            .groupBy("household_id", "product_id")
            .agg(F.min("place").alias("place"))
            .filter("place > 0")
        )
        return top_k_per_group(
            candidates.drop("product_id"),
            k,
            ["household_id"],
            ["place"],
            "recommendation_rank",
        )

    def recommend_for_chunk(chunk: DataFrame) -> DataFrame:
        return select_top_candidates(
            chunk.distinct().join(broadcast(rule_lookup), "because_of")
        )

    if rules.count() <= most_broadcast:
        recommendations = aggregate_in_chunks(
            purchases, ["household_id"], recommend_for_chunk
        ).join(broadcast(rules), "place")
    else:
        recommendations = select_top_candidates(
            many_to_many_join(
                materialize(purchases.distinct()), rule_lookup, "because_of"
            )
        )
        recommendations = recommendations.join(rules, "place")
    return recommendations.select(
        "household_id",
        "product_id",
        "recommendation_rank",
        "because_of",
        "confidence",
        "lift",
    )
