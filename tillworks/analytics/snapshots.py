"""Point-in-time household features with post-cutoff churn labels, for training without data leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    to_date,
)

from tillworks.analytics.churn import CHURN_DAYS
from tillworks.analytics.features import (
    last_purchase,
    aggregate_visits_by_window,
    with_time_windows,
)
from tillworks.analytics.lines import (
    filter_recent_lines,
    sum_sales_cents,
    with_product_attributes,
)
from tillworks.analytics.promotions import with_promoted
from tillworks.analytics.quality import Tables
from tillworks.functions.dates import days, elapsed_days

SNAPSHOT_TABLES = (
    "transaction_lines",
    "products",
    "promotions",
    "campaigns",
    "campaign_descriptions",
    "coupon_redemptions",
    "demographics",
)


def point_in_time_features(
    tables: Tables, threshold_days: int = CHURN_DAYS, window_weeks: int = 4
) -> DataFrame:
    """Build features and a churn label for each shopper as of a cutoff ``threshold_days`` before the end of the data.

    ``churn`` is 1 if the household has no transaction lines after the cutoff. Features use lines up to and including
    the cutoff. Redemptions and campaign starts have dates but no times, so they are included only if they precede the
    cutoff date. The recent window covers the ``window_weeks`` weeks before the cutoff, and the past window precedes it.
    """
    lines = tables["transaction_lines"]
    timestamp = col("transaction_timestamp")
    recent_lines, end_timestamp = filter_recent_lines(lines, threshold_days)
    cutoff = end_timestamp - days(threshold_days)
    history = lines.filter(timestamp <= cutoff)
    cutoff_date = to_date(cutoff)

    purchase_features = (
        with_product_attributes(
            with_promoted(history, tables["promotions"]),
            tables["products"],
            "product_category",
        )
        .groupBy("household_id", "product_category")
        .agg(
            sum_sales_cents(),
            count("*").alias("lines"),
            count_if("promoted").alias("promoted"),
            last_purchase(),
        )
        .groupBy("household_id")
        .agg(
            elapsed_days(F.max("last_purchase"), cutoff).alias("recency_days"),
            count("product_category").alias("categories"),
            expr(
                "zeroifnull(max(cents) FILTER (WHERE product_category IS NOT NULL)) / 100 AS top_category_spend"
            ),
            expr("sum(promoted) / sum(lines) AS promoted_share"),
        )
    )
    campaign_features = (
        tables["campaigns"]
        .join(
            tables["campaign_descriptions"].filter(col("start_date") < cutoff_date),
            "campaign_id",
            "left_semi",
        )
        .groupBy("household_id")
        .agg(count_distinct("campaign_id").alias("campaigns"))
    )
    days_since_redemption = datediff(cutoff_date, F.max("redemption_date")).alias(
        "days_since_redemption"
    )
    redemption_features = (
        tables["coupon_redemptions"]
        .filter(col("redemption_date") < cutoff_date)
        .groupBy("household_id")
        .agg(count("*").alias("redemptions"), days_since_redemption)
    )
    retained_labels = (
        recent_lines.filter(timestamp > cutoff)
        .selectExpr("household_id", "0 AS churn")
        .distinct()
    )

    households = aggregate_visits_by_window(
        with_time_windows(history, cutoff, window_weeks)
    )
    for df in (
        purchase_features,
        campaign_features,
        redemption_features,
        tables["demographics"],
        retained_labels,
    ):
        households = households.join(df, "household_id", "left")
    return households.fillna({"campaigns": 0, "redemptions": 0, "churn": 1}).selectExpr(
        "household_id",
        "recency_days",
        "visits AS baskets",
        "cents / 100 AS spend",
        "recent_visits AS recent_baskets",
        "recent_cents / 100 AS recent_spend",
        "past_visits AS past_baskets",
        "past_cents / 100 AS past_spend",
        "categories",
        "top_category_spend",
        "promoted_share",
        "campaigns",
        "redemptions",
        "days_since_redemption",
        "age",
        "income",
        "household_size",
        "churn",
    )
