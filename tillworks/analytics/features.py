"""Household-level features. Each result has one row per household unless stated otherwise.

Transaction lines can be heavily skewed toward one household ID, such as a store courtesy card. To handle this, lines
are always partially aggregated first, and per-household state is bounded by the calendar or the product hierarchy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    lead,
    least,
    mode,
    sort_array,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillworks.analytics.lines import (
    filter_recent_lines,
    latest,
    sum_sales_cents,
    with_product_attributes,
)
from tillworks.analytics.products import impute_hierarchy
from tillworks.functions.dates import days
from tillworks.functions.labels import PRIVATE_LABEL
from tillworks.functions.numbers import cents, cents_to_dollars, exact_product
from tillworks.operators.tabulation import fill_on_spine
from tillworks.runtime import lookup_side, materialize
from tillworks.sources.schemas import DISCOUNT_COLUMNS

# Campaigns of this type send each household a subset of their coupons; other types send all of them.
SELECTIVE_CAMPAIGN_TYPE = "Type A"
COUPONS_PER_SELECTION = 16


def last_purchase() -> Column:
    """Return an aggregate expression for the latest transaction timestamp, including voids and refunds."""
    return F.max("transaction_timestamp").alias("last_purchase")


def shoppers(lines: DataFrame) -> DataFrame:
    """Return each household in ``lines`` with its ``last_purchase`` timestamp."""
    return lines.groupBy("household_id").agg(last_purchase())


def get_last_purchases(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``last_purchase`` by household and by ``week``, both materialized in a single pass over the lines."""
    keys = ("household_id", "week")
    last_purchases = materialize(
        lines.groupingSets([[key] for key in keys], *keys).agg(last_purchase())
    )
    by_household, by_week = (
        last_purchases.filter(isnotnull(key)).select(key, "last_purchase")
        for key in keys
    )
    return by_household, by_week


def household_totals(lines: DataFrame) -> DataFrame:
    """Aggregate spend, line and basket counts, and the last purchase time per household.

    ``transaction_frequency`` counts lines, not baskets, and ``avg_basket_size`` is in dollars.
    """
    return (
        lines.groupBy("household_id")
        .agg(
            cents_to_dollars(F.sum(cents("sales_value"))).alias("total_spend"),
            count("*").alias("transaction_frequency"),
            count_distinct("basket_id").alias("baskets"),
            last_purchase(),
        )
        .withColumn("avg_basket_size", expr("total_spend / baskets"))
    )


def household_trends(
    lines: DataFrame,
    weeks: int = 4,
    unit: str = "line",
    missing_as_zero: bool = False,
    week_ends: DataFrame | None = None,
) -> DataFrame:
    """Compute the relative change in spend and visits between two windows, for households active in either.

    Each window is ``weeks`` long. The final ``weeks`` of data are excluded to avoid leaking the churn label. Visits
    count lines, or distinct baskets with ``unit='basket'``. A trend is 0 if either window is empty or the past value
    is 0; with ``missing_as_zero``, a household that stopped shopping gets -1 instead. See ``filter_recent_lines`` for
    ``week_ends``.
    """
    if unit not in ("line", "basket"):
        raise ValueError(f"unit must be 'line' or 'basket', got {unit!r}")
    visit_metric = f"{unit}s"
    distinct = "DISTINCT" if unit == "basket" else ""

    def build_window_aggs(prefix: str, condition: str) -> list[Column]:
        return [
            expr(f"sum(IF({condition}, cents, NULL)) AS {prefix}_cents"),
            expr(
                f"nullif(count({distinct} IF({condition}, basket_id, NULL)), 0) AS {prefix}_{visit_metric}"
            ),
        ]

    def build_trend_expr(metric: str) -> str:
        recent_expr = (
            f"coalesce(recent_{metric}, 0)" if missing_as_zero else f"recent_{metric}"
        )
        return f"coalesce(try_divide({recent_expr} - past_{metric}, past_{metric}), 0)"

    (recent_lines, end_ts), line_ts = filter_recent_lines(
        lines, 21 * weeks, week_ends
    ), col("transaction_timestamp")
    return (
        recent_lines.filter(line_ts < end_ts - days(7 * weeks))
        .withColumns(
            {
                "is_recent": line_ts >= end_ts - days(14 * weeks),
                "cents": cents("sales_value"),
            }
        )
        .groupBy("household_id")
        .agg(
            *build_window_aggs("recent", "is_recent"),
            *build_window_aggs("past", "NOT is_recent"),
        )
        .selectExpr(
            "household_id",
            "recent_cents / 100 AS recent_spend",
            "past_cents / 100 AS past_spend",
            f"recent_{visit_metric}",
            f"past_{visit_metric}",
            f"{build_trend_expr('cents')} AS spend_trend",
            f"{build_trend_expr(visit_metric)} AS visit_trend",
        )
    )


def compute_product_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the private-label share of spend, distinct department and category counts, and top category by line count."""
    private_label_cents = F.sum(
        when(col("brand") == PRIVATE_LABEL, cents("sales_value"))
    )
    return (
        with_product_attributes(
            lines, impute_hierarchy(products), "brand", "department", "product_category"
        )
        .groupBy("household_id")
        .agg(
            zeroifnull(
                try_divide(private_label_cents, F.sum(cents("sales_value")))
            ).alias("private_label_share"),
            expr("bigint(size(collect_set(department))) AS n_departments"),
            expr("bigint(size(collect_set(product_category))) AS n_categories"),
            mode("product_category", deterministic=True).alias("dominant_category"),
            last_purchase(),
        )
    )


def compute_discount_per_trip(lines: DataFrame) -> DataFrame:
    """Compute ``avg_discount_per_trip`` from absolute values, since some stores record discounts as negative numbers."""
    discount_cents = sum(F.abs(cents(column)) for column in DISCOUNT_COLUMNS)
    avg_discount = cents_to_dollars(F.sum(discount_cents)) / count_distinct("basket_id")
    return lines.groupBy("household_id").agg(
        avg_discount.alias("avg_discount_per_trip")
    )


def product_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join the results of ``compute_product_mix`` and ``compute_discount_per_trip`` on ``household_id``."""
    return compute_product_mix(lines, products).join(
        compute_discount_per_trip(lines), "household_id"
    )


def with_campaign_counts(households: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``campaign_count`` (row count), ``n_campaigns_targeted`` (distinct count) and the 0/1 flag ``was_targeted``."""
    counts = campaigns.groupBy("household_id").agg(
        count("*").alias("campaign_count"),
        count_distinct("campaign_id").alias("n_campaigns_targeted"),
    )
    filled_counts = fill_on_spine(
        households, counts, ["household_id"], ["campaign_count", "n_campaigns_targeted"]
    )
    return filled_counts.withColumn(
        "was_targeted", expr("int(n_campaigns_targeted > 0)")
    )


def build_marketing_features(
    lines: DataFrame,
    campaigns: DataFrame,
    descriptions: DataFrame,
    coupons: DataFrame,
    redemptions: DataFrame,
) -> DataFrame:
    """Build per-shopper features for campaign targeting, coupons received, and redemption count, rate and recency."""
    is_selective = col("campaign_type") == SELECTIVE_CAMPAIGN_TYPE
    offer_counts = (
        coupons.groupBy("campaign_id")
        .agg(count_distinct("coupon_upc").alias("coupons"))
        .join(descriptions, "campaign_id", "left")
        .select(
            "campaign_id",
            least("coupons", when(is_selective, COUPONS_PER_SELECTION)).alias(
                "offered"
            ),
        )
    )
    received_counts = (
        campaigns.distinct()
        .join(lookup_side(offer_counts), "campaign_id")
        .groupBy("household_id")
        .agg(F.sum("offered").alias("coupons_received"))
    )
    redemption_stats = redemptions.groupBy("household_id").agg(
        count("*").alias("redemptions"),
        F.max("redemption_date").alias("last_redemption"),
    )
    return (
        with_campaign_counts(shoppers(lines), campaigns)
        .transform(
            fill_on_spine, received_counts, ["household_id"], ["coupons_received"]
        )
        .transform(fill_on_spine, redemption_stats, ["household_id"], ["redemptions"])
        .select(
            "household_id",
            "n_campaigns_targeted",
            "was_targeted",
            "coupons_received",
            "redemptions",
            try_divide("redemptions", "coupons_received").alias("redemption_rate"),
            datediff(to_date(latest(lines)), "last_redemption").alias(
                "days_since_last_redemption"
            ),
        )
    )


def build_rfm_profile(lines: DataFrame, weeks: int = 4) -> DataFrame:
    """Build recency, frequency and monetary (RFM) features: last purchase gap, baskets per window, and spend.

    Weekly and monthly spend are averaged over the calendar weeks and months in which the household shopped.
    """
    date_stats = (
        lines.select("household_id", to_date("transaction_timestamp").alias("date"))
        .distinct()
        .groupBy("household_id")
        .agg(sort_array(collect_list("date"), asc=False).alias("dates"))
        .selectExpr(
            "household_id",
            "datediff(dates[0], get(dates, 1)) AS last_gap_days",
            "size(array_distinct(transform(dates, day -> trunc(day, 'WEEK')))) AS weeks",
            "size(array_distinct(transform(dates, day -> trunc(day, 'MONTH')))) AS months",
        )
    )
    return (
        aggregate_visits_by_window(with_time_windows(lines, latest(lines), weeks))
        .join(date_stats, "household_id")
        .selectExpr(
            "household_id",
            "last_gap_days",
            "recent_visits AS recent_baskets",
            "past_visits AS previous_baskets",
            "cents / 100 AS total_spend",
            "cents / 100 / visits AS avg_order_value",
            "cents / 100 / weeks AS weekly_spend",
            "cents / 100 / months AS monthly_spend",
        )
    )


def compute_churn_signals(lines: DataFrame, weeks: int = 4) -> DataFrame:
    """Derive a churn ``signal`` by comparing the last ``weeks`` with the prior window, for households active in either.

    The signal is 'weak' if visits fell but stayed above zero and average order value did not drop. Otherwise it is
    'strong' if both visits and spend fell, and 'none' in all other cases.
    """
    visits_declined = expr("recent_visits < past_visits")
    order_value_maintained = exact_product(
        "recent_cents", "past_visits"
    ) >= exact_product("past_cents", "recent_visits")
    signal = (
        when(
            visits_declined & expr("recent_visits > 0") & order_value_maintained, "weak"
        )
        .when(visits_declined & expr("recent_cents < past_cents"), "strong")
        .otherwise("none")
    )
    recent_lines, end_ts = filter_recent_lines(lines, 14 * weeks)
    return aggregate_visits_by_window(
        with_time_windows(recent_lines, end_ts, weeks).filter("is_recent OR is_past")
    ).select(
        "household_id",
        "recent_visits",
        "past_visits",
        cents_to_dollars("recent_cents").alias("recent_spend"),
        cents_to_dollars("past_cents").alias("past_spend"),
        expr("try_divide(recent_visits - past_visits, past_visits) AS visit_change"),
        signal.alias("signal"),
    )


def compute_category_dependency(
    lines: DataFrame, products: DataFrame, weeks: int = 4
) -> DataFrame:
    """Return the top category by spend, its share of total spend, and its relative spend drop in the last ``weeks``."""
    return (
        with_product_attributes(
            with_time_windows(lines, latest(lines), weeks),
            impute_hierarchy(products),
            "product_category",
        )
        .groupBy("household_id", "product_category")
        .agg(*_window_sums())
        .groupBy("household_id")
        .agg(
            _top_category_by("cents", "recent_cents", "past_cents").alias("top"),
            F.sum("cents").alias("total"),
        )
        .filter("top.product_category IS NOT NULL")
        .selectExpr(
            "household_id",
            "top.product_category AS top_category",
            "IF(total > 0, top.cents / total, NULL) AS top_share",
            "top.recent_cents / 100 AS recent_spend",
            "top.past_cents / 100 AS past_spend",
            "IF(top.past_cents > 0, (top.past_cents - top.recent_cents) / top.past_cents, NULL) AS spend_drop",
        )
    )


def compute_moving_average_spend(lines: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute weekly spend and its moving average, with one row per household and week.

    Weeks start on Monday and run from the household's first purchase to the end of the data. Gaps are zero-filled.
    """

    def to_week_start(timestamp: Column) -> Column:
        return unix_date(trunc(to_date(timestamp), "week"))

    household_window = Window.partitionBy("household_id")
    next_purchase_week = lead("purchase_monday").over(
        household_window.orderBy("purchase_monday")
    )
    return (
        lines.groupBy(
            "household_id",
            to_week_start(col("transaction_timestamp")).alias("purchase_monday"),
        )
        .agg(sum_sales_cents())
        .withColumn(
            "last_monday",
            coalesce(next_purchase_week - 7, to_week_start(latest(lines))),
        )
        .withColumn(
            "monday", expr("explode(sequence(purchase_monday, last_monday, 7))")
        )
        .withColumn("cents", expr("IF(monday = purchase_monday, cents, 0)"))
        .withColumn(
            "window_cents",
            F.sum("cents").over(
                household_window.orderBy("monday").rowsBetween(1 - weeks, 0)
            ),
        )
        .selectExpr(
            "household_id",
            "date_from_unix_date(monday) AS week_start",
            "cents / 100 AS spend",
            f"window_cents / {100 * weeks} AS moving_average",
        )
    )


def with_time_windows(lines: DataFrame, end_ts: Column, weeks: int) -> DataFrame:
    """Add flags and sales in cents for two windows: the ``weeks`` up to ``end_ts`` and the ``weeks`` before that."""
    return (
        lines.withColumns(
            {
                "age": end_ts - col("transaction_timestamp"),
                "cents": cents("sales_value"),
            }
        )
        .withColumn("is_recent", col("age") < days(7 * weeks))
        .withColumn("is_past", ~col("is_recent") & (col("age") < days(14 * weeks)))
        .selectExpr(
            "*",
            "IF(is_recent, cents, 0) AS recent_cents",
            "IF(is_past, cents, 0) AS past_cents",
        )
    )


def _window_sums() -> list[Column]:
    return [
        F.sum(column).alias(column)
        for column in ("cents", "recent_cents", "past_cents")
    ]


def aggregate_visits_by_window(flagged_lines: DataFrame) -> DataFrame:
    """Count distinct baskets and sum sales in cents, overall and per window. A basket spanning both windows counts in both."""
    return (
        flagged_lines.groupBy("household_id", "basket_id")
        .agg(
            F.max("is_recent").alias("is_recent"),
            F.max("is_past").alias("is_past"),
            *_window_sums(),
        )
        .groupBy("household_id")
        .agg(
            count("*").alias("visits"),
            count_if("is_recent").alias("recent_visits"),
            count_if("is_past").alias("past_visits"),
            *_window_sums(),
        )
    )


def _top_category_by(metric: str, *extra_columns: str) -> Column:
    """Return an aggregate struct for the category with the highest ``metric``. Ties break by name; a null category sorts last."""
    fields = [
        "isnull(product_category)",
        f"-{metric}",
        "product_category",
        metric,
        *extra_columns,
    ]
    return expr(f"min(struct({', '.join(fields)}))")
