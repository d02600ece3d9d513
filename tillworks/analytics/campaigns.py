"""Marketing campaign reach and effectiveness. Retailers of any size run only a few dozen campaigns a year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    sequence,
    to_date,
    try_divide,
    zeroifnull,
)

from tillworks.analytics.churn import CHURN_DAYS
from tillworks.analytics.lines import sum_sales_cents
from tillworks.functions.dates import month_index
from tillworks.functions.numbers import percent, rounded_percent
from tillworks.operators.distributions import unpivot_values
from tillworks.operators.ordering import extremes_per_group, rank_within_groups
from tillworks.operators.tabulation import (
    fill_on_spine,
    aggregate_over_non_null_group,
    row_count,
    union_by_name,
)
from tillworks.runtime import materialize
from tillworks.sources.schemas import DEMOGRAPHIC_ANSWERS


def exposures(
    campaigns: DataFrame, descriptions: DataFrame, demographics: DataFrame | None = None
) -> DataFrame:
    """Inner join exposures to their campaign type and dates, and to household ``demographics`` if provided."""
    columns = ["campaign_id", "household_id", "campaign_type", "start_date", "end_date"]
    enriched = campaigns.join(descriptions, "campaign_id")
    if demographics is None:
        return enriched.select(*columns)
    return enriched.join(demographics, "household_id").select(
        *columns, *DEMOGRAPHIC_ANSWERS
    )


def compute_reach_by_type(campaigns: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Count ``exposures`` and distinct ``households`` reached per campaign type."""
    return (
        exposures(campaigns, descriptions)
        .filter("campaign_type IS NOT NULL")
        .groupBy("campaign_type")
        .agg(
            count("*").alias("exposures"),
            count_distinct("household_id").alias("households"),
        )
    )


def campaign_reach(
    campaigns: DataFrame, descriptions: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Compute duration, exposures, households, coupons and type-level reach for every campaign in any input table."""
    exposure_counts = campaigns.groupBy("campaign_id").agg(
        count("*").alias("sent"), count_distinct("household_id").alias("households")
    )
    reach_by_type = compute_reach_by_type(campaigns, descriptions).selectExpr(
        "campaign_type", "households AS reached"
    )
    return (
        descriptions.join(exposure_counts, "campaign_id", "full")
        .join(_count_coupons_per_campaign(coupons), "campaign_id", "full")
        .join(reach_by_type, "campaign_type", "left")
        .withColumn(
            "type_campaigns", aggregate_over_non_null_group("campaign_type", "count(*)")
        )
        .select(
            "campaign_id",
            "campaign_type",
            datediff("end_date", "start_date").alias("duration_days"),
            zeroifnull("sent").alias("exposures"),
            zeroifnull("households").alias("households"),
            zeroifnull("coupons").alias("coupons"),
            "type_campaigns",
            percent("type_campaigns", row_count(descriptions)).alias("type_pct"),
            expr(
                "IF(campaign_type IS NULL, NULL, coalesce(reached, 0)) AS type_households"
            ),
            try_divide(
                "reached", aggregate_over_non_null_group("campaign_type", "count(sent)")
            ).alias("type_avg_reach"),
        )
    )


def reach_extremes(reach: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum campaign reach, coupon count and duration, ignoring zero counts."""
    measures = unpivot_values(
        reach,
        ["campaign_id"],
        ["exposures", "households", "coupons", "duration_days"],
        "measure",
    )
    return extremes_per_group(
        measures.filter("value > 0 OR measure = 'duration_days'"),
        ["measure"],
        "campaign_id",
        "value",
    )


def compute_redemption_rates(
    coupons: DataFrame, redemptions: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Rank campaigns by redemptions per 100 distinct coupons, with summary statistics for each campaign type.

    Only campaigns with both coupons and redemptions are included. Many households can redeem the same coupon, so the
    rate can exceed 100.
    """
    return (
        redemptions.groupBy("campaign_id")
        .agg(count("*").alias("redemptions"))
        .join(_count_coupons_per_campaign(coupons), "campaign_id")
        .join(descriptions, "campaign_id", "left")
        .withColumn("rate_pct", rounded_percent("redemptions", "coupons", 2))
        .select(
            "campaign_id",
            "campaign_type",
            "redemptions",
            "coupons",
            "rate_pct",
            rank_within_groups([], desc("rate_pct"), "campaign_id").alias("rate_rank"),
            aggregate_over_non_null_group("campaign_type", "count(*)").alias(
                "type_campaigns"
            ),
            aggregate_over_non_null_group("campaign_type", "avg(rate_pct)").alias(
                "type_mean_pct"
            ),
            aggregate_over_non_null_group("campaign_type", "median(rate_pct)").alias(
                "type_median_pct"
            ),
        )
    )


def compute_spend_uplift(
    lines: DataFrame, campaigns: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Compute each campaign's difference-in-differences in spend per household, recipients versus other shoppers.

    The campaign period is compared with a pre-period of equal length. ``complete`` indicates whether the data covers
    both. Only recipients are joined to campaigns; non-recipient spend is the daily totals minus recipient spend.
    """
    daily_spend = materialize(
        lines.groupBy(
            "household_id", expr("unix_date(to_date(transaction_timestamp)) AS day")
        ).agg(sum_sales_cents())
    )
    coverage = daily_spend.selectExpr(
        "struct(min(day) AS first, max(day) AS last, count(DISTINCT household_id) AS shoppers)"
    )
    periods = materialize(
        descriptions.filter("start_date <= end_date")
        .selectExpr(
            "campaign_id",
            "bigint(unix_date(start_date)) AS start",
            "bigint(unix_date(end_date)) AS finish",
        )
        .withColumns(
            {"lead_in": expr("2 * start - finish - 1"), "data": coverage.scalar()}
        )
    )
    calendar = periods.filter(
        "lead_in <= data.last AND finish >= data.first"
    ).selectExpr(
        "campaign_id",
        "start",
        "explode(sequence(greatest(lead_in, data.first), least(finish, data.last))) AS day",
    )
    recipients = campaigns.distinct().join(
        daily_spend.select("household_id").distinct(), "household_id"
    )
    daily_totals = daily_spend.groupBy("day").agg(F.sum("cents").alias("cents"))
    recipient_spend = (
        campaigns.distinct()
        .join(periods, "campaign_id")
        .join(daily_spend, "household_id")
    )

    def split_spend_by_period(spend: DataFrame, prefix: str) -> DataFrame:
        before = f"IF(day < start, cents, 0) AS {prefix}_before"
        during = f"IF(day < start, 0, cents) AS {prefix}_during"
        return spend.selectExpr("campaign_id", before, during)

    metrics = union_by_name(
        recipients.selectExpr("campaign_id", "1 AS targeted"),
        split_spend_by_period(daily_totals.join(calendar, "day"), "all"),
        split_spend_by_period(
            recipient_spend.filter("day BETWEEN lead_in AND finish"), "own"
        ),
    )
    totals = metrics.groupBy("campaign_id").agg(
        *(F.sum(column).alias(column) for column in metrics.columns[1:])
    )
    return (
        periods.join(totals, "campaign_id", "left")
        .fillna(0)
        .selectExpr(
            "campaign_id",
            "targeted",
            "data.shoppers - targeted AS others",
            "try_divide(own_before / 100, targeted) AS targeted_before",
            "try_divide(own_during / 100, targeted) AS targeted_during",
            "try_divide((all_before - own_before) / 100, others) AS others_before",
            "try_divide((all_during - own_during) / 100, others) AS others_during",
            "(targeted_during - targeted_before) - (others_during - others_before) AS uplift",
            "coalesce(lead_in >= data.first AND finish <= data.last, false) AS complete",
        )
    )


def compute_win_back(
    lines: DataFrame,
    campaigns: DataFrame,
    descriptions: DataFrame,
    lapse_days: int = CHURN_DAYS,
) -> DataFrame:
    """Count the households lapsed at each campaign's start and how many of them purchased again by its end.

    A household is lapsed if its last purchase was at least ``lapse_days`` before the start. Recipients are compared
    with other lapsed households, since many return organically. Every campaign with valid dates has a row.
    ``complete`` indicates whether the data covers the campaign and the preceding ``lapse_days``; if not, its metrics
    are not comparable with those of other campaigns.
    """
    visits = materialize(
        lines.select(
            "household_id", to_date("transaction_timestamp").alias("last_day")
        ).distinct()
    )
    min_date, max_date = (
        lit(day).cast("date")
        for day in visits.agg(F.min("last_day"), F.max("last_day")).first()
    )
    next_visit_date = lead("last_day").over(
        Window.partitionBy("household_id").orderBy("last_day")
    )
    # Explode each lapse interval by month so it can be equi-joined to campaigns on their start month.
    lapse_intervals = (
        visits.withColumns(
            {
                "lapsed_from": date_add("last_day", lapse_days),
                "next_day": next_visit_date,
            }
        )
        .withColumn("lapsed_to", coalesce("next_day", max_date))
        .filter("lapsed_from <= lapsed_to")
        .withColumn(
            "month",
            explode(sequence(month_index("lapsed_from"), month_index("lapsed_to"))),
        )
    )
    periods = descriptions.filter("start_date <= end_date").withColumn(
        "month", month_index("start_date")
    )
    counts = (
        lapse_intervals.join(periods, "month")
        .filter("start_date BETWEEN lapsed_from AND lapsed_to")
        .join(
            campaigns.distinct().withColumn("sent", lit(True)),
            ["campaign_id", "household_id"],
            "left",
        )
        .groupBy("campaign_id")
        .agg(
            expr("count(sent) AS targeted_lapsed"),
            expr("count_if(sent AND next_day <= end_date) AS targeted_returned"),
            expr("count_if(sent IS NULL) AS others_lapsed"),
            expr("count_if(sent IS NULL AND next_day <= end_date) AS others_returned"),
        )
    )
    is_complete = (date_sub("start_date", lapse_days) >= min_date) & (
        col("end_date") <= max_date
    )
    return fill_on_spine(periods, counts, ["campaign_id"], counts.columns[1:]).select(
        *counts.columns,
        *(
            percent(f"{cohort}_returned", f"{cohort}_lapsed").alias(
                f"{cohort}_return_pct"
            )
            for cohort in ("targeted", "others")
        ),
        is_complete.eqNullSafe(True).alias("complete"),
    )


def _count_coupons_per_campaign(coupons: DataFrame) -> DataFrame:
    return coupons.groupBy("campaign_id").agg(
        count_distinct("coupon_upc").alias("coupons")
    )
