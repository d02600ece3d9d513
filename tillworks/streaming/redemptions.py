"""Daily redemption counts and running totals for each campaign.

The running count of distinct households is a cumulative sum of first redemptions. When a late row moves a household's
first redemption to an earlier date, ``newcomers`` is incremented for the new date and decremented for the old one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillworks.operators.tabulation import union_by_name
from tillworks.streaming.store import TableStore

FIRST_REDEMPTIONS = "first_redemptions"
CAMPAIGN_DAYS = "campaign_days"

_REDEEMER_KEYS = ["campaign_id", "household_id"]
_COUNT_COLUMNS = ("redemptions", "untargeted", "newcomers")


def update_campaign_days(
    store: TableStore,
    redemptions: DataFrame,
    campaigns: DataFrame,
    descriptions: DataFrame,
) -> None:
    """Merge redemptions with a non-null date into the daily campaign counts and recompute the running totals."""
    dated_redemptions = redemptions.filter("redemption_date IS NOT NULL")
    first_dates = dated_redemptions.groupBy(*_REDEEMER_KEYS).agg(
        F.min("redemption_date").alias("first_date")
    )
    if FIRST_REDEMPTIONS in store:
        existing = store.read(FIRST_REDEMPTIONS, dated_redemptions).selectExpr(
            *_REDEEMER_KEYS, "first_date AS former_date"
        )
        first_dates = first_dates.join(existing, _REDEEMER_KEYS, "left").filter(
            "former_date IS NULL OR first_date < former_date"
        )
    else:
        first_dates = first_dates.withColumn("former_date", lit(None).cast("date"))
    updated_first_dates = store.upsert(
        FIRST_REDEMPTIONS, first_dates, _REDEEMER_KEYS, "campaign_id"
    )

    partial_counts = [
        dated_redemptions.groupBy(*_REDEEMER_KEYS, "redemption_date")
        .agg(count("*").alias("redemptions"))
        .join(
            campaigns.selectExpr(*_REDEEMER_KEYS, "true AS was_sent").distinct(),
            _REDEEMER_KEYS,
            "left",
        )
        .withColumn("untargeted", expr("IF(was_sent, 0, redemptions)")),
        updated_first_dates.selectExpr(
            "campaign_id",
            "stack(2, first_date, 1L, former_date, -1L) AS (redemption_date, newcomers)",
        ),
    ]
    if CAMPAIGN_DAYS in store:
        partial_counts.append(store.read(CAMPAIGN_DAYS))
    running_window = Window.partitionBy("campaign_id").orderBy("redemption_date")
    in_period = "IF(start_date IS NULL OR end_date IS NULL, NULL, redemption_date BETWEEN start_date AND end_date)"
    campaign_days = (
        union_by_name(*partial_counts)
        .filter("redemption_date IS NOT NULL")
        .groupBy("campaign_id", "redemption_date")
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in _COUNT_COLUMNS
            )
        )
        .join(descriptions, "campaign_id", "left")
        .select(
            "campaign_id",
            "redemption_date",
            *_COUNT_COLUMNS,
            F.sum("redemptions").over(running_window).alias("running_redemptions"),
            F.sum("newcomers").over(running_window).alias("running_households"),
            expr(in_period).alias("in_period"),
        )
    )
    store.replace(CAMPAIGN_DAYS, campaign_days)
