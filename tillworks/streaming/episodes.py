"""Track churn episodes: long periods of inactivity for each household.

The state is each household's *activity intervals* (``spells``): runs of purchases with no gap that reaches the churn
threshold. By default there are at most 18 per year, regardless of line count, and a late-arriving line can only extend,
merge or add intervals. Episodes are the gaps between intervals. Closed episodes are rewritten only when their household
has new lines. Open episodes grow over time, so they are the only ones rewritten on every batch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
    to_date,
    transform,
)

from tillworks.analytics.churn import CHURN_DAYS
from tillworks.analytics.lines import data_end
from tillworks.functions.dates import days, elapsed_days, timestamp_ntz_literal
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import in_parallel, materialize
from tillworks.streaming.store import TableStore

SPELLS = "active_spells"
CLOSED_EPISODES = "closed_episodes"
OPEN_EPISODES = "open_episodes"
CLOCK = "clock"


def update_episodes(
    store: TableStore, lines: DataFrame, threshold_days: int = CHURN_DAYS
) -> None:
    """Merge transaction lines into each household's activity intervals and update the churn episodes."""
    intervals = (
        lines.groupBy("household_id", to_date("transaction_timestamp"))
        .agg(
            F.min("transaction_timestamp").alias("first"),
            F.max("transaction_timestamp").alias("last"),
        )
        .select("household_id", "first", "last")
    )
    previous_as_of = (
        data_end(store.read(CLOCK), "last_purchase") if CLOCK in store else None
    )
    if SPELLS in store:
        intervals = materialize(intervals)
        intervals = union_by_name(
            intervals,
            store.read(SPELLS, intervals).select("household_id", inline("spells")),
        )
    merged = _merge_activity_intervals(intervals, threshold_days).selectExpr(
        "*",
        "element_at(spells, -1).last AS last_purchase",
        "to_date(last_purchase) AS last_day",
    )
    updated = store.upsert(SPELLS, merged, ["household_id"], "last_day")
    as_of = timestamp_ntz_literal(
        max(
            filter(None, (previous_as_of, data_end(updated, "last_purchase"))),
            default=None,
        )
    )

    candidates = updated.select("household_id", "last_purchase")
    if previous_as_of:
        # A household with no new lines changes churn status only if it crossed the threshold since the last batch.
        crossed_threshold = col("last_day").between(
            *(
                to_date(ts - days(threshold_days))
                for ts in (timestamp_ntz_literal(previous_as_of), as_of)
            )
        )
        affected = materialize(
            store.read(
                SPELLS,
                union_by_name(
                    updated, store.versions(SPELLS).filter(crossed_threshold)
                ),
            )
        )
        unchanged = store.read(OPEN_EPISODES).join(
            affected, "household_id", "left_anti"
        )
        candidates = union_by_name(affected, unchanged).select(*candidates.columns)
    open_episodes = candidates.select(
        "household_id",
        *_build_episode_columns(
            col("last_purchase"), timestamp_ntz_literal(None), as_of, threshold_days
        )
    )

    def build_closed_episode(next_interval: Column, index: Column) -> Column:
        return struct(
            *_build_episode_columns(
                col("spells")[index]["last"],
                next_interval["first"],
                as_of,
                threshold_days,
            )
        )

    closed_episodes = transform(
        expr("slice(spells, 2, size(spells))"), build_closed_episode
    ).alias("episodes")
    in_parallel(
        store.spark,
        lambda: store.upsert(
            CLOSED_EPISODES,
            updated.select("household_id", closed_episodes),
            ["household_id"],
            "household_id",
        ),
        lambda: store.replace(
            OPEN_EPISODES, open_episodes.filter(col("silent_days") >= threshold_days)
        ),
        lambda: store.replace(
            CLOCK,
            store.spark.range(1, numPartitions=1).select(as_of.alias("last_purchase")),
        ),
    )


def read_episodes(store: TableStore) -> DataFrame:
    """Return one row per churn episode, closed or open."""
    return union_by_name(
        store.read(CLOSED_EPISODES).select("household_id", inline("episodes")),
        store.read(OPEN_EPISODES),
    )


def _merge_activity_intervals(intervals: DataFrame, threshold_days: int) -> DataFrame:
    """Merge intervals into sorted ``spells`` per household, given at most one row per day and per stored interval."""
    household_window = Window.partitionBy("household_id").orderBy("first", "last")
    active_until = F.max("last").over(
        household_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence", col("first") - active_until >= days(threshold_days)
        )
        .withColumn("spell", count_if("after_silence").over(household_window))
        .groupBy("household_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("household_id")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("spells"))
    )


def _build_episode_columns(
    last_purchase: Column, returned_at: Column, as_of: Column, threshold_days: int
) -> list[Column]:
    return [
        last_purchase.alias("last_purchase"),
        (last_purchase + days(threshold_days)).alias("churned_at"),
        returned_at.alias("returned_at"),
        elapsed_days(last_purchase, coalesce(returned_at, as_of)).alias("silent_days"),
    ]
