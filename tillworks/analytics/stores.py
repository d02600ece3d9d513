"""Weekly and overall store performance across the chain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    desc,
    expr,
    lit,
    to_date,
    trunc,
    unix_date,
)

from tillworks.analytics.lines import sum_sales_cents
from tillworks.functions.dates import iso_week, iso_year
from tillworks.operators.ordering import running_totals


def aggregate_store_visits(lines: DataFrame) -> DataFrame:
    """Sum sales in ``cents`` by store, week, household and basket. Weeks are keyed by their start date, ``monday``."""
    week_start = trunc(to_date("transaction_timestamp"), "week").alias("monday")
    return lines.groupBy("store_id", week_start, "household_id", "basket_id").agg(
        sum_sales_cents()
    )


def compute_weekly_performance(visits: DataFrame) -> DataFrame:
    """Compute totals per store and ISO week, with share of chain sales, sales rank and week-over-week change."""
    weekly_metrics = _compute_performance(visits, ["monday"])
    previous_week_window = (
        Window.partitionBy("store_id").orderBy(unix_date("monday")).rangeBetween(-7, -7)
    )
    return weekly_metrics.withColumn(
        "previous", F.max("cents").over(previous_week_window)
    ).select(
        "store_id",
        iso_year("monday").alias("iso_year"),
        iso_week("monday").alias("iso_week"),
        *weekly_metrics.drop("store_id", "monday", "cents").columns,
        expr("IF(previous > 0, (cents - previous) / previous, NULL) AS sales_change"),
    )


def compute_overall_performance(visits: DataFrame) -> DataFrame:
    """Compute totals per store over the whole period, with share of chain sales and sales rank."""
    return _compute_performance(visits, []).drop("cents")


def _compute_performance(visits: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    totals = visits.groupBy("store_id", *period_cols).agg(
        F.sum("cents").alias("cents"),
        count_distinct("basket_id").alias("baskets"),
        count_distinct("household_id").alias("households"),
        lit(1).alias("stores"),
    )
    return running_totals(
        totals, period_cols, [desc("cents"), "store_id"], ["cents", "stores"]
    ).selectExpr(
        "store_id",
        *period_cols,
        "cents",
        "cents / 100 AS sales",
        "baskets",
        "households",
        "cents / 100 / baskets AS avg_basket_value",
        "IF(cents_total > 0, cents / cents_total, NULL) AS chain_share",
        "int(stores_running) AS sales_rank",
    )
