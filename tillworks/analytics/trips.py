"""Shopping trip and inter-trip gap metrics. A trip is a household's basket on one calendar date.

Gaps are computed per shopping *day* rather than per trip. A household has at most one row per date regardless of its
basket count, which bounds the size of each household's window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    lit,
    to_date,
)

from tillworks.analytics.baskets import aggregate_baskets
from tillworks.functions.dates import day_name, day_of_week
from tillworks.functions.labels import frequency_band, lookup
from tillworks.functions.numbers import percent
from tillworks.operators.distributions import (
    describe,
    fixed_bins,
    histogram,
    mode,
    quantile,
    sample_stddev,
    count_units_where,
)
from tillworks.operators.ordering import rank_within_groups
from tillworks.operators.tabulation import percent_of_group

SHORT_GAP_DAYS = 30


def trip_date() -> Column:
    """Return the calendar date of a transaction line."""
    return to_date("transaction_timestamp").alias("trip_date")


def _days_since_last_shopping_day() -> Column:
    return datediff(
        "trip_date",
        lag("trip_date").over(Window.partitionBy("household_id").orderBy("trip_date")),
    )


def shopping_trips(lines: DataFrame) -> DataFrame:
    """Return each trip's value, size and days since the previous trip.

    The gap is null for a household's first trip and 0 for additional trips on the same day.
    """
    trips = aggregate_baskets(
        lines.select("*", trip_date()), "household_id", "trip_date"
    )
    first_daily_trips = (
        lines.groupBy("household_id", trip_date())
        .agg(F.min("basket_id").alias("basket_id"))
        .select(
            "*",
            _days_since_last_shopping_day().alias("gap"),
            lit(True).alias("opens_day"),
        )
    )
    return trips.join(
        first_daily_trips, ["basket_id", "household_id", "trip_date"], "left"
    ).selectExpr(
        "household_id",
        "basket_id",
        "trip_date",
        "cents / 100 AS trip_value",
        "quantity AS total_items",
        "products AS unique_products",
        "IF(opens_day, gap, 0) AS days_since_last_trip",
    )


def get_shopping_days(lines: DataFrame) -> DataFrame:
    """Return the ``trips`` count and ``gap`` (days since the previous shopping day) per household and ``trip_date``."""
    daily_trips = lines.groupBy("household_id", trip_date()).agg(
        count_distinct("basket_id").alias("trips")
    )
    return daily_trips.withColumn("gap", _days_since_last_shopping_day())


def _get_trip_gaps(shopping_days: DataFrame) -> DataFrame:
    """Return the gaps ending on each shopping day as ``value`` and count ``n``. Extra same-day trips have gap 0."""
    stacked_gaps = shopping_days.selectExpr(
        "household_id", "stack(2, double(gap), 1L, 0D, trips - 1) AS (value, n)"
    )
    return stacked_gaps.filter("value IS NOT NULL AND n > 0")


def compute_gap_frequencies(shopping_days: DataFrame) -> DataFrame:
    """Build a frequency table of all gaps between trips."""
    return _get_trip_gaps(shopping_days).groupBy("value").agg(F.sum("n").alias("n"))


def summarise_gaps(gap_counts: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the output of ``compute_gap_frequencies``."""
    quantiles = {"median_gap": 0.5, "p75_gap": 0.75, "p90_gap": 0.9}
    stats = describe(
        gap_counts,
        [],
        quantiles,
        commonest=mode(),
        within=count_units_where(f"value <= {SHORT_GAP_DAYS}"),
    )
    return stats.selectExpr(
        "units AS gaps",
        "mean AS mean_gap",
        "std AS std_gap",
        *quantiles,
        "int(commonest) AS mode_gap",
        "int(maximum) AS max_gap",
        f"`within` AS gaps_within_{SHORT_GAP_DAYS}",
    )


def compute_gap_histograms(
    gap_counts: DataFrame, bins: int = 50, short_bins: int = 30
) -> DataFrame:
    """Bin the output of ``compute_gap_frequencies`` per ``scope``: 'all' gaps, and 'short' gaps of up to 30 days."""
    scope_expr = (
        f"explode(IF(value <= {SHORT_GAP_DAYS}, array('all', 'short'), array('all')))"
    )
    counts = gap_counts.withColumn("scope", expr(scope_expr))
    bin_spec = fixed_bins(
        counts, ["scope"], lookup("scope", {"all": bins, "short": short_bins})
    )
    return histogram(counts, ["scope"], bin_spec)


def household_cadence(shopping_days: DataFrame) -> DataFrame:
    """Compute the gap mean, median, standard deviation and frequency band for each household with multiple trips."""
    running_window = Window.partitionBy("household_id").orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _get_trip_gaps(shopping_days)
        .groupBy("household_id", "value")
        .agg(F.sum("n").alias("n"))
        .select(
            "*",
            F.sum("n").over(running_window).alias("n_running"),
            F.sum("n").over(full_window).alias("n_total"),
            F.sum(expr("n * value")).over(full_window).alias("mass_total"),
        )
        .groupBy("household_id")
        .agg(
            expr("sum(n) + 1 AS trips"),
            F.sum("n").alias("gaps"),
            expr("sum(n * value) / sum(n) AS mean_gap"),
            quantile(0.5).alias("median_gap"),
            sample_stddev().alias("std_gap"),
        )
        .withColumn("frequency_band", frequency_band("mean_gap"))
    )


def cadence_by_segment(cadence: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute the household count, percentage and mean gap by frequency band, income and household size.

    Percentages are relative to all households in ``cadence``.
    """
    total_households = expr(
        "sum(IF(dimension = 'frequency_band', households, 0)) OVER ()"
    )
    return (
        cadence.join(demographics, "household_id", "left")
        .unpivot(
            "mean_gap",
            ["frequency_band", "income", "household_size"],
            "dimension",
            "segment",
        )
        .filter("segment IS NOT NULL")
        .groupBy("dimension", "segment")
        .agg(count("*").alias("households"), avg("mean_gap").alias("mean_gap"))
        .select(
            "dimension",
            "segment",
            "households",
            percent("households", total_households).alias("pct"),
            "mean_gap",
        )
    )


def weekday_trips(shopping_days: DataFrame) -> DataFrame:
    """Compute the trip count and percentage per weekday, ranked by descending trip count."""
    return (
        shopping_days.groupBy(day_of_week("trip_date").alias("day_of_week"))
        .agg(F.sum("trips").alias("trips"))
        .select(
            "day_of_week",
            day_name("day_of_week").alias("day_name"),
            "trips",
            percent_of_group("trips").alias("pct"),
            rank_within_groups([], desc("trips"), "day_of_week").alias("busy_rank"),
        )
    )
