"""Store traffic by hour of day, day of week and week of year.

A basket is counted once for each hour in which it has a transaction line, because it occupied a checkout in each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, format_string, struct, when

from tillworks.analytics.baskets import aggregate_baskets
from tillworks.analytics.trips import trip_date
from tillworks.functions.dates import (
    day_name,
    day_of_week,
    four_week_period,
    time_of_day,
    time_of_day_number,
)
from tillworks.operators.distributions import (
    describe,
    build_frequency_table,
    unpivot_values,
)
from tillworks.operators.ordering import rank_within_groups, top_k_per_group
from tillworks.operators.tabulation import pivot_table, percent_of_group

_TRIP_GROUP_KEYS = ("household_id", "trip_date", "day_of_week", "hour_of_day", "week")

# Maps each trip measure to the divisor that converts it to reporting units.
_TRIP_MEASURES = {"value": 100, "items": 1, "products": 1}


def _with_time_columns(lines: DataFrame) -> DataFrame:
    df = lines.select(
        "*", trip_date(), F.hour("transaction_timestamp").alias("hour_of_day")
    )
    return df.withColumn("day_of_week", day_of_week("trip_date"))


def get_hourly_trips(lines: DataFrame) -> DataFrame:
    """Deduplicate transaction lines to one row per basket, household, date, hour and week."""
    return _with_time_columns(lines).select("basket_id", *_TRIP_GROUP_KEYS).distinct()


def aggregate_hourly_trips(lines: DataFrame) -> DataFrame:
    """Compute ``value`` in cents, total ``items`` and distinct ``products`` at the grain of ``get_hourly_trips``."""
    return aggregate_baskets(_with_time_columns(lines), *_TRIP_GROUP_KEYS).selectExpr(
        "week",
        "day_of_week",
        "hour_of_day",
        "cents AS value",
        "quantity AS items",
        "products",
    )


def count_traffic(trips: DataFrame) -> DataFrame:
    """Count the trips from ``get_hourly_trips`` by week, day of week and hour.

    The result has at most 53 x 7 x 24 rows and is the ``trip_counts`` input to the functions below.
    """
    return trips.groupBy("week", "day_of_week", "hour_of_day").agg(
        count("*").alias("trips")
    )


def traffic_grid(trip_counts: DataFrame) -> DataFrame:
    """Count trips for each observed hour on all seven days of the week, zero-filled and ranked busiest first."""
    return (
        trip_counts.withColumnRenamed("day_of_week", "own_day")
        .withColumn("day_of_week", expr("explode(sequence(1, 7))"))
        .groupBy("day_of_week", "hour_of_day")
        .agg(expr("sum(IF(own_day = day_of_week, trips, 0)) AS trips"))
        .select(
            "day_of_week",
            "hour_of_day",
            day_name("day_of_week").alias("day_name"),
            time_of_day("hour_of_day").alias("time_of_day"),
            "trips",
            rank_within_groups([], desc("trips"), "day_of_week", "hour_of_day").alias(
                "busy_rank"
            ),
        )
    )


def traffic_heatmap(grid: DataFrame) -> DataFrame:
    """Pivot the ``traffic_grid`` output to one row per day of week, with columns ``hour_00`` to ``hour_23``."""
    labelled_grid = grid.withColumn("hour", format_string("hour_%02d", "hour_of_day"))
    return pivot_table(
        labelled_grid,
        ["day_of_week", "day_name"],
        "hour",
        "trips",
        [f"hour_{hour:02d}" for hour in range(24)],
    )


def traffic_shares(trip_counts: DataFrame) -> DataFrame:
    """Compute trip count, percentage and rank by day of week, hour, time of day, day type and four-week period.

    The 'Weekend' row also includes the ratio of average trips per weekend day to average trips per weekday.
    """
    day = col("day_of_week")
    hour = col("hour_of_day")
    period = four_week_period("week")
    dimensions = {
        "weekday": (day_name(day), day),
        "hour": (hour, hour),
        "time_of_day": (time_of_day(hour), time_of_day_number(hour)),
        "day_type": (when(day > 5, "Weekend").otherwise("Weekday"), day > 5),
        "period": (period, period),
    }
    dimension_structs = {
        dimension: struct(
            label.cast("string").alias("slot"), sort_key.cast("int").alias("place")
        )
        for dimension, (label, sort_key) in dimensions.items()
    }
    weekday_trips_expr = (
        "sum(IF(slot = 'Weekday', trips, 0)) OVER (PARTITION BY dimension)"
    )
    return (
        trip_counts.withColumns(dimension_structs)
        .unpivot("trips", list(dimensions), "dimension", "cell")
        .groupBy("dimension", "cell.slot", "cell.place")
        .agg(F.sum("trips").alias("trips"))
        .select(
            "dimension",
            "slot",
            "trips",
            percent_of_group("trips", "dimension").alias("pct"),
            rank_within_groups(["dimension"], desc("trips"), "place").alias(
                "busy_rank"
            ),
            expr(
                f"IF(slot = 'Weekend', try_divide(trips / 2, {weekday_trips_expr} / 5), NULL) AS weekend_ratio"
            ),
        )
    )


def get_store_peak_hours(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each store's ``k`` busiest hours of the week, with each hour's percentage of the store's trips."""
    hourly_counts = (
        _with_time_columns(lines)
        .select("store_id", "basket_id", *_TRIP_GROUP_KEYS)
        .distinct()
        .groupBy("store_id", "day_of_week", "hour_of_day")
        .agg(count("*").alias("trips"))
        .withColumn("pct", percent_of_group("trips", "store_id"))
    )
    return top_k_per_group(
        hourly_counts,
        k,
        ["store_id"],
        [desc("trips"), "day_of_week", "hour_of_day"],
        "busy_rank",
    )


def compute_weekly_trend(trip_counts: DataFrame) -> DataFrame:
    """Compute weekly trip counts with a least-squares trend, mean, coefficient of variation, and peak and low flags."""
    return (
        trip_counts.groupBy("week")
        .agg(F.sum("trips").alias("trips"))
        .selectExpr(
            "*",
            "regr_slope(trips, week) OVER () AS slope",
            "regr_intercept(trips, week) OVER () AS intercept",
            "avg(trips) OVER () AS mean_trips",
            "stddev_samp(trips) OVER () AS deviation",
        )
        .selectExpr(
            "week",
            "trips",
            "intercept + slope * week AS fitted_trips",
            "slope",
            "intercept",
            "mean_trips",
            "deviation / mean_trips AS variation",
            "row_number() OVER (ORDER BY trips DESC, week) = 1 AS is_peak",
            "row_number() OVER (ORDER BY trips, week) = 1 AS is_low",
        )
    )


def build_basket_profile(trips: DataFrame) -> DataFrame:
    """Compute the mean and median of each ``aggregate_hourly_trips`` measure by day of week, time of day, and both."""
    group_cols = ["day_name", "time_of_day"]
    labelled_trips = trips.withColumns(
        {"day": day_name("day_of_week"), "part": time_of_day("hour_of_day")}
    )
    frequencies = (
        build_frequency_table(
            unpivot_values(
                labelled_trips, ["day", "part"], list(_TRIP_MEASURES), "measure"
            ),
            ["day", "part", "measure"],
        )
        .selectExpr(
            "stack(3, day, part, day, 'All', 'All', part) AS (day_name, time_of_day)",
            "measure",
            "value",
            "n",
        )
        .groupBy(*group_cols, "measure", "value")
        .agg(F.sum("n").alias("n"))
    )
    return (
        describe(frequencies, [*group_cols, "measure"], {"median": 0.5})
        .groupBy(*group_cols)
        .agg(
            F.max("units").alias("trips"),
            *(
                expr(
                    f"max(IF(measure = '{measure}', {stat}, NULL)) / {divisor} AS {stat}_{measure}"
                )
                for measure, divisor in _TRIP_MEASURES.items()
                for stat in ("mean", "median")
            ),
        )
    )
