"""Jobs that analyze household shopping frequency and store traffic."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import stores, traffic, trips
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.sinks import OutputSink


def _load_shopping_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return trips.get_shopping_days(read_table(spark, input_dir, "transaction_lines"))


def _load_traffic_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return traffic.count_traffic(
        traffic.get_hourly_trips(read_table(spark, input_dir, "transaction_lines"))
    )


def shopping_frequency_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return statistics on days between trips and a frequency band for each repeat shopper.

    Also writes this table, the trips, the overall gap distribution, cadence by segment and trip counts by weekday.
    """
    lines, demographics = read_tables(
        spark, input_dir, "transaction_lines", "demographics"
    )
    sink = OutputSink(spark, output_dir)

    def write_cadence_tables(shopping_days: DataFrame) -> DataFrame:
        cadence = sink.write(
            "household_cadence", trips.household_cadence(shopping_days)
        )
        sink.write(
            "cadence_by_segment", trips.cadence_by_segment(cadence, demographics)
        )
        return cadence

    def write_summary_tables() -> DataFrame:
        shopping_days = materialize(trips.get_shopping_days(lines))
        return in_parallel(
            spark,
            lambda: write_cadence_tables(shopping_days),
            lambda: sink.write(
                "trip_gap_distribution",
                trips.summarise_gaps(trips.compute_gap_frequencies(shopping_days)),
            ),
            lambda: sink.write("weekday_trips", trips.weekday_trips(shopping_days)),
        )[0]

    return in_parallel(
        spark,
        write_summary_tables,
        lambda: sink.write("shopping_trips", trips.shopping_trips(lines)),
    )[0]


def shopping_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate transaction lines into trips with their value, size and days since the household's previous trip."""
    return trips.shopping_trips(read_table(spark, input_dir, "transaction_lines"))


def trip_gap_distribution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the days between trips across all households. Writes histograms of all gaps and of short gaps."""
    gap_counts = materialize(
        trips.compute_gap_frequencies(_load_shopping_days(spark, input_dir))
    )
    return in_parallel(
        spark,
        lambda: trips.summarise_gaps(gap_counts),
        lambda: OutputSink(spark, output_dir).write(
            "trip_gap_histograms", trips.compute_gap_histograms(gap_counts)
        ),
    )[0]


def trip_gap_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a 50-bin histogram of all gaps between trips and a 30-bin histogram of gaps up to 30 days."""
    return trips.compute_gap_histograms(
        materialize(
            trips.compute_gap_frequencies(_load_shopping_days(spark, input_dir))
        )
    )


def cadence_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare shopping cadence across frequency bands, income bands and household sizes."""
    lines, demographics = read_tables(
        spark, input_dir, "transaction_lines", "demographics"
    )
    return trips.cadence_by_segment(
        trips.household_cadence(trips.get_shopping_days(lines)), demographics
    )


def weekday_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return trip counts by weekday, counting each basket once per date."""
    return trips.weekday_trips(_load_shopping_days(spark, input_dir))


def traffic_patterns_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return trip counts by weekday and hour, ranked by volume for staff planning.

    Also writes this grid in long and heatmap formats, the traffic shares, the weekly trend and the basket profile.
    """
    sink = OutputSink(spark, output_dir)
    hourly_trips = materialize(
        traffic.aggregate_hourly_trips(
            read_table(spark, input_dir, "transaction_lines")
        )
    )

    def write_traffic_tables() -> DataFrame:
        traffic_counts = materialize(traffic.count_traffic(hourly_trips))
        return sink.write_all(
            traffic_grid=lambda: traffic.traffic_grid(traffic_counts),
            traffic_heatmap=lambda: traffic.traffic_heatmap(
                traffic.traffic_grid(traffic_counts)
            ),
            traffic_shares=lambda: traffic.traffic_shares(traffic_counts),
            weekly_traffic_trend=lambda: traffic.compute_weekly_trend(traffic_counts),
        )["traffic_grid"]

    return in_parallel(
        spark,
        write_traffic_tables,
        lambda: sink.write(
            "basket_profile_by_time", traffic.build_basket_profile(hourly_trips)
        ),
    )[0]


def traffic_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return trip counts by weekday, pivoted to one column per hour."""
    return traffic.traffic_heatmap(
        traffic.traffic_grid(_load_traffic_counts(spark, input_dir))
    )


def traffic_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return traffic shares by day of week, hour, time of day, day type (weekday or weekend) and four-week period."""
    return traffic.traffic_shares(_load_traffic_counts(spark, input_dir))


def weekly_traffic_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly trip counts with their linear trend, peak and low flags, and coefficient of variation."""
    return traffic.compute_weekly_trend(_load_traffic_counts(spark, input_dir))


def basket_profile_by_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare basket value and size across weekdays and times of day."""
    return traffic.build_basket_profile(
        traffic.aggregate_hourly_trips(
            read_table(spark, input_dir, "transaction_lines")
        )
    )


def store_traffic_peaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each store's five busiest hours of the week, since shifts are planned per store."""
    return traffic.get_store_peak_hours(
        read_table(spark, input_dir, "transaction_lines")
    )


def store_performance_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return sales, baskets and households by store and ISO week. Also writes this table and per-store totals."""
    visits = materialize(
        stores.aggregate_store_visits(read_table(spark, input_dir, "transaction_lines"))
    )
    return OutputSink(spark, output_dir).write_all(
        store_weeks=lambda: stores.compute_weekly_performance(visits),
        store_totals=lambda: stores.compute_overall_performance(visits),
    )["store_weeks"]
