"""Jobs that incrementally update stored tables.

Each streaming job processes the files that have arrived since its last run with the same ``output_dir``, then stops and
returns the table. Results do not depend on arrival order, batching or restarts. To run continuously, pass the same
batch handler to ``streaming.runner.start``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.catalog import list_files, read_table, read_tables, stream_table
from tillworks.sources.sinks import OutputSink
from tillworks.streaming import episodes, intake, redemptions, summaries
from tillworks.streaming.runner import BatchHandler, process_available_batches
from tillworks.streaming.store import TableStore


def _process_available_files(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    handler: BatchHandler,
    output_dir: str | None,
    files_per_batch: int | None,
) -> TableStore:
    return process_available_batches(
        stream_table(spark, input_dir, table_name, files_per_batch),
        OutputSink(spark, output_dir).folder,
        handler,
    )


def stream_line_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest transaction lines, quarantine duplicates and lines with unknown products, and return daily counts."""
    handler = partial(intake.take_in, products=read_table(spark, input_dir, "products"))
    store = _process_available_files(
        spark, input_dir, "transaction_lines", handler, output_dir, files_per_batch
    )
    return store.read(intake.DAILY_COUNTS)


def stream_daily_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily line counts, basket counts, sales and discounts per store. Late-arriving data updates past days."""
    store = _process_available_files(
        spark,
        input_dir,
        "transaction_lines",
        summaries.update_daily_sales,
        output_dir,
        files_per_batch,
    )
    return store.read(summaries.DAILY_SALES.table).select(
        "store_id",
        "sale_date",
        "lines",
        "baskets",
        "sales",
        "retail_discounts",
        "coupon_discounts",
    )


def stream_shopping_trips(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate incoming transaction lines into trips, updating existing trips as more of their lines arrive."""
    store = _process_available_files(
        spark,
        input_dir,
        "transaction_lines",
        summaries.update_trips,
        output_dir,
        files_per_batch,
    )
    return store.read(summaries.TRIPS.table)


def stream_churn_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track household inactivity periods of at least three weeks, with the churn time and the return time, if any."""
    store = _process_available_files(
        spark,
        input_dir,
        "transaction_lines",
        episodes.update_episodes,
        output_dir,
        files_per_batch,
    )
    return episodes.read_episodes(store)


def stream_campaign_redemptions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily redemptions per campaign, including running totals and untargeted or out-of-period redemptions."""
    campaigns, descriptions = read_tables(
        spark, input_dir, "campaigns", "campaign_descriptions"
    )
    handler = partial(
        redemptions.update_campaign_days, campaigns=campaigns, descriptions=descriptions
    )
    store = _process_available_files(
        spark, input_dir, "coupon_redemptions", handler, output_dir, files_per_batch
    )
    return store.read(redemptions.CAMPAIGN_DAYS).drop("newcomers")


def merge_household_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a delivery of transaction lines into the stored household features without rereading earlier deliveries.

    A delivery is identified by the full paths, sizes and timestamps of its files, and by the optional ``delivery``
    name. An already merged delivery is skipped with a warning. Reusing a name with different files raises an error, as
    does mixing new files with already merged ones.
    """
    output_path = OutputSink(spark, output_dir).folder
    lines = read_table(spark, input_dir, "transaction_lines")
    summaries.merge_batch(
        lines, delivery, output_path, list_files(spark, input_dir, "transaction_lines")
    )
    return summaries.read_households(spark, output_path)
