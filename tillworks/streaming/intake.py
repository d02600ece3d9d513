"""Ingest transaction lines, quarantining duplicates and lines with unknown products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, to_date

from tillworks.functions.numbers import cents, cents_to_dollars
from tillworks.operators.grouping import aggregate_in_chunks
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import in_parallel, materialize
from tillworks.streaming.pruning import build_period_filter, filter_to_batch_baskets
from tillworks.streaming.store import TableStore

ACCEPTED = "accepted_lines"
QUARANTINE = "quarantine"
DAILY_COUNTS = "daily_intake"
REPEAT, UNLISTED = "repeat", "unlisted"

_EVENT_TIME_COLUMN = "transaction_timestamp"
# Exclude amount columns: Spark normalizes double grouping keys, which would cause a second shuffle.
_REPARTITION_KEYS = ["basket_id", _EVENT_TIME_COLUMN]
_COUNT_COLUMNS = ("received", "repeats", "unlisted", "accepted")


def take_in(store: TableStore, lines: DataFrame, products: DataFrame) -> None:
    """Split a batch into accepted and quarantined lines, and update the daily counts.

    A line is a duplicate if an identical line was already seen in this batch or an earlier one. The quarantine table
    has one row per batch, line and ``reason``, with the occurrence count in ``copies``.
    """
    columns = lines.columns
    all_lines = lines.withColumn("is_new", lit(True))
    if ACCEPTED in store:
        # Duplicates share a week and date, so prune the history to the weeks and dates in this batch.
        period_filter = build_period_filter(lines, col("week")) & build_period_filter(
            lines, to_date(_EVENT_TIME_COLUMN)
        )
        history = union_by_name(
            store.read(ACCEPTED),
            store.read(QUARANTINE).filter(col("reason") == UNLISTED),
        )
        existing_lines = materialize(
            filter_to_batch_baskets(history.filter(period_filter), lines).select(
                *columns
            )
        )
        all_lines = union_by_name(
            all_lines, existing_lines.withColumn("is_new", lit(False))
        )
    count_exprs = count_if("is_new").alias("received"), expr(
        "int(every(is_new)) AS originals"
    )
    line_counts = aggregate_in_chunks(
        all_lines,
        _REPARTITION_KEYS,
        lambda chunk: chunk.groupBy(*columns).agg(*count_exprs),
    ).filter("received > 0")
    classified = materialize(
        line_counts.join(
            products.selectExpr("product_id", "true AS is_listed"), "product_id", "left"
        ).selectExpr(
            *columns,
            "received",
            "received - originals AS repeats",
            "bigint(IF(is_listed, 0, originals)) AS unlisted",
            "bigint(IF(is_listed, originals, 0)) AS accepted",
        )
    )
    reasons_expr = (
        f"stack(2, '{REPEAT}', repeats, '{UNLISTED}', unlisted) AS (reason, copies)"
    )
    quarantined = (
        classified.filter("accepted < received")
        .selectExpr(*columns, reasons_expr)
        .filter("copies > 0")
    )
    in_parallel(
        store.spark,
        lambda: store.append(
            ACCEPTED,
            classified.filter("accepted = 1").select(*columns),
            _EVENT_TIME_COLUMN,
        ),
        lambda: store.append(QUARANTINE, quarantined, _EVENT_TIME_COLUMN),
        lambda: _update_daily_counts(store, classified),
    )


def _update_daily_counts(store: TableStore, classified: DataFrame) -> None:
    counts = classified.selectExpr(
        f"to_date({_EVENT_TIME_COLUMN}) AS sale_date",
        *_COUNT_COLUMNS,
        "accepted * sales_value AS accepted_sales",
    )
    if DAILY_COUNTS in store:
        counts = union_by_name(counts, store.read(DAILY_COUNTS))
    sales = cents_to_dollars(F.sum(cents("accepted_sales"))).alias("accepted_sales")
    store.replace(
        DAILY_COUNTS,
        counts.groupBy("sale_date").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), sales
        ),
    )
