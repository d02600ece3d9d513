"""Filters, dimension lookups and row-level transformations for transaction lines."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tillworks.functions.dates import days, timestamp_ntz_literal
from tillworks.functions.labels import is_merchandise
from tillworks.functions.numbers import cents, cents_to_dollars
from tillworks.operators.tabulation import combine_summaries
from tillworks.sources.schemas import (
    DEMOGRAPHIC_ANSWERS,
    MONEY_COLUMNS,
    PRODUCT_ATTRIBUTES,
)


def latest(df: DataFrame, column: str = "transaction_timestamp") -> Column:
    """Return the latest timestamp as a scalar subquery. Used instead of the current time to keep results reproducible."""
    return df.agg(F.max(column)).scalar()


def data_end(df: DataFrame, column: str = "transaction_timestamp") -> datetime | None:
    """Collect the latest timestamp to the driver, for bounds that must be literals for predicate pushdown."""
    return df.agg(F.max(column)).first()[0]


def filter_recent_lines(
    lines: DataFrame, n_days: int, week_ends: DataFrame | None = None
) -> tuple[DataFrame, Column]:
    """Return the lines at most ``n_days`` * 24 hours older than the latest timestamp, and that timestamp as a literal.

    Also filters on ``week`` to enable partition pruning and row group skipping. The matching weeks are derived from
    each ``week`` and its ``last_purchase``; pass these as ``week_ends`` if they are already computed.
    """
    if week_ends is None:
        week_ends = lines.groupBy("week").agg(
            F.max("transaction_timestamp").alias("last_purchase")
        )
    max_ts_by_week = dict(week_ends.select("week", "last_purchase").dropna().collect())
    end_ts = max(max_ts_by_week.values(), default=None)
    weeks = [
        week
        for week, max_ts in max_ts_by_week.items()
        if end_ts - max_ts <= timedelta(days=n_days)
    ]
    is_recent = col("week").isin(weeks) & (
        col("transaction_timestamp") >= timestamp_ntz_literal(end_ts) - days(n_days)
    )
    return lines.filter(is_recent), timestamp_ntz_literal(end_ts)


def sum_sales_cents(alias: str = "cents") -> Column:
    """Return an aggregate expression for total sales in cents."""
    return F.sum(cents("sales_value")).alias(alias)


def with_product_attributes(
    df: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Left join catalog attributes on ``product_id``. Attributes are null for products missing from the catalog."""
    return df.join(
        products.select("product_id", *dict.fromkeys(attributes)), "product_id", "left"
    )


def filter_merchandise(
    df: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Add product attributes and drop non-merchandise categories. Unmatched and uncategorised products are kept."""
    return with_product_attributes(
        df, products, "product_category", *attributes
    ).filter(is_merchandise("product_category"))


def enrich_lines(
    lines: DataFrame, products: DataFrame, demographics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join lines with product attributes and household demographics; ``how='left'`` keeps unmatched lines.

    Neither join is hinted. Spark broadcasts a dimension table if it is small enough; otherwise AQE handles skewed keys.
    """
    return (
        lines.join(demographics, "household_id", how)
        .join(products, "product_id", how)
        .select(*lines.columns, *PRODUCT_ATTRIBUTES, *DEMOGRAPHIC_ANSWERS)
    )


def filter_lines_with_all_discounts(lines: DataFrame) -> DataFrame:
    """Return the lines where the sales value and all three discounts are non-zero."""
    return lines.filter(" AND ".join(f"{column} != 0" for column in MONEY_COLUMNS))


def filter_counts(input_df: DataFrame, filtered_df: DataFrame) -> DataFrame:
    """Count the rows ``kept`` and ``removed`` by a filter."""
    counts = combine_summaries(
        input_df.selectExpr("count(*) AS total"),
        filtered_df.selectExpr("count(*) AS kept"),
    )
    return counts.selectExpr("kept", "total - kept AS removed")


def compute_unit_prices(lines: DataFrame) -> DataFrame:
    """Compute each line's loyalty and non-loyalty unit prices, or null if quantity is 0. Discounts keep their sign."""
    non_loyalty_cents = cents("sales_value") - cents("coupon_match_disc")
    return lines.select(
        "household_id",
        "basket_id",
        "product_id",
        "transaction_timestamp",
        "quantity",
        try_divide(
            cents_to_dollars(non_loyalty_cents - cents("retail_disc")), "quantity"
        ).alias("loyalty_price"),
        try_divide(cents_to_dollars(non_loyalty_cents), "quantity").alias(
            "non_loyalty_price"
        ),
    )
