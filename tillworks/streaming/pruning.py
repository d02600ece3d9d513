"""Prune stored history to the rows a batch can affect, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.runtime import lookup_side


def build_period_filter(batch: DataFrame, period: Column) -> Column:
    """Build an IN filter on the batch's dates or weeks, so that a late row adds only one period to the scan.

    The calendar bounds the number of values collected. They are passed as literals to enable Parquet predicate pushdown.
    """
    return period.isin(
        [value for (value,) in batch.select(period).distinct().collect()]
    )


def build_pruning_filter(batch: DataFrame, column: str) -> Column:
    """Build a filter on the batch's distinct values for a date column, or on its min/max range for other types."""
    if dict(batch.dtypes)[column] == "date":
        return build_period_filter(batch, col(column))
    return col(column).between(
        *map(lit, batch.agg(F.min(column), F.max(column)).first())
    )


def filter_to_batch_baskets(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the history rows whose ``basket_id`` appears in the batch."""
    return history.join(
        lookup_side(batch.select("basket_id").distinct()), "basket_id", "left_semi"
    )
