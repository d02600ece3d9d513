"""Column expressions shared by the corpus operators. All are evaluated natively by Spark."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of repeated references or optimizer rewrites."""
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_derived_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` to ``df`` and add the columns that ``derive`` builds from the matched row's struct.

    ``join_keys`` maps the unique key columns of ``lookup_df`` to expressions over ``df``. The join is null-safe, and
    unmatched rows get a null struct. The two DataFrames may have overlapping column names.
    """
    struct_col = unique_column_name(df, "fact")
    join_conditions = [
        expr.eqNullSafe(col(struct_col)[key]) for key, expr in join_keys.items()
    ]
    joined = df.join(
        lookup_df.select(struct("*").alias(struct_col)), join_conditions, "left"
    )
    return joined.withColumns(derive(col(struct_col))).drop(struct_col)
