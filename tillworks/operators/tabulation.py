"""Helpers for reshaping DataFrames and counting categorical levels."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.functions.numbers import percent
from tillworks.operators.ordering import rank_within_groups


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow embeds the data in the plan, so Spark knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_level_table(
    spark: SparkSession, column: str, levels: Sequence[str]
) -> DataFrame:
    """Create a spine with one row per level, for results that must include levels absent from the data."""
    return create_local_table(spark, [(level,) for level in levels], f"{column} string")


def fill_on_spine(
    spine: DataFrame, values: DataFrame, on: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Left join ``values`` onto ``spine`` and fill nulls in the ``zeros`` columns with 0."""
    return spine.join(values, list(on), "left").fillna(0, list(zeros))


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, prepending a column that identifies each row's source table."""
    return union_by_name(
        *(
            table.select(lit(name).alias(label_column), "*")
            for name, table in tables.items()
        )
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries with different columns into one row."""
    unioned = union_by_name(*summaries)
    return unioned.selectExpr(
        *(f"max(`{column}`) AS `{column}`" for column in unioned.columns)
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, usable in an expression over any DataFrame."""
    return df.selectExpr("count(*)").scalar()


def percent_of_group(value: str, *by: str) -> Column:
    """Return an aggregated row's ``value`` as a percentage of its group total, or null if the total is 0."""
    return percent(value, F.sum(value).over(Window.partitionBy(*by)))


def aggregate_over_non_null_group(group: str, aggregate: str) -> Column:
    """Apply a SQL window aggregate partitioned by ``group``, returning null for null keys. Assumes small groups."""
    return expr(
        f"IF(`{group}` IS NULL, NULL, {aggregate} OVER (PARTITION BY `{group}`))"
    )


def level_counts(
    df: DataFrame, attributes: Sequence[str], count_column: str, *measures: Column
) -> DataFrame:
    """Count rows per non-null ``level`` of each categorical ``attribute``, with ``level_rank`` by descending count."""
    id_columns = [column for column in df.columns if column not in attributes]
    return (
        df.unpivot(id_columns, list(attributes), "attribute", "level")
        .where("level IS NOT NULL")
        .groupBy("attribute", "level")
        .agg(count("*").alias(count_column), *measures)
        .withColumn(
            "level_rank", rank_within_groups(["attribute"], desc(count_column), "level")
        )
    )


def pivot_table(
    df: DataFrame, index: Sequence[str], column: str, value: str, levels: Sequence
) -> DataFrame:
    """Pivot on ``column`` and sum ``value``, filling empty cells with 0. Explicit ``levels`` avoid an extra scan."""
    return (
        df.groupBy(*index)
        .pivot(column, list(levels))
        .sum(value)
        .fillna(0, [str(level) for level in levels])
    )
