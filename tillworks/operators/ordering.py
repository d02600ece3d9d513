"""Ranks, running totals and top-k.

Spark evaluates each window partition in a single task, so use ``rank_within_groups`` only for groups that stay small
as the data grows, such as departments or weekdays. ``running_totals`` and ``global_rank`` give the same results as a
window and scale to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    lit,
    min_by,
    negative,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillworks.functions.labels import lookup
from tillworks.functions.numbers import ColumnOrName
from tillworks.runtime import is_small, materialize, shuffle_partitions


def rank_within_groups(group_by: Sequence[str], *order_by: ColumnOrName) -> Column:
    """Return 1-based row numbers within groups of bounded size."""
    return row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps only its local top ``k``, avoiding a global sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, rank_within_groups([], *order_by))
    )


def top_k_per_group(
    df: DataFrame,
    k: int,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group. For ``k`` up to 1,000, Spark pushes the limit below the shuffle."""
    return df.withColumn(rank_col, rank_within_groups(group_by, *order_by)).filter(
        col(rank_col) <= k
    )


def limit_per_group(
    ranked: DataFrame, rank_col: str, group_col: str, limits: Mapping[str, int]
) -> DataFrame:
    """Apply a per-group row limit to an already ranked DataFrame. Groups missing from ``limits`` are dropped."""
    return ranked.filter(col(rank_col) <= lookup(group_col, limits))


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each value column ``c``, add ``c_running`` (including the current row) and ``c_total`` within each group.

    Unless the input is known to be small, it is range-partitioned evenly, so a large group spans many tasks. Each
    partition computes a local running sum and adds the totals of the preceding partitions. Range bounds are sampled,
    so the partitioned data is materialized: both consumers must see the same partitions, even after an executor is
    lost. ``order_by`` must be unique within each group.
    """
    input_cols = df.columns

    def build_window_sums(
        suffix: str,
        partition_by: Sequence[str],
        sort_by: Sequence[ColumnOrName],
        frame_end: int,
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return {f"{c}_{suffix}": F.sum(c).over(window) for c in value_cols}

    is_small_input = is_small(df)
    if not is_small_input:
        df = materialize(
            df.repartitionByRange(*group_by, *order_by).withColumn(
                "_slice", spark_partition_id()
            )
        )
    if is_small_input or is_small(df):
        totals = build_window_sums(
            "running", group_by, order_by, 0
        ) | build_window_sums("total", group_by, order_by, Window.unboundedFollowing)
        return df.drop("_slice").withColumns(totals)

    join_key = struct(*group_by, "_slice").alias("_piece")
    offsets = build_window_sums("before", group_by, ["_slice"], -1) | build_window_sums(
        "total", group_by, ["_slice"], Window.unboundedFollowing
    )
    partition_totals = (
        df.groupBy(*group_by, "_slice")
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .withColumns(offsets)
    )
    return (
        df.repartitionById(shuffle_partitions(df), "_slice")
        .withColumns(build_window_sums("within", ["_slice", *group_by], order_by, 0))
        .select("*", join_key)
        .join(materialize(partition_totals.select(*offsets, join_key)), "_piece")
        .select(
            *input_cols,
            *(
                (zeroifnull(f"{c}_before") + col(f"{c}_within")).alias(f"{c}_running")
                for c in value_cols
            ),
            *(f"{c}_total" for c in value_cols),
        )
    )


def global_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within groups of any size. ``size`` names an optional group row count column."""
    ranked = running_totals(df.withColumn("_row", lit(1)), group_by, order_by, ["_row"])
    ranked = ranked.drop("_row").withColumnRenamed("_row_running", rank_col)
    return (
        ranked.withColumnRenamed("_row_total", size)
        if size
        else ranked.drop("_row_total")
    )


def extremes_per_group(
    df: DataFrame, group_by: Sequence[str], key_col: str, value_col: str
) -> DataFrame:
    """Return each group's mean, min and max value, and the keys of the min and max. Ties go to the smaller key."""
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_by)
        .agg(
            avg(value_col).alias("mean"),
            F.min(value_col).alias("lowest"),
            min_by(key_col, struct(value_col, key_col)).alias("lowest_at"),
            F.max(value_col).alias("highest"),
            min_by(key_col, struct(negative(value_col), key_col)).alias("highest_at"),
        )
    )
