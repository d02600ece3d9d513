"""Skew-aware aggregation for data where most keys have few rows but some may have very many."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    rand,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from tillworks.functions.numbers import ColumnOrName
from tillworks.runtime import is_small, materialize, release

# Approximate maximum number of rows per task in ``aggregate_in_chunks``.
PIECE_SETTING = "spark.tillworks.rowsPerPiece"
PIECE_ROWS = 1_000_000

_HOT_ROWS, _SAMPLE_FRACTION = 100_000, 0.001


def find_hot_keys(
    df: DataFrame,
    key: str,
    min_rows: int = _HOT_ROWS,
    fraction: float = _SAMPLE_FRACTION,
    most: int = 1000,
) -> list | None:
    """Return the values of ``key`` estimated to have at least ``min_rows`` rows, or None if more than ``most`` do.

    The estimate comes from a sample, so use it only to choose between execution strategies that all give exact results.
    """
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_rows = (
        sample_counts.filter(col("count") >= min_rows * fraction)
        .limit(most + 1)
        .collect()
    )
    return [row[key] for row in hot_key_rows] if len(hot_key_rows) <= most else None


def aggregate_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., DataFrame],
    weight: int = 1,
    part: str | None = None,
    min_pieces: int = 1,
) -> DataFrame:
    """Run ``agg_func(df)`` with bounded memory per task. ``agg_func`` must group by at least ``keys``.

    Spark runs a partial aggregation before the shuffle. When most groups are tiny this saves little, and every task
    builds a hash table as large as its input. This function repartitions by key first. The partition count is derived
    from the row count, multiplied by ``weight``, and is at least ``min_pieces`` unless the data fits in one partition.
    Hot keys (see ``find_hot_keys``) would overload a partition, so they are aggregated without repartitioning. If
    there are too many hot keys to collect, repartitioning is skipped for all rows.

    Separating the hot keys takes an extra pass over ``df``. Callers that can merge partial aggregates can avoid it by
    passing a salt column name as ``part``. If there are hot keys, they are then salted with their input partition ID,
    and ``agg_func`` receives the column name as a second argument and must also group by it. The salt is null for all
    other keys.
    """
    key_hash = xxhash64(*keys)
    row_count, hot_hashes = _count_rows_and_find_hot_keys(
        df.select(key_hash.alias("digest")), "digest"
    )
    num_partitions = math.ceil(
        row_count / int(df.sparkSession.conf.get(PIECE_SETTING, str(PIECE_ROWS)))
    )
    if num_partitions <= 1 or hot_hashes is None:
        return agg_func(df)
    num_partitions = max(
        weight * max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        min_pieces,
    )
    if not hot_hashes:
        return agg_func(df.repartition(num_partitions, *keys))
    is_hot = key_hash.isin(hot_hashes)
    if part:
        salted = df.withColumn(part, when(is_hot, spark_partition_id()))
        return agg_func(salted.repartition(num_partitions, *keys, part), part)
    return agg_func(df.filter(~is_hot).repartition(num_partitions, *keys)).unionByName(
        agg_func(df.filter(is_hot))
    )


def _count_rows_and_find_hot_keys(df: DataFrame, key: str) -> tuple[int, list | None]:
    """Return the row count and hot keys from a single pass over ``df``. The ``key`` column must not contain nulls."""
    # Rows outside the sample are counted together under a null key.
    sampled_key = when(rand(0) < _SAMPLE_FRACTION, col(key)).alias(key)
    key_counts = materialize(df.select(sampled_key).groupBy(key).count())
    row_count = key_counts.selectExpr("zeroifnull(sum(count))").first()[0]
    sample = key_counts.dropna().selectExpr(
        f"explode(array_repeat({key}, int(count))) AS {key}"
    )
    hot_keys = (
        find_hot_keys(sample, key, round(_HOT_ROWS * _SAMPLE_FRACTION), fraction=1.0)
        if row_count >= _HOT_ROWS
        else []
    )
    release(key_counts)
    return row_count, hot_keys


def sum_and_count_distinct(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, ColumnOrName],
    distinct_col: str,
    count_col: str,
    **sampling,
) -> DataFrame:
    """Compute the named ``sums`` and the exact distinct count of ``distinct_col`` (as ``count_col``) per group.

    ``count_distinct`` would shuffle nearly every row twice. Collecting each group's few distinct values alongside its
    sums needs only one shuffle of one row per group. Groups whose first key is hot (see ``find_hot_keys``) are salted
    with ``distinct_col`` so that no task collects the whole group, and the partial aggregates are summed afterwards.
    """
    hot_keys = [] if is_small(df) else find_hot_keys(df, keys[0], **sampling)
    agg_exprs = [F.sum(column).alias(name) for name, column in sums.items()]
    if hot_keys is None:
        return df.groupBy(*keys).agg(
            *agg_exprs, count_distinct(distinct_col).alias(count_col)
        )
    agg_exprs.append(size(collect_set(distinct_col)).cast("bigint").alias(count_col))
    if not hot_keys:
        return df.groupBy(*keys).agg(*agg_exprs)
    salt = when(col(keys[0]).isin(hot_keys), col(distinct_col))
    partial_aggs = df.groupBy(*keys, salt).agg(*agg_exprs)
    return partial_aggs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*sums, count_col))
    )
