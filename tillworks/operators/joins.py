"""Skew-aware joins, and join key diagnostics that do not require running the join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    try_divide,
    xxhash64,
)

from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import lookup_side, spread


def count_rows_by_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return every key found in any table, with one row count column per table (0 where the key is absent).

    Intersections, differences and overlaps of the key sets are filters on the result, and all share one shuffle.
    """
    tagged_dfs = [
        table.selectExpr(
            *keys, *(f"{int(name == source)} AS {name}" for name in tables)
        )
        for source, table in tables.items()
    ]
    return (
        union_by_name(*tagged_dfs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in tables))
    )


def join_fanout(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the fan-out and unmatched left row count of an inner join on non-null keys, without running it."""
    return (
        count_rows_by_key({"on_left": left, "on_right": right}, keys)
        .selectExpr(
            "coalesce(sum(on_left), 0) AS left_rows",
            "coalesce(sum(on_left * on_right), 0) AS joined_rows",
            "coalesce(sum(IF(on_right = 0, on_left, 0)), 0) AS unmatched_rows",
        )
        .withColumn("fanout", try_divide("joined_rows", "left_rows"))
    )


def possible_matches(
    df: DataFrame, others: DataFrame, keys: Sequence[str], words: int = 1 << 19
) -> DataFrame:
    """Pre-filter ``df`` to the rows whose keys may occur in ``others``, without shuffling ``df``.

    The keys of ``others`` go into a single-hash Bloom filter of at most ``words`` * 64 bits, which can be broadcast
    regardless of key cardinality. There are no false negatives, but false positives increase as the filter fills up,
    so an exact join must follow.
    """
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    word_idx = pmod(shiftright(key_hash, 6), words)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = others.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_idx == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = 500
) -> DataFrame:
    """Run a salted inner join that keeps output partitions balanced when a key has many rows on both sides.

    AQE skew handling only considers a task's input size, so it misses keys whose *output* is very large. This splits
    each key's matches into tiles of about ``tile_side`` x ``tile_side`` rows. A row is salted into one bucket on its
    own side and replicated to every bucket on the other, so each pair of rows is joined in exactly one tile. A
    non-skewed key uses a single tile.

    The salt is a hash of the row. If rows can be heavily duplicated, make them unique with ``number_duplicates``.
    """
    bucket_counts = (
        count_rows_by_key({"_left": left, "_right": right}, [key])
        .filter("_left > 0 AND _right > 0")
        .selectExpr(
            key,
            f"ceil(_left / {tile_side}) AS _left_bands",
            f"ceil(_right / {tile_side}) AS _right_bands",
        )
        .transform(lookup_side)
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), f"{salt_col}_bands").alias(salt_col)
        other_salts = expr(f"explode(sequence(0, {other_salt_col}_bands - 1))").alias(
            other_salt_col
        )
        return spread(
            df.join(bucket_counts, key).select(*df.columns, salt, other_salts),
            key,
            "_left",
            "_right",
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), [key, "_left", "_right"]
    )
    return joined.drop("_left", "_right")
