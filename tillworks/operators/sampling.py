"""Deterministic, exact-size splits and samples.

Both use a seeded hash of the data. Unlike ``rand``, a hash does not depend on row order, file layout or task
retries.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    shiftrightunsigned,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tillworks.operators.grouping import aggregate_in_chunks
from tillworks.operators.ordering import global_rank
from tillworks.operators.tabulation import row_count
from tillworks.runtime import materialize, spread

SPLITS = ("train", "valid", "test")

_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3


@dataclass(frozen=True)
class SplitRule:
    """Hash boundaries at which the validation and test splits begin.

    The rule is a column expression over the key, so a table of any size can be split without a join or a shuffle.
    """

    key: str
    seed: int
    valid_from: str
    test_from: str

    def column(self) -> Column:
        """Return an expression that maps each row's key to 'train', 'valid' or 'test'."""
        train, valid, test = SPLITS
        digest = _hash_key(self.key, self.seed)
        return (
            when(digest < self.valid_from, train)
            .when(digest < self.test_from, valid)
            .otherwise(test)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column to ``df``."""
        return df.withColumn("split", self.column())


def fit_split(
    df: DataFrame,
    key: str = "household_id",
    train_fraction: float = 0.7,
    seed: int = 42,
) -> SplitRule:
    """Fit a rule that divides n distinct keys, ordered by MD5('<seed>:<key>'), into splits of exact size.

    The first floor(train_fraction * n) keys go to train, half of the rest (rounded down) to validation, and the
    remainder to test. Boundaries are found by radix selection rather than sorting: each pass counts keys by the next
    three hex digits of the digest, at most 4,096 buckets per boundary, and narrows to the bucket that contains the
    boundary. Ten billion keys take about four passes.
    """
    if not 0 <= train_fraction < 1:
        raise ValueError(
            f"train_share must be at least 0 and below 1, got {train_fraction}"
        )
    digests = df.select(_hash_key(key, seed).alias("digest"))
    prefix_counts = _count_keys_by_prefix(digests, [""])
    num_keys = sum(count for _, count in prefix_counts)
    train_size = int(train_fraction * num_keys)

    # Each boundary is (digest prefix, rank), where rank is the number of keys with that prefix before the boundary.
    boundaries = [("", train_size), ("", train_size + (num_keys - train_size) // 2)]
    while True:
        boundaries = [
            _find_prefix_at_rank(prefix, rank, prefix_counts) if rank else (prefix, 0)
            for prefix, rank in boundaries
        ]
        unresolved_prefixes = [prefix for prefix, rank in boundaries if rank]
        if not unresolved_prefixes:
            return SplitRule(key, seed, *(prefix for prefix, _ in boundaries))
        if len(unresolved_prefixes[0]) == _DIGEST_DIGITS:
            raise ValueError(
                f"Cannot split into exact sizes: a value of {key} occurs more than once"
            )
        prefix_counts = _count_keys_by_prefix(digests, unresolved_prefixes)


def _hash_key(key: str, seed: int) -> Column:
    return expr(f"md5(concat('{seed:d}:', CAST(`{key}` AS string)))")


def _count_keys_by_prefix(
    digests: DataFrame, prefixes: list[str]
) -> list[tuple[str, int]]:
    """Count the keys under each child prefix of ``prefixes``, which must all have the same length."""
    prefix_length = len(prefixes[0])
    matching_digests = (
        digests.filter(substring("digest", 1, prefix_length).isin(prefixes))
        if prefix_length
        else digests
    )
    return sorted(
        matching_digests.groupBy(
            substring("digest", 1, prefix_length + _DIGITS_PER_PASS)
        )
        .count()
        .collect()
    )


def _find_prefix_at_rank(
    prefix: str, rank: int, prefix_counts: list[tuple[str, int]]
) -> tuple[str, int]:
    for child_prefix, count in prefix_counts:
        if child_prefix.startswith(prefix):
            if rank < count:
                return child_prefix, rank
            rank -= count
    raise RuntimeError("The keys changed while they were being split")


def number_duplicates(
    df: DataFrame, output_col: str = "copy", copies_per_task: int = 100_000
) -> DataFrame:
    """Number identical rows from 0, giving every row a unique identity that is stable across task retries.

    Duplicates are counted in bounded-size chunks and then exploded back into rows. Heavily duplicated rows are
    distributed across tasks in ranges of at most ``copies_per_task``.
    """
    occurrence_counts = aggregate_in_chunks(
        df,
        df.columns,
        lambda chunk: chunk.groupBy(*df.columns).agg(F.count("*").alias("_copies")),
    )
    non_skewed = occurrence_counts.filter(f"_copies <= {copies_per_task}").withColumn(
        "_first", lit(0)
    )
    skewed = (
        occurrence_counts.filter(f"_copies > {copies_per_task}")
        .withColumn(
            "_first", expr(f"explode(sequence(0, _copies - 1, {copies_per_task}))")
        )
        .transform(spread, *df.columns, "_first")
    )
    duplicate_idx = expr(
        f"explode(sequence(_first, least(_first + {copies_per_task}, _copies) - 1))"
    )
    return non_skewed.unionByName(skewed).select(
        *df.columns, duplicate_idx.alias(output_col)
    )


def sample_rows(df: DataFrame, sample_size: int = 200_000, seed: int = 42) -> DataFrame:
    """Return a uniform sample of exactly min(sample_size, row count) rows, without replacement.

    Each row, including each duplicate, gets its own hash-based score, and the lowest scores form the sample. Only rows
    below a threshold are ranked, slightly more than ``sample_size``. The threshold has a margin of ten standard
    deviations, so the probability of getting too few rows is below 1e-20.
    """
    # xxhash64 skips nulls, so without the null flags ('a', null) and (null, 'a') would get the same score.
    hash_cols = [*df.columns, *(isnull(column) for column in df.columns), "_copy"]
    score = shiftrightunsigned(xxhash64(lit(seed), *hash_cols), 11) / float(2**53)
    threshold = try_divide(
        lit(sample_size + 10 * math.sqrt(sample_size) + 100), row_count(df)
    )
    candidates = (
        number_duplicates(df, "_copy")
        .withColumn("_draw", score)
        .filter(col("_draw") <= threshold)
    )
    ranked = global_rank(
        materialize(candidates), [], ["_draw", *df.columns, "_copy"], "_place"
    )
    return ranked.filter(col("_place") <= sample_size).select(*df.columns)
