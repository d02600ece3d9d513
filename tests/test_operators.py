"""Check the general-purpose operators against NumPy, pandas and plain Python reference results."""

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.comparing import assert_rows
from tillworks.operators import (
    distributions,
    grouping,
    joins,
    ordering,
    profiling,
    sampling,
    tabulation,
)
from tillworks.operators.encoding import encode_categories
from tillworks.operators.tabulation import create_local_table


def frequency_table(session, values: list):
    return distributions.build_frequency_table(
        create_local_table(
            session, [("g", v) for v in values], "g string, value double"
        ),
        ["g"],
    )


@pytest.mark.parametrize("by", [[], ["shop"]])
def test_running_totals_span_partitions_and_keep_null_groups(either_session, by):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.randrange(5),
            n,
            rng.randrange(9),
        )
        for n in range(500)
    ]
    df = create_local_table(
        either_session, rows, "shop string, score int, key int, w long"
    )
    pdf = pd.DataFrame(rows, columns=df.columns).sort_values(
        ["score", "key"], ascending=[False, True]
    )
    weights = pdf.groupby(pdf.shop.fillna("") if by else np.zeros(len(pdf))).w

    result = ordering.running_totals(df, by, [desc("score"), "key"], ["w"])

    assert_rows(
        result,
        pdf.assign(running=weights.cumsum(), total=weights.transform("sum")).itertuples(
            index=False
        ),
    )


def test_global_rank_avoids_single_partition_sort(at_scale):
    ranked = ordering.global_rank(at_scale.range(9000), [], [desc("id")], size="rows")
    assert ranked.where("rank + id != 9000 OR rows != 9000").isEmpty()
    assert (
        ranked.groupBy(spark_partition_id()).agg(F.max("rank")).toArrow().num_rows > 1
    )


def test_top_k_and_extremes_break_ties_by_key(spark):
    df = create_local_table(
        spark,
        [("a", 2, 5), ("a", 1, 5), ("a", 3, 1), ("b", 4, None)],
        "g string, key int, v int",
    )
    order_by = [desc("v"), "key"]
    assert_rows(ordering.top_k(df, 2, order_by), [("a", 1, 5, 1), ("a", 2, 5, 2)])
    assert_rows(
        ordering.top_k_per_group(df, 1, ["g"], order_by),
        [("a", 1, 5, 1), ("b", 4, None, 1)],
    )
    assert_rows(
        ordering.extremes_per_group(df, ["g"], "key", "v"), [("a", 11 / 3, 1, 3, 5, 1)]
    )


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0, 10.0],
        [0.0] * 400 + list(np.random.default_rng(3).normal(1e6, 1, 800)),
        [0.1] * 3,
    ],
    ids=["interpolated", "hot value", "constant"],
)
def test_describe_is_exact(either_session, values):
    summary = distributions.describe(
        frequency_table(either_session, [*values, None]), ["g"]
    )
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert_rows(
        summary,
        [("g", len(values), np.mean(values), np.std(values, ddof=1), *quantiles)],
        1e-12,
    )


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    stats = distributions.box_stats(
        frequency_table(spark, [-9.0, 1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.5]), ["g"]
    )
    assert_rows(
        stats.select("q1", "q3", "low_whisker", "high_whisker", "outliers"),
        [(2.0, 4.0, 1.0, 7.0, 2)],
    )


@pytest.mark.parametrize(
    "values, bins",
    [([0, 5, 10], 2), ([0, 10, 10], 5), ([4, 4], 4), ([4], 3), ([-3, 1, 2], 1)],
)
def test_histograms_match_numpy(spark, values, bins):
    counts = frequency_table(spark, values)
    bin_counts, edges = np.histogram(values, bins)
    result = distributions.histogram(
        counts, ["g"], distributions.fixed_bins(counts, ["g"], bins)
    )
    assert_rows(
        result,
        [("g", n + 1, edges[n], edges[n + 1], int(bin_counts[n])) for n in range(bins)],
    )


@pytest.mark.parametrize(
    "n, sizes",
    [(1, (0, 0, 1)), (10, (7, 1, 2)), (90, (62, 14, 14)), (20000, (14000, 3000, 3000))],
)
def test_split_follows_hash_order_with_exact_sizes(spark, n, sizes):
    households = spark.range(n).toDF("household_id")
    sorted_keys = sorted(
        range(n), key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    splits = [name for name, size in zip(sampling.SPLITS, sizes) for _ in range(size)]
    assert_rows(
        sampling.fit_split(households.repartition(5)).assign(households),
        zip(sorted_keys, splits),
    )


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="more than once"):
        sampling.fit_split(create_local_table(spark, [(1,)] * 10, "household_id long"))


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    df = create_local_table(
        spark, [("hot",)] * 10 + [(None,)] * 3 + [("one",)], "v string"
    )
    expected = [
        (value, n)
        for value, copies in (("hot", 10), (None, 3), ("one", 1))
        for n in range(copies)
    ]
    assert_rows(sampling.number_duplicates(df, copies_per_task=3), expected)


def test_sample_has_exact_size_and_is_uniform_and_deterministic(either_session):
    rows = (
        [("hot", None)] * 10_000
        + [(None, "hot")] * 2_000
        + [(str(n % 3), str(n)) for n in range(18_000)]
    )
    df = create_local_table(either_session, rows, "a string, b string")

    def collect_sample(source_df, seed=42) -> Counter:
        return Counter(
            map(tuple, sampling.sample_rows(source_df, 3000, seed).collect())
        )

    sample = collect_sample(df)
    assert sample.total() == 3000 and sample <= Counter(rows)
    value_counts = Counter(a for a, _ in sample.elements())
    assert all(
        abs(value_counts[a] / 3000 - n / len(rows)) < 0.03
        for a, n in Counter(a for a, _ in rows).items()
    )
    assert sample == collect_sample(df.repartition(7)) != collect_sample(df, seed=1)


def test_sample_returns_all_rows_when_input_is_smaller_than_sample_size(spark):
    rows = [(1,), (1,), (None,)]
    assert_rows(sampling.sample_rows(create_local_table(spark, rows, "v int")), rows)


def test_many_to_many_join_returns_all_matches_and_distributes_hot_key(spark):
    left = [(0, n) for n in range(120)] + [(1, 1), (1, 1), (2, 2)]
    right = [(0, n) for n in range(90)] + [(1, 5), (3, 3)]
    tables = create_local_table(spark, left, "key int, a int"), create_local_table(
        spark, right, "key int, b int"
    )

    joined = joins.many_to_many_join(*tables, "key", tile_side=10)

    assert_rows(
        joined,
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 120 * 90 / 3
    )
    assert_rows(joins.join_fanout(*tables, ["key"]), [(123, 10802, 1, 10802 / 123)])


@pytest.mark.parametrize(
    "limits, hot",
    [
        ({"min_rows": 5000}, []),
        ({"min_rows": 500}, [0]),
        ({"min_rows": 1, "most": 3}, None),
    ],
    ids=["no hot key", "salted", "too many to list"],
)
def test_distinct_counts_are_exact_for_all_skew_strategies(at_scale, limits, hot):
    rows = [
        (n % 3 and n % 200, n % 2, None if n % 11 == 0 else n % 700, n)
        for n in range(3000)
    ]
    df = create_local_table(
        at_scale, rows, "key long, part int, item long, amount long"
    )
    expected = (
        pd.DataFrame(rows).groupby([0, 1]).agg({3: "sum", 2: "nunique"}).reset_index()
    )

    options = {"fraction": 0.5, **limits}
    result = grouping.sum_and_count_distinct(
        df, ["key", "part"], {"total": "amount"}, "item", "items", **options
    )

    assert grouping.find_hot_keys(df, "key", **options) == hot
    assert_rows(result, expected.itertuples(index=False))


def test_category_encoding_is_fitted_on_training_rows_only(spark):
    rows = [
        ("train", "b"),
        ("train", "b"),
        ("train", "a"),
        ("train", None),
        ("train", None),
    ] + [("valid", "a")] * 3
    levels = create_local_table(spark, rows, "split string, level string").withColumn(
        "feature", lit("f")
    )
    encoded = encode_categories(levels, col("split") == "train", min_count=2)
    assert_rows(encoded.select("level", "code"), [("b", 1)] * 2 + [("Other", 0)] * 6)


@pytest.mark.parametrize("few_valued", [[], ["name", "absent"], ["amount", "name"]])
def test_column_profile_distinguishes_null_blank_and_zero(spark, few_valued):
    df = create_local_table(
        spark,
        [(0.0, ""), (-0.0, " "), (None, None), (None, None)],
        "amount double, name string",
    )
    expected = [
        ("amount", "double", 4, 2, 50.0, 2, 2, 1),
        ("name", "string", 4, 2, 50.0, 3, None, 1),
    ]
    assert_rows(profiling.column_profile(df, ["amount"], few_valued), expected)


def test_pivot_fills_missing_cells_and_levels_with_zero(spark):
    df = create_local_table(
        spark,
        [("r", "x", 1), ("r", "x", 2), ("s", "y", 4)],
        "row string, level string, n int",
    )
    assert_rows(
        tabulation.pivot_table(df, ["row"], "level", "n", "xyz"),
        [("r", 3, 0, 0), ("s", 0, 4, 0)],
    )
