"""Check pair, itemset and sequence mining against brute force for every size-dependent execution strategy."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import count, explode

from tests.comparing import assert_rows
from tests.made_up import line, table
from tillworks.analytics import baskets
from tillworks.operators import itemsets
from tillworks.operators.sequences import frequent_sequences
from tillworks.operators.tabulation import create_local_table


def random_baskets(num_items: int, max_size: int) -> list[list[int]]:
    rng = random.Random(5)
    return [
        sorted({0, *rng.sample(range(num_items), rng.randrange(max_size))})
        for _ in range(298)
    ] + [[], [3]]


def make_basket_tables(session, transactions: list[list[int]]):
    baskets_df = create_local_table(
        session, list(enumerate(transactions)), "basket_id long, items array<long>"
    )
    basket_items = baskets_df.select("basket_id", explode("items").alias("item"))
    return (
        baskets_df,
        basket_items,
        basket_items.groupBy("item").agg(count("*").alias("baskets")),
    )


def expected_pairs(transactions: list[list[int]], min_count: int) -> list[tuple]:
    item_counts = Counter(item for basket in transactions for item in basket)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    return [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    ]


@pytest.mark.parametrize("short_list", [100, 5], ids=["bitmaps", "stripes"])
def test_co_occurrences_match_brute_force_for_both_strategies(spark, short_list):
    transactions = [*random_baskets(40, 9), list(range(40))]
    baskets_df, _, item_counts = make_basket_tables(spark, transactions)
    assert_rows(
        itemsets.co_occurrences(baskets_df, item_counts, 4, short_list),
        expected_pairs(transactions, 4),
    )


@pytest.mark.parametrize(
    "baskets_per_task", [10**6, 100], ids=["whole stripes", "salted stripes"]
)
def test_pair_counts_are_exact_with_striping_and_salting(at_scale, baskets_per_task):
    transactions = [*random_baskets(40, 9), list(range(40))]
    _, basket_items, item_counts = make_basket_tables(at_scale, transactions)
    result = itemsets.pair_counts(
        basket_items,
        item_counts,
        4,
        cells_per_task=250,
        baskets_per_task=baskets_per_task,
    )
    assert_rows(result, expected_pairs(transactions, 4))


def test_pair_counts_do_not_truncate_large_baskets(spark):
    _, basket_items, item_counts = make_basket_tables(
        spark, [list(range(4000)), [7, 3999], [1, 2]]
    )
    assert_rows(
        itemsets.pair_counts(basket_items, item_counts, 2),
        [(7, 3999, 2, 2, 2), (1, 2, 2, 2, 2)],
    )


def test_min_support_count_is_exact():
    assert [itemsets.min_support_count(0.01, total) for total in (0, 700, 701)] == [
        1,
        7,
        8,
    ]


@pytest.mark.parametrize(
    "max_candidates", [10_000, 20], ids=["level by level", "FP-growth"]
)
def test_frequent_itemsets_of_all_sizes_match_brute_force(spark, max_candidates):
    transactions = random_baskets(9, 8)
    counts = Counter(
        subset
        for basket in transactions
        for size in range(1, 10)
        for subset in combinations(basket, size)
    )
    expected = [(list(subset), n, n / 300) for subset, n in counts.items() if n >= 21]
    assert max(len(subset) for subset, _, _ in expected) >= 4
    assert_rows(
        itemsets.frequent_itemsets(
            make_basket_tables(spark, transactions)[0], 0.07, max_candidates
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_candidates", [10_000, 20], ids=["level by level", "PrefixSpan"]
)
def test_frequent_sequences_require_strictly_increasing_days(spark, max_candidates):
    rng = random.Random(9)
    events = [
        (
            rng.choice([0, rng.randrange(30)]),
            rng.choice("aaabbcd"),
            rng.randrange(-3, 6),
        )
        for _ in range(600)
    ]
    events.append((99, "rare", 0))
    owners = {owner for owner, _, _ in events}

    def has_sequence(owner: int, sequence: tuple) -> bool:
        day = -10
        for item in sequence:
            day = min(
                (d for o, i, d in events if (o, i) == (owner, item) and d > day),
                default=100,
            )
        return day < 100

    counts = {
        s: sum(has_sequence(owner, s) for owner in owners)
        for n in range(1, 5)
        for s in product("abcd", repeat=n)
    }
    expected = [
        (list(s), n, n / len(owners))
        for s, n in counts.items()
        if n >= 0.2 * len(owners)
    ]
    assert max(len(sequence) for sequence, _, _ in expected) == 4
    result = frequent_sequences(
        create_local_table(spark, events, "owner long, item string, day int"),
        0.2,
        4,
        max_candidates,
    )
    assert_rows(result, expected)


def test_min_support_prunes_items_but_not_pairs_or_baskets(spark):
    products = table(
        spark,
        "products",
        [{"product_id": ord(name), "product_category": name} for name in "ABCD"],
    )
    transactions = ["AAB", "ABC", "AC", "BD", "A", "A?"]
    lines = [
        line(basket=basket_id, product_id=ord(name))
        for basket_id, names in enumerate(transactions)
        for name in names
    ]
    items = baskets.basket_items(table(spark, "transaction_lines", lines), products)

    rules = baskets.association_rules(
        items, baskets.item_support(items), {"category": 0.5}
    )

    assert_rows(
        rules.select(
            "antecedent", "consequent", "baskets", "support", "confidence", "lift"
        ),
        [
            ("A", "B", 2, 1 / 2, 2 / 3, 8 / 9),
            ("B", "A", 2, 1 / 2, 2 / 3, 8 / 9),
            ("A", "C", 2, 1 / 2, 2 / 3, 4 / 3),
            ("C", "A", 2, 1 / 2, 1.0, 4 / 3),
            ("B", "C", 1, 1 / 4, 1 / 3, 2 / 3),
            ("C", "B", 1, 1 / 4, 1 / 2, 2 / 3),
        ],
    )
