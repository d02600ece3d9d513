"""Test water-filling targets against iterative redistribution, and the sampled mix against its targets."""

import random

import pytest

from tests.comparing import assert_rows
from tests.llm import corpus
from tillworks.llm import mixing
from tillworks.operators.tabulation import create_local_table

pytestmark = pytest.mark.background


def reference_water_fill(
    sources: list[tuple], budget_ratio: float, max_epochs: float
) -> dict[str, float]:
    budget = budget_ratio * sum(size for _, size, _ in sources)
    targets = {name: 0.0 for name, _, _ in sources}
    uncapped = [source for source in sources if source[2]]
    while uncapped:
        level = budget / sum(weight for _, _, weight in uncapped)
        targets |= {
            name: float(min(level * weight, max_epochs * size))
            for name, size, weight in uncapped
        }
        capped = [
            source for source in uncapped if level * source[2] > max_epochs * source[1]
        ]
        budget -= sum(max_epochs * size for _, size, _ in capped)
        uncapped = (
            [source for source in uncapped if source not in capped] if capped else []
        )
    return targets


@pytest.mark.parametrize("share, max_epochs", [(1, 3), (0.2, 1), (2, 2.5), (5, 3)])
def test_water_fill_matches_iterative_redistribution(at_scale, share, max_epochs):
    rng = random.Random(1)
    sources = [
        (f"s{n}", int(10 ** rng.uniform(0, 4)), rng.choice([1.0, 2.0, 5.0]))
        for n in range(30)
    ]
    sources += [
        (None, 70, 1.0),
        ("empty", 0, 5.0),
        ("unweighted", 500, None),
        ("unwanted", 500, 0.0),
    ]
    sources_df = create_local_table(
        at_scale, sources, "source string, source_size bigint, weight double"
    )
    targets_df = mixing.water_fill(sources_df, share, max_epochs).select(
        "source", "target"
    )
    assert_rows(targets_df, reference_water_fill(sources, share, max_epochs).items())


def test_weights_cycle_in_code_point_order_with_nulls_last(at_scale):
    docs = create_local_table(
        at_scale,
        [(name,) for name in (None, "😀", "\uffee", "a", "Z", "", "a")],
        "source string",
    )
    expected = [
        ("", 5.0),
        ("Z", 2.0),
        ("a", 1.0),
        ("\uffee", 5.0),
        ("😀", 2.0),
        (None, 1.0),
    ]
    assert_rows(mixing.assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_sampling_is_within_half_a_document_of_targets_and_deterministic_per_seed(
    spark,
):
    rng = random.Random(2)
    sources = rng.choices(["a", "b", "hot", None], [1, 10, 30, 10], k=6000)
    rows = [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = corpus.with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string, source string")
    )
    weights_df = mixing.assign_cyclic_weights(docs, (5, 2, 1))

    def collect_quotas(df, seed: int):
        return (
            mixing.plan_mix(df, weights_df, seed=seed)
            .quotas()
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )

    quotas = collect_quotas(docs, 1).assign(taken=lambda pdf: pdf["size"] * pdf.copies)
    by_source = quotas.groupby("source", dropna=False)
    assert ((by_source.taken.sum() - by_source.target.max()).abs() <= 20.5).all()
    assert (by_source.copies.max() - by_source.copies.min()).max() == 1
    assert set(quotas.copies[quotas.source == "a"]) == {3} and quotas.copies.max() == 3
    assert quotas.copies.equals(collect_quotas(docs.repartition(5), 1).copies)
    assert not quotas.copies.equals(collect_quotas(docs, 2).copies)
