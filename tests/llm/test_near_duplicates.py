"""Test connected components, tiling, MinHash and the multi-index against brute-force pairwise comparison."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, generate_text
from tillworks.llm import embedding_dedup, minhash, queries, tiles
from tillworks.llm.components import connected_components
from tillworks.llm.multi_index import MultiIndex
from tillworks.operators.tabulation import create_local_table


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.background
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(12)] + [(n, 60) for n in range(20, 60)] * 2
    edges += [tuple(rng.sample(range(100, 160), 2)) for _ in range(40)]
    result_df = connected_components(
        create_local_table(spark, [*edges, (70, 70), (71, None)], "a bigint, b bigint")
    )
    assert_rows(
        result_df,
        reference_components({node for edge in edges for node in edge}, edges).items(),
    )


@pytest.mark.background
def test_tiles_cover_each_left_right_pair_in_group_exactly_once(at_scale):
    members_df = at_scale.range(90).selectExpr(
        "id", "id div 80 AS group", "id % 2 = 0 AS on_left", "0.1D AS load"
    )
    assignments = tiles.assign_tiles(members_df).toPandas()
    pairs = assignments[assignments.on_left].merge(
        assignments[~assignments.on_left], on="tile"
    )
    expected = [
        (a, b) for a in range(0, 90, 2) for b in range(1, 90, 2) if a // 80 == b // 80
    ]
    assert sorted(zip(pairs.id_x, pairs.id_y)) == expected
    assert assignments.groupby("tile").size().max() < 40


@pytest.mark.background
def test_comparison_count_is_linear_for_large_duplicate_cluster(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        comparison_count.add(len(left) * len(right))
        return np.ones((len(left), len(right)), bool)

    members_df = spark.range(5000).selectExpr("id", "0L AS group", "0.05D AS load")
    edges = tiles.build_spanning_edges(
        members_df, members_df.selectExpr("id", "id AS data"), match_all
    ).collect()
    assert set(
        reference_components(
            range(5000), ((root, member) for member, root in edges)
        ).values()
    ) == {0}
    assert comparison_count.value < 5000 * 30


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    hasher, errors = minhash.MinHash(bits=bits), []
    for seed in range(120):
        texts = generate_text(seed, 200), replace_random_words(
            generate_text(seed, 200), seed, seed % 60
        )
        left_sig, right_sig = hasher.signatures(
            np.stack([hasher.minima(hasher.shingles(text.encode())) for text in texts])
        )
        left_set, right_set = map(shingle_set, texts)
        errors.append(
            hasher.estimate([left_sig], [right_sig]).item()
            - len(left_set & right_set) / len(left_set | right_set)
        )
        assert len(left_sig) * 8 == hasher.permutations * bits
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07


@pytest.mark.background
def test_minhash_clusters_match_brute_force(at_scale):
    original = generate_text(1, 150)
    numbers = [str(number) for number in range(104)]
    dense_cluster = [
        replace_random_words(original, seed, 1 + seed % 5) for seed in range(700)
    ]
    chain = [
        " ".join(generate_text(2, 260).split()[start : start + 200])
        for start in range(0, 60, 12)
    ]
    threshold_cases = [
        " ".join(numbers),
        " ".join(numbers[:89]),
        " ".join(numbers[16:]),
    ]
    texts = [
        *dense_cluster,
        original,
        *chain,
        *threshold_cases,
        *corpus.EDGE_CASE_TEXTS * 2,
        *[generate_text(3, 40)] * 300,
    ]
    shingles = [shingle_set(text) for text in texts]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 85 * (len(shingles[a]) + len(shingles[b]) - n)
    ]

    docs = corpus.with_conflicting_columns(corpus.documents(at_scale, texts))
    expected = reference_components(range(len(shingles)), edges).items()
    result_df = minhash.near_duplicates(docs, minhash.MinHash(threshold=0.85))
    assert_rows(
        result_df,
        [(node, len(shingles[node]), root, node == root) for node, root in expected],
    )


@pytest.mark.background
def test_deduplication_keeps_one_row_per_cluster_and_key(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
        (5, other_text),
    ]
    deduplicated_df = minhash.drop_near_duplicates(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )
    assert_rows(
        deduplicated_df,
        [(2, text), (None, text), (None, text), (4, None), (5, other_text)],
    )


def test_multi_index_probes_cells_within_search_margin_in_distance_order():
    vectors = unit(np.random.default_rng(1).normal(size=(400, 9)))
    index = MultiIndex.fit(vectors, 7, threshold=0.9, recall=0.99, seed=1)
    centroids = np.array(
        [np.concatenate([a, b]) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    for vector, probed_cells in zip(vectors, index.visits(vectors), strict=True):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        n_probes = np.count_nonzero(distances <= distances.min() + index.reach)
        assert probed_cells.tolist() == np.argsort(distances)[
            :n_probes
        ].tolist() and n_probes < len(centroids)


@pytest.mark.background
@pytest.mark.parametrize("recall, least", [(0.99, 0.99), (0.6, 0.6)])
def test_embedding_dedup_meets_target_recall_without_false_positives(
    at_scale, recall, least
):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(1000, 32)))
    perturbed_vectors = base_vectors + rng.normal(scale=0.055, size=base_vectors.shape)
    dense_cluster = base_vectors[0] + rng.normal(size=(1200, 32)) * rng.choice(
        [0.01, 0.05], (1200, 1), p=[0.9, 0.1]
    )
    vectors = (
        np.vstack([base_vectors, perturbed_vectors, dense_cluster, base_vectors[:50]])
        .astype(np.float32)
        .astype(float)
    )
    true_adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    embeddings_df = create_local_table(
        at_scale,
        list(enumerate(vectors.tolist())),
        "vec_id bigint, embedding array<float>",
    )

    result_df = embedding_dedup.near_duplicates(
        corpus.with_conflicting_columns(embeddings_df), recall=recall, cell_size=16
    )
    actual = result_df.toPandas().sort_values("vec_id")
    true_degrees = true_adjacency.sum(axis=1) - 1
    roots = np.array(
        list(
            reference_components(
                range(len(vectors)), np.argwhere(np.triu(true_adjacency)).tolist()
            ).values()
        )
    )
    assert (actual.n_links <= true_degrees).all() and (
        roots[actual.component_id] == roots
    ).all()
    assert (
        actual.n_links[true_degrees < 10].sum()
        >= least * true_degrees[true_degrees < 10].sum()
    )
    assert (actual.component_id == roots).mean() >= least
    measured_recall = embedding_dedup.measure_recall(
        embeddings_df, result_df, queries=len(vectors)
    )
    assert measured_recall == pytest.approx(actual.n_links.sum() / true_degrees.sum())


@pytest.mark.background
def test_invalid_vectors_have_no_matches(spark, odd_corpus):
    unmatched_rows = [
        (vec_id, 0, vec_id, True) for vec_id in (None, 0, 1, 2, 3, 4, 5, 8)
    ]
    matched_rows = [(6, 1, 6, True), (7, 1, 6, False), (9, 1, 9, True), (9, 1, 9, True)]
    assert_rows(
        queries.near_duplicate_embeddings(spark, odd_corpus),
        unmatched_rows + matched_rows,
    )
