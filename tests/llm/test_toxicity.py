"""Test fuzzy matching against edit distance, context weights against hand-computed values, and held-out accuracy.

All abusive sentences here are synthetic test data.
"""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tillworks.llm import queries, toxicity
from tillworks.llm.batches import to_code_points, lengths_to_offsets
from tillworks.llm.fuzzy import EDIT_DISCOUNT, FuzzyLexicon, Term

MODEL = toxicity.ToxicityModel.from_words(
    ["idiot", "stupid", "loser", "nincompoop*"], harmless=["closer"]
)

WORDS = st.text("abé😀", min_size=1, max_size=6)
TERMS = st.builds(
    Term, WORDS, st.sampled_from([0.2, 1.0]), st.integers(0, 2), st.booleans()
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def reference_weight(word: str, term: Term) -> float:
    if term.is_stem:
        return term.weight * EDIT_DISCOUNT * word[:-1].startswith(term.word)
    distance = edit_distance(word, term.word)
    return term.weight * EDIT_DISCOUNT**distance * (distance <= term.edits)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(TERMS, max_size=6), st.lists(WORDS, max_size=20))
def test_automaton_matches_edit_distance_reference(terms, words):
    offsets = lengths_to_offsets([len(word) for word in words])
    actual = FuzzyLexicon(terms).weights(
        to_code_points("".join(words)), offsets[:-1], offsets[1:]
    )
    assert actual == pytest.approx(
        [max([0, *(reference_weight(word, term) for term in terms)]) for word in words]
    )


@pytest.mark.parametrize(
    "text, evidence",
    [
        ("", 0),
        ("come closer, it is an idiom-free test", 0.75),
        ("come closer", 0),
        ("an IDIOT!!! and a l0s3r", 2),
        ("st*pid,idiott", 1.5),
        ("such nincompoopery", 0.75),
        ("you idiot", 2),
        ('the sign read "you idiot" in red', 0.25),
        ("« idiot » und „idiot“", 0.5),
        ('she said "idiot"', 0.125),
        ('"fine", idiot, "fine"', 1),
        ('an open "quote, idiot', 1),
    ],
)
def test_evidence_is_weighted_by_spelling_and_context(text, evidence):
    assert MODEL.lexicon.examine(['said you "', text, '" loser'])[2][1] == evidence


@pytest.mark.background
def test_flags_direct_abuse_but_not_quoted_abuse(spark):
    long_text = corpus.generate_text(1, 250_000) + " you stupid idiot" * 100
    texts = [
        "you stup1d idiiot",
        long_text,
        'He wrote "you stupid idiot" and was banned.',
        *corpus.EDGE_CASE_TEXTS,
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    scores = np.array(
        [
            row.score
            for row in sorted(
                toxicity.score(docs, MODEL).select("doc_id", "score").collect()
            )
        ]
    )
    assert ((0 < scores) & (scores <= 1)).all()
    assert np.flatnonzero(scores >= toxicity.THRESHOLD).tolist() == [0, 1]


@pytest.mark.background
def test_duplicate_toxic_documents_do_not_add_benign_words_to_lexicon(spark):
    toxic = [
        corpus.replace_random_words(
            corpus.generate_text(seed, 50), seed, 3, ["dullard"]
        )
        for seed in range(20)
    ]
    clean = [corpus.generate_text(seed, 50) for seed in range(100, 400)]
    texts = [*toxic, *["a dullard plays the xylophone daily"] * 40, *clean]
    docs = corpus.documents(spark, [*texts, "a mallard and a bullard"])
    lexicon = toxicity.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id < 60) AS toxic")
    ).lexicon
    assert lexicon.examine(["dullard", "dulard", "xylophone", "bullard"])[
        1
    ].tolist() == [1, 1, 0, 0]


@pytest.mark.background
def test_held_out_false_positive_rate_and_recall(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, f"{data_dir}/sf0.01")
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    flag_rates = held_out.groupby("toxic").predicted.mean()
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.75
