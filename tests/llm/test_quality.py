"""Test quality metrics against hand-computed values, individual rules, and cascade ordering and short-circuiting."""

import pytest
from pyspark.sql.functions import raise_error, when

from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tillworks.llm import quality
from tillworks.llm.quality import Rule, RuleProfile

pytestmark = pytest.mark.background


def test_metrics_match_expected_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y a b cc A b c": (14, 15, 0, 0, 6),
        "<😀> é\n\n\n<😀> é\n<😀> é ": (6, 12, 6, 1, 6),
    }
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_df = quality.apply_rules(corpus.documents(spark, cases), [], metrics)
    assert_rows(
        result_df.select("text", *metrics, "kept"),
        [(text, *values, True) for text, values in cases.items()],
    )


def test_each_rule_rejects_expected_document_regardless_of_order(spark):
    # Synthetic documents, keyed by the rule expected to reject them (None passes every rule).
    cases = {
        None: generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repetitive": f"{generate_text(2, 30)} " * 2,
        "symbols": generate_text(3, 60).replace(" ", "## "),
        "duplicate_lines": "\n".join(f"home\nitem{chr(97 + n)}" for n in range(26)),
        "word_length": " ".join(
            generate_text(seed, 9).replace(" ", "") for seed in range(60)
        ),
        "shouting": generate_text(4, 60).upper(),
        "digits": " ".join(map(str, range(1000, 1060))),
    }
    docs = corpus.with_conflicting_columns(corpus.documents(spark, cases.values()))
    for cascade in (quality.RULES, quality.RULES[::-1]):
        result_df = quality.apply_rules(docs, cascade).select(
            "doc_id", "rejected_by", "kept"
        )
        assert_rows(
            result_df,
            [
                (doc_id, rule_name, rule_name is None)
                for doc_id, rule_name in enumerate(cases)
            ],
        )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metrics: when(
            metrics["n_words"] < 50, raise_error("evaluated")
        ).otherwise(False),
    )
    result_df = quality.apply_rules(
        corpus.documents(spark, ["short", generate_text(1, 60)]),
        [quality.TOO_SHORT, raising_rule],
    )
    assert_rows(result_df.select("doc_id", "kept"), [(0, False), (1, True)])


def test_rules_are_ordered_by_measured_rejections_per_cost(spark):
    noop_rule = Rule("never", lambda metrics: metrics["n_words"] < 0)
    docs = corpus.documents(spark, ["short", *[generate_text(1, 60)] * 3])
    profiles = quality.profile_rules(docs, [noop_rule, quality.TOO_SHORT])
    assert [profile.selectivity for profile in profiles] == [0, 0.25] and all(
        profile.cost > 0 for profile in profiles
    )

    a, b, c, d = quality.RULES[:4]
    input_profiles = [
        RuleProfile(a, 0.0, 2.0),
        RuleProfile(b, 0.5, 10.0),
        RuleProfile(c, 0.0, 1.0),
        RuleProfile(d, 0.1, 1.0),
    ]
    assert quality.order_cascade(input_profiles) == [d, b, c, a]
