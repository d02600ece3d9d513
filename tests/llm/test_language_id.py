"""Test n-gram profiles and distances against a reference implementation, and accuracy on held-out documents."""

from collections import Counter

import pytest
import regex

from tests.comparing import assert_rows
from tests.llm import corpus
from tillworks.llm import language_id, queries
from tillworks.operators.tabulation import create_local_table

pytestmark = pytest.mark.background


def reference_profile(text: str, size: int) -> dict[str, int]:
    words = regex.findall(r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text))
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    ranked_ngrams = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:size])}


def test_predictions_minimize_out_of_place_distance(at_scale):
    train_rows = [
        (corpus.generate_text(seed, 50, lang), lang)
        for seed in range(5)
        for lang in corpus.SYLLABLES
    ]
    text_by_lang = {
        lang: " ".join(text for text, label in train_rows if label == lang)
        for lang in corpus.SYLLABLES
    }
    expected_profiles = {
        lang: reference_profile(text, 80) for lang, text in text_by_lang.items()
    }
    train_rows += [(None, "en"), ("123", "xx"), ("zzz", None)]
    train_df = create_local_table(at_scale, train_rows, "text string, lang string")
    profiles = language_id.fit_profiles(train_df.repartition(3), size=80)

    def predict(text: str | None) -> tuple[str, float]:
        doc_profile = reference_profile(text or "", 30).items()
        distances = {
            lang: sum(abs(ranks[g] - r) if g in ranks else 80 for g, r in doc_profile)
            for lang, ranks in expected_profiles.items()
        }
        nearest_lang = min(sorted(distances), key=distances.get)
        return (
            (nearest_lang, 1 - distances[nearest_lang] / (80 * len(doc_profile)))
            if doc_profile
            else ("und", 0.0)
        )

    german_with_english_prefix = (
        f"{corpus.generate_text(7, 2000, 'en')} {corpus.generate_text(8, 40_000, 'de')}"
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(9, 6, lang).upper() for lang in corpus.SYLLABLES),
        german_with_english_prefix,
    ]
    result_df = language_id.identify_language(
        corpus.with_conflicting_columns(corpus.documents(at_scale, texts)), profiles, 30
    )
    assert_rows(
        result_df.select("doc_id", "lang_pred", "score"),
        [(i, *predict(text)) for i, text in enumerate(texts)],
    )
    assert predict(german_with_english_prefix)[0] == "de"


def test_fit_profiles_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language_id.fit_profiles(
            spark.range(3).selectExpr("'word' AS text", "string(id) AS lang"),
            max_languages=2,
        )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, f"{data_dir}/sf0.01")
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
