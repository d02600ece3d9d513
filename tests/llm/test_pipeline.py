"""Test that the pipeline stages apply in order and that filtering preserves clean documents."""

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, generate_text
from tillworks.runtime import CHECKPOINT_CONF_KEY, materialize

pytestmark = pytest.mark.background


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = [generate_text(seed, 120) for seed in range(120)]
    # Synthetic toxic and low-quality documents.
    toxic = [
        replace_random_words(generate_text(seed, 120), seed, 4, ["nitwit", "dullard"])
        for seed in range(200, 230)
    ]
    low_quality = [
        "too short",
        generate_text(300, 20) * 6,
        generate_text(301, 90).replace(" ", "### "),
    ]
    texts = [
        *clean,
        *toxic,
        *low_quality,
        clean[0],
        replace_random_words(clean[1], 1, 1),
    ]
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    input_dir = corpus.write_tables(
        tmp_path, documents=rows, labels=[(n, int(n >= 120)) for n in range(20, 145)]
    )

    docs, ids_by_stage = (
        corpus.with_conflicting_columns(
            spark.read.parquet(f"{input_dir}/documents.parquet")
        ),
        [],
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, input_dir))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert ids_by_stage[:3] == [
        [*range(120), *range(150, 155)],
        [*range(120), 153, 154],
        [*range(120)],
    ]
    assert [
        sum(doc_id % 3 == source for doc_id in ids_by_stage[3]) for source in range(3)
    ] == [75, 30, 15]
    assert (
        ids_by_stage[4] == ids_by_stage[3]
        and docs.filter("NOT round_trip OR n_tokens < 120").isEmpty()
    )


def test_handles_edge_cases_and_retains_one_materialized_table(
    spark, odd_corpus, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_CONF_KEY, str(tmp_path))
    rows = corpus_pipeline.run(session, odd_corpus).collect()
    assert rows and all(row.round_trip for row in rows)
    assert len(list(tmp_path.glob("*/table-*"))) == 1


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
