"""Run every corpus job on edge-case and empty tables, using the query plans of a large cluster."""

import duckdb
import pytest

from tests.comparing import assert_rows
from tests.llm import corpus
from tests.plans import recorded_plans
from tillworks.llm import queries, queries_sql

# Job -> (input table it maps one-to-one to output rows, reference SQL for the result or its leading columns).
JOBS = {
    queries.toxicity_scores: ("documents", None),
    queries.language_model_scores: ("documents", queries_sql.UNIGRAM_SCORES),
    queries.token_digests: ("documents", None),
    queries.near_duplicate_documents: (
        "documents",
        queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    ),
    queries.url_verdicts: ("pages", queries_sql.MATCHING_URL_RULES),
    queries.source_mix: ("documents", queries_sql.SOURCE_SIZES),
    queries.document_languages: ("documents", None),
    queries.archived_pages: ("pages", queries_sql.ARCHIVED_PAGES),
    queries.near_duplicate_embeddings: ("embeddings", None),
    queries.quality_verdicts: ("documents", queries_sql.QUALITY_VERDICTS),
}
JOBS_WITHOUT_PYTHON_UDFS = (
    queries.url_verdicts,
    queries.source_mix,
    queries.quality_verdicts,
)

pytestmark = [
    pytest.mark.background,
    pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__),
]


def test_returns_result_for_each_edge_case_row(at_scale, odd_corpus, job):
    table_name, reference_sql = JOBS[job]
    with recorded_plans() as plans:
        result_df = plans.add(job(at_scale, odd_corpus))
    plans.assert_none_has("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    if job in JOBS_WITHOUT_PYTHON_UDFS:
        plans.assert_none_has("Python", "Arrow", "Pandas", "ExistingRDD")

    if reference_sql is None:
        assert result_df.toArrow().num_rows == len(
            corpus.make_edge_case_tables()[table_name]
        )
        return
    with duckdb.connect() as conn:
        conn.read_parquet(f"{odd_corpus}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(reference_sql)
        assert_rows(result_df.select(*expected.columns), expected.fetchall())


def test_empty_input_returns_empty_result(at_scale, empty_corpus, job):
    assert job(at_scale, empty_corpus).toArrow().num_rows == 0
