"""Check each job against its reference SQL and for cross joins, using typical, edge-case and degenerate inputs."""

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tests.conftest import CASES
from tests.plans import recorded_plans
from tillworks.plans import all_jobs

JOBS = all_jobs()


@pytest.mark.background
@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("case", CASES)
def test_job_output_and_query_plans(cases, case, job):
    session, data_dir = cases[case]
    with recorded_plans() as plans:
        result = plans.add(JOBS[job](session, data_dir))
        sql = get_reference_sql(JOBS[job])

    assert len(plans) > 1 or not job.startswith("stream_")
    plans.assert_none_has("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    row_count = (
        assert_matches_sql(result, data_dir, sql) if sql else result.toArrow().num_rows
    )
    assert row_count > 0 or case in ("single_purchase", "empty_tables")
