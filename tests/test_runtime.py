"""Tests for the lifecycle and cleanup of materialized intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from tillworks.runtime import materialize, materialize_step, scratch_scope

pytestmark = pytest.mark.background


def get_table_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_step_removes_intermediates_and_keeps_result_until_scope_exits(spark):
    intermediate_dfs = []

    def double_ids() -> DataFrame:
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    with scratch_scope(spark):
        result_df = materialize_step(spark, double_ids)
        assert not get_table_dir(intermediate_dfs[0]).exists()
        assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]
    assert not get_table_dir(result_df).exists()


def test_failed_step_removes_intermediates_and_keeps_input(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []

    def failing_step() -> DataFrame:
        intermediate_dfs.append(materialize(input_df))
        raise LookupError

    with pytest.raises(LookupError):
        materialize_step(spark, failing_step)
    assert input_df.count() == 3 and not get_table_dir(intermediate_dfs[0]).exists()
