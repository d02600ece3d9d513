"""Tests for query plan properties that determine whether a job scales on a large cluster."""

import os
import re
from types import SimpleNamespace

import pytest

from tests.plans import recorded_plans
from tillworks import runtime
from tillworks.analytics import coupons, lines, segments
from tillworks.operators.sampling import fit_split
from tillworks.plans import all_jobs, households
from tillworks.sources import files
from tillworks.sources.catalog import read_table
from tillworks.sources.schemas import SCHEMAS


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@pytest.fixture
def touchy(spark):
    """Return a session that treats all tables as large and detects partition skew at a few kilobytes."""
    session = spark.newSession()
    session.conf.set(runtime.SMALL_TABLE_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def test_churn_labels_scan_two_columns_once(spark, year_of_sales):
    plan = get_executed_plan(households.churn_labels(spark, year_of_sales))
    assert "ReusedExchange" in plan
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*?)>", plan))
    assert read_schemas == {"household_id:bigint,transaction_timestamp:timestamp_ntz"}


def test_discount_filter_is_pushed_down(spark, year_of_sales):
    filtered_df = lines.filter_lines_with_all_discounts(
        read_table(spark, year_of_sales, "transaction_lines")
    )
    assert "PushedFilters: [IsNotNull(sales_value)" in get_executed_plan(filtered_df)


def test_split_assignment_avoids_shuffle(at_scale, awkward_tables):
    lines_df = read_table(at_scale, awkward_tables, "transaction_lines")
    split_rule = fit_split(lines_df.select("household_id").distinct())
    assert "Exchange" not in get_executed_plan(split_rule.assign(lines_df))


def test_hot_key_triggers_skew_join_with_aggregated_table(touchy):
    ids_df = touchy.range(30_000, numPartitions=6)
    coupons_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS coupon_upc",
        "id % 5000 AS product_id",
        "id AS campaign_id",
    )
    assert "skew=true" in get_executed_plan(
        coupons.compute_product_success(
            coupons_df, ids_df.selectExpr("id % 100 AS coupon_upc")
        )
    )


def test_hot_household_key_triggers_skew_join_with_demographics(touchy):
    def generate_table(name: str, num_rows: int):
        columns = (
            f"try_cast(string(id) AS {field.dataType.simpleString()}) {field.name}"
            for field in SCHEMAS[name]
        )
        return runtime.materialize(
            touchy.range(num_rows, numPartitions=6).selectExpr(*columns)
        )

    lines_df = generate_table("transaction_lines", 30_000)
    lines_df = lines_df.withColumn(
        "household_id", lines_df.household_id % 3000 * (lines_df.household_id % 3)
    )
    tables = (
        lines_df,
        generate_table("products", 100),
        generate_table("demographics", 3000),
    )
    assert re.search(
        r"skew=true\) \[household_id", get_executed_plan(lines.enrich_lines(*tables))
    )
    popular_df = segments.get_popular_items(
        *tables, segments.aggregate_purchases(*tables, "product_category")
    )
    assert re.search(r"skew=true\) \[household_id", get_executed_plan(popular_df))


@pytest.mark.parametrize("job", [households.household_trends, households.churn_signals])
def test_time_window_filters_are_pushed_down(spark, year_of_sales, job):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*), ReadSchema", get_executed_plan(job(spark, year_of_sales))
    )
    assert (
        "GreaterThanOrEqual(transaction_timestamp" in pushed_filters
        and "In(week" in pushed_filters
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "job, scans", [("trend_screening_study", 2), ("dataset_summary_report", 4)]
)
def test_job_reuses_transaction_line_scans(at_scale, year_of_sales, job, scans):
    with recorded_plans() as plans:
        all_jobs()[job](at_scale, year_of_sales)
    assert plans.scans_of("transaction_lines") == scans


def test_cleanup_removes_only_scratch_folders(spark, tmp_path):
    files.create_scratch_folder(spark, str(tmp_path / "scratch"))
    files.remove_scratch_folder(spark, str(tmp_path))
    assert os.listdir(tmp_path) == ["scratch"]
    files.remove_scratch_folder(spark, str(tmp_path / "scratch"))
    assert os.listdir(tmp_path) == []


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert all(
        spark.conf.get(runtime.CHECKPOINT_CONF_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_CONF_KEY):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_is_small_respects_configured_threshold(spark, at_scale):
    assert runtime.is_small(spark.range(1000)) and not runtime.is_small(
        spark.range(10**12)
    )
    assert not runtime.is_small(at_scale.range(1))
