"""Tests for the output tables that jobs write alongside their main result."""

import os

import pandas as pd
import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    connect,
    query,
    get_reference_sql,
)
from tillworks.__main__ import main
from tillworks.plans import all_jobs, households
from tillworks.plans.common_sql import (
    COLLAPSED_INCOME,
    HISTOGRAMS_CTE,
    PRODUCT_FEATURES_CTE,
    SHOPPERS_CTE,
)

JOBS = all_jobs()


def job_subquery(job: str) -> str:
    return f"({get_reference_sql(JOBS[job])})"


def reference_sql_by_job(*jobs: str) -> dict[str, str]:
    return {job: get_reference_sql(JOBS[job]) for job in jobs}


def summary_stats_sql(column: str, job: str) -> str:
    quartiles = ", ".join(
        f"quantile_cont({column}, {quantile})" for quantile in (0, 0.25, 0.5, 0.75, 1)
    )
    return f"SELECT '{column}', count(*), avg({column}), stddev_samp({column}), {quartiles} FROM {job_subquery(job)}"


# Reference SQL for each job's output tables. None means the table is tested elsewhere or derived from other outputs.
OUTPUTS = {
    "data_quality_audit": {
        "column_profile": None,
        "uncategorised_products": "FROM products WHERE product_category IS NULL",
        **reference_sql_by_job("coded_values"),
    },
    "dataset_summary_report": {
        "headline": job_subquery("dataset_summary_report"),
        **reference_sql_by_job(
            "sales_series",
            "activity_distributions",
            "summary_histograms",
            "demographic_profile",
            "catalog_mix",
        ),
        **reference_sql_by_job(
            "campaign_reach",
            "promotion_activity",
            "household_overlap",
            "top_sellers_promoted",
        ),
    },
    "churn_data_preparation": {
        "split_summary": job_subquery("churn_data_preparation"),
        "labels": f"FROM {job_subquery('churn_labels')} JOIN {job_subquery('household_split')} USING (household_id)",
        "transaction_lines": f"FROM transaction_lines JOIN {job_subquery('household_split')} USING (household_id)",
        "campaigns": f"""SELECT household_id, campaign_id, split
            FROM campaigns JOIN {job_subquery("household_split")} USING (household_id)""",
        "demographics": f"""WITH {SHOPPERS_CTE}
            SELECT household_id, age, {COLLAPSED_INCOME}, household_size, household_comp, kids_count, split
            FROM demographics JOIN shoppers USING (household_id)""",
        "products": """SELECT product_id, manufacturer_id, department, brand,
            coalesce(product_category, department, 'Unknown'), coalesce(product_type, department, 'Unknown')
            FROM products""",
        "input_gaps": None,
    },
    "churn_study": {
        **dict.fromkeys(["features", "coefficients", "validation_scores", "metrics"]),
        **reference_sql_by_job("class_balance"),
    },
    "trend_screening_study": {
        "labelled_trends": f"""SELECT household_id, spend_trend, visit_trend, churn
            FROM {job_subquery("household_trends")} JOIN {job_subquery("churn_labels")} USING (household_id)""",
        "trend_scores": None,
    },
    "top_products_report": {
        "top_products": job_subquery("top_products_report"),
        "top_product_departments": f"""SELECT department, sum(total_sales), count(*), sum(lines)::BIGINT
            FROM {job_subquery("top_products_report")} WHERE department IS NOT NULL GROUP BY ALL""",
        **reference_sql_by_job("product_type_sales"),
    },
    "basket_analysis_report": {
        "association_rules": job_subquery("basket_analysis_report"),
        **reference_sql_by_job(
            "basket_breadth",
            "item_support",
            "frequent_products",
            "top_product_pairs",
            "department_pairs",
        ),
    },
    "coupon_analysis_report": {
        "coupon_performance": job_subquery("coupon_analysis_report"),
        **reference_sql_by_job(
            "coupon_overview", "product_coupon_success", "department_coupon_success"
        ),
        **reference_sql_by_job("campaign_redemption_rates"),
    },
    "demographic_product_report": {
        "category_penetration": job_subquery("demographic_product_report"),
        "top_categories": f"""FROM {job_subquery("demographic_product_report")}
            WHERE penetration_rank <= CASE dimension WHEN 'income' THEN 5 WHEN 'age' THEN 8 ELSE 10 END""",
        "demographic_coverage": f"""SELECT shoppers, profiled, profiled_shoppers, coverage_pct
            FROM {job_subquery("household_overlap")}""",
        "household_segments": None,
        **reference_sql_by_job(
            "segment_sizes",
            "popular_products_and_categories",
            "kids_penetration_gap",
            "segment_spending",
        ),
        **reference_sql_by_job("department_by_segment", "brand_share_by_segment"),
    },
    "shopping_frequency_report": {
        "household_cadence": job_subquery("shopping_frequency_report"),
        **reference_sql_by_job(
            "shopping_trips",
            "trip_gap_distribution",
            "cadence_by_segment",
            "weekday_trips",
        ),
    },
    "traffic_patterns_report": {
        "traffic_grid": job_subquery("traffic_patterns_report"),
        **reference_sql_by_job(
            "traffic_heatmap",
            "traffic_shares",
            "weekly_traffic_trend",
            "basket_profile_by_time",
        ),
    },
    "fully_discounted_lines": {
        "filter_counts": f"""SELECT count(*), (SELECT count(*) FROM transaction_lines) - count(*)
            FROM {job_subquery("fully_discounted_lines")}""",
        **reference_sql_by_job("fully_discounted_lines"),
    },
    "household_product_features": {
        "category_variety": summary_stats_sql(
            "n_categories", "household_product_features"
        )
    },
    "feature_box_stats": {
        "department_variety": f"""WITH {PRODUCT_FEATURES_CTE}, measured AS (
            SELECT 'n_departments' AS measure, n_departments AS value, 20 AS bins, 1 AS unit
            FROM product_features JOIN train USING (household_id)), {HISTOGRAMS_CTE} FROM histograms"""
    },
    "trip_gap_distribution": reference_sql_by_job("trip_gap_histograms"),
    "department_by_segment": {
        "top_departments": f"""FROM {job_subquery("department_by_segment")}
            WHERE segment_rank <= CASE dimension WHEN 'income' THEN 5 WHEN 'kids' THEN 8 END""",
        "department_mix": f"""SELECT department, overall_rank, sum(IF(segment = 'With Kids', sales, 0)),
            sum(IF(segment = 'No Kids', sales, 0))
            FROM {job_subquery("department_by_segment")} WHERE overall_rank <= 6 GROUP BY ALL""",
    },
    "product_coupon_success": {
        "tier_counts": f"""SELECT tier, count(product_id), (sum(count(*) FILTER (success_pct < 75)) OVER ())::BIGINT
            FROM (SELECT unnest(['High', 'Good', 'Average', 'Under']) AS tier)
            LEFT JOIN {job_subquery("product_coupon_success")} USING (tier) GROUP BY tier""",
        "opportunities": f"""FROM {job_subquery("product_coupon_success")}
            WHERE tier <> 'Good' AND tier_rank <= IF(tier = 'High', 5, 10)""",
        "success_summary": summary_stats_sql("success_pct", "product_coupon_success"),
        "success_histogram": None,
        **reference_sql_by_job("product_coupon_success"),
    },
    "department_coupon_success": {
        "department_coverage": f"""SELECT count(*), count(*) - count(department)
            FROM {job_subquery("product_coupon_success")} LEFT JOIN products USING (product_id)"""
    },
    "campaign_reach": {
        "reach_extremes": f"""SELECT measure, avg(n), min(n)::DOUBLE, first(campaign_id ORDER BY n, campaign_id),
            max(n)::DOUBLE, first(campaign_id ORDER BY n DESC, campaign_id)
            FROM {job_subquery("campaign_reach")}
            UNPIVOT (n FOR measure IN (exposures, households, coupons, duration_days))
            WHERE n > 0 OR measure = 'duration_days' GROUP BY measure"""
    },
    "promotion_activity": {
        "activity_extremes": f"""SELECT dimension, avg(placements), min(placements),
            first(level::BIGINT ORDER BY placements, level::BIGINT), max(placements), arg_min(level::BIGINT, level_rank)
            FROM {job_subquery("promotion_activity")} WHERE dimension IN ('week', 'store') GROUP BY dimension"""
    },
    "store_performance_report": {
        "store_weeks": job_subquery("store_performance_report"),
        "store_totals": """SELECT store_id, sum(sales_value) AS s, count(DISTINCT basket_id) AS n,
            count(DISTINCT household_id), s / n, s / sum(s) OVER (), row_number() OVER (ORDER BY s DESC)
            FROM transaction_lines GROUP BY store_id""",
    },
    "coupon_sales_attribution": {
        "traced_redemptions": job_subquery("coupon_sales_attribution"),
        **{
            f"sales_by_{name}": f"""SELECT {key}, sum(redemptions)::BIGINT, sum(attributed_sales)
                FROM {job_subquery("coupon_sales_attribution")} GROUP BY ALL"""
            for name, key in (("coupon", "coupon_upc"), ("campaign", "campaign_id"))
        },
        "quarantine": f"""SELECT *, count(*), 'undated' FROM coupon_redemptions WHERE redemption_date IS NULL
            GROUP BY ALL UNION ALL SELECT * EXCLUDE (matched_lines, attributed_sales)
            FROM {job_subquery("coupon_sales_attribution")} WHERE status <> 'matched'""",
    },
    "personal_coupon_selection": {"mailings": None},
    "product_recommendations": {
        "recommendations": job_subquery("product_recommendations")
    },
    **{
        job: reference_sql_by_job(job)
        for job in ("enriched_transactions", "campaign_exposures", "redemption_details")
    },
}


@pytest.mark.background
@pytest.mark.parametrize("job", OUTPUTS)
def test_job_writes_only_expected_tables(spark, awkward_tables, job, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp(job)
    JOBS[job](spark, awkward_tables, output_dir)

    assert sorted(os.listdir(output_dir)) == sorted(OUTPUTS[job])
    with connect(awkward_tables) as connection:
        for table_name, sql in OUTPUTS[job].items():
            output_df = spark.read.parquet(str(output_dir / table_name))
            if sql:
                assert_rows(output_df, connection.sql(sql).fetchall())
            else:
                assert not output_df.isEmpty()


def test_rerun_overwrites_only_job_outputs(
    spark, awkward_tables, single_purchase, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (tmp_path / "notes.txt").write_text("mine")

    households.churn_data_preparation(session, awkward_tables, tmp_path)
    input_gaps = pd.read_parquet(tmp_path / "input_gaps")
    audit = input_gaps.merge(
        query(awkward_tables, job_subquery("data_quality_audit")),
        on=["table_name", "column_name"],
    )
    assert len(audit) == 28
    assert audit.null_count_x.equals(
        audit.null_count_y
    ) and audit.duplicate_rows_x.equals(audit.duplicate_rows_y)

    households.churn_data_preparation(session, single_purchase, tmp_path)
    assert len(pd.read_parquet(tmp_path / "transaction_lines")) == 1
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "job, table",
    [("churn_labels", "churn_labels"), ("top_products_report", "top_products")],
)
def test_cli_runs_job_and_writes_output(
    spark, awkward_tables, job, table, tmp_path, capsys
):
    main([job, awkward_tables, str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / table))
    assert_matches_sql(output_df, awkward_tables, get_reference_sql(JOBS[job]))
    assert output_df.columns[-1] in capsys.readouterr().out


@pytest.mark.background
@pytest.mark.parametrize(
    "command, standard, changed",
    [
        ("churn_labels --threshold-days 28", ">= 21", ">= 28"),
        ("class_balance --threshold-days 60", ">= 21", ">= 60"),
        ("churn_model_matrix --threshold-days 28 --as-of 2030-01-01", ">= 21", ">= 28"),
        ("point_in_time_features --threshold-days 56", "INTERVAL 21", "INTERVAL 56"),
        ("frequent_products --min-baskets 30", ">= 100", ">= 30"),
        ("top_product_pairs --min-baskets 30", ">= 100", ">= 30"),
        (
            "top_product_pairs --min-count 25",
            "4 HAVING count(*) >= 10",
            "4 HAVING count(*) >= 25",
        ),
        (
            "product_association_rules --min-count 25",
            "2 HAVING count(*) >= 10",
            "2 HAVING count(*) >= 25",
        ),
        ("product_association_rules --min-baskets 30", ">= 100", ">= 30"),
        ("frequent_category_itemsets --min-support 0.1", " 100 * ", " 10 * "),
        ("category_sequences --min-support 0.25", " 2 * count(", " 4 * count("),
        ("basket_rules_by_segment --min-support 0.25", "20 * own", "4 * own"),
    ],
)
def test_cli_options_override_default_thresholds(
    spark, awkward_tables, command, standard, changed, tmp_path
):
    job, *options = command.split()
    main([job, awkward_tables, str(tmp_path), *options])
    sql = get_reference_sql(JOBS[job])
    assert standard in sql
    if options[0].startswith("--min-"):
        assert len(query(awkward_tables, sql)) != len(
            query(awkward_tables, sql.replace(standard, changed))
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / job)),
        awkward_tables,
        sql.replace(standard, changed),
    )


@pytest.mark.background
def test_higher_thresholds_filter_rules_and_recommendations(spark, awkward_tables):
    rules_df = JOBS["basket_analysis_report"](
        spark, awkward_tables, category_support=0.3, department_support=1.0
    )
    item_support = query(
        awkward_tables,
        f"FROM {job_subquery('item_support')} WHERE item_level = 'category'",
    )
    assert {row.antecedent for row in rules_df.collect()} == set(
        item_support.item[item_support.support_pct >= 30]
    )

    recommendations_df = JOBS["product_recommendations"](
        spark, awkward_tables, min_confidence=0.2, length=2
    )
    expected_sql = f"FROM {job_subquery('product_recommendations')} WHERE confidence >= 0.2 AND recommendation_rank <= 2"
    assert assert_matches_sql(recommendations_df, awkward_tables, expected_sql) > 0


@pytest.mark.background
def test_basket_report_respects_min_baskets(spark, awkward_tables, tmp_path):
    JOBS["basket_analysis_report"](spark, awkward_tables, str(tmp_path), min_baskets=30)
    for table in ("frequent_products", "top_product_pairs"):
        sql = get_reference_sql(JOBS[table]).replace(">= 100", ">= 30")
        assert (
            assert_matches_sql(
                spark.read.parquet(str(tmp_path / table)), awkward_tables, sql
            )
            > 0
        )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job in help_text for job in JOBS)
