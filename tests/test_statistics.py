"""Tests for feature screening and statistical estimates, which have no exact reference SQL."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_rows, query
from tillworks.analytics import estimates
from tillworks.analytics.churn import MODEL_FEATURES
from tillworks.operators import comparison, information, smoothing
from tillworks.operators.tabulation import create_local_table
from tillworks.plans import datasets, extracts, screening
from tillworks.plans.households_sql import HOUSEHOLD_TRENDS


def units(session, x, y):
    rows = [
        (key, float(value), int(label)) for key, (value, label) in enumerate(zip(x, y))
    ]
    return create_local_table(session, rows, "key long, x double, y int")


@pytest.fixture(params=["year_of_sales", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_discrete_mutual_information_of_label_copy_and_independent_feature(spark):
    rows = [(0, None, "u"), (0, None, "v"), (1, "b", "u"), (1, "b", "v")]
    df = create_local_table(spark, rows, "y int, copy string, unrelated string")
    scores_df = information.discrete_mutual_information(df, ["copy", "unrelated"], "y")
    assert_rows(scores_df, [("copy", 4, 2, math.log(2)), ("unrelated", 4, 2, 0.0)])


def test_continuous_mutual_information_matches_brute_force_knn(either_session):
    rng = np.random.default_rng(2)
    y = np.array([*rng.integers(0, 2, 300), 2, 2, 3])
    x = rng.normal(y, 1)
    scores_df = information.continuous_mutual_information(
        units(either_session, x, y), ["x"], "y", "key", rows_per_window=7
    )
    assert_rows(scores_df, [("x", brute_force.knn_mutual_information(x, y))])


def test_continuous_mutual_information_with_ties_matches_discrete_value(spark):
    x = np.repeat([0, 1 / 3, 1e7], 1000)
    y = np.concatenate([np.zeros(1000), np.arange(1000) % 2, np.ones(1000)])
    score = (
        information.continuous_mutual_information(units(spark, x, y), ["x"], "y", "key")
        .first()
        .mi
    )
    assert score == pytest.approx(2 / 3 * math.log(2), abs=0.02)


def test_continuous_mutual_information_requires_two_classes_with_two_samples(spark):
    assert_rows(
        information.continuous_mutual_information(
            units(spark, [1, 2, 9], [0, 0, 1]), ["x"], "y", "key"
        ),
        [("x", 0.0)],
    )


def test_trend_screening_matches_brute_force(spark, folder):
    trends = query(folder, HOUSEHOLD_TRENDS).join(
        brute_force.build_model_table(folder), "household_id"
    )
    scores = screening.trend_screening_study(spark, folder).collect()
    assert sorted(row.feature for row in scores) == ["spend_trend", "visit_trend"]
    for row in scores:
        assert (row.households, row.churned) == (len(trends), trends.churn.sum())
        expected = brute_force.mean_jittered_mutual_information(
            trends[row.feature], trends.churn
        )
        assert row.mi == pytest.approx(expected, abs=1 / math.sqrt(len(trends)))


def test_feature_ranking_matches_brute_force(spark, folder):
    campaign_counts = query(
        folder,
        "SELECT household_id, count(DISTINCT campaign_id) AS n FROM campaigns GROUP BY ALL",
    )
    train = (
        brute_force.build_model_table(folder)
        .query("split == 'train'")
        .join(campaign_counts.set_index("household_id"))
    )
    train = train.assign(
        n_campaigns_targeted=train.n.fillna(0), was_targeted=train.n.notna()
    )

    def entropy(*columns: str) -> float:
        return -sum(
            p * math.log(p) for p in train.value_counts(list(columns), normalize=True)
        )

    ranking = (
        screening.feature_information_ranking(spark, folder)
        .orderBy("mi_rank")
        .collect()
    )

    assert [row.mi_rank for row in ranking] == [1, 2, 3, 4, 5]
    assert ranking == sorted(ranking, key=lambda row: (-row.mi, row.feature))
    for row in ranking:
        assert row.households == len(train)
        if row.feature in MODEL_FEATURES:
            expected = brute_force.mean_jittered_mutual_information(
                train[row.feature], train.churn
            )
            assert (row.kind, row.mi) == (
                "continuous",
                pytest.approx(expected, abs=1 / math.sqrt(len(train))),
            )
        else:
            expected = (
                entropy(row.feature) + entropy("churn") - entropy(row.feature, "churn")
            )
            assert (row.kind, row.mi) == ("discrete", pytest.approx(expected))


def test_t_test_matches_hand_calculated_values(spark):
    comparison_df = comparison.compare_classes(
        units(spark, [1, 2, 3, 4, 5, 6], [0, 0, 0, 1, 1, 1]), ["x"], "y"
    )
    assert_rows(
        comparison_df,
        [("x", 2.0, 5.0, 2.0, 5.0, 1.0, 1.0, 1.0, 1.0, 3.0, -3.674235, 0.021312)],
        1e-6,
    )


@pytest.mark.parametrize(
    "x, y, t",
    [
        pytest.param([1, 3, 5], [0, 0, 1], -math.sqrt(3), id="class of one"),
        pytest.param([1, 2], [0, 1], None, id="no degrees of freedom"),
        pytest.param([1, 2], [0, 0], None, id="one class"),
        pytest.param([0.1] * 6, [0, 1] * 3, None, id="no variance"),
    ],
)
def test_t_test_handles_degenerate_inputs(spark, x, y, t):
    result = comparison.significant_differences(
        comparison.compare_classes(units(spark, x, y), ["x"], "y")
    ).first()
    assert result.t_statistic == pytest.approx(t)
    assert (result.p_value is None) == (result.significant is None) == (t is None)


def test_feature_comparison_matches_pandas(spark, folder):
    train = brute_force.build_model_table(folder).query("split == 'train'")
    expected = []
    for feature in MODEL_FEATURES:
        a, b = train[feature][train.churn == 0], train[feature][train.churn == 1]
        dof = len(train) - 2
        pooled_var = (a.var() * (len(a) - 1) + b.var() * (len(b) - 1)) / dof
        t = (a.mean() - b.mean()) / math.sqrt(pooled_var * (1 / len(a) + 1 / len(b)))
        grid = np.linspace(0, abs(t), 100_001)
        scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
            dof * math.pi
        )
        p = round(
            1
            - 2
            * scale
            * float(np.trapezoid((1 + grid**2 / dof) ** (-(dof + 1) / 2), grid)),
            4,
        )
        iqrs = [group.quantile(0.75) - group.quantile(0.25) for group in (a, b)]
        retained_value, churned_value = np.expm1(np.round([a.mean(), b.mean()], 4))
        stats = (
            a.mean(),
            b.mean(),
            a.median(),
            b.median(),
            a.std(),
            b.std(),
            *iqrs,
            b.mean() - a.mean(),
        )
        expected.append(
            (
                feature,
                *stats,
                t,
                p,
                p < 0.05,
                retained_value,
                churned_value,
                100 * (churned_value - retained_value) / retained_value,
            )
        )
    assert_rows(screening.feature_comparison_by_churn(spark, folder), expected)


def expected_lowess_rows(feature: str, x, y, num_points: int = 100) -> list[tuple]:
    curves = zip(*brute_force.lowess(x, y, num_points))
    return [
        (feature, n, grid_x, *(None if np.isnan(v) else v for v in fits))
        for n, (grid_x, *fits) in enumerate(curves, 1)
    ]


def test_robust_smoothing_ignores_outliers(either_session):
    x = np.arange(60)
    y = 2 * x + x % 3 + np.where(x == 30, 500, 0)
    curve_df = smoothing.lowess(
        units(either_session, x, y), ["x"], "y", "key", points=9
    )
    assert_rows(curve_df, expected_lowess_rows("x", x, y, 9), 1e-7)
    midpoint = curve_df.where("point = 5").first()
    assert abs(midpoint.robust_fit - 60) < 1 < abs(midpoint.plain_fit - 60)


@pytest.mark.parametrize(
    "x", [[2] * 9, [0] * 5 + [1, 2, 3, 10]], ids=["constant", "hot value"]
)
def test_smoothing_is_undefined_without_two_distinct_values_in_window(spark, x):
    y = [0, 1, 0, 0, 1, 1, 0, 1, 1]
    assert_rows(
        smoothing.lowess(units(spark, x, y), ["x"], "y", "key", points=8),
        expected_lowess_rows("x", x, y, 8),
        1e-7,
    )


def test_churn_lowess_curves_match_brute_force(spark, folder):
    shoppers = brute_force.build_model_table(folder)
    expected = [
        row
        for feature in MODEL_FEATURES
        for row in expected_lowess_rows(feature, shoppers[feature], shoppers.churn)
    ]
    assert_rows(screening.churn_lowess_curves(spark, folder), expected, 1e-7)


def test_weekly_and_multi_week_reach_estimates_are_within_tolerance(
    spark, folder, tmp_path
):
    def assert_close(
        estimates_df, join_keys: list[str], week_expr: str, condition: str
    ) -> None:
        exact = query(
            folder,
            f"""SELECT product_category, {week_expr} AS week, count(*) AS lines, count(DISTINCT household_id) AS households,
                       count(DISTINCT basket_id) AS baskets
                FROM transaction_lines JOIN products USING (product_id)
                WHERE product_category IS NOT NULL AND {condition} GROUP BY ALL""",
        )
        joined = estimates_df.toPandas().merge(
            exact, "outer", join_keys, suffixes=("", "_exact")
        )
        assert joined.lines.equals(joined.lines_exact)
        for column in ("households", "baskets"):
            assert np.allclose(
                joined[column], joined[f"{column}_exact"], rtol=0.05, atol=1
            )

    reach_df = datasets.approx_category_reach(spark, folder, tmp_path)
    assert_close(
        reach_df.where("week > 0"), ["product_category", "week"], "week", "true"
    )
    assert_close(reach_df.where("week = 0"), ["product_category"], "0", "true")
    summer_reach_df = estimates.estimate_reach_between(
        spark.read.parquet(f"{tmp_path}/weekly_category_sketches"), 22, 35
    )
    assert_close(
        summer_reach_df,
        ["product_category"],
        "0",
        "transaction_lines.week BETWEEN 22 AND 35",
    )


def test_quantile_estimates_are_within_rank_error(spark, folder):
    lines = query(
        folder,
        "SELECT store_id::VARCHAR AS store, basket_id, sales_value FROM transaction_lines",
    )
    sales_by_measure = {
        "line_value": lines,
        "basket_value": lines.groupby(["store", "basket_id"], as_index=False)
        .sum()
        .round(2),
    }
    rows = datasets.approx_value_quantiles(spark, folder).collect()
    assert len(rows) == 2 * (lines.store.nunique() + 1) * len(estimates.PERCENTILES)
    for row in rows:
        sales = sales_by_measure[row.measure]
        amounts = sales.sales_value[(sales.store == row.store) | (row.store == "ALL")]
        assert row.units == len(amounts)
        assert (amounts < row.estimate).sum() <= (
            row.percentile / 100 + 0.002
        ) * row.units + 1
        assert (amounts <= row.estimate).sum() >= (
            row.percentile / 100 - 0.002
        ) * row.units - 1


def test_promotion_sample_matches_source_distribution(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    source, sample = (
        query(input_dir, "SELECT * FROM promotions"),
        extracts.promotion_sample(spark, input_dir).toArrow(),
    )
    sample = sample.to_pandas()
    assert len(sample) == 200_000 < len(source)
    assert Counter(sample.fillna("-").itertuples(index=False)) <= Counter(
        source.fillna("-").itertuples(index=False)
    )
    for column in ("week", "store_id", "display_location", "mailer_location"):
        proportions = [
            df[column].value_counts(normalize=True) for df in (sample, source)
        ]
        assert proportions[0].sub(
            proportions[1], fill_value=0
        ).abs().max() < 2.5 / math.sqrt(len(sample))
