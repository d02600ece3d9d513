import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import brute_force, made_up
from tests.comparing import assert_rows, query
from tillworks.analytics import snapshots
from tillworks.analytics.churn import MODEL_FEATURES
from tillworks.models import classifiers, clustering, evaluation, retention
from tillworks.operators.tabulation import create_local_table
from tillworks.plans import modelling, screening
from tillworks.plans.common_sql import LINES_CTE, SHOPPERS_CTE

FEATURES = list(MODEL_FEATURES)
SCORE_COUNTS = [
    (0, 0.10, 1),
    (0, 0.23, 1),
    (0, 0.60, 2),
    (1, 0.20, 1),
    (1, 0.60, 1),
    (1, 0.90, 3),
]


def by_household(df) -> pd.DataFrame:
    return df.toPandas().set_index("household_id").sort_index()


@pytest.fixture(params=["year_of_sales", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def optimum(folder) -> tuple[np.ndarray, pd.DataFrame]:
    """Fit a reference logistic regression on the training split and return its weights and all scored households."""
    households = brute_force.build_model_table(folder)
    train = households.query("split == 'train'")
    weights = brute_force.fit_logistic_regression(train[FEATURES], train.churn)
    return weights, households.assign(
        probability=brute_force.predict_logistic_probability(
            weights, households[FEATURES]
        )
    )


def test_logistic_fit_matches_hand_computed_coefficients(spark):
    rows = [(0.0, 0)] * 3 + [(0.0, 1), (1.0, 0)] + [(1.0, 1)] * 3
    model = classifiers.fit_logistic(
        create_local_table(spark, rows, "x double, churn int"), ["x"]
    )
    expected = [("x", math.log(9), 1), ("intercept", -math.log(3), None)]
    assert_rows(classifiers.coefficients(spark, model), expected, 1e-6)


def test_coefficients_are_limited_to_top_20_by_magnitude(spark):
    rng = np.random.default_rng(4)
    pdf = (
        pd.DataFrame(rng.normal(size=(600, 23)))
        .add_prefix("x")
        .assign(churn=rng.integers(0, 2, 600))
    )
    feature_cols = list(pdf.columns[:-1])
    weights = pd.Series(
        brute_force.fit_logistic_regression(pdf[feature_cols], pdf.churn)[1:],
        feature_cols,
    )

    coefficients = classifiers.coefficients(
        spark, classifiers.fit_logistic(spark.createDataFrame(pdf), feature_cols)
    )

    expected = weights[weights.abs().nlargest(20).index].sort_values()
    assert [
        row.term for row in coefficients.dropna().orderBy("signed_rank").collect()
    ] == list(expected.index)


@pytest.mark.parametrize("fit", [classifiers.fit_logistic, classifiers.fit_forest])
@pytest.mark.parametrize("label", [0, 1])
def test_training_on_one_class_predicts_that_class(spark, fit, label):
    train = create_local_table(
        spark,
        [(n, float(n), label) for n in range(5)],
        "household_id long, x double, churn int",
    )
    assert_rows(
        classifiers.score(fit(train, ["x"]), train).select("probability"),
        [(float(label),)] * 5,
    )


@pytest.mark.parametrize("fit", [classifiers.fit_logistic, classifiers.fit_forest])
def test_fit_raises_on_empty_training_data(spark, fit):
    with pytest.raises(classifiers.EmptyTrainingDataError):
        fit(
            create_local_table(spark, [], "household_id long, x double, churn int"),
            ["x"],
        )


@pytest.mark.background
def test_empty_training_split_gives_null_scores_and_saves_no_model(
    spark, single_purchase, tmp_path
):
    assert_rows(
        modelling.churn_risk_scores(spark, single_purchase, tmp_path),
        [(1, "test", 0, None, None)],
    )
    assert not (tmp_path / "model").exists()


@pytest.mark.background
def test_label_threshold_costs_and_forest_params_are_configurable(
    spark, awkward_tables, tmp_path
):
    options = {"threshold_days": 60, "threshold": 0.4}
    forest_params = {"trees": 3, "depth": 2, "min_leaf": 4}
    scores = by_household(
        modelling.churn_forest(
            spark, awkward_tables, tmp_path, **options, **forest_params
        )
    )
    recency = query(
        awkward_tables, f"WITH {SHOPPERS_CTE} FROM shoppers ORDER BY household_id"
    ).days_since_last_purchase
    assert (
        list(scores.churn) == list(recency >= 60)
        and (scores.predicted == (scores.probability > 0.4)).all()
    )
    forest = PipelineModel.load(str(tmp_path / "model")).stages[-1]
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (3, 2, 4)

    study = modelling.churn_study(spark, awkward_tables, **options).first()
    comparison = modelling.churn_model_comparison(
        spark, awkward_tables, **options, miss_cost=7.5, alarm_cost=2
    )
    assert study.valid_churned == scores.query("split == 'valid'").churn.sum()
    loss = (
        comparison.where("model = 'logistic' AND loss_fn = 7.5").first().decision_loss
    )
    assert loss == pytest.approx(
        (7.5 * study.fn + 2 * study.fp) / study.valid_households
    )


@pytest.mark.background
def test_forecast_study_selects_on_validation_and_reports_on_test(
    spark, at_scale, year_of_sales, tmp_path
):
    scores = by_household(
        modelling.churn_forecast_study(spark, year_of_sales, tmp_path, miss_cost=4)
    )
    basket_counts = (
        pd.read_parquet(tmp_path / "features").set_index("household_id").baskets
    )
    train, valid, test = (
        scores[scores.split == split] for split in ("train", "valid", "test")
    )
    held_out = pd.concat([valid, test])
    candidates = []
    for model in ("logistic", "forest"):
        column = f"{model}_probability"
        assert train[column].mean() == pytest.approx(train.churn.mean(), abs=0.03)
        baseline_auc = brute_force.auc(held_out.churn, -basket_counts[held_out.index])
        assert brute_force.auc(held_out.churn, held_out[column]) > baseline_auc
        for threshold in sorted([0, *valid[column]], reverse=True):
            predicted = valid[column] > threshold
            candidates.append(
                (
                    4 * valid.churn[~predicted].sum()
                    + (1 - valid.churn[predicted]).sum(),
                    model,
                    threshold,
                )
            )

    _, model, threshold = min(candidates, key=lambda candidate: candidate[0])
    assert set(zip(scores.model, scores.threshold)) == {(model, threshold)}
    assert (scores.predicted == (scores[f"{model}_probability"] > threshold)).all()
    (metrics,) = pd.read_parquet(tmp_path / "test_metrics").itertuples()
    assert (metrics.model, metrics.tp) == (model, (test.churn & test.predicted).sum())
    assert scores.equals(
        by_household(
            modelling.churn_forecast_study(at_scale, year_of_sales, miss_cost=4)
        )
    )


@pytest.mark.background
def test_point_in_time_features_do_not_leak_future_data(spark):
    def build_features(rows: dict[str, list[dict]]):
        tables = {
            name: made_up.table(spark, name, rows[name])
            for name in snapshots.SNAPSHOT_TABLES
        }
        return snapshots.point_in_time_features(tables).drop("churn")

    full_data = made_up.awkward_tables()
    cutoff = made_up.before_end(days=21)
    lines = [
        row
        for row in full_data["transaction_lines"]
        if row["transaction_timestamp"] <= cutoff
    ]
    history = {"transaction_lines": [*lines, made_up.line(household=12345)]}
    for name, column in (
        ("coupon_redemptions", "redemption_date"),
        ("campaign_descriptions", "start_date"),
    ):
        history[name] = [
            row for row in full_data[name] if (row[column] or date.max) < cutoff.date()
        ]
    assert_rows(
        build_features(full_data), build_features(full_data | history).collect()
    )


def test_coefficients_match_reference_model(spark, folder, optimum):
    weights, households = optimum
    ranks = [None, *(np.argsort(np.argsort(weights[1:])) + 1).tolist()]
    expected = zip(
        ["intercept", *FEATURES],
        weights,
        ranks,
        [int((households.split == "train").sum())] * 4,
    )
    assert_rows(modelling.churn_model_coefficients(spark, folder), expected, 1e-5)


def test_risk_scores_match_reference_and_reuse_saved_model(
    spark, folder, optimum, single_purchase, tmp_path
):
    weights, households = optimum
    scores = by_household(modelling.churn_risk_scores(spark, folder, tmp_path))
    assert scores[["split", "churn"]].equals(households[["split", "churn"]])
    assert np.allclose(scores.probability, households.probability, atol=1e-6)
    assert (scores.predicted == (scores.probability > 0.23)).all()

    new_household = modelling.churn_risk_scores(
        spark, single_purchase, model_dir=tmp_path / "model"
    ).first()
    expected = brute_force.predict_logistic_probability(
        weights, brute_force.build_model_table(single_purchase)[FEATURES]
    )
    assert new_household.probability == pytest.approx(expected[0], abs=1e-5)


def test_churn_study_validation_metrics_match_reference_model(
    spark, folder, optimum, tmp_path
):
    _, households = optimum
    valid = households.query("split == 'valid'")
    tn, fp, fn, tp = np.bincount(
        2 * valid.churn + (valid.probability > 0.23), minlength=4
    ).tolist()
    counts = (int((households.split == "train").sum()), len(valid), fn + tp)
    metrics = (
        (tn + tp) / len(valid),
        tp / (tp + fp),
        tp / (tp + fn),
        brute_force.auc(valid.churn, valid.probability),
    )

    assert_rows(
        modelling.churn_study(spark, folder, tmp_path),
        [(*counts, tn, fp, fn, tp, *metrics)],
    )

    assert sorted(pd.read_parquet(tmp_path / "validation_scores").household_id) == list(
        valid.index
    )
    assert len(pd.read_parquet(tmp_path / "features")) == len(households)


def test_univariate_logistic_curves_match_reference_model(spark, folder):
    households = brute_force.build_model_table(folder)
    expected = []
    for feature in FEATURES:
        weights = brute_force.fit_logistic_regression(
            households[feature], households.churn
        )
        grid = np.linspace(households[feature].min(), households[feature].max(), 100)
        curve = zip(grid, brute_force.predict_logistic_probability(weights, grid))
        expected += [
            (feature, point, x, *weights, p) for point, (x, p) in enumerate(curve, 1)
        ]
    assert_rows(screening.churn_logistic_curves(spark, folder), expected, 1e-5)


def test_forest_is_deterministic_and_accurate_on_held_out_data(
    spark, at_scale, year_of_sales, tmp_path
):
    households = brute_force.build_model_table(year_of_sales)
    scores = by_household(modelling.churn_forest(spark, year_of_sales, tmp_path))
    is_train = households.split == "train"
    is_held_out = households.split != "train"

    assert scores.probability[is_train].mean() == pytest.approx(
        households.churn[is_train].mean(), abs=0.03
    )
    baseline_auc = brute_force.auc(
        households.churn[is_held_out], -households.transaction_frequency[is_held_out]
    )
    assert (
        brute_force.auc(households.churn[is_held_out], scores.probability[is_held_out])
        > baseline_auc - 0.04
    )
    assert scores.equals(by_household(modelling.churn_forest(at_scale, year_of_sales)))

    valid = scores.query("split == 'valid'")
    reported_auc = pd.read_parquet(tmp_path / "validation_metrics").auc.item()
    assert reported_auc == pytest.approx(
        brute_force.auc(valid.churn, valid.probability)
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages[-1].getNumTrees > 1


def test_model_comparison_covers_both_models_and_costs(
    spark, folder, optimum, tmp_path
):
    valid = optimum[1].query("split == 'valid'")
    metrics = (
        modelling.churn_model_comparison(spark, folder, tmp_path)
        .toPandas()
        .set_index(["model", "loss_fn"])
    )
    assert sorted(metrics.index) == [
        ("forest", 1),
        ("forest", 5),
        ("logistic", 1),
        ("logistic", 5),
    ]
    assert (metrics[list(evaluation.CONFUSION_COLUMNS)].sum(axis=1) == len(valid)).all()
    assert metrics.auc["logistic", 1] == pytest.approx(
        brute_force.auc(valid.churn, valid.probability)
    )
    auc_by_model = pd.read_parquet(tmp_path / "roc_curves").groupby("model").auc.first()
    assert auc_by_model["forest"] == pytest.approx(metrics.auc["forest", 5])


def test_selected_thresholds_minimise_decision_loss(spark, folder, optimum):
    valid = optimum[1].query("split == 'valid'")
    expected = []
    thresholds = np.sort([0, *valid.probability])[::-1]
    predicted = valid.probability.to_numpy() > thresholds[:, None]
    churned = valid.churn.to_numpy() == 1
    for cost in range(1, 11):
        losses = (cost * (churned & ~predicted) + (predicted & ~churned)).mean(axis=1)
        expected.append((cost, thresholds[losses.argmin()], losses.min()))
    assert_rows(modelling.decision_threshold_choice(spark, folder), expected, 1e-5)


def test_metrics_match_hand_computed_values(either_session):
    scored = create_local_table(
        either_session, SCORE_COUNTS, "churn int, probability double, weight int"
    )
    metrics = evaluation.with_decision_loss(evaluation.evaluate(scored), [5])
    assert_rows(
        metrics,
        [(5, 2, 1, 1, 2, 1.0, 0.745356, 2 / 3, 2 / 3, 2 / 3, 2 / 3, 13 / 18, 0.584773)],
        1e-6,
    )


def test_cross_entropy_is_finite_when_true_class_has_zero_probability(spark):
    metrics = evaluation.evaluate(
        create_local_table(spark, [(1, 0.0)], "churn int, probability double")
    ).first()
    assert (metrics.precision, metrics.specificity, metrics.auc) == (0, None, None)
    assert 30 < metrics.cross_entropy < 40


def test_weighted_roc_curve_matches_hand_computed_values(either_session):
    scored = create_local_table(
        either_session, SCORE_COUNTS, "churn int, probability double, weight int"
    )
    roc_points = [
        (0.9, 0.6, 1.0),
        (0.6, 0.8, 0.5),
        (0.23, 0.8, 0.25),
        (0.2, 1.0, 0.25),
        (0.1, 1.0, 0.0),
    ]
    expected = [(index, *point, 16 / 20) for index, point in enumerate(roc_points, 1)]
    assert_rows(evaluation.roc_curves(scored, [], weight="weight"), expected)


def test_retention_forecast_is_comparable_to_recency_baseline(
    spark, year_of_sales, tmp_path
):
    recency_sql = f"""WITH {LINES_CTE}
        SELECT household_id, (max(ts) <= max(data_end) - INTERVAL 21 DAY)::INT AS lapsed,
               -epoch(max(ts) FILTER (ts <= data_end - INTERVAL 21 DAY)) AS absence
        FROM lines GROUP BY ALL ORDER BY household_id"""
    ground_truth = query(year_of_sales, recency_sql).set_index("household_id")

    forecast = by_household(
        modelling.retention_offer_targets(spark, year_of_sales, tmp_path)
    )

    has_history = ground_truth.absence.notna()
    assert forecast.split.equals(brute_force.build_model_table(year_of_sales).split)
    assert forecast.lapsed.notna().equals(
        has_history
    ) and forecast.backtest_probability.notna().equals(has_history)
    assert (forecast.lapsed[has_history] == ground_truth.lapsed[has_history]).all()
    is_held_out = has_history & (forecast.split != "train")
    backtest_auc = brute_force.auc(
        ground_truth.lapsed[is_held_out], forecast.backtest_probability[is_held_out]
    )
    assert (
        backtest_auc
        > brute_force.auc(
            ground_truth.lapsed[is_held_out], ground_truth.absence[is_held_out]
        )
        - 0.02
    )
    assert pd.read_parquet(tmp_path / "backtest_metrics").auc.item() == pytest.approx(
        backtest_auc
    )
    targeted_ids = sorted(pd.read_parquet(tmp_path / "offers").household_id)
    assert (
        targeted_ids
        == list(forecast.index[forecast.probability > 0.23])
        == list(forecast.index[forecast.offer])
    )


@pytest.mark.background
def test_retention_horizon_and_offer_threshold_are_configurable(spark, year_of_sales):
    lapsed_sql = f"""WITH {LINES_CTE}
        SELECT household_id, (max(ts) <= max(data_end) - INTERVAL 42 DAY)::INT AS lapsed FROM lines GROUP BY ALL
        HAVING min(ts) <= max(data_end) - INTERVAL 42 DAY"""
    ground_truth = query(year_of_sales, lapsed_sql).set_index("household_id")
    forecast = by_household(
        modelling.retention_offer_targets(
            spark, year_of_sales, threshold_days=42, threshold=0.6
        )
    )
    assert forecast.lapsed.dropna().to_dict() == ground_truth.lapsed.to_dict()
    assert (
        forecast.probability.between(0.23, 0.6).any()
        and (forecast.offer == (forecast.probability > 0.6)).all()
    )


def test_retention_training_features_do_not_leak_future_data(spark):
    tables = made_up.awkward_tables()
    cutoff = made_up.before_end(days=21)
    history = [
        row
        for row in tables["transaction_lines"]
        if row["transaction_timestamp"] <= cutoff
    ]
    demographics = made_up.table(spark, "demographics", tables["demographics"])

    def build_features_at_cutoff(rows: list[dict]):
        return retention.build_behaviour_features(
            made_up.table(spark, "transaction_lines", rows), demographics
        ).where("lookback > 0")

    expected = build_features_at_cutoff(
        [*history, made_up.line(household=12345)]
    ).collect()
    assert {row.household_id for row in expected} == {
        row["household_id"] for row in history
    }
    assert_rows(build_features_at_cutoff(tables["transaction_lines"]), expected)


def test_clusters_are_compact_ordered_by_spend_and_deterministic(
    spark, at_scale, folder, tmp_path
):
    features = brute_force.build_model_table(folder)[FEATURES]
    scaled = (features - features.mean()) / features.std()

    clusters = by_household(modelling.household_clusters(spark, folder, tmp_path))

    centroids = scaled.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_spend.is_monotonic_increasing
    )
    assert np.allclose(
        clusters.distance,
        distances[np.arange(len(scaled)), clusters.cluster_id],
        atol=1e-6,
    )
    assert (clusters.distance <= distances.min(axis=1) + 0.05).all()
    assert (clusters.distance**2).sum() < (scaled**2).to_numpy().sum() / 2
    assert clusters.equals(by_household(modelling.household_clusters(at_scale, folder)))
    profiles = (
        pd.read_parquet(tmp_path / "cluster_profiles")
        .set_index("cluster_id")
        .sort_index()
    )
    assert list(profiles.households) == list(np.bincount(clusters.cluster_id))


@pytest.mark.parametrize(
    "values", [[1], [1, 2, 3], [0, 1, 2, 3, 10**6], [0, 1, 2, 3, 1000, 10**6]], ids=str
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values):
    rows = [
        (key, float(value), 5.0) for key, value in enumerate(values + values[:1] * 200)
    ]
    households = create_local_table(
        spark, rows, "household_id long, x double, constant double"
    )
    clusters = set(
        clustering.cluster_households(households, ["x", "constant"])
        .select("x", "cluster_id")
        .collect()
    )
    assert len(clusters) == len(values)
    assert {row.cluster_id for row in clusters} == set(range(min(5, len(values))))
