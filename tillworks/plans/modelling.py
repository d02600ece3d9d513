"""Jobs for model training, scoring and comparison.

``threshold_days`` is the inactivity period after which a household is labelled as churned, and ``threshold`` is the
probability above which it is predicted to churn. ``miss_cost`` and ``alarm_cost`` are the costs of a false negative
(a missed churner) and a false positive (an unnecessary offer). If the training set is empty, no model is fitted or
saved: the job logs a warning, and its probabilities are null.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.analytics import churn
from tillworks.analytics.churn import CHURN_DAYS, MODEL_FEATURES
from tillworks.models import classifiers, clustering, evaluation, retention, selection
from tillworks.models.classifiers import (
    DECISION_THRESHOLD,
    fit_forest,
    fit_logistic,
    try_fit,
)
from tillworks.operators.tabulation import create_local_table, row_count, union_by_name
from tillworks.plans.households import household_split, point_in_time_features
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.sinks import OutputSink

_SCORE_COLUMNS = ("household_id", "split", "churn", "probability", "predicted")

# Cost of a false negative (a missed churner) relative to a false positive (an unnecessary offer).
MISS_COST = 5


def _load_labelled_features(
    spark: SparkSession, input_dir: str, threshold_days: int
) -> DataFrame:
    households = churn.log_features(read_table(spark, input_dir, "transaction_lines"))
    labelled = churn.label_and_split(households, threshold_days)
    return labelled.select("household_id", "split", "churn", *MODEL_FEATURES)


def churn_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold_days: int = CHURN_DAYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Run the churn pipeline from raw transaction lines to validation metrics.

    The test set is excluded from training and scoring. Writes the log-scaled features, class balance, coefficients,
    validation scores and metrics.
    """
    sink = OutputSink(spark, output_dir)
    labelled = sink.write(
        "features", _load_labelled_features(spark, input_dir, threshold_days)
    )
    train = labelled.filter("split = 'train'")
    validation = labelled.filter("split = 'valid'")
    model, _ = in_parallel(
        spark,
        lambda: try_fit(fit_logistic, train, MODEL_FEATURES),
        lambda: sink.write("class_balance", churn.class_balance(labelled)),
    )
    scores = classifiers.score(model, validation, threshold).select(*_SCORE_COLUMNS)

    def compute_metrics() -> DataFrame:
        metrics = evaluation.evaluate(scores, threshold=threshold)
        return metrics.withColumn("train_households", row_count(train)).selectExpr(
            "train_households",
            "tn + fp + fn + tp AS valid_households",
            "fn + tp AS valid_churned",
            *evaluation.CONFUSION_COLUMNS,
            "accuracy",
            "precision",
            "sensitivity AS recall",
            "auc",
        )

    return sink.write_all(
        coefficients=lambda: classifiers.coefficients(spark, model),
        validation_scores=lambda: scores,
        metrics=compute_metrics,
    )["metrics"]


def churn_model_coefficients(
    spark: SparkSession, input_dir: str, threshold_days: int = CHURN_DAYS
) -> DataFrame:
    """Fit a logistic regression and return its coefficients, each feature's effect on the log odds of churn."""
    train = _load_labelled_features(spark, input_dir, threshold_days).filter(
        "split = 'train'"
    )
    model = try_fit(fit_logistic, train, MODEL_FEATURES)
    return classifiers.coefficients(spark, model).withColumn(
        "train_households", row_count(train)
    )


def churn_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold_days: int = CHURN_DAYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Write each household's churn probability from logistic regression, and flag those above the threshold.

    Loads the model from ``model_dir`` if given; otherwise fits one and saves it as ``model``.
    """
    sink = OutputSink(spark, output_dir)
    labelled = _load_labelled_features(spark, input_dir, threshold_days)
    if model_dir:
        model = PipelineModel.load(str(model_dir))
    else:
        model = try_fit(
            fit_logistic, labelled.filter("split = 'train'"), MODEL_FEATURES
        )
        sink.save_model("model", model)
    return sink.write(
        "scores", classifiers.score(model, labelled, threshold).select(*_SCORE_COLUMNS)
    )


def churn_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold_days: int = CHURN_DAYS,
    threshold: float = DECISION_THRESHOLD,
    trees: int = classifiers.TREES,
    depth: int = classifiers.DEPTH,
    min_leaf: int = classifiers.MIN_LEAF,
) -> DataFrame:
    """Fit a random forest, and write each household's churn probability, the model and its validation metrics."""
    sink = OutputSink(spark, output_dir)
    labelled = _load_labelled_features(spark, input_dir, threshold_days)
    model = try_fit(
        fit_forest,
        labelled.filter("split = 'train'"),
        MODEL_FEATURES,
        "churn",
        trees,
        depth,
        min_leaf,
    )

    def score_and_evaluate() -> DataFrame:
        scores = sink.write(
            "scores",
            classifiers.score(model, labelled, threshold).select(*_SCORE_COLUMNS),
        )
        metrics = evaluation.evaluate(
            scores.filter("split = 'valid'"), threshold=threshold
        )
        sink.write("validation_metrics", evaluation.with_decision_loss(metrics))
        return scores

    return in_parallel(
        spark, score_and_evaluate, lambda: sink.save_model("model", model)
    )[0]


def churn_model_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold_days: int = CHURN_DAYS,
    threshold: float = DECISION_THRESHOLD,
    miss_cost: float = MISS_COST,
    alarm_cost: float = 1,
) -> DataFrame:
    """Compare logistic regression and random forest on the validation set. Writes the metrics and both ROC curves."""
    labelled = materialize(_load_labelled_features(spark, input_dir, threshold_days))
    train = labelled.filter("split = 'train'")
    logistic, forest = in_parallel(
        spark,
        lambda: try_fit(fit_logistic, train, MODEL_FEATURES),
        lambda: try_fit(fit_forest, train, MODEL_FEATURES),
    )
    scores = classifiers.score_all(
        {"logistic": logistic, "forest": forest}, labelled.filter("split = 'valid'")
    )
    metrics = evaluation.evaluate(scores, ["model"], threshold=threshold)
    return OutputSink(spark, output_dir).write_all(
        metrics=lambda: evaluation.with_decision_loss(
            metrics, sorted({1, miss_cost}), alarm_cost
        ),
        roc_curves=lambda: evaluation.roc_curves(scores, ["model"]),
    )["metrics"]


def decision_threshold_choice(
    spark: SparkSession,
    input_dir: str,
    threshold_days: int = CHURN_DAYS,
    alarm_cost: float = 1,
) -> DataFrame:
    """Tune the logistic model's decision threshold on the validation set for each false negative cost from 1 to 10."""
    labelled = _load_labelled_features(spark, input_dir, threshold_days)
    model = try_fit(fit_logistic, labelled.filter("split = 'train'"), MODEL_FEATURES)
    scores = classifiers.score(model, labelled.filter("split = 'valid'"))
    return evaluation.find_best_thresholds(scores, range(1, 11), alarm_cost)


def churn_forecast_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold_days: int = CHURN_DAYS,
    miss_cost: float = MISS_COST,
    alarm_cost: float = 1,
) -> DataFrame:
    """Train churn models on all point-in-time features, and evaluate the best one once on the test set.

    The model and its threshold are selected on the validation set. Writes the features, both models' validation
    metrics, the scores, and the selected model with its ``decision`` and test metrics. The saved model expects features
    encoded by ``selection.encode``.
    """
    sink = OutputSink(spark, output_dir)
    snapshot = point_in_time_features(spark, input_dir, threshold_days)
    labelled = sink.write(
        "features", snapshot.join(household_split(spark, input_dir), "household_id")
    )
    models = selection.fit_candidate_models(
        selection.encode(labelled.filter("split = 'train'"))
    )
    probability_columns = [f"{name}_probability" for name in models]
    scores = selection.with_probabilities(selection.encode(labelled), models)
    scores = materialize(
        scores.select("household_id", "split", "churn", *probability_columns)
    )
    ranked_candidates = selection.rank_models(
        selection.unpivot_model_scores(scores.filter("split = 'valid'")),
        miss_cost,
        alarm_cost,
    )
    best = ranked_candidates[0]

    def compute_metrics(split: str, candidate: selection.ModelSelection) -> DataFrame:
        model_scores = selection.unpivot_model_scores(scores).filter(
            (col("split") == split) & (col("model") == candidate.model)
        )
        metrics = evaluation.evaluate(
            model_scores, ["model"], threshold=candidate.threshold
        )
        metrics_with_threshold = metrics.withColumn(
            "threshold", lit(candidate.threshold)
        )
        return evaluation.with_decision_loss(
            metrics_with_threshold, [miss_cost], alarm_cost
        )

    predicted = (col(f"{best.model}_probability") > best.threshold).cast("int")
    prediction_columns = {
        "model": lit(best.model),
        "threshold": lit(best.threshold),
        "predicted": predicted,
    }
    sink.save_model("model", models[best.model])
    return sink.write_all(
        decision=lambda: create_local_table(
            spark, [best], "model string, threshold double, decision_loss double"
        ),
        validation_metrics=lambda: union_by_name(
            *map(partial(compute_metrics, "valid"), ranked_candidates)
        ),
        test_metrics=lambda: compute_metrics("test", best),
        scores=lambda: scores.withColumns(prediction_columns),
    )["scores"]


def retention_offer_targets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold_days: int = CHURN_DAYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Predict from past behaviour which households will make no purchase in the next three weeks.

    Writes the forecast, the model, its backtest metrics on the holdout set and the households to target with an offer.
    """
    sink = OutputSink(spark, output_dir)
    lines, demographics = read_tables(
        spark, input_dir, "transaction_lines", "demographics"
    )
    forecast = retention.forecast_lapses(lines, demographics, threshold_days, threshold)
    households = sink.write("forecast", forecast.households)
    holdout = households.filter("split != 'train' AND lapsed IS NOT NULL")
    backtest = holdout.selectExpr("lapsed", "backtest_probability AS probability")
    in_parallel(
        spark,
        lambda: sink.save_model("model", forecast.model),
        lambda: sink.write(
            "backtest_metrics",
            evaluation.evaluate(backtest, label="lapsed", threshold=threshold),
        ),
        lambda: sink.write(
            "offers", households.filter("offer").select("household_id", "probability")
        ),
    )
    return households


def household_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster households into five segments by spend, frequency and basket value. Writes cluster sizes and means."""
    households = churn.log_features(read_table(spark, input_dir, "transaction_lines"))
    clustered = materialize(clustering.cluster_households(households, MODEL_FEATURES))
    OutputSink(spark, output_dir).write(
        "cluster_profiles", clustering.cluster_profiles(clustered, MODEL_FEATURES)
    )
    return clustered.select("household_id", "cluster_id", "distance")
