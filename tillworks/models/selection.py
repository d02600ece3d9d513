"""Fit candidate models on point-in-time features, then select a model and threshold on the validation set."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillworks.functions.labels import (
    AGE_BANDS,
    HOUSEHOLD_SIZES,
    INCOME_BANDS,
    band_ordinal,
)
from tillworks.functions.numbers import log_scaled
from tillworks.models.classifiers import (
    fit_forest,
    fit_logistic,
    repartition_deterministically,
    score,
    try_fit,
)
from tillworks.models.evaluation import find_best_thresholds
from tillworks.operators.tabulation import union_with_label
from tillworks.runtime import in_parallel

# The simpler model is listed first so that it is selected when losses tie.
MODELS = ("logistic", "forest")

_NUMERIC_FEATURES = (
    "recency_days",
    "baskets",
    "spend",
    "recent_baskets",
    "recent_spend",
    "past_baskets",
    "past_spend",
    "categories",
    "top_category_spend",
    "campaigns",
    "redemptions",
)
_DEMOGRAPHIC_LEVELS = {
    "age": AGE_BANDS,
    "income": INCOME_BANDS,
    "household_size": HOUSEHOLD_SIZES,
}
FEATURES = (
    *_NUMERIC_FEATURES,
    "promoted_share",
    "redemption_freshness",
    *_DEMOGRAPHIC_LEVELS,
)

# Many of the features are correlated, so the logistic model is regularised and the forest uses more trees.
_RIDGE, _TREES = 0.02, 100


class ModelSelection(NamedTuple):
    """The selected model, its decision threshold and its validation loss."""

    model: str
    threshold: float
    decision_loss: float | None


def encode(snapshot: DataFrame) -> DataFrame:
    """Encode point-in-time features as the non-null numeric ``FEATURES`` that the models expect."""
    freshness = expr("zeroifnull(1 / (1 + days_since_redemption / 28))")
    numeric_features = {name: log_scaled(name) for name in _NUMERIC_FEATURES}
    demographic_features = {
        name: band_ordinal(name, bands) for name, bands in _DEMOGRAPHIC_LEVELS.items()
    }
    return snapshot.withColumns(
        {**numeric_features, **demographic_features, "redemption_freshness": freshness}
    )


def fit_candidate_models(train_df: DataFrame) -> dict[str, PipelineModel | None]:
    """Fit each of the ``MODELS`` on the encoded training set."""
    repartitioned = repartition_deterministically(
        train_df, "household_id", train_df.count()
    )
    logistic_task = partial(
        try_fit, fit_logistic, repartitioned, FEATURES, ridge=_RIDGE
    )
    forest_task = partial(try_fit, fit_forest, train_df, FEATURES, trees=_TREES)
    return dict(
        zip(MODELS, in_parallel(train_df.sparkSession, logistic_task, forest_task))
    )


def with_probabilities(
    encoded: DataFrame, models: Mapping[str, PipelineModel | None]
) -> DataFrame:
    """Add a ``<model>_probability`` column for each model."""
    for name, model in models.items():
        encoded = (
            score(model, encoded)
            .drop("predicted")
            .withColumnRenamed("probability", f"{name}_probability")
        )
    return encoded


def unpivot_model_scores(scored: DataFrame) -> DataFrame:
    """Unpivot the output of ``with_probabilities`` to one row per household and ``model`` for evaluation."""
    scores = {
        name: scored.selectExpr("split", "churn", f"{name}_probability AS probability")
        for name in MODELS
    }
    return union_with_label("model", scores)


def rank_models(
    validation_df: DataFrame, fn_cost: float, fp_cost: float
) -> list[ModelSelection]:
    """Rank models by ascending loss at their best threshold, given validation rows from ``unpivot_model_scores``."""

    def tune_threshold(name: str) -> ModelSelection:
        best = find_best_thresholds(
            validation_df.filter(col("model") == name), [fn_cost], fp_cost
        ).first()
        return ModelSelection(name, best.threshold, best.decision_loss)

    candidates = in_parallel(
        validation_df.sparkSession, *(partial(tune_threshold, name) for name in MODELS)
    )
    return sorted(candidates, key=lambda candidate: candidate.decision_loss or 0.0)
