"""Churn classifiers. Every fit returns a ``PipelineModel`` that can be saved, loaded and passed to ``score``."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillworks.operators.distributions import unpivot_values
from tillworks.operators.smoothing import with_grid
from tillworks.operators.tabulation import create_local_table, union_with_label
from tillworks.runtime import in_parallel, materialize

# A household is predicted to churn above this probability. It is low because a lost customer costs more than an offer.
DECISION_THRESHOLD = 0.23

INTERCEPT = "intercept"

# Makes a random forest output probabilities for both classes even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# The default forest is shallow, as churn depends smoothly on a few features and deep trees only add noise.
TREES, DEPTH, MIN_LEAF = 40, 4, 10

log = logging.getLogger(__name__)


class EmptyTrainingDataError(ValueError):
    """Raised when fitting a model on an empty DataFrame."""


def fit_logistic(
    train: DataFrame, features: Sequence[str], label: str = "churn", ridge: float = 0.0
) -> PipelineModel:
    """Fit a logistic regression with an intercept, unregularized unless ``ridge`` is set."""
    logistic = LogisticRegression(
        family="binomial", regParam=ridge, tol=1e-12, maxIter=300
    )
    return _fit(logistic, _select_training_columns(train, features, label), features)


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str = "churn",
    trees: int = TREES,
    depth: int = DEPTH,
    min_leaf: int = MIN_LEAF,
    seed: int = 42,
) -> PipelineModel:
    """Fit a random forest with at least ``min_leaf`` households per leaf. Deterministic for the same input rows."""
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed
    )
    ordered = repartition_deterministically(
        train.select("household_id", label, *features), "household_id", train.count()
    )
    return _fit(
        forest,
        _select_training_columns(ordered, features, label).withMetadata(
            "label", _BINARY_LABEL_METADATA
        ),
        features,
    )


def try_fit(
    fit: Callable[..., PipelineModel], *arguments, **options
) -> PipelineModel | None:
    """Return the fitted model, or log a warning and return None if the training data is empty."""
    try:
        return fit(*arguments, **options)
    except EmptyTrainingDataError as error:
        log.warning("%s; probabilities will be null and no model is saved", error)
        return None


def repartition_deterministically(
    df: DataFrame, key: str, row_count: int, rows_per_task: int = 200_000
) -> DataFrame:
    """Repartition and sort by a unique key. MLlib samples per partition, so a seed alone is not reproducible."""
    return df.repartition(row_count // rows_per_task + 1, key).sortWithinPartitions(key)


def _select_training_columns(
    train: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    if train.isEmpty():
        raise EmptyTrainingDataError(
            "There are no training households to fit a model on"
        )
    return train.select(col(label).cast("double").alias("label"), *features)


def _fit(
    classifier: Estimator, train: DataFrame, features: Sequence[str]
) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            classifier,
        ]
    ).fit(train)


def score(
    model: PipelineModel | None,
    households: DataFrame,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Add the positive-class ``probability`` and ``predicted``, which is 1 if it is strictly above ``threshold``.

    Both columns are null if ``model`` is None.
    """
    if model is None:
        return households.selectExpr(
            "*", "double(NULL) AS probability", "int(NULL) AS predicted"
        )
    return (
        model.transform(households)
        .select(
            *households.columns,
            vector_to_array(col("probability"))[1].alias("probability"),
        )
        .withColumn("predicted", (col("probability") > threshold).cast("int"))
    )


def score_all(
    models: Mapping[str, PipelineModel | None], households: DataFrame
) -> DataFrame:
    """Score the households with each model and union the results, with the model name in a ``model`` column."""
    return union_with_label(
        "model", {name: score(model, households) for name, model in models.items()}
    )


def coefficients(
    spark: SparkSession, model: PipelineModel | None, k: int = 20
) -> DataFrame:
    """Return a logistic model's intercept and top ``k`` coefficients by magnitude, ranked by ascending signed value."""
    schema = "term string, coefficient double, signed_rank int"
    if model is None:
        return create_local_table(spark, [], schema)
    assembler, logistic = model.stages
    terms = zip(assembler.getInputCols(), logistic.coefficients.toArray().tolist())
    top_terms = sorted(terms, key=lambda term: (-abs(term[1]), term[0]))[:k]
    sorted_terms = sorted(top_terms, key=lambda term: (term[1], term[0]))
    rows = [(*term, rank) for rank, term in enumerate(sorted_terms, 1)] + [
        (INTERCEPT, logistic.intercept, None)
    ]
    return create_local_table(spark, rows, schema)


def logistic_curves(
    labelled: DataFrame,
    features: Sequence[str],
    label: str = "churn",
    points: int = 100,
) -> DataFrame:
    """Fit a univariate logistic regression per feature and predict ``probability`` on a uniform grid over its range."""
    spark = labelled.sparkSession
    labelled = materialize(labelled.select(label, *features))

    def fit_univariate(feature: str) -> tuple[str, float, float]:
        logistic = fit_logistic(labelled, [feature], label).stages[-1]
        return feature, logistic.intercept, float(logistic.coefficients[0])

    fits = (
        []
        if labelled.isEmpty()
        else in_parallel(
            spark, *(partial(fit_univariate, feature) for feature in features)
        )
    )
    return (
        unpivot_values(labelled, [], features)
        .groupBy("feature")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .join(
            create_local_table(
                spark, fits, "feature string, intercept double, slope double"
            ),
            "feature",
        )
        .transform(with_grid, points)
        .select("feature", "point", "x", "intercept", "slope")
        .withColumn("probability", expr("1 / (1 + exp(-intercept - slope * x))"))
    )
