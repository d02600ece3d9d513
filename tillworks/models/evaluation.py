"""Exact classification metrics for scored households, given a 0/1 label and a ``probability`` column.

Rows are aggregated by score before sorting, so models with few distinct scores are the cheapest to evaluate.
Households with a null score are excluded.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit

from tillworks.models.classifiers import DECISION_THRESHOLD
from tillworks.operators.ordering import running_totals
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import lookup_side

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRIC_COLUMNS = (
    "accuracy",
    "sensitivity",
    "specificity",
    "precision",
    "auc",
    "cross_entropy",
)


def cumulative_weights_by_score(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "churn",
    weight: str | None = None,
) -> DataFrame:
    """Sum the weights of ``positives`` and ``negatives`` per score, with running totals in descending score order."""
    weight = f"`{weight}`" if weight else "1"
    score_weights = (
        scored.dropna(subset="probability")
        .groupBy(*group_cols, "probability")
        .agg(
            expr(f"sum(IF(`{label}` = 1, {weight}, 0)) AS positives"),
            expr(f"sum(IF(`{label}` = 0, {weight}, 0)) AS negatives"),
            lit(1).alias("steps"),
        )
    )
    return running_totals(
        score_weights,
        group_cols,
        [desc("probability")],
        ["positives", "negatives", "steps"],
    )


def _auc() -> Column:
    """Return an aggregate expression for ROC AUC over ``cumulative_weights_by_score``. Tied pairs count as half."""
    concordant_pairs = "sum(negatives * (positives_running - positives / 2))"
    return expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
    )


def evaluate(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "churn",
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the ``CONFUSION_COLUMNS`` and ``METRIC_COLUMNS`` for each group.

    Precision is 0 when there are no positive predictions; other undefined metrics are null.
    """
    predicted_positive = f"probability > {float(threshold)}D"
    eps = f"{sys.float_info.epsilon}D"
    log_loss = f"-positives * ln(greatest(probability, {eps})) - negatives * ln(greatest(1 - probability, {eps}))"
    return (
        cumulative_weights_by_score(scored, group_cols, label)
        .groupBy(*group_cols)
        .agg(
            expr(f"coalesce(sum(IF({predicted_positive}, 0, negatives)), 0) AS tn"),
            expr(f"coalesce(sum(IF({predicted_positive}, negatives, 0)), 0) AS fp"),
            expr(f"coalesce(sum(IF({predicted_positive}, 0, positives)), 0) AS fn"),
            expr(f"coalesce(sum(IF({predicted_positive}, positives, 0)), 0) AS tp"),
            _auc(),
            expr(f"sum({log_loss}) AS surprise"),
        )
        .selectExpr(
            *group_cols,
            *CONFUSION_COLUMNS,
            "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy",
            "try_divide(tp, tp + fn) AS sensitivity",
            "try_divide(tn, tn + fp) AS specificity",
            "coalesce(try_divide(tp, tp + fp), 0) AS precision",
            "auc",
            "try_divide(surprise, tn + fp + fn + tp) AS cross_entropy",
        )
    )


def with_decision_loss(
    metrics: DataFrame, fn_costs: Sequence[float] = (1,), fp_cost: float = 1
) -> DataFrame:
    """Expand the output of ``evaluate`` to one row per false negative cost (``loss_fn``) and add the resulting loss.

    ``decision_loss`` is the mean cost per household. ``standard_error`` is the population standard deviation of the
    costs divided by sqrt(n).
    """
    group_cols = [
        column
        for column in metrics.columns
        if column not in CONFUSION_COLUMNS + METRIC_COLUMNS
    ]
    fp_cost_sql = f"{float(fp_cost)}D"
    sum_of_squares = f"fn * pow(loss_fn - loss, 2) + fp * pow({fp_cost_sql} - loss, 2) + (tn + tp) * loss * loss"
    return (
        metrics.withColumn("loss_fn", explode(lit(list(fn_costs))))
        .withColumn("households", expr("nullif(tn + fp + fn + tp, 0)"))
        .withColumn(
            "loss", expr(f"(fn * double(loss_fn) + fp * {fp_cost_sql}) / households")
        )
        .selectExpr(
            *group_cols,
            "loss_fn",
            *CONFUSION_COLUMNS,
            "loss AS decision_loss",
            f"sqrt({sum_of_squares}) / households AS standard_error",
            *METRIC_COLUMNS,
        )
    )


def find_best_thresholds(
    scored: DataFrame,
    fn_costs: Sequence[float] = (1,),
    fp_cost: float = 1,
    label: str = "churn",
) -> DataFrame:
    """Find the ``threshold`` that minimises ``decision_loss`` for each false negative cost.

    The candidates are 0 and every distinct score. Ties go to the higher threshold.
    """
    zero_threshold = scored.sparkSession.range(1).selectExpr("0D AS probability")
    fn_count = "(positives_total - positives_running + positives)"
    fp_count = "(negatives_running - negatives)"
    cost = f"{fn_count} * double(loss_fn) + {fp_count} * {float(fp_cost)}D"
    return (
        cumulative_weights_by_score(
            union_by_name(scored.select(label, "probability"), zero_threshold),
            label=label,
        )
        .withColumn("loss_fn", explode(lit(list(fn_costs))))
        .withColumn(
            "loss", expr(f"try_divide({cost}, positives_total + negatives_total)")
        )
        .groupBy("loss_fn")
        .agg(
            expr("min_by(probability, struct(loss, -probability)) AS threshold"),
            F.min("loss").alias("decision_loss"),
        )
    )


def roc_curves(
    scored: DataFrame,
    group_cols: Sequence[str],
    label: str = "churn",
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's exact AUC and its sensitivity and specificity at every distinct score, highest first."""
    points = cumulative_weights_by_score(scored, group_cols, label, weight)
    aucs = points.groupBy(*group_cols).agg(_auc())
    curves = (
        points.join(lookup_side(aucs), list(group_cols))
        if group_cols
        else points.withColumn("auc", aucs.scalar())
    )
    return curves.selectExpr(
        *group_cols,
        "steps_running AS point",
        "probability AS threshold",
        "try_divide(positives_running, positives_total) AS sensitivity",
        "try_divide(negatives_total - negatives_running, negatives_total) AS specificity",
        "auc",
    )
