"""Forecast which households will lapse, using only past behaviour.

The churn analysis describes households that have already churned, and its feature window overlaps its label window.
In a forecast that would be target leakage. This model is trained on features as of a cutoff and labels observed after
it, then applied to the same features as of the end of the data.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, log, log1p

from tillworks.analytics.churn import CHURN_DAYS
from tillworks.analytics.lines import latest
from tillworks.functions.dates import elapsed_days
from tillworks.functions.labels import HOUSEHOLD_SIZES, INCOME_BANDS, band_ordinal
from tillworks.models.classifiers import (
    DECISION_THRESHOLD,
    fit_logistic,
    score,
    try_fit,
)
from tillworks.operators.sampling import fit_split
from tillworks.runtime import materialize

FEATURES = (
    "recency",
    "frequency",
    "recent_frequency",
    "visit_decline",
    "income",
    "household_size",
)

# Enough regularisation to keep weak features from adding noise when there are only a few hundred households.
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class Forecast:
    """The fitted model and one row per household with its backtest result and current lapse risk."""

    model: PipelineModel | None
    households: DataFrame


def build_behaviour_features(
    lines: DataFrame,
    demographics: DataFrame,
    horizon_days: int = CHURN_DAYS,
    window_days: int = 28,
) -> DataFrame:
    """Build each household's ``FEATURES`` as of the end of the data (``lookback`` 0) and ``horizon_days`` earlier.

    A visit is a 24-hour period, counted back from the end of the data, with at least one transaction line. Visits
    after a snapshot's cutoff are dropped before its features are computed. Missing or unrecognised demographic values
    are imputed with the middle band.
    """
    return (
        lines.withColumn(
            "days_ago", elapsed_days("transaction_timestamp", latest(lines))
        )
        .select("household_id", "days_ago")
        .distinct()
        .withColumn("lookback", explode(lit([0, horizon_days])))
        .filter("days_ago >= lookback")
        .withColumn("age_days", expr("days_ago - lookback"))
        .groupBy("household_id", "lookback")
        .agg(
            F.min("age_days").alias("absence"),
            expr(f"count(*) / (max(age_days) + {window_days:d}) AS visit_rate"),
            expr(f"count_if(age_days div {window_days:d} = 0) AS recent_visits"),
            expr(f"count_if(age_days div {window_days:d} = 1) AS past_visits"),
        )
        .join(demographics, "household_id", "left")
        .select(
            "household_id",
            "lookback",
            "absence",
            log1p("absence").alias("recency"),
            log("visit_rate").alias("frequency"),
            log1p("recent_visits").alias("recent_frequency"),
            expr(
                "(past_visits - recent_visits) / (past_visits + recent_visits + 1) AS visit_decline"
            ),
            band_ordinal("income", INCOME_BANDS).alias("income"),
            band_ordinal("household_size", HOUSEHOLD_SIZES).alias("household_size"),
        )
    )


def forecast_lapses(
    lines: DataFrame,
    demographics: DataFrame,
    horizon_days: int = CHURN_DAYS,
    threshold: float = DECISION_THRESHOLD,
) -> Forecast:
    """Train on lapses in the last ``horizon_days`` and predict each household's lapse probability for the next period.

    ``lapsed`` and ``backtest_probability`` are null for a household that first shopped after the cutoff.
    """
    snapshots = materialize(build_behaviour_features(lines, demographics, horizon_days))
    current = snapshots.filter("lookback = 0")
    current = fit_split(current).assign(current)
    labels = current.selectExpr(
        "household_id", "split", f"int(absence >= {horizon_days:d}) AS lapsed"
    )
    historical = materialize(
        snapshots.filter("lookback > 0").join(labels, "household_id")
    )

    model = try_fit(
        fit_logistic,
        historical.filter("split = 'train'"),
        FEATURES,
        "lapsed",
        _L2_PENALTY,
    )
    backtest = score(model, historical).selectExpr(
        "household_id", "lapsed", "probability AS backtest_probability"
    )
    households = (
        score(model, current, threshold)
        .join(backtest, "household_id", "left")
        .selectExpr(
            "household_id",
            "split",
            "lapsed",
            "backtest_probability",
            "probability",
            "predicted = 1 AS offer",
        )
    )
    return Forecast(model, households)
