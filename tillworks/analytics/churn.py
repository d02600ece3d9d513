"""Churn labels, household-level splits and training datasets for the churn model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tillworks.analytics.features import household_totals, shoppers
from tillworks.analytics.lines import latest
from tillworks.functions.dates import elapsed_days
from tillworks.functions.labels import TOP_INCOME, collapse_income
from tillworks.functions.numbers import log_scaled, percent
from tillworks.operators.encoding import encode_categories
from tillworks.operators.sampling import SPLITS, fit_split
from tillworks.operators.tabulation import (
    create_level_table,
    percent_of_group,
    union_by_name,
)
from tillworks.runtime import materialize

CHURN_DAYS = 21

MODEL_FEATURES = ("total_spend", "transaction_frequency", "avg_basket_size")
MODELLED_DEMOGRAPHICS = (
    "age",
    "income",
    "household_size",
    "kids_count",
    "household_comp",
)

# Demographic columns with too many missing values to use as model features.
SPARSE_DEMOGRAPHICS = ("home_ownership", "marital_status")


def with_churn(households: DataFrame, threshold_days: int = CHURN_DAYS) -> DataFrame:
    """Add a ``churn`` label that is 1 after ``threshold_days`` full 24-hour periods without a purchase.

    ``households`` must contain all shoppers, since inactivity is measured up to its latest purchase.
    """
    days_inactive = elapsed_days("last_purchase", latest(households, "last_purchase"))
    return households.withColumn("days_since_last_purchase", days_inactive).withColumn(
        "churn", expr(f"int(days_since_last_purchase >= {threshold_days:d})")
    )


def label_and_split(
    households: DataFrame, threshold_days: int = CHURN_DAYS, seed: int = 42
) -> DataFrame:
    """Add ``churn`` and ``split`` to a table of all shoppers, materializing it first so lines are scanned only once."""
    materialized = materialize(households)
    return fit_split(materialized, seed=seed).assign(
        with_churn(materialized, threshold_days)
    )


def get_training_households(
    households: DataFrame, threshold_days: int = CHURN_DAYS, seed: int = 42
) -> DataFrame:
    """Return the labelled training split from a table of all shoppers."""
    return label_and_split(households, threshold_days, seed).filter("split = 'train'")


def log_features(lines: DataFrame) -> DataFrame:
    """Return each shopper's ``last_purchase`` and log-scaled ``MODEL_FEATURES``, keeping the original column names."""
    scaled_features = (log_scaled(feature).alias(feature) for feature in MODEL_FEATURES)
    return household_totals(lines).select(
        "household_id", "last_purchase", *scaled_features
    )


def build_model_matrix(
    lines: DataFrame, threshold_days: int = CHURN_DAYS, as_of: datetime | None = None
) -> DataFrame:
    """Build a matrix of raw and log-scaled ``MODEL_FEATURES`` with the churn label and split.

    By default, features use all lines, including those in the label window. With ``as_of``, they use only lines up to
    that local time and are 0 for households with no lines by then.
    """
    if as_of is None:
        totals = household_totals(lines)
    else:
        lines_as_of = lines.filter(
            col("transaction_timestamp") <= lit(as_of.isoformat()).cast("timestamp_ntz")
        )
        totals = (
            shoppers(lines)
            .join(
                household_totals(lines_as_of).drop("last_purchase"),
                "household_id",
                "left",
            )
            .fillna(0)
        )
    return label_and_split(totals, threshold_days).select(
        "household_id",
        "split",
        "churn",
        *MODEL_FEATURES,
        *(log_scaled(feature).alias(f"log_{feature}") for feature in MODEL_FEATURES),
    )


def class_balance(labels: DataFrame) -> DataFrame:
    """Compute the count and percentage of retained and churned households, per split and overall ('all')."""
    return (
        labels.withColumn("split", expr("explode(array(split, 'all'))"))
        .groupBy("split", "churn")
        .agg(count("*").alias("households"))
        .withColumn("pct", percent_of_group("households", "split"))
    )


def prepare_demographics(demographics: DataFrame, households: DataFrame) -> DataFrame:
    """Drop sparse demographic columns, collapse the high income bands and inner join to ``households``."""
    cleaned = demographics.drop(*SPARSE_DEMOGRAPHICS).withColumn(
        "income", collapse_income("income")
    )
    return cleaned.join(households, "household_id")


def encode_demographics(
    demographics: DataFrame, splits: DataFrame, min_households: int = 10
) -> DataFrame:
    """Return a ``level`` and ``code`` per household and modelled demographic, merging levels rare in training data."""
    levels = prepare_demographics(demographics, splits).unpivot(
        ["household_id", "split"], list(MODELLED_DEMOGRAPHICS), "feature", "level"
    )
    encoded = encode_categories(levels, expr("split = 'train'"), min_households)
    return encoded.select("household_id", "feature", "split", "level", "code")


def split_summary(
    labels: DataFrame,
    lines: DataFrame,
    demographics: DataFrame,
    campaigns: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Summarise row counts and churn rate per split.

    The first four inputs must have a ``split`` column; ``products`` is the raw catalog.
    """
    uncategorised = products.filter("product_category IS NULL").selectExpr(
        "product_id", "1 AS imputed_lines"
    )
    indicators = union_by_name(
        create_level_table(labels.sparkSession, "split", SPLITS),
        labels.selectExpr("split", "1 AS households", "churn AS churned"),
        lines.join(uncategorised, "product_id", "left").selectExpr(
            "split", "1 AS lines", "imputed_lines"
        ),
        demographics.selectExpr(
            "split",
            "1 AS demographic_rows",
            f"int(income = '{TOP_INCOME}') AS top_income_rows",
        ),
        campaigns.selectExpr("split", "1 AS campaign_rows"),
    )
    totals = indicators.groupBy("split").agg(
        *(expr(f"coalesce(sum({c}), 0) AS {c}") for c in indicators.columns[1:])
    )
    return totals.select(
        "split",
        "households",
        "churned",
        percent("churned", "households").alias("churn_pct"),
        "lines",
        "demographic_rows",
        "campaign_rows",
        "top_income_rows",
        "imputed_lines",
    )
