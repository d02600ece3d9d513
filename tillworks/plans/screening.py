"""Jobs that screen household features for association with churn.

Jobs that could influence modelling decisions use only the training set, to avoid data leakage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import features, screening
from tillworks.analytics.churn import (
    MODEL_FEATURES,
    log_features,
    get_training_households,
    with_churn,
)
from tillworks.models.classifiers import logistic_curves
from tillworks.operators.comparison import compare_classes, significant_differences
from tillworks.operators.distributions import column_histograms
from tillworks.operators.smoothing import lowess
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.sinks import OutputSink


def _load_labelled_features(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_churn(
        materialize(log_features(read_table(spark, input_dir, "transaction_lines")))
    )


def trend_screening_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score recent spend and visit trends by mutual information with churn. Writes the labelled trends and scores."""
    lines = read_table(spark, input_dir, "transaction_lines")
    sink = OutputSink(spark, output_dir)
    last_purchases, week_ends = features.get_last_purchases(lines)
    labelled = features.household_trends(lines, week_ends=week_ends).join(
        with_churn(last_purchases), "household_id"
    )
    trends = sink.write(
        "labelled_trends",
        labelled.select("household_id", "spend_trend", "visit_trend", "churn"),
    )
    return sink.write(
        "trend_scores", screening.compute_trend_mutual_information(trends)
    )


def churn_by_demographic_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare retained and churned training households across the levels of each demographic feature."""
    lines, demographics = read_tables(
        spark, input_dir, "transaction_lines", "demographics"
    )
    return screening.compute_churn_by_demographic_level(
        get_training_households(features.shoppers(lines)), demographics
    )


def demographic_mutual_information(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank demographic features by mutual information with churn on the training set."""
    lines, demographics = read_tables(
        spark, input_dir, "transaction_lines", "demographics"
    )
    return screening.rank_demographics_by_mutual_information(
        get_training_households(features.shoppers(lines)), demographics
    )


def feature_information_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank spending and campaign features together by mutual information with churn on the training set."""
    lines, campaigns = read_tables(spark, input_dir, "transaction_lines", "campaigns")
    train = features.with_campaign_counts(
        get_training_households(log_features(lines)), campaigns
    )
    return screening.rank_features_by_mutual_information(
        train, MODEL_FEATURES, ["n_campaigns_targeted", "was_targeted"]
    )


def feature_comparison_by_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether churned and retained training households differ in spend, frequency and basket value."""
    train = get_training_households(
        log_features(read_table(spark, input_dir, "transaction_lines"))
    )
    return significant_differences(compare_classes(train, MODEL_FEATURES, "churn"))


def feature_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a histogram of each model feature for retained and churned households."""
    return screening.compute_feature_histograms(
        _load_labelled_features(spark, input_dir), MODEL_FEATURES
    )


def feature_density_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each model feature, over all households and per churn class."""
    return screening.compute_feature_densities(
        _load_labelled_features(spark, input_dir), MODEL_FEATURES
    )


def churn_logistic_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a churn probability curve for each model feature using univariate logistic regression."""
    return logistic_curves(_load_labelled_features(spark, input_dir), MODEL_FEATURES)


def churn_lowess_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a nonparametric curve of churn against each model feature using LOWESS (robust local regression)."""
    return lowess(
        _load_labelled_features(spark, input_dir),
        MODEL_FEATURES,
        "churn",
        "household_id",
    )


def feature_box_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics per churn class for department count, discount per trip and campaign count.

    Uses only the training set. Writes a 20-bin histogram of the number of distinct departments per household.
    """
    lines, products, campaigns = read_tables(
        spark, input_dir, "transaction_lines", "products", "campaigns"
    )
    feature_columns = ["n_departments", "avg_discount_per_trip", "campaign_count"]
    households = features.with_campaign_counts(
        features.product_features(lines, products), campaigns
    )
    train = get_training_households(
        households.select("household_id", "last_purchase", *feature_columns)
    )
    box_stats, _ = in_parallel(
        spark,
        lambda: screening.compute_feature_box_plots(train, feature_columns),
        lambda: OutputSink(spark, output_dir).write(
            "department_variety", column_histograms(train, ["n_departments"], 20)
        ),
    )
    return box_stats


def churn_by_campaign(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank campaigns by the churn rate of the training households they targeted."""
    lines, campaigns = read_tables(spark, input_dir, "transaction_lines", "campaigns")
    return screening.compute_churn_by_campaign(
        get_training_households(features.shoppers(lines)), campaigns
    )


def churn_by_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare training households' churn rates by campaign exposure and by coupon redemption."""
    lines, *exposure_tables = read_tables(
        spark, input_dir, "transaction_lines", "campaigns", "coupon_redemptions"
    )
    return screening.compute_churn_by_exposure(
        get_training_households(features.shoppers(lines)), *exposure_tables
    )


def dominant_category_by_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count retained and churned training households for the ten most common dominant product categories."""
    product_mix = features.compute_product_mix(
        *read_tables(spark, input_dir, "transaction_lines", "products")
    )
    train = get_training_households(
        product_mix.select("household_id", "last_purchase", "dominant_category")
    )
    return screening.compute_churn_by_dominant_category(train)
