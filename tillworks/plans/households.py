"""Jobs that build household churn labels, dataset splits and features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    churn,
    features,
    products,
    promotions,
    quality,
    snapshots,
)
from tillworks.analytics.churn import CHURN_DAYS
from tillworks.operators.distributions import column_histograms, describe_columns
from tillworks.operators.sampling import fit_split
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import load_tables, read_table, read_tables
from tillworks.sources.sinks import OutputSink


def churn_labels(
    spark: SparkSession, input_dir: str, threshold_days: int = CHURN_DAYS
) -> DataFrame:
    """Label households as churned if inactive for at least `threshold_days` full days at the end of the data."""
    return churn.with_churn(
        features.shoppers(read_table(spark, input_dir, "transaction_lines")),
        threshold_days,
    )


def household_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign shoppers to a deterministic, exact 70/15/15 train/validation/test split."""
    households = materialize(
        read_table(spark, input_dir, "transaction_lines")
        .select("household_id")
        .distinct()
    )
    return fit_split(households).assign(households)


def class_balance(
    spark: SparkSession, input_dir: str, threshold_days: int = CHURN_DAYS
) -> DataFrame:
    """Count retained and churned households per split and overall, to compare class balance across splits."""
    shoppers = features.shoppers(read_table(spark, input_dir, "transaction_lines"))
    return churn.class_balance(churn.label_and_split(shoppers, threshold_days))


def churn_model_matrix(
    spark: SparkSession,
    input_dir: str,
    threshold_days: int = CHURN_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the churn feature matrix: raw and log-scaled spend, line count and basket value, with label and split."""
    return churn.build_model_matrix(
        read_table(spark, input_dir, "transaction_lines"), threshold_days, as_of
    )


def point_in_time_features(
    spark: SparkSession, input_dir: str, threshold_days: int = CHURN_DAYS
) -> DataFrame:
    """Build a leakage-free training table: household features as of a cutoff, labelled with subsequent churn."""
    return snapshots.point_in_time_features(
        load_tables(spark, input_dir, snapshots.SNAPSHOT_TABLES), threshold_days
    )


def demographic_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode each demographic attribute, collapsing levels that are rare in the training set."""
    return churn.encode_demographics(
        read_table(spark, input_dir, "demographics"), household_split(spark, input_dir)
    )


def churn_data_preparation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold_days: int = CHURN_DAYS,
) -> DataFrame:
    """Write the cleaned churn tables, partitioned by split, and return a summary of each split.

    Also writes null and duplicate row counts for each input. Households with no transactions are excluded from
    all splits.
    """
    tables = load_tables(
        spark, input_dir, ["transaction_lines", "products", "demographics", "campaigns"]
    )
    lines, product_catalog, demographics, campaigns = tables.values()
    sink = OutputSink(spark, output_dir)

    def write_split_tables() -> DataFrame:
        shoppers = materialize(features.shoppers(lines))
        splitter = fit_split(shoppers)
        splits = splitter.assign(shoppers.select("household_id"))
        split_tables = in_parallel(
            spark,
            lambda: sink.write(
                "labels",
                splitter.assign(churn.with_churn(shoppers, threshold_days)),
                "split",
            ),
            lambda: sink.write("transaction_lines", splitter.assign(lines), "split"),
            lambda: sink.write(
                "demographics",
                churn.prepare_demographics(demographics, splits),
                "split",
            ),
            lambda: sink.write(
                "campaigns", campaigns.join(splits, "household_id"), "split"
            ),
        )
        return sink.write(
            "split_summary", churn.split_summary(*split_tables, product_catalog)
        )

    summary, *_ = in_parallel(
        spark,
        write_split_tables,
        lambda: sink.write(
            "products", products.impute_hierarchy(product_catalog).drop("package_size")
        ),
        lambda: sink.write("input_gaps", quality.count_nulls_and_duplicates(tables)),
    )
    return summary


def household_trends(spark: SparkSession, input_dir: str, weeks: int = 4) -> DataFrame:
    """Compute each household's change in spend and line count between two consecutive windows.

    By default, the windows cover 12 to 8 and 8 to 4 weeks before the end of the data.
    """
    return features.household_trends(
        read_table(spark, input_dir, "transaction_lines"), weeks
    )


def household_product_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return household product features with churn labels, and write summary statistics for category variety."""
    households = materialize(
        features.product_features(
            *read_tables(spark, input_dir, "transaction_lines", "products")
        )
    )
    OutputSink(spark, output_dir).write(
        "category_variety", describe_columns(households, ["n_categories"])
    )
    return churn.with_churn(households).drop(
        "last_purchase", "days_since_last_purchase"
    )


def category_variety_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of distinct categories purchased per household in the training set."""
    product_mix = features.compute_product_mix(
        *read_tables(spark, input_dir, "transaction_lines", "products")
    )
    train = churn.get_training_households(
        product_mix.select("household_id", "last_purchase", "n_categories")
    )
    return column_histograms(train, ["n_categories"]).drop("measure")


def household_marketing_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each shopper's campaign exposure and coupon response features for retention models."""
    table_names = (
        "transaction_lines",
        "campaigns",
        "campaign_descriptions",
        "coupons",
        "coupon_redemptions",
    )
    return features.build_marketing_features(
        *read_tables(spark, input_dir, *table_names)
    )


def household_rfm_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build household RFM profiles: last purchase gap, recent baskets, and average order, weekly and monthly spend."""
    return features.build_rfm_profile(read_table(spark, input_dir, "transaction_lines"))


def moving_average_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each household's zero-filled weekly spend and its four-week moving average, to show declining spend."""
    return features.compute_moving_average_spend(
        read_table(spark, input_dir, "transaction_lines")
    )


def churn_signals(spark: SparkSession, input_dir: str, weeks: int = 4) -> DataFrame:
    """Assign a strong or weak churn signal to households whose visits declined in the last `weeks` weeks."""
    return features.compute_churn_signals(
        read_table(spark, input_dir, "transaction_lines"), weeks
    )


def promotion_reliance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each household's transaction lines on promotion, and its correlation with churn."""
    return promotions.compute_promotion_reliance(
        *read_tables(spark, input_dir, "transaction_lines", "promotions")
    )


def category_dependency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each household's top category by spend, with its share of total spend and its recent spend decline."""
    return features.compute_category_dependency(
        *read_tables(spark, input_dir, "transaction_lines", "products")
    )
