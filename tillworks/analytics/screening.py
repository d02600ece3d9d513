"""Churn analysis by household attribute, used for feature screening.

``labelled_df`` is any household-level DataFrame with a ``churn`` column. Most analyses read it more than once, so
materialize it first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    try_divide,
)

from tillworks.analytics.churn import MODELLED_DEMOGRAPHICS, prepare_demographics
from tillworks.functions.labels import (
    COLLAPSED_INCOME_BANDS,
    INCOME_BANDS,
    collapse_income,
)
from tillworks.operators.distributions import (
    automatic_bins,
    box_stats,
    build_frequency_table,
    histogram,
    unpivot_values,
)
from tillworks.operators.information import (
    continuous_mutual_information,
    rank_by_mutual_information,
)
from tillworks.operators.joins import count_rows_by_key
from tillworks.operators.ordering import rank_within_groups, top_k
from tillworks.operators.smoothing import kernel_density
from tillworks.operators.tabulation import create_local_table, row_count, union_by_name
from tillworks.runtime import materialize


def compute_churn_by_level(
    labelled_df: DataFrame,
    features: Sequence[str],
    level_orders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compute retained and churned household counts and the churn rate per non-null level of each categorical feature.

    Features in ``level_orders`` return exactly the listed levels, in that order, with null metrics for levels that have
    no households. Other features return their observed levels in lexicographic order.
    """
    level_orders = level_orders or {}
    observed_levels = (
        labelled_df.unpivot("churn", list(features), "feature", "level")
        .filter("level IS NOT NULL")
        .selectExpr("feature", "level", "1 - churn AS retained", "churn AS churned")
    )
    expected_levels = create_local_table(
        labelled_df.sparkSession,
        [
            (feature, level, position)
            for feature, levels in level_orders.items()
            for position, level in enumerate(levels, 1)
        ],
        "feature string, level string, place int",
    )
    return (
        union_by_name(observed_levels, expected_levels)
        .groupBy("feature", "level")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("retained", "churned", "place")
            )
        )
        .filter(isnotnull("place") | ~col("feature").isin(list(level_orders)))
        .select(
            "feature",
            "level",
            rank_within_groups(["feature"], "place", "level").alias("level_order"),
            "retained",
            "churned",
            expr("churned / (retained + churned) AS churn_rate"),
        )
    )


def compute_churn_by_demographic_level(
    labelled_df: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute churn per level of the modelled demographics, with full and collapsed income bands in ascending order."""
    profiles = labelled_df.join(demographics, "household_id").withColumn(
        "income_collapsed", collapse_income("income")
    )
    level_orders = {"income": INCOME_BANDS, "income_collapsed": COLLAPSED_INCOME_BANDS}
    return compute_churn_by_level(
        profiles, [*MODELLED_DEMOGRAPHICS, "income_collapsed"], level_orders
    )


def rank_demographics_by_mutual_information(
    labelled_df: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Rank the modelled demographic features by mutual information with churn."""
    profiles = prepare_demographics(demographics, labelled_df)
    ranking = rank_by_mutual_information(
        profiles, "churn", "household_id", discrete=MODELLED_DEMOGRAPHICS
    )
    return ranking.selectExpr(
        "feature", "units AS households", "levels", "mi", "mi_rank"
    )


def rank_features_by_mutual_information(
    labelled_df: DataFrame, continuous: Sequence[str], discrete: Sequence[str]
) -> DataFrame:
    """Rank continuous and discrete features together by mutual information with churn."""
    labelled_df = materialize(labelled_df)
    ranking = rank_by_mutual_information(
        labelled_df, "churn", "household_id", continuous, discrete
    )
    return ranking.select(
        "feature", "kind", row_count(labelled_df).alias("households"), "mi", "mi_rank"
    )


def compute_trend_mutual_information(labelled_df: DataFrame) -> DataFrame:
    """Compute the mutual information between churn and each of ``spend_trend`` and ``visit_trend``."""
    return continuous_mutual_information(
        labelled_df, ["spend_trend", "visit_trend"], "churn", "household_id"
    ).select(
        "feature",
        row_count(labelled_df).alias("households"),
        row_count(labelled_df.filter("churn = 1")).alias("churned"),
        "mi",
    )


def compute_feature_histograms(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute an automatically binned histogram for each feature, with per-class counts and overall density."""
    counts = build_frequency_table(
        unpivot_values(labelled_df, ["churn"], features),
        ["feature"],
        churned=col("churn"),
    )
    return histogram(
        counts, ["feature"], automatic_bins(counts, ["feature"]), ["churned"]
    ).selectExpr(
        "feature",
        "bin",
        "lower_edge",
        "upper_edge",
        "units - churned AS retained",
        "churned",
        "try_divide(units, sum(units) OVER (PARTITION BY feature) * (upper_edge - lower_edge)) AS density",
    )


def compute_feature_densities(
    labelled_df: DataFrame, features: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute each feature's kernel density estimate for the 'all', 'retained' and 'churned' cohorts."""
    cohorts = labelled_df.withColumn(
        "cohort", expr("explode(array('all', IF(churn = 1, 'churned', 'retained')))")
    )
    return kernel_density(
        unpivot_values(cohorts, ["cohort"], features), ["feature", "cohort"], num_points
    )


def compute_feature_box_plots(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per feature and churn class."""
    group_cols = ["feature", "churn"]
    counts = build_frequency_table(
        unpivot_values(labelled_df, ["churn"], features), group_cols
    )
    return box_stats(counts, group_cols).withColumnRenamed("units", "households")


def compute_churn_by_campaign(
    labelled_df: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Rank all campaigns by the exposure-weighted churn rate of their labelled households."""
    return (
        campaigns.groupBy("household_id", "campaign_id")
        .count()
        .join(labelled_df, "household_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.sum("count").alias("exposures"),
            expr("sum(IF(churn IS NULL, 0, count)) AS train_exposures"),
            expr("sum(IF(churn = 1, count, 0)) AS churned_exposures"),
        )
        .withColumn("churn_rate", try_divide("churned_exposures", "train_exposures"))
        .withColumn(
            "churn_rank",
            rank_within_groups([], desc_nulls_last("churn_rate"), "campaign_id"),
        )
    )


def compute_churn_by_exposure(
    labelled_df: DataFrame, campaigns: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Compute churn rates for households with and without a campaign exposure, and with and without a redemption."""
    cohort_expr = """stack(2,
        'campaign', IF(exposures > 0, 'Exposed', 'Not Exposed'),
        'coupon', IF(redemptions > 0, 'Redeemer', 'Non-redeemer')
    ) AS (comparison, cohort)"""
    event_counts = count_rows_by_key(
        {"exposures": campaigns, "redemptions": redemptions}, ["household_id"]
    )
    return (
        labelled_df.join(event_counts, "household_id", "left")
        .selectExpr("churn", cohort_expr)
        .groupBy("comparison", "cohort")
        .agg(
            count("*").alias("households"),
            F.sum("churn").alias("churned"),
            avg("churn").alias("churn_rate"),
        )
    )


def compute_churn_by_dominant_category(
    labelled_df: DataFrame, k: int = 10
) -> DataFrame:
    """Count retained and churned households for the ``k`` most frequent values of ``dominant_category``."""
    counts = (
        labelled_df.filter("dominant_category IS NOT NULL")
        .groupBy("dominant_category")
        .agg(count("*").alias("households"), F.sum("churn").alias("churned"))
    )
    return top_k(
        counts, k, [desc("households"), "dominant_category"], "category_rank"
    ).selectExpr(
        "dominant_category",
        "category_rank",
        "households",
        "households - churned AS retained",
        "churned",
    )
