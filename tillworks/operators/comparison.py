"""Compare numeric features between two classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, expr

from tillworks.functions.numbers import percent, round_half_even
from tillworks.functions.special import student_two_sided_p
from tillworks.operators.distributions import describe_columns
from tillworks.operators.tabulation import create_level_table

_REPORTED_STATS = {"mean": "mean", "median": "median", "std": "std", "iqr": "q3 - q1"}


def compare_classes(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's per-class mean, median, standard deviation and IQR, and a pooled-variance t-test.

    ``mean_difference`` is class 1 minus class 0, while ``t_statistic`` uses class 0 minus class 1. ``p_value`` is
    two-sided. Undefined statistics are null.
    """
    stat_exprs = {
        **_REPORTED_STATS,
        "size": "units",
        "squares": "coalesce(std * std, 0) * (units - 1)",
    }
    class_stats = (
        describe_columns(df, features, [label])
        .groupBy(col("measure").alias("feature"))
        .agg(
            *(
                expr(
                    f"max(IF(`{label}` = {class_id}, {stat_expr}, NULL)) AS {name}_{class_id}"
                )
                for name, stat_expr in stat_exprs.items()
                for class_id in (0, 1)
            )
        )
    )
    standard_error = (
        "sqrt(try_divide(squares_0 + squares_1, degrees) * (1 / size_0 + 1 / size_1))"
    )
    return (
        create_level_table(df.sparkSession, "feature", features)
        .join(class_stats, "feature", "left")
        .withColumn("degrees", expr("size_0 + size_1 - 2"))
        .withColumn(
            "t_statistic", expr(f"try_divide(mean_0 - mean_1, {standard_error})")
        )
        .select(
            "feature",
            *(f"{name}_{class_id}" for name in _REPORTED_STATS for class_id in (0, 1)),
            expr("mean_1 - mean_0 AS mean_difference"),
            "t_statistic",
            student_two_sided_p("t_statistic", "degrees").alias("p_value"),
        )
    )


def significant_differences(
    comparison: DataFrame, alpha: float = 0.05, decimals: int = 4
) -> DataFrame:
    """Flag significant differences in a comparison of log-scaled features and back-transform the means for reporting.

    The p-value and both means are rounded first. ``pct_difference`` is the percentage difference of class 1 relative
    to class 0 on the original scale.
    """
    return (
        comparison.withColumn("p_value", round_half_even("p_value", decimals))
        .withColumn("significant", col("p_value") < alpha)
        .withColumns(
            {
                f"original_{class_id}": expm1(
                    round_half_even(f"mean_{class_id}", decimals)
                )
                for class_id in (0, 1)
            }
        )
        .withColumn(
            "pct_difference", percent(expr("original_1 - original_0"), "original_0")
        )
    )
