"""Exact quantiles, box plots and histograms.

All are computed from a frequency table: the group columns, a ``value`` and its count ``n``. Equal values are
aggregated before the shuffle, so very frequent values do not cause skew. Unlike with Spark's ``percentile``, no task
holds all of a group's values in memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from tillworks.operators.ordering import running_totals
from tillworks.runtime import lookup_side, spread

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_STURGES_BINS = "IF(units = 1, 0, length(bin(units - 1))) + 1"
_BINS_PER_RUN = 50_000


def build_frequency_table(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    **weights: Column,
) -> DataFrame:
    """Build a frequency table of a column's non-null values. Each keyword adds a sum, such as a class count."""
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, col(value_col).cast("double").alias("value"))
        .agg(
            count("*").alias("n"),
            *(F.sum(weight).alias(name) for name, weight in weights.items()),
        )
    )


def unpivot_values(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_cols``, the source column name in ``name_col``, and ``value``."""
    cast_exprs = [f"CAST(`{column}` AS double) AS `{column}`" for column in columns]
    return df.selectExpr(*id_cols, *cast_exprs).unpivot(
        list(id_cols), list(columns), name_col, "value"
    )


def quantile(q: float) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile ``q``.

    Requires a frequency table with ``n_running`` and ``n_total``.
    """
    position = f"({q}D * (n_total - 1))"
    lower = f"min(IF(n_running > floor({position}), value, NULL))"
    upper = f"min(IF(n_running > ceil({position}), value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def sample_stddev() -> Column:
    """Return an aggregate expression for the sample standard deviation.

    Requires a frequency table with ``n_total`` and ``mass_total`` (the sum of all values).
    """
    sum_of_squares = (
        "IF(min(value) = max(value), 0, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    return expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))")


def describe(
    counts: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    **measures: Column,
) -> DataFrame:
    """Summarise a frequency table per group: ``units``, ``mean``, ``std``, ``minimum``, quantiles and ``maximum``.

    Each keyword argument adds an aggregate over ``value`` and ``n``.
    """
    cumulative = running_totals(
        counts.withColumn("mass", expr("n * value")),
        group_cols,
        ["value"],
        ["n", "mass"],
    )
    return cumulative.groupBy(*group_cols).agg(
        expr("coalesce(sum(n), 0) AS units"),
        expr("IF(min(value) = max(value), min(value), sum(mass) / sum(n)) AS mean"),
        sample_stddev().alias("std"),
        F.min("value").alias("minimum"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
        F.max("value").alias("maximum"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def mode() -> Column:
    """Return an aggregate expression for the mode of a frequency table. Ties go to the smallest value."""
    return expr("min_by(value, struct(-n, value))")


def count_units_where(condition: str) -> Column:
    """Return an aggregate expression counting a frequency table's observations that meet a condition on ``value``."""
    return expr(f"coalesce(sum(IF({condition}, n, 0)), 0)")


def box_stats(
    counts: DataFrame, group_cols: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the ``describe`` statistics plus box plot whiskers and an outlier count.

    Whiskers extend to the furthest values within ``iqr_multiplier`` * IQR of the box. Values beyond them are outliers.
    """
    stats = describe(counts, group_cols)
    is_inlier = f"value BETWEEN q1 - {iqr_multiplier}D * (q3 - q1) AND q3 + {iqr_multiplier}D * (q3 - q1)"
    return (
        counts.join(lookup_side(stats), list(group_cols))
        .groupBy(*stats.columns)
        .agg(
            expr(f"min(IF({is_inlier}, value, NULL)) AS low_whisker"),
            expr(f"max(IF({is_inlier}, value, NULL)) AS high_whisker"),
            count_units_where(f"NOT {is_inlier}").alias("outliers"),
        )
    )


def fixed_bins(
    counts: DataFrame, group_cols: Sequence[str], num_bins: Column | int
) -> DataFrame:
    """Build a bin specification with ``num_bins`` bins between each group's minimum and maximum."""
    ranges = counts.groupBy(*group_cols).agg(
        F.min("value").alias("minimum"), F.max("value").alias("maximum")
    )
    return ranges.withColumn("bins", lit(num_bins))


def sturges_bins(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a bin specification using Sturges' rule, so the bin count depends on sample size and not on outliers."""
    ranges = counts.groupBy(*group_cols).agg(
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.sum("n").alias("units"),
    )
    return ranges.selectExpr(
        *group_cols,
        "minimum",
        "maximum",
        f"IF(minimum = maximum, 1, {_STURGES_BINS}) AS bins",
    )


def automatic_bins(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a bin specification using the Sturges or Freedman-Diaconis rule, whichever gives more bins.

    A constant group gets one bin.
    """
    freedman_diaconis = (
        "ceil(try_divide((maximum - minimum) * cbrt(units), 2 * (q3 - q1)))"
    )
    bins_expr = f"CAST(IF(minimum = maximum, 1, greatest({_STURGES_BINS}, {freedman_diaconis})) AS int) AS bins"
    return describe(counts, group_cols).selectExpr(
        *group_cols, "minimum", "maximum", bins_expr
    )


def histogram(
    counts: DataFrame,
    group_cols: Sequence[str],
    bin_spec: DataFrame,
    weights: Sequence[str] = (),
    unit: Column | int = 1,
) -> DataFrame:
    """Build an equal-width histogram from a frequency table, with a 1-based ``bin``, its edges and its ``units``.

    Empty bins are included. Each bin includes its lower edge, and the last bin also includes the maximum. A constant
    group spans its value +/- 0.5. ``weights`` are additional columns to sum per bin. Edges are divided by ``unit``:
    binning whole cents and reporting dollars stops floating-point error from moving an edge value into the bin below.
    """
    bin_spec = (
        lookup_side(bin_spec)
        .withColumn("unit", lit(unit))
        .selectExpr(
            *group_cols,
            "bins",
            "unit",
            "IF(minimum = maximum, minimum - unit / 2, minimum) AS start",
            "IF(minimum = maximum, unit, maximum - minimum) AS span",
        )
    )
    bin_counts = (
        counts.join(bin_spec, list(group_cols))
        .groupBy(
            *group_cols,
            expr("int(least(floor((value - start) * bins / span) + 1, bins)) AS bin"),
        )
        .agg(
            F.sum("n").alias("units"),
            *(F.sum(weight).alias(weight) for weight in weights),
        )
    )
    # Generate bins in chunks distributed across tasks, so no single task has to generate them all.
    return (
        bin_spec.withColumn("run", expr(f"explode(sequence(1, bins, {_BINS_PER_RUN}))"))
        .transform(spread, *group_cols, "run")
        .withColumn(
            "bin",
            expr(
                f"explode(sequence(run, run + least(bins - run, {_BINS_PER_RUN - 1})))"
            ),
        )
        .join(bin_counts, [*group_cols, "bin"], "left")
        .selectExpr(
            *group_cols,
            "bin",
            "(start + span * (bin - 1) / bins) / unit AS lower_edge",
            "(start + span * bin / bins) / unit AS upper_edge",
            *(f"zeroifnull({column}) AS {column}" for column in ("units", *weights)),
        )
    )


def column_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = 30
) -> DataFrame:
    """Build a histogram for each numeric column, with the column name in ``measure``."""
    counts = build_frequency_table(
        unpivot_values(df, [], columns, "measure"), ["measure"]
    )
    return histogram(counts, ["measure"], fixed_bins(counts, ["measure"], num_bins))


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Run ``describe`` on each numeric column of an unaggregated DataFrame, with the column name in ``measure``."""
    keys = ["measure", *group_cols]
    return describe(
        build_frequency_table(unpivot_values(df, group_cols, columns, "measure"), keys),
        keys,
        quantiles,
    )
