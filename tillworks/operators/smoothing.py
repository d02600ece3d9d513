"""Kernel density estimation and locally weighted regression (LOWESS) on an evenly spaced grid.

Every distinct value contributes to a fixed number of grid points. The contributions are partially aggregated within
each task, so only one row per task and grid point is shuffled.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from tillworks.functions.labels import lookup
from tillworks.functions.numbers import zero_if_negligible
from tillworks.operators.distributions import describe, unpivot_values
from tillworks.operators.ordering import global_rank
from tillworks.operators.tabulation import create_local_table
from tillworks.runtime import lookup_side, materialize, spread

# Maps each feature to its fitted value at every grid point.
Curves = dict[str, list[float | None]]


def with_grid(
    df: DataFrame, points: int, low: str = "low", high: str = "high"
) -> DataFrame:
    """Explode each row into a grid: a 1-based ``point`` and ``x`` evenly spaced from ``low`` to ``high`` inclusive."""
    x = f"IF(point = {points}, {high}, {low} + (point - 1) * (({high} - {low}) / {points - 1}))"
    return df.withColumn("point", expr(f"explode(sequence(1, {points}))")).withColumn(
        "x", expr(x)
    )


def kernel_density(
    df: DataFrame, by: Sequence[str], points: int = 200, margin: float = 3.0
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``value`` per group, as ``point``, ``x``, ``bandwidth`` and ``density``.

    The bandwidth follows Scott's rule, and the grid extends ``margin`` bandwidths beyond the data range. Groups with
    fewer than two distinct values are omitted. The input is scanned twice.
    """
    group_stats = lookup_side(
        df.groupBy(*by)
        .agg(
            count("value").alias("units"),
            expr("stddev_samp(value) * pow(count(value), -0.2D) AS bandwidth"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
        .filter("minimum < maximum")
        .selectExpr(
            "*",
            f"minimum - {margin}D * bandwidth AS low",
            f"maximum + {margin}D * bandwidth AS high",
        )
    )
    kernel_sums = (
        df.groupBy(*by, "value")
        .count()
        .join(group_stats, list(by))
        .transform(spread, *by, "value")
        .transform(with_grid, points)
        .groupBy(*by, "point")
        .agg(expr("sum(count * exp(-pow((x - value) / bandwidth, 2) / 2)) AS height"))
    )
    density = zero_if_negligible(
        expr("height / (units * bandwidth * sqrt(2 * pi()))"), 1e-12
    )
    return (
        with_grid(group_stats, points)
        .join(kernel_sums, [*by, "point"])
        .select(*by, "point", "x", "bandwidth", density.alias("density"))
    )


def lowess(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    points: int = 100,
    span: Fraction = Fraction(2, 3),
    max_refits: int = 3,
) -> DataFrame:
    """Fit a robust locally weighted regression of ``target`` on each feature (Cleveland, JASA 74(368), 1979).

    ``plain_fit`` is a tricube-weighted linear fit to the nearest ``span`` fraction of rows at each grid point.
    Each refit applies bisquare weights to the residuals of the previous curve, stopping early if the median residual
    is near zero or a fit is undefined. ``robust_fit`` is the final curve. ``key`` must be unique.

    Only the grid and the curves (``points`` rows per feature) and the median residuals are collected to the driver.
    """
    spark = df.sparkSession
    samples = (
        unpivot_values(df, [key, target], features)
        .dropna()
        .withColumnRenamed(target, "y")
    )
    grid = _grid_with_radii(samples, key, points, span)
    grid = create_local_table(spark, grid.collect(), grid.schema)
    observations = materialize(
        samples.groupBy("feature", "value", "y").agg(count("*").alias("n"))
    )

    def fit_curves(weighted_df: DataFrame, names: Iterable[str]) -> Curves:
        fitted = {
            (row.feature, row.point): row.fit
            for row in _fit_local_regressions(weighted_df, grid).collect()
        }
        return {
            name: [fitted.get((name, point + 1)) for point in range(points)]
            for name in names
        }

    plain_curves = robust_curves = active_curves = fit_curves(
        observations.withColumn("weight", col("n")), features
    )
    for _ in range(max_refits):
        residuals = _with_residuals(
            observations,
            grid,
            {name: fits for name, fits in active_curves.items() if None not in fits},
        )
        counts = residuals.groupBy("feature", col("residual").alias("value")).agg(
            F.sum("n").alias("n")
        )
        medians = (
            describe(counts, ["feature"], {"median": 0.5})
            .select("feature", "median")
            .collect()
        )
        cutoffs = {name: 6 * median for name, median in medians if median >= 1e-6}
        if not cutoffs:
            break
        inliers = (
            residuals.withColumn("cutoff", lookup("feature", cutoffs))
            .filter("residual < cutoff")
            .withColumn("weight", expr("n * pow(1 - pow(residual / cutoff, 2), 2)"))
        )
        active_curves = fit_curves(inliers, cutoffs)
        robust_curves = robust_curves | active_curves

    curve_rows = [(name, plain_curves[name], robust_curves[name]) for name in features]
    curves = create_local_table(
        spark, curve_rows, "feature string, plain array<double>, robust array<double>"
    )
    return grid.join(curves, "feature").select(
        "feature",
        "point",
        "x",
        *(
            zero_if_negligible(expr(f"{curve}[point - 1]"), 1e-9).alias(f"{curve}_fit")
            for curve in ("plain", "robust")
        ),
    )


def _grid_with_radii(
    samples: DataFrame, key: str, points: int, span: Fraction
) -> DataFrame:
    """Build the grid with each point's ``radius`` to its k-th nearest sample, where k is ``span`` of the sample count.

    The k nearest samples are consecutive in sorted order, so one sort serves all grid points: the radius is the
    minimum, over all windows of k consecutive samples, of the distance to the window's farther endpoint.
    """
    ranked = global_rank(samples, ["feature"], ["value", key], size="size").withColumn(
        "k", expr(f"size * {span.numerator} div {span.denominator}")
    )
    window_bounds = (
        ranked.withColumn("stretch", expr("explode(array(rank, rank - k + 1))"))
        .filter("k > 0 AND stretch BETWEEN 1 AND size - k + 1")
        .groupBy("feature", "stretch")
        .agg(F.min("value").alias("first"), F.max("value").alias("last"))
    )
    grid = with_grid(
        samples.groupBy("feature").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        ),
        points,
    )
    radii = (
        spread(window_bounds, "stretch", "first")
        .join(broadcast(grid), "feature")
        .groupBy("feature", "point")
        .agg(expr("min(greatest(x - first, last - x)) AS radius"))
    )
    return grid.join(radii, ["feature", "point"], "left")


def _fit_local_regressions(observations: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute the local linear ``fit`` at each grid point with at least two distinct values within its radius."""
    return (
        spread(observations.select("feature", "value", "y", "weight"), "value")
        .join(broadcast(grid), "feature")
        .filter("abs(value - x) < radius")
        .withColumn("u", expr("(value - x) / radius"))
        .withColumn("taper", expr("1 - abs(u * u * u)"))
        .withColumn("w", expr("weight * taper * taper * taper"))
        .groupBy("feature", "point")
        .agg(
            expr("min(value) < max(value) AS defined"),
            expr("try_divide(sum(w * u), sum(w)) AS mean_u"),
            expr("try_divide(sum(w * y), sum(w)) AS mean_y"),
            expr("try_divide(sum(w * u * u), sum(w)) AS mean_uu"),
            expr("try_divide(sum(w * u * y), sum(w)) AS mean_uy"),
        )
        .filter("defined")
        .withColumn(
            "slope",
            expr("try_divide(mean_uy - mean_u * mean_y, mean_uu - mean_u * mean_u)"),
        )
        .selectExpr("feature", "point", "mean_y - slope * mean_u AS fit")
    )


def _with_residuals(
    observations: DataFrame, grid: DataFrame, curves: Curves
) -> DataFrame:
    """Add the absolute ``residual`` from the interpolated curve, keeping only the features in ``curves``."""
    fits = create_local_table(
        grid.sparkSession, list(curves.items()), "feature string, fits array<double>"
    )
    return (
        observations.join(broadcast(fits), "feature")
        .join(broadcast(grid.filter("point = 1")), "feature")
        .withColumn(
            "position", expr("try_divide(value - low, high - low) * (size(fits) - 1)")
        )
        .withColumn("i", expr("int(least(floor(position), size(fits) - 2))"))
        .withColumn(
            "residual",
            expr("abs(y - fits[i] - (position - i) * (fits[i + 1] - fits[i]))"),
        )
        .select(*observations.columns, "residual")
    )
