"""Approximate aggregates from mergeable sketches, for queries that run too often to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from tillworks.analytics.lines import sum_sales_cents
from tillworks.functions.numbers import cents
from tillworks.operators.tabulation import union_by_name, union_with_label

ALL_WEEKS = 0
PERCENTILES = (25, 50, 75, 90, 95)

_SKETCH_COLUMNS = {"households": "household_id", "baskets": "basket_id"}


def weekly_category_sketches(
    lines: DataFrame, products: DataFrame, precision: int = 12
) -> DataFrame:
    """Count lines and build HyperLogLog sketches of households and baskets per category and week.

    The default 12-bit precision gives a relative error of about 1.6%.
    """
    sketches = (
        hll_sketch_agg(key, precision).alias(name)
        for name, key in _SKETCH_COLUMNS.items()
    )
    return (
        lines.join(
            products.select("product_id", "product_category").dropna(), "product_id"
        )
        .groupBy("product_category", "week")
        .agg(count("*").alias("lines"), *sketches)
    )


def estimate_total_reach(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches into total lines and approximate distinct households and baskets per category."""
    return (
        sketches.groupBy("product_category")
        .agg(
            F.sum("lines").alias("lines"),
            *(hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS)
        )
        .withColumns(_hll_estimates())
    )


def estimate_reach_between(
    sketches: DataFrame, first_week: int, last_week: int
) -> DataFrame:
    """Apply ``estimate_total_reach`` to an inclusive range of weeks."""
    return estimate_total_reach(
        sketches.filter(col("week").between(first_week, last_week))
    )


def estimate_category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each category's weekly reach, plus an overall rollup row with ``week`` set to ``ALL_WEEKS``."""
    return union_by_name(
        sketches.withColumns(_hll_estimates()),
        estimate_total_reach(sketches).withColumn("week", lit(ALL_WEEKS)),
    )


def _hll_estimates() -> dict[str, Column]:
    return {name: hll_sketch_estimate(name) for name in _SKETCH_COLUMNS}


def estimate_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate line and basket value quantiles per store and overall ('ALL').

    The relative rank error is at most 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    agg_exprs = [
        count("*").alias("units"),
        percentile_approx("cents", probabilities, accuracy).alias("estimates"),
    ]

    def rollup_by_store(df: DataFrame) -> DataFrame:
        return union_by_name(df.groupBy("store_id").agg(*agg_exprs), df.agg(*agg_exprs))

    measures = {
        "line_value": rollup_by_store(
            lines.select("store_id", cents("sales_value").alias("cents"))
        ),
        "basket_value": rollup_by_store(
            lines.groupBy("store_id", "basket_id").agg(sum_sales_cents())
        ),
    }
    return (
        union_with_label("measure", measures)
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select(
            "measure",
            expr("coalesce(string(store_id), 'ALL') AS store"),
            get(lit(list(percentiles)), "position").alias("percentile"),
            "units",
            expr("estimate / 100 AS estimate"),
        )
    )
