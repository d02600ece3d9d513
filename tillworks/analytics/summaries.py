"""Summary metrics, time series and distributions across all tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    month,
    to_date,
    when,
)

from tillworks.analytics.baskets import aggregate_baskets
from tillworks.analytics.coupons import compute_coupon_usage
from tillworks.analytics.lines import sum_sales_cents
from tillworks.analytics.quality import Tables
from tillworks.functions.labels import lookup
from tillworks.functions.numbers import cents, cents_to_dollars, percent
from tillworks.operators.distributions import (
    describe,
    fixed_bins,
    build_frequency_table,
    histogram,
    unpivot_values,
    count_units_where,
)
from tillworks.operators.tabulation import (
    fill_on_spine,
    create_level_table,
    row_count,
    combine_summaries,
    union_by_name,
)
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.schemas import DEMOGRAPHIC_ANSWERS

DESCRIBED_MEASURES = (
    "basket_value",
    "basket_quantity",
    "basket_products",
    "household_baskets",
    "household_spend",
    "household_campaigns",
    "household_redemptions",
    "coupon_products",
    "coupon_redemptions",
    "product_placements",
)

HISTOGRAM_BINS = {
    "line_value": 50,
    "basket_value": 50,
    "household_campaigns": 20,
    "coupon_products": 20,
    "coupon_redemptions": 20,
    "product_placements": 20,
    "household_redemptions": 15,
    "campaign_duration": 15,
}

_MEASURES_IN_CENTS = ("line_value", "basket_value", "household_spend")


@dataclass(frozen=True)
class LineTotals:
    """Transaction lines pre-aggregated at the four grains used to derive all of their summaries."""

    by_basket: DataFrame
    by_household: DataFrame
    by_product_and_value: DataFrame
    by_store_day: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "LineTotals":
        """Build the aggregates lazily, so only those that are used get computed."""
        line_count = count("*").alias("lines")
        discount_aggs = (
            F.sum(cents(f"{kind}_disc")).alias(f"{kind}_cents")
            for kind in ("retail", "coupon")
        )
        sale_date = to_date("transaction_timestamp").alias("sale_date")
        return cls(
            aggregate_baskets(lines),
            lines.groupBy("household_id").agg(
                count_distinct("basket_id").alias("baskets"), sum_sales_cents()
            ),
            lines.groupBy("product_id", cents("sales_value").alias("value")).agg(
                line_count, sum_sales_cents()
            ),
            lines.groupBy("store_id", sale_date, "week").agg(
                line_count, sum_sales_cents(), *discount_aggs
            ),
        )

    def stored(self) -> "LineTotals":
        """Materialize the three aggregates that a report reads repeatedly and return a new ``LineTotals``."""
        reused_tables = (
            self.by_household,
            self.by_product_and_value,
            self.by_store_day,
        )
        tasks = (partial(materialize, table) for table in reused_tables)
        return LineTotals(
            self.by_basket, *in_parallel(self.by_basket.sparkSession, *tasks)
        )


def totals_as_lines(totals: DataFrame) -> DataFrame:
    """Add ``sales_value`` to a ``LineTotals`` aggregate so it can be used in place of transaction lines.

    Only valid for analyses that just sum ``sales_value`` by the aggregate's grouping key.
    """
    return totals.withColumn("sales_value", cents_to_dollars("cents"))


def compute_activity_frequencies(
    tables: Tables, totals: LineTotals, measures: Iterable[str]
) -> DataFrame:
    """Build a frequency table for each requested measure, with monetary values in cents.

    Measures at the same grain share an aggregation.
    """

    def count_by_key(table_name: str, key_col: str, measure: str) -> DataFrame:
        return tables[table_name].groupBy(key_col).agg(count("*").alias(measure))

    aggregates = [
        totals.by_basket.toDF(
            "basket_id", "basket_value", "basket_quantity", "basket_products"
        ),
        totals.by_household.selectExpr(
            "baskets AS household_baskets", "cents AS household_spend"
        ),
        compute_coupon_usage(
            tables["coupons"], tables["coupon_redemptions"]
        ).selectExpr(
            "products_covered AS coupon_products",
            "nullif(redemptions, 0) AS coupon_redemptions",
        ),
        count_by_key("campaigns", "household_id", "household_campaigns"),
        count_by_key("coupon_redemptions", "household_id", "household_redemptions"),
        count_by_key("promotions", "product_id", "product_placements"),
    ]
    requested_measures = set(measures)
    if "campaign_duration" in requested_measures:
        aggregates.append(
            tables["campaign_descriptions"].selectExpr(
                "datediff(end_date, start_date) AS campaign_duration"
            )
        )
    unpivoted_tables = [
        unpivot_values(df, [], columns, "measure")
        for df in aggregates
        if (
            columns := [column for column in df.columns if column in requested_measures]
        )
    ]
    frequencies = build_frequency_table(union_by_name(*unpivoted_tables), ["measure"])
    if "line_value" not in requested_measures:
        return frequencies
    line_value_frequencies = totals.by_product_and_value.groupBy("value").agg(
        F.sum("lines").alias("n")
    )
    return union_by_name(
        frequencies, line_value_frequencies.withColumn("measure", lit("line_value"))
    )


def activity_distributions(frequencies: DataFrame) -> DataFrame:
    """Compute summary statistics for the ``DESCRIBED_MEASURES`` from the output of ``compute_activity_frequencies``."""
    quantiles = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}
    count_conditions = {
        "exactly_1": "value = unit",
        "at_least_5": "value >= 5 * unit",
        "at_least_10": "value >= 10 * unit",
    }
    stats = describe(
        frequencies.filter(col("measure").isin(*DESCRIBED_MEASURES)).withColumn(
            "unit", _unit_divisor()
        ),
        ["measure"],
        quantiles,
        **{
            name: count_units_where(condition)
            for name, condition in count_conditions.items()
        },
    )
    stat_exprs = [
        f"{stat} / unit AS {stat}"
        for stat in ("mean", "std", "minimum", *quantiles, "maximum")
    ]
    return fill_on_spine(
        create_level_table(frequencies.sparkSession, "measure", DESCRIBED_MEASURES),
        stats.withColumn("unit", _unit_divisor()).selectExpr(
            "measure", "units", *stat_exprs, *count_conditions
        ),
        ["measure"],
        ["units", *count_conditions],
    )


def compute_activity_histograms(frequencies: DataFrame) -> DataFrame:
    """Compute a histogram for each measure in ``HISTOGRAM_BINS``.

    ``frequencies`` is the materialized output of ``compute_activity_frequencies``.
    """
    frequencies = frequencies.filter(col("measure").isin(*HISTOGRAM_BINS))
    bins = fixed_bins(frequencies, ["measure"], lookup("measure", HISTOGRAM_BINS))
    return histogram(frequencies, ["measure"], bins, unit=_unit_divisor())


def _unit_divisor() -> Column:
    return when(col("measure").isin(*_MEASURES_IN_CENTS), 100).otherwise(1)


def headline(tables: Tables, totals: LineTotals, frequencies: DataFrame) -> DataFrame:
    """Return a single row of summary metrics covering all eight tables.

    ``frequencies`` is the materialized output of ``compute_activity_frequencies`` for all measures.
    """

    def count_units(measure: str, alias: str) -> Column:
        return count_units_where(f"measure = '{measure}'").alias(alias)

    line_value_stats = describe(
        frequencies.filter("measure = 'line_value'"), [], {"median": 0.5}
    )
    return combine_summaries(
        frequencies.select(
            count_units("line_value", "lines"),
            count_units("household_spend", "households"),
        ),
        totals.by_product_and_value.selectExpr(
            "count(DISTINCT product_id) AS products_sold"
        ),
        totals.by_store_day.selectExpr("count(DISTINCT store_id) AS stores"),
        frequencies.select(count_units("basket_value", "baskets")),
        totals.by_store_day.selectExpr(
            "min(sale_date) AS first_date",
            "max(sale_date) AS last_date",
            "datediff(last_date, first_date) + 1 AS days",
            "min(week) AS first_week",
            "max(week) AS last_week",
            "sum(cents) / 100 AS total_sales",
            "total_sales / sum(lines) AS mean_sales",
        ),
        line_value_stats.selectExpr(
            "median / 100 AS median_sales", "maximum / 100 AS max_sales"
        ),
        totals.by_store_day.select(
            cents_to_dollars(F.sum("retail_cents")).alias("retail_discounts"),
            cents_to_dollars(F.sum("coupon_cents")).alias("coupon_discounts"),
        ),
        tables["demographics"].selectExpr(
            "count(*) AS profiles",
            f"count({', '.join(DEMOGRAPHIC_ANSWERS)}) AS complete_profiles",
        ),
        tables["products"].selectExpr(
            "count(*) AS catalog_products",
            "count(DISTINCT manufacturer_id) AS manufacturers",
            "count(DISTINCT department) AS departments",
            "count(DISTINCT product_category) AS categories",
            "try_divide(100D * count(package_size), count(*)) AS package_size_pct",
        ),
        tables["campaigns"].selectExpr(
            "count(*) AS exposures", "count(DISTINCT campaign_id) AS sent_campaigns"
        ),
        tables["campaign_descriptions"].selectExpr("count(*) AS described_campaigns"),
        combine_summaries(
            tables["coupons"].selectExpr(
                "count(*) AS coupon_rows",
                "count(DISTINCT coupon_upc) AS coupons",
                "count(DISTINCT product_id) AS coupon_products",
                "count(DISTINCT campaign_id) AS coupon_campaigns",
            ),
            tables["coupon_redemptions"].selectExpr(
                "count(*) AS redemptions",
                "count(DISTINCT coupon_upc) AS redeemed_coupons",
            ),
        ).withColumn("redeemed_coupon_pct", percent("redeemed_coupons", "coupons")),
        tables["promotions"].selectExpr(
            "count(*) AS placements",
            "count(DISTINCT product_id) AS promoted_products",
            "count(DISTINCT store_id) AS promotion_stores",
            "count(DISTINCT week) AS promotion_weeks",
            "min(week) AS first_promotion_week",
            "max(week) AS last_promotion_week",
        ),
    )


def sales_series(totals: LineTotals, redemptions: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by day, retail week and month of year, with redemptions on the monthly rows."""
    period_expr = """stack(3,
        'day', string(sale_date),
        'week', format_string('%02d', week),
        'month', format_string('%02d', month(sale_date))
    ) AS (grain, period)"""
    period_sales = totals.by_store_day.selectExpr(period_expr, "lines", "cents")
    monthly_redemptions = (
        redemptions.filter("redemption_date IS NOT NULL")
        .groupBy(month("redemption_date").alias("month"))
        .count()
        .selectExpr(
            "'month' AS grain",
            "format_string('%02d', month) AS period",
            "count AS redemptions",
        )
    )
    return (
        union_by_name(period_sales, monthly_redemptions)
        .fillna(0)
        .groupBy("grain", "period")
        .agg(
            F.sum("lines").alias("lines"),
            cents_to_dollars(F.sum("cents")).alias("sales"),
            expr("IF(grain = 'month', sum(redemptions), NULL) AS redemptions"),
        )
        .withColumn("redemption_pct", percent("redemptions", row_count(redemptions)))
    )
