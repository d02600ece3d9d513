"""Data quality checks to run on the source tables before analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillworks.analytics.coupons import get_coupon_offers
from tillworks.functions.numbers import percent
from tillworks.operators.joins import join_fanout, count_rows_by_key
from tillworks.operators.profiling import (
    column_profile,
    distinct_values,
    profile_nulls_and_duplicates,
)
from tillworks.operators.tabulation import union_with_label
from tillworks.sources.schemas import DEMOGRAPHIC_ANSWERS, MONEY_COLUMNS

Tables = Mapping[str, DataFrame]

KEY_COLUMNS = {
    "households": "household_id",
    "products": "product_id",
    "campaigns": "campaign_id",
    "stores": "store_id",
}

# Categorical columns with few enough distinct values to review manually.
CODED_COLUMNS = {
    "transaction_lines": ("week",),
    "promotions": ("week",),
    "demographics": DEMOGRAPHIC_ANSWERS,
}

# Columns of the two largest tables whose combined cardinality is low.
LOW_CARDINALITY_COLUMNS = (
    "week",
    "quantity",
    "coupon_disc",
    "coupon_match_disc",
    "display_location",
    "mailer_location",
)

# Repartition keys. Rows from the same basket or store-week share values, so co-locating them improves shuffle compression.
SPREAD_COLUMNS = ("basket_id", "store_id", "week")

COMMON_JOINS = {
    "redemptions_coupons": ("coupon_redemptions", "coupons", ["coupon_upc"]),
    "lines_products": ("transaction_lines", "products", ["product_id"]),
    "lines_demographics": ("transaction_lines", "demographics", ["household_id"]),
    "lines_promotions": (
        "transaction_lines",
        "promotions",
        ["product_id", "store_id", "week"],
    ),
    "promotions_products": ("promotions", "products", ["product_id"]),
    "campaigns_descriptions": ("campaigns", "campaign_descriptions", ["campaign_id"]),
}


def summarise_tables(tables: Tables) -> DataFrame:
    """Return each table's row count, column count, size class and distinct key counts (null if the key column is absent)."""

    def summarise_table(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            "IF(count(*) > 1000000, 'Large', IF(count(*) > 10000, 'Medium', 'Small')) AS size_class",
            *(
                (
                    f"count(DISTINCT {key}) AS {alias}"
                    if key in df.columns
                    else f"CAST(NULL AS bigint) AS {alias}"
                )
                for alias, key in KEY_COLUMNS.items()
            ),
        )

    return union_with_label(
        "table_name", {name: summarise_table(df) for name, df in tables.items()}
    )


def profile_tables(tables: Tables) -> DataFrame:
    """Profile every column of every table, including zero counts for the monetary columns."""
    profiles = {
        name: column_profile(df, MONEY_COLUMNS, LOW_CARDINALITY_COLUMNS, SPREAD_COLUMNS)
        for name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def count_nulls_and_duplicates(tables: Tables) -> DataFrame:
    """Count nulls per column and duplicate rows per table. This is a cheaper subset of ``profile_tables``."""
    profiles = {
        name: profile_nulls_and_duplicates(df, spread_by=SPREAD_COLUMNS)
        for name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def coded_values(tables: Tables) -> DataFrame:
    """Return the distinct values, including null, of the week and demographic columns."""
    values = {
        name: distinct_values(tables[name], columns)
        for name, columns in CODED_COLUMNS.items()
    }
    return union_with_label("table_name", values)


def audit_join_fanout(tables: Tables) -> DataFrame:
    """Report fan-out and unmatched left-side rows for each join in ``COMMON_JOINS``."""
    audits = {
        name: join_fanout(tables[left], tables[right], keys)
        for name, (left, right, keys) in COMMON_JOINS.items()
    }
    return union_with_label("join_name", audits)


def demographic_coverage(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return counts of households with transactions, demographics or both, and the percentage of shoppers with demographics."""
    return (
        count_rows_by_key({"lines": lines, "profiles": demographics}, ["household_id"])
        .selectExpr(
            "count_if(lines > 0) AS shoppers",
            "count_if(profiles > 0) AS profiled",
            "count_if(lines > 0 AND profiles > 0) AS profiled_shoppers",
        )
        .withColumn("coverage_pct", percent("profiled_shoppers", "shoppers"))
    )


def compute_household_coverage(tables: Tables) -> DataFrame:
    """Count rows per table for every household found in any table. ``offers`` counts exposures to campaigns with coupons."""
    sources = {
        "lines": tables["transaction_lines"],
        "profiles": tables["demographics"],
        "exposures": tables["campaigns"],
        "offers": get_coupon_offers(tables["campaigns"], tables["coupons"]),
        "redemptions": tables["coupon_redemptions"],
    }
    return count_rows_by_key(sources, ["household_id"])


def household_overlap(coverage: DataFrame) -> DataFrame:
    """Return a single-row summary of household overlap across the sources in ``compute_household_coverage``.

    ``penetration_pct`` and ``redeemer_pct`` can exceed 100 because their denominator only includes households with a
    demographic profile.
    """
    return coverage.selectExpr(
        "count_if(lines > 0) AS shoppers",
        "count_if(profiles > 0) AS profiled",
        "count_if(exposures > 0) AS targeted",
        "count_if(redemptions > 0) AS redeemers",
        "count_if(offers > 0) AS recipients",
        "count_if(lines > 0 AND profiles > 0) AS profiled_shoppers",
        "count_if(lines > 0 AND exposures > 0) AS targeted_shoppers",
        "count_if(offers > 0 AND redemptions > 0) AS redeeming_recipients",
        "count_if(exposures > 0 AND lines = 0) AS targeted_only",
        "count_if(lines > 0 AND exposures = 0) AS shopping_only",
    ).withColumns(
        {
            "coverage_pct": percent("profiled_shoppers", "shoppers"),
            "targeted_shopping_pct": percent("targeted_shoppers", "targeted"),
            "conversion_pct": percent("redeeming_recipients", "recipients"),
            "penetration_pct": percent("targeted", "profiled"),
            "redeemer_pct": percent("redeemers", "profiled"),
        }
    )
