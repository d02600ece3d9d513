"""Product catalog profiling and sales analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    to_date,
    trunc,
)

from tillworks.analytics.lines import (
    filter_merchandise,
    sum_sales_cents,
    with_product_attributes,
)
from tillworks.functions.dates import month_index
from tillworks.functions.labels import NATIONAL_BRAND, PRIVATE_LABEL, UNKNOWN, shortened
from tillworks.functions.numbers import (
    cents_to_dollars,
    exact_product,
    percent,
    zero_if_negligible,
)
from tillworks.operators.ordering import rank_within_groups, top_k, top_k_per_group
from tillworks.operators.tabulation import (
    level_counts,
    aggregate_over_non_null_group,
    row_count,
    percent_of_group,
    union_with_label,
)


def impute_hierarchy(products: DataFrame) -> DataFrame:
    """Fill a missing category or type with the department, or with 'Unknown' if that is missing too."""
    levels = ("product_category", "product_type")
    return products.withColumns(
        {level: coalesce(level, "department", lit(UNKNOWN)) for level in levels}
    )


def catalog_mix(products: DataFrame, rare_threshold: int = 100) -> DataFrame:
    """Count products per department, brand and category, with their percentage of the catalog, and flag rare levels."""
    return (
        level_counts(products, ["department", "brand", "product_category"], "products")
        .withColumn("rare", col("products") < rare_threshold)
        .select(
            "attribute",
            "level",
            "products",
            percent("products", row_count(products)).alias("pct"),
            "level_rank",
            "rare",
            F.expr(
                "avg(IF(rare, 100, 0)) OVER (PARTITION BY attribute) AS rare_levels_pct"
            ),
        )
    )


def summarise_missing_values(products: DataFrame) -> DataFrame:
    """Summarise missing package sizes, categories and types, per department and for the whole catalog."""
    agg_exprs = [
        F.expr(expr)
        for expr in (
            "count(*) AS products",
            "avg(IF(package_size IS NULL, 1, 0)) AS package_size_missing_rate",
            "avg(IF(product_category IS NULL, 1, 0)) AS category_missing_rate",
            "count_if(product_category IS NULL AND product_type IS NULL) AS both_missing",
            "count_if(product_category IS NULL AND product_type IS NOT NULL) AS only_category_missing",
            "count_if(product_category IS NOT NULL AND product_type IS NULL) AS only_type_missing",
            "count_if(product_category IS NOT NULL AND product_type IS NOT NULL) AS neither_missing",
        )
    ]
    summaries_by_scope = {
        "department": products.filter("department IS NOT NULL")
        .groupBy("department")
        .agg(*agg_exprs),
        "all": products.agg(lit("ALL").alias("department"), *agg_exprs),
    }
    return union_with_label("scope", summaries_by_scope)


def get_best_sellers(lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products by sales, with ``sales_rank``, ``cents``, ``total_sales`` and ``lines``."""
    sales = lines.groupBy("product_id").agg(
        sum_sales_cents(), count("*").alias("lines")
    )
    return top_k(sales, k, [desc("cents"), "product_id"], "sales_rank").withColumn(
        "total_sales", cents_to_dollars("cents")
    )


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best sellers with their attributes and department totals computed over those products only."""
    attributes = ["department", "brand", "product_category", "product_type"]
    return with_product_attributes(
        get_best_sellers(lines, k), products, *attributes
    ).select(
        "product_id",
        "sales_rank",
        "total_sales",
        "lines",
        F.expr("total_sales / lines AS avg_line_value"),
        *attributes,
        shortened("product_type").alias("type_label"),
        cents_to_dollars(
            aggregate_over_non_null_group("department", "sum(cents)")
        ).alias("department_sales"),
        aggregate_over_non_null_group("department", "count(*)").alias(
            "department_products"
        ),
        aggregate_over_non_null_group("department", "sum(lines)").alias(
            "department_lines"
        ),
    )


def top_product_departments(best_sellers: DataFrame) -> DataFrame:
    """Return one row of totals per department from the output of ``top_products``."""
    total_exprs = [
        f"department_{metric} AS {metric}" for metric in ("sales", "products", "lines")
    ]
    return (
        best_sellers.filter("department IS NOT NULL")
        .selectExpr("department", *total_exprs)
        .distinct()
    )


def get_monthly_best_sellers(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each calendar month's ``k`` best sellers, with their previous month's rank if it was also in the top ``k``."""
    month = trunc(to_date("transaction_timestamp"), "month").alias("month")
    sales = (
        lines.groupBy(month, "product_id")
        .agg(sum_sales_cents())
        .withColumn("sales", cents_to_dollars("cents"))
        .drop("cents")
    )
    previous_month_window = (
        Window.partitionBy("product_id")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    best_sellers = top_k_per_group(
        sales, k, ["month"], [desc("sales"), "product_id"], "sales_rank"
    )
    return best_sellers.withColumn(
        "previous_rank", F.max("sales_rank").over(previous_month_window)
    )


def product_type_sales(lines: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` product types by sales, with distinct counts of products sold and purchasing households.

    Types are ranked from per-product totals first, so the distinct household count only runs on those ``k`` types.
    """
    hierarchy = ["product_type", "product_category", "department"]
    classified_products = products.select("product_id", *hierarchy).dropna()
    type_sales = (
        lines.groupBy("product_id")
        .agg(sum_sales_cents())
        .join(classified_products, "product_id")
        .groupBy(*hierarchy)
        .agg(
            cents_to_dollars(F.sum("cents")).alias("total_sales"),
            count("*").alias("unique_products"),
        )
    )
    top_types = top_k(type_sales, k, [desc("total_sales"), *hierarchy], "sales_rank")
    return (
        lines.join(classified_products, "product_id")
        .join(broadcast(top_types), hierarchy)
        .groupBy(*hierarchy, "sales_rank", "total_sales", "unique_products")
        .agg(count_distinct("household_id").alias("unique_households"))
    )


def compute_department_brand_spend(
    lines: DataFrame, products: DataFrame, max_departments: int = 15
) -> DataFrame:
    """Compute sales and sales share for the top departments and for every brand."""
    return (
        lines.groupBy("product_id")
        .agg(sum_sales_cents())
        .join(products, "product_id")
        .unpivot("cents", ["department", "brand"], "attribute", "level")
        .filter("level IS NOT NULL")
        .groupBy("attribute", "level")
        .agg(F.sum("cents").alias("cents"))
        .select(
            "attribute",
            "level",
            cents_to_dollars("cents").alias("sales"),
            rank_within_groups(["attribute"], desc("cents"), "level").alias(
                "sales_rank"
            ),
            percent_of_group("cents", "attribute").alias("share_pct"),
        )
        .filter(f"attribute = 'brand' OR sales_rank <= {max_departments:d}")
    )


def compute_brand_switching(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute per-category switching rates between national brands and private label across consecutive purchases.

    A purchase groups a household's lines by day and merchandise category. It counts as private label if most of its
    branded lines are private label.
    """
    purchase_window = Window.partitionBy("household_id", "product_category").orderBy(
        "day"
    )
    return (
        filter_merchandise(lines, products, "brand")
        .filter(
            col("brand").isin(NATIONAL_BRAND, PRIVATE_LABEL)
            & isnotnull("product_category")
        )
        .groupBy(
            "household_id",
            "product_category",
            to_date("transaction_timestamp").alias("day"),
        )
        .agg(
            (2 * count_if(col("brand") == PRIVATE_LABEL) > count("*")).alias(
                "is_private"
            )
        )
        .withColumn("was_private", lag("is_private").over(purchase_window))
        .filter("was_private IS NOT NULL")
        .groupBy("product_category")
        .agg(
            F.expr("count_if(NOT was_private) AS after_national"),
            F.expr("count_if(NOT was_private AND is_private) AS to_private"),
            F.expr("count_if(was_private) AS after_private"),
            F.expr("count_if(was_private AND NOT is_private) AS to_national"),
        )
        .withColumn("to_private_pct", percent("to_private", "after_national"))
        .withColumn("to_national_pct", percent("to_national", "after_private"))
    )


def estimate_price_elasticity(
    lines: DataFrame, min_weeks: int = 10, min_spread_pct: int = 1
) -> DataFrame:
    """Estimate each product's price elasticity as the least-squares slope of ln(weekly volume) on ln(weekly price).

    Only lines with positive quantity and sales value are used. A product needs at least ``min_weeks`` weeks of such
    sales, and a maximum weekly price more than ``min_spread_pct`` percent above its minimum.
    """
    scaled_max_price = exact_product("dearest.cents", col("cheapest.volume") * 100)
    scaled_price_threshold = exact_product(
        "cheapest.cents", col("dearest.volume") * (100 + min_spread_pct)
    )
    return (
        lines.filter("quantity > 0 AND sales_value > 0")
        .groupBy("product_id", "week")
        .agg(sum_sales_cents(), F.sum("quantity").alias("volume"))
        .withColumn("price", F.expr("cents / volume / 100"))
        .groupBy("product_id")
        .agg(
            count("*").alias("weeks"),
            avg("price").alias("mean_price"),
            F.expr("regr_slope(ln(volume), ln(price)) AS slope"),
            F.expr("min(struct(price, cents, volume)) AS cheapest"),
            F.expr("max(struct(price, cents, volume)) AS dearest"),
        )
        .filter(
            (col("weeks") >= min_weeks) & (scaled_max_price > scaled_price_threshold)
        )
        .select(
            "product_id",
            "weeks",
            "mean_price",
            zero_if_negligible("slope", 1e-9).alias("elasticity"),
        )
    )
