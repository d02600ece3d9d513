"""Market basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import baskets, personalisation
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.sinks import OutputSink


def _read_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_tables(spark, input_dir, "transaction_lines", "products")


def _grocery_pairs(items: DataFrame, support: DataFrame) -> DataFrame:
    return baskets.department_pairs(items, support).withColumnRenamed(
        "affinity_pct", "grocery_affinity_pct"
    )


def basket_analysis_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    category_support: float = baskets.RULE_SUPPORT["category"],
    department_support: float = baskets.RULE_SUPPORT["department"],
    min_baskets: int = baskets.MIN_BASKETS,
) -> DataFrame:
    """Compute category and department association rules with support, confidence and lift.

    Writes the rules, basket breadth, item support, frequent products, and product and department pairs.
    """
    (lines, products), sink = _read_inputs(spark, input_dir), OutputSink(
        spark, output_dir
    )
    min_support = {"category": category_support, "department": department_support}

    def write_hierarchy_outputs() -> DataFrame:
        items = materialize(baskets.basket_items(lines, products))
        support = materialize(baskets.item_support(items))
        return sink.write_all(
            association_rules=lambda: baskets.association_rules(
                items, support, min_support
            ),
            basket_breadth=lambda: baskets.basket_breadth(items),
            item_support=lambda: support.drop("all_baskets"),
            department_pairs=lambda: _grocery_pairs(items, support),
        )["association_rules"]

    def write_product_outputs() -> DataFrame:
        frequent_df = sink.write(
            "frequent_products", baskets.frequent_products(lines, products, min_baskets)
        )
        return sink.write(
            "top_product_pairs", baskets.top_product_pairs(lines, frequent_df)
        )

    return in_parallel(spark, write_hierarchy_outputs, write_product_outputs)[0]


def basket_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the value, quantity and distinct product count of each basket."""
    totals = baskets.aggregate_baskets(
        read_table(spark, input_dir, "transaction_lines")
    )
    return totals.selectExpr(
        "basket_id", "cents / 100 AS value", "quantity", "products"
    )


def basket_breadth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the distribution of distinct category and department counts per basket."""
    return baskets.basket_breadth(baskets.basket_items(*_read_inputs(spark, input_dir)))


def item_support(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank categories and departments by the share of multi-item baskets that contain them."""
    return baskets.item_support(
        baskets.basket_items(*_read_inputs(spark, input_dir))
    ).drop("all_baskets")


def frequent_products(
    spark: SparkSession, input_dir: str, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Rank merchandise products that appear in at least ``min_baskets`` baskets (default 100)."""
    return baskets.frequent_products(*_read_inputs(spark, input_dir), min_baskets)


def top_product_pairs(
    spark: SparkSession,
    input_dir: str,
    min_baskets: int = baskets.MIN_BASKETS,
    min_count: int = baskets.MIN_PAIR_COUNT,
) -> DataFrame:
    """Find co-purchased pairs among the 50 most frequent products, as bundle candidates."""
    lines, products = _read_inputs(spark, input_dir)
    return baskets.top_product_pairs(
        lines,
        baskets.get_frequent_products(lines, products, min_baskets),
        min_count=min_count,
    )


def department_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute basket co-occurrence counts and grocery affinity for the eight most frequent departments."""
    items = materialize(
        baskets.basket_items(*_read_inputs(spark, input_dir), ["department"])
    )
    return _grocery_pairs(items, materialize(baskets.item_support(items)))


def product_association_rules(
    spark: SparkSession,
    input_dir: str,
    min_baskets: int = baskets.MIN_BASKETS,
    min_count: int = baskets.MIN_PAIR_COUNT,
) -> DataFrame:
    """Mine pairwise association rules for all frequent products, with lift and a chi-square test of independence."""
    return baskets.mine_product_rules(
        *_read_inputs(spark, input_dir), min_baskets, min_count
    )


def frequent_category_itemsets(
    spark: SparkSession, input_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Mine category itemsets of any size found in at least ``min_support`` of multi-category baskets (default 1%)."""
    return baskets.mine_category_itemsets(*_read_inputs(spark, input_dir), min_support)


def category_sequences(
    spark: SparkSession, input_dir: str, min_support: float = 0.5
) -> DataFrame:
    """Mine two- and three-category purchase sequences shared by at least ``min_support`` of households (default 50%)."""
    return baskets.category_sequences(*_read_inputs(spark, input_dir), min_support)


def category_time_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each category's support by month, weekday and time of day with its overall support."""
    return baskets.compute_category_time_patterns(*_read_inputs(spark, input_dir))


def product_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_confidence: float = 0.05,
    length: int = 10,
) -> DataFrame:
    """Write product recommendations per household from association rules, excluding products already purchased."""
    lines, products = _read_inputs(spark, input_dir)
    rules = baskets.mine_product_rules(lines, products)
    recommendations = personalisation.recommend_products(
        lines, rules, min_confidence, length
    )
    return OutputSink(spark, output_dir).write("recommendations", recommendations)
