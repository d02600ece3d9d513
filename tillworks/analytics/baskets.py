"""Market basket analysis: co-purchases and sequential patterns. Only merchandise counts as an item."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    hour,
    size,
    when,
)

from tillworks.analytics.lines import filter_merchandise
from tillworks.functions.dates import (
    day_name,
    day_of_week,
    month_abbreviation,
    time_of_day,
)
from tillworks.functions.numbers import cents, exact_product, percent
from tillworks.operators.grouping import aggregate_in_chunks, sum_and_count_distinct
from tillworks.operators.itemsets import co_occurrences, frequent_itemsets, pair_counts
from tillworks.operators.ordering import global_rank, rank_within_groups
from tillworks.operators.sequences import frequent_sequences
from tillworks.operators.tabulation import row_count, percent_of_group, union_with_label
from tillworks.runtime import in_parallel, materialize

# Product hierarchy levels used for basket analysis, mapped to their catalog columns.
ITEM_LEVELS = {"category": "product_category", "department": "department"}

# Minimum item support for association rules, as a fraction of multi-item baskets.
RULE_SUPPORT = {"category": 0.05, "department": 0.10}

# Minimum basket counts for a product to be paired and for a pair to be reported.
MIN_BASKETS, MIN_PAIR_COUNT = 100, 10

ANCHOR_DEPARTMENT = "GROCERY"

_PAIR_MEASURES = (
    "baskets",
    "baskets / all_baskets AS support",
    "baskets / baskets_1 AS confidence_1_to_2",
    "baskets / baskets_2 AS confidence_2_to_1",
)
_LIFT = "double(baskets) * all_baskets / (double(baskets_1) * baskets_2) AS lift"


def aggregate_baskets(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``cents`` and ``quantity`` and count distinct ``products`` over all lines, by basket and ``group_cols``."""
    sums = {"cents": cents("sales_value"), "quantity": "quantity"}
    return sum_and_count_distinct(
        lines, ["basket_id", *group_cols], sums, "product_id", "products"
    )


def basket_items(
    lines: DataFrame, products: DataFrame, levels: Sequence[str] = tuple(ITEM_LEVELS)
) -> DataFrame:
    """Collect distinct ``items`` per ``basket_id`` and ``item_level``. Array size is bounded by the hierarchy."""
    return (
        filter_merchandise(lines, products, *(ITEM_LEVELS[level] for level in levels))
        .groupBy("basket_id")
        .agg(*(collect_set(ITEM_LEVELS[level]).alias(level) for level in levels))
        .unpivot("basket_id", list(levels), "item_level", "items")
    )


def filter_multi_item_baskets(baskets: DataFrame, level: str) -> DataFrame:
    """Return baskets with at least two items at the given hierarchy level."""
    return baskets.filter((col("item_level") == level) & (size("items") >= 2))


def basket_breadth(baskets: DataFrame) -> DataFrame:
    """Compute the distribution of distinct items per basket at each level.

    Baskets with no known items are included at the category level but excluded at the department level.
    """
    level_window = Window.partitionBy("item_level")
    total_baskets = F.sum("baskets").over(level_window)
    return (
        baskets.groupBy("item_level", size("items").alias("breadth"))
        .agg(count("*").alias("baskets"))
        .filter("item_level = 'category' OR breadth > 0")
        .select(
            "*",
            percent_of_group("baskets", "item_level").alias("pct"),
            percent(
                F.sum("baskets").over(level_window.orderBy(desc("breadth"))),
                total_baskets,
            ).alias("pct_at_least"),
            (F.sum(expr("breadth * baskets")).over(level_window) / total_baskets).alias(
                "mean_breadth"
            ),
        )
    )


def item_support(baskets: DataFrame) -> DataFrame:
    """Compute each item's basket count, support percentage and rank among the multi-item baskets at its level."""
    # Append a null sentinel to every basket to get the total basket count in the same pass.
    return (
        baskets.filter("size(items) >= 2")
        .selectExpr("item_level", "explode(concat(items, array(NULL))) AS item")
        .groupBy("item_level", "item")
        .agg(count("*").alias("baskets"))
        .withColumn("all_baskets", expr("max(baskets) OVER (PARTITION BY item_level)"))
        .filter("item IS NOT NULL")
        .withColumn("support_pct", percent("baskets", "all_baskets"))
        .withColumn(
            "support_rank", rank_within_groups(["item_level"], desc("baskets"), "item")
        )
    )


def association_rules(
    baskets: DataFrame,
    support: DataFrame,
    min_support: Mapping[str, float] = RULE_SUPPORT,
) -> DataFrame:
    """Compute support, confidence and lift for each ordered pair of co-occurring frequent items.

    ``baskets`` and ``support`` (from ``item_support``) should be materialized. ``min_support`` prunes individual
    items, never pairs.
    """

    def count_pairs_at_level(level: str) -> DataFrame:
        threshold = Fraction(str(min_support[level]))
        level_support = support.filter(col("item_level") == level)
        frequent_items = level_support.filter(
            f"baskets * {threshold.denominator} >= all_baskets * {threshold.numerator}"
        )
        pairs = co_occurrences(
            filter_multi_item_baskets(baskets, level), frequent_items
        )
        return pairs.withColumn(
            "all_baskets", level_support.agg(F.max("all_baskets")).scalar()
        )

    level_pairs = in_parallel(
        baskets.sparkSession,
        *(partial(count_pairs_at_level, level) for level in min_support),
    )
    both_directions = "stack(2, item_1, item_2, baskets_1, item_2, item_1, baskets_2) AS (antecedent, consequent, own)"
    return (
        union_with_label("item_level", dict(zip(min_support, level_pairs)))
        .selectExpr("*", both_directions)
        .selectExpr(
            "item_level",
            "antecedent",
            "consequent",
            "baskets",
            "baskets / all_baskets AS support",
            "baskets / own AS confidence",
            _LIFT,
        )
        .withColumn(
            "support_rank",
            rank_within_groups(
                ["item_level"], desc("baskets"), "antecedent", "consequent"
            ),
        )
        .withColumn(
            "lift_rank",
            rank_within_groups(
                ["item_level"], desc("lift"), "antecedent", "consequent"
            ),
        )
    )


def department_pairs(
    baskets: DataFrame,
    support: DataFrame,
    top_n: int = 8,
    anchor: str = ANCHOR_DEPARTMENT,
) -> DataFrame:
    """Count co-occurrences among the ``top_n`` departments.

    ``affinity_pct`` is the percentage of ``anchor`` baskets containing the pair, or null for pairs without the anchor.
    """
    departments = support.filter("item_level = 'department'")
    pairs = co_occurrences(
        filter_multi_item_baskets(baskets, "department"),
        departments.filter(col("support_rank") <= top_n),
    )
    anchor_baskets = coalesce(
        *(when(col(f"item_{n}") == anchor, col(f"baskets_{n}")) for n in (1, 2))
    )
    return pairs.select(
        col("item_1").alias("department_1"),
        col("item_2").alias("department_2"),
        "baskets",
        percent("baskets", departments.agg(F.max("all_baskets")).scalar()).alias("pct"),
        rank_within_groups([], desc("baskets"), "item_1", "item_2").alias("pair_rank"),
        percent("baskets", anchor_baskets).alias("affinity_pct"),
    )


def get_frequent_products(
    lines: DataFrame, products: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return merchandise products in at least ``min_baskets`` distinct baskets, with their counts and attributes."""
    counts = lines.groupBy("product_id").agg(
        count_distinct("basket_id").alias("baskets")
    )
    return filter_merchandise(
        counts.filter(col("baskets") >= min_baskets), products, "department", "brand"
    )


def frequent_products(
    lines: DataFrame, products: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Rank the output of ``get_frequent_products`` by descending basket count."""
    ranked = global_rank(
        get_frequent_products(lines, products, min_baskets),
        [],
        [desc("baskets"), "product_id"],
    )
    return ranked.selectExpr(
        "product_id",
        "baskets",
        "int(rank) AS basket_rank",
        "product_category",
        "department",
        "brand",
    )


def top_product_pairs(
    lines: DataFrame,
    product_counts: DataFrame,
    top_n: int = 50,
    min_count: int = MIN_PAIR_COUNT,
) -> DataFrame:
    """Compute pair metrics for the ``top_n`` products from ``get_frequent_products``.

    Support is relative to the baskets that contain at least one of those products.
    """
    top_products = materialize(
        product_counts.orderBy(desc("baskets"), "product_id").limit(top_n)
    )
    baskets = materialize(
        lines.join(broadcast(top_products), "product_id", "left_semi")
        .groupBy("basket_id")
        .agg(collect_set("product_id").alias("items"))
    )
    pairs = co_occurrences(
        baskets, top_products.withColumnRenamed("product_id", "item"), min_count
    )
    for side in (1, 2):
        categories = top_products.selectExpr(
            f"product_id AS item_{side}", f"product_category AS category_{side}"
        )
        pairs = pairs.join(broadcast(categories), f"item_{side}")
    return pairs.withColumn("all_baskets", row_count(baskets)).selectExpr(
        "item_1 AS product_1",
        "item_2 AS product_2",
        "category_1",
        "category_2",
        *_PAIR_MEASURES,
    )


def mine_product_rules(
    lines: DataFrame,
    products: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_count: int = MIN_PAIR_COUNT,
) -> DataFrame:
    """Mine pairs among all frequent products, with lift and the chi-square statistic of their 2x2 contingency table."""
    basket_products = aggregate_in_chunks(
        lines.select("basket_id", "product_id"),
        ["basket_id"],
        lambda chunk: chunk.distinct(),
    )
    items = materialize(
        filter_merchandise(basket_products, products).selectExpr(
            "basket_id", "product_id AS item"
        )
    )
    frequent_items = (
        items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    determinant = exact_product("baskets", "all_baskets") - exact_product(
        "baskets_1", "baskets_2"
    )
    marginal_product = "double(baskets_1) * baskets_2 * (all_baskets - baskets_1) * (all_baskets - baskets_2)"
    return (
        pair_counts(items, frequent_items, min_count)
        .withColumn("all_baskets", items.agg(count_distinct("basket_id")).scalar())
        .withColumn("excess", determinant.cast("double"))
        .selectExpr(
            "item_1 AS product_1",
            "item_2 AS product_2",
            *_PAIR_MEASURES,
            _LIFT,
            f"try_divide(all_baskets * excess * excess, {marginal_product}) AS chi_square",
        )
    )


def mine_category_itemsets(
    lines: DataFrame, products: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Mine category itemsets that meet ``min_support`` among multi-category baskets."""
    baskets = filter_multi_item_baskets(
        basket_items(lines, products, ["category"]), "category"
    )
    return frequent_itemsets(baskets, min_support).selectExpr(
        "items AS categories", "size(items) AS set_size", "baskets", "support"
    )


def category_sequences(
    lines: DataFrame, products: DataFrame, min_support: float = 0.5, max_length: int = 3
) -> DataFrame:
    """Mine frequent sequences of two or more categories purchased on strictly increasing dates.

    ``min_support`` is the minimum fraction of households whose purchases contain the sequence.
    """
    events = (
        filter_merchandise(lines, products)
        .filter("product_category IS NOT NULL")
        .selectExpr(
            "household_id AS owner",
            "product_category AS item",
            "unix_date(to_date(transaction_timestamp)) AS day",
        )
    )
    return (
        frequent_sequences(events, min_support, max_length)
        .filter("size(items) >= 2")
        .selectExpr(
            "items AS categories",
            "size(items) AS sequence_length",
            "owners AS households",
            "support",
        )
    )


def compute_category_time_patterns(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's support by month, weekday and time of day, indexed against its overall support.

    A basket's timestamp is that of its earliest categorised merchandise line. ``peak`` flags a category's
    highest-support slots in each dimension.
    """
    time_slots = {
        "month": month_abbreviation("time"),
        "weekday": day_name(day_of_week("time")),
        "time_of_day": time_of_day(hour("time")),
    }
    slot_window = Window.partitionBy("dimension", "slot")
    category_window = Window.partitionBy("dimension", "product_category")
    total_baskets = expr(
        "sum(IF(product_category IS NULL, baskets, 0)) OVER (PARTITION BY dimension)"
    )
    return (
        filter_merchandise(lines, products)
        .filter("product_category IS NOT NULL")
        .groupBy("basket_id")
        .agg(
            F.min("transaction_timestamp").alias("time"),
            collect_set("product_category").alias("items"),
        )
        # Append a null sentinel to every basket to get the total basket count in the same pass.
        .withColumns(
            {
                **time_slots,
                "product_category": expr("explode(concat(items, array(NULL)))"),
            }
        )
        .groupBy(*time_slots, "product_category")
        .count()
        .unpivot(["product_category", "count"], list(time_slots), "dimension", "slot")
        .groupBy("dimension", "slot", "product_category")
        .agg(F.sum("count").alias("baskets"))
        .withColumn("slot_baskets", F.max("baskets").over(slot_window))
        .withColumn("support", expr("baskets / slot_baskets"))
        .withColumn(
            "time_index",
            col("support") * total_baskets / F.sum("baskets").over(category_window),
        )
        .withColumn("peak", col("support") == F.max("support").over(category_window))
        .filter("product_category IS NOT NULL")
    )
