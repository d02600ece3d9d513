"""Analytics for in-store and mailer promotion placements and their relationship to sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, shiftright

from tillworks.analytics.churn import with_churn
from tillworks.analytics.features import last_purchase
from tillworks.analytics.products import get_best_sellers
from tillworks.functions.labels import NONE_CODE
from tillworks.functions.numbers import cents, percent
from tillworks.operators.ordering import extremes_per_group, global_rank
from tillworks.operators.tabulation import row_count, union_by_name
from tillworks.runtime import lookup_side, materialize

_STORE_BLOCK_KEYS = ["store_id", "week_block"]
_PLACEMENT_KEYS = ["product_id", *_STORE_BLOCK_KEYS]


def _with_week_bit(df: DataFrame) -> DataFrame:
    """Split the week number into a 64-week block index (``week_block``) and a bit offset (``week_bit``)."""
    return df.withColumns(
        {"week_block": shiftright("week", 6), "week_bit": expr("int(week & 63)")}
    )


def _build_week_bitmaps(df: DataFrame, alias: str, keys: list[str]) -> DataFrame:
    """Build a bitmap of the weeks in which each key occurs. One row per key and block prevents join fan-out."""
    return (
        _with_week_bit(df)
        .groupBy(*keys)
        .agg(expr(f"bit_or(shiftleft(1L, week_bit)) AS {alias}"))
    )


def with_promoted(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add a ``promoted`` flag indicating whether the line's product had a placement in the same store and week."""
    placements = lookup_side(
        _build_week_bitmaps(promotions, "promoted_weeks", _PLACEMENT_KEYS)
    )
    joined_lines = _with_week_bit(lines).join(placements, _PLACEMENT_KEYS, "left")
    return joined_lines.select(
        *lines.columns, expr("getbit(promoted_weeks, week_bit) <=> 1 AS promoted")
    )


def promotion_activity(promotions: DataFrame) -> DataFrame:
    """Count and rank placements by display location, mailer location, channel, week and store, with percent of total.

    A placement counts toward a channel unless its location for that channel is ``NONE_CODE``.
    """
    location_stack_expr = f"""stack(4,
        'display_location', display_location,
        'mailer_location', mailer_location,
        'channel', IF(display_location <=> '{NONE_CODE}', NULL, 'display'),
        'channel', IF(mailer_location <=> '{NONE_CODE}', NULL, 'mailer')
    ) AS (dimension, level)"""
    week_store_stack_expr = """stack(2,
        'week', string(week), week,
        'store', string(store_id), store_id
    ) AS (dimension, level, number)"""
    counts = (
        union_by_name(
            promotions.groupBy("display_location", "mailer_location")
            .count()
            .selectExpr("count", location_stack_expr),
            promotions.groupBy("week", "store_id")
            .count()
            .selectExpr("count", week_store_stack_expr),
        )
        .filter("level IS NOT NULL")
        .groupBy("dimension", "level", "number")
        .agg(F.sum("count").alias("placements"))
    )
    return global_rank(
        counts, ["dimension"], [desc("placements"), "number", "level"]
    ).select(
        "dimension",
        "level",
        "placements",
        percent("placements", row_count(promotions)).alias("pct"),
        col("rank").cast("int").alias("level_rank"),
    )


def activity_extremes(activity: DataFrame) -> DataFrame:
    """Return the mean, maximum and minimum placements per week and per store from ``promotion_activity``."""
    numeric_levels = activity.filter("dimension IN ('week', 'store')").withColumn(
        "level", expr("try_cast(level AS bigint)")
    )
    return extremes_per_group(numeric_levels, ["dimension"], "level", "placements")


def top_sellers_promoted(
    lines: DataFrame, promotions: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` best sellers, flagging and counting those that were ever promoted."""
    promoted_products = (
        promotions.select("product_id").distinct().withColumn("placed", lit(True))
    )
    return (
        get_best_sellers(lines, k)
        .join(promoted_products, "product_id", "left")
        .selectExpr(
            "product_id",
            "sales_rank",
            "total_sales",
            "placed IS NOT NULL AS promoted",
            "count(placed) OVER () AS promoted_count",
        )
    )


def compute_promotion_reliance(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute each shopper's share of promoted lines and churn label, plus the Pearson correlation between the two."""
    households = materialize(
        with_promoted(lines, promotions)
        .groupBy("household_id")
        .agg(
            count("*").alias("lines"),
            count_if("promoted").alias("promoted_lines"),
            last_purchase(),
        )
        .withColumn("reliance", expr("promoted_lines / lines"))
    )
    labelled = with_churn(households).select(
        "household_id", "lines", "promoted_lines", "reliance", "churn"
    )
    pearson_expr = "try_divide(covar_pop(reliance, churn), stddev_pop(reliance) * stddev_pop(churn))"
    correlation = labelled.selectExpr(
        f"IF(min(reliance) < max(reliance) AND min(churn) < max(churn), {pearson_expr}, NULL)"
    )
    return labelled.withColumn("churn_correlation", correlation.scalar())


def compute_sales_lift(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute each promoted product's lift: the ratio of average sales in promoted to non-promoted store-weeks.

    Only store-weeks present in both tables (cells) are used, since promotion status is unknown where a store reported
    no placements. Cells with no sales of the product also count, but are derived from the total without generating rows.
    """
    store_weeks = materialize(
        _build_week_bitmaps(lines, "sold", _STORE_BLOCK_KEYS)
        .join(
            _build_week_bitmaps(promotions, "reported", _STORE_BLOCK_KEYS),
            _STORE_BLOCK_KEYS,
        )
        .selectExpr(*_STORE_BLOCK_KEYS, "sold & reported AS cell_weeks")
    )
    placements = lookup_side(
        _build_week_bitmaps(promotions, "promoted_weeks", _PLACEMENT_KEYS)
    )
    counts = placements.join(store_weeks, _STORE_BLOCK_KEYS).selectExpr(
        "product_id", "bit_count(promoted_weeks & cell_weeks) AS n"
    )
    sales = (
        _with_week_bit(lines)
        .join(store_weeks, _STORE_BLOCK_KEYS)
        .filter("getbit(cell_weeks, week_bit) = 1")
        .join(placements, _PLACEMENT_KEYS, "left")
        .select(
            "product_id",
            cents("sales_value").alias("cents"),
            expr("getbit(promoted_weeks, week_bit) AS bit"),
        )
    )
    return (
        union_by_name(counts, sales)
        .groupBy("product_id")
        .agg(
            F.sum("n").alias("promoted_cells"),
            expr("sum(IF(bit = 1, cents, 0)) / 100 AS promoted_sales"),
            expr("coalesce(sum(IF(bit = 1, 0, cents)), 0) / 100 AS other_sales"),
        )
        .filter("promoted_cells > 0")
        .withColumn(
            "other_cells",
            store_weeks.selectExpr("sum(bit_count(cell_weeks))").scalar()
            - col("promoted_cells"),
        )
        .selectExpr(
            "product_id",
            "promoted_cells",
            "other_cells",
            "promoted_sales",
            "other_sales",
            "IF(other_sales > 0, (promoted_sales / promoted_cells) / (other_sales / other_cells), NULL) AS lift",
        )
    )
