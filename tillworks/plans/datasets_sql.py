"""DuckDB SQL reference queries for the dataset jobs."""

from tillworks.plans.common_sql import HISTOGRAMS_CTE, LINES_CTE
from tillworks.sources.schemas import DEMOGRAPHIC_ANSWERS, MONEY_COLUMNS, SCHEMAS


def _count_distinct_sql(table: str, key: str) -> str:
    return f"count(DISTINCT {key})" if key in SCHEMAS[table].names else "NULL::BIGINT"


LOAD_CATALOG = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count,
           CASE WHEN count(*) > 1000000 THEN 'Large' WHEN count(*) > 10000 THEN 'Medium' ELSE 'Small' END AS size_class,
           {_count_distinct_sql(table, "household_id")} AS households, {_count_distinct_sql(table, "product_id")} AS products,
           {_count_distinct_sql(table, "campaign_id")} AS campaigns, {_count_distinct_sql(table, "store_id")} AS stores
    FROM {table}""" for table in SCHEMAS)

DATA_QUALITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, 100 * count({column}) / nullif(count(*), 0) AS pct_complete,
           (SELECT count(*) FROM (SELECT DISTINCT {column} FROM {table})) AS distinct_values,
           {f"count(*) FILTER ({column} = 0)" if column in MONEY_COLUMNS else "NULL::BIGINT"} AS zero_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
    FROM {table}""" for table, schema in SCHEMAS.items() for column in schema.names)

CODED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS row_count
    FROM {table} GROUP BY {column}"""
    for table, column in [
        ("transaction_lines", "week"),
        ("promotions", "week"),
        *(("demographics", attribute) for attribute in DEMOGRAPHIC_ANSWERS),
    ]
)

JOIN_FANOUT_AUDIT = " UNION ALL ".join(
    f"""
    SELECT *, joined_rows / nullif(left_rows, 0) AS fanout FROM (
        SELECT '{join_name}' AS join_name, (SELECT count(*) FROM {left}) AS left_rows,
               (SELECT count(*) FROM {left} JOIN {right} USING ({join_keys})) AS joined_rows,
               (SELECT count(*) FROM {left} ANTI JOIN {right} USING ({join_keys})) AS unmatched_rows)"""
    for join_name, left, right, join_keys in [
        ("redemptions_coupons", "coupon_redemptions", "coupons", "coupon_upc"),
        ("lines_products", "transaction_lines", "products", "product_id"),
        ("lines_demographics", "transaction_lines", "demographics", "household_id"),
        (
            "lines_promotions",
            "transaction_lines",
            "promotions",
            "product_id, store_id, week",
        ),
        ("promotions_products", "promotions", "products", "product_id"),
        ("campaigns_descriptions", "campaigns", "campaign_descriptions", "campaign_id"),
    ]
)

HOUSEHOLD_PRESENCE = """
SELECT household_id, count(*) FILTER (role = 1) AS lines, count(*) FILTER (role = 2) AS profiles,
       count(*) FILTER (role = 3) AS exposures, count(*) FILTER (role = 4) AS offers,
       count(*) FILTER (role = 5) AS redemptions
FROM (
    SELECT household_id, 1 AS role FROM transaction_lines
    UNION ALL SELECT household_id, 2 FROM demographics
    UNION ALL SELECT household_id, 3 FROM campaigns
    UNION ALL SELECT household_id, 4 FROM campaigns SEMI JOIN coupons USING (campaign_id)
    UNION ALL SELECT household_id, 5 FROM coupon_redemptions
) GROUP BY household_id"""

HOUSEHOLD_OVERLAP = """
WITH s AS (SELECT DISTINCT household_id FROM transaction_lines),
p AS (SELECT household_id FROM demographics),
t AS (SELECT DISTINCT household_id FROM campaigns),
r AS (SELECT DISTINCT household_id FROM coupon_redemptions),
c AS (SELECT DISTINCT household_id FROM campaigns SEMI JOIN coupons USING (campaign_id)),
sizes AS (
    SELECT (SELECT count(*) FROM s) AS shoppers, (SELECT count(*) FROM p) AS profiled,
           (SELECT count(*) FROM t) AS targeted, (SELECT count(*) FROM r) AS redeemers,
           (SELECT count(*) FROM c) AS recipients,
           (SELECT count(*) FROM (FROM s INTERSECT FROM p)) AS profiled_shoppers,
           (SELECT count(*) FROM (FROM s INTERSECT FROM t)) AS targeted_shoppers,
           (SELECT count(*) FROM (FROM c INTERSECT FROM r)) AS redeeming_recipients,
           (SELECT count(*) FROM (FROM t EXCEPT FROM s)) AS targeted_only,
           (SELECT count(*) FROM (FROM s EXCEPT FROM t)) AS shopping_only
)
SELECT *, 100 * profiled_shoppers / nullif(shoppers, 0) AS coverage_pct,
       100 * targeted_shoppers / nullif(targeted, 0) AS targeted_shopping_pct,
       100 * redeeming_recipients / nullif(recipients, 0) AS conversion_pct,
       100 * targeted / nullif(profiled, 0) AS penetration_pct, 100 * redeemers / nullif(profiled, 0) AS redeemer_pct
FROM sizes"""

SALES_SERIES = f"""
WITH {LINES_CTE},
sold AS (SELECT month(day) AS month, count(*) AS lines, sum(sales)::DOUBLE AS sales FROM lines GROUP BY ALL),
redeemed AS (
    SELECT month(redemption_date) AS month, count(*) AS n FROM coupon_redemptions
    WHERE redemption_date IS NOT NULL GROUP BY ALL
)
SELECT 'month' AS grain, printf('%02d', month) AS period, coalesce(lines, 0) AS lines, coalesce(sales, 0) AS sales,
       coalesce(n, 0) AS redemptions,
       100 * coalesce(n, 0) / nullif((SELECT count(*) FROM coupon_redemptions), 0) AS redemption_pct
FROM sold FULL JOIN redeemed USING (month)
UNION ALL SELECT 'day', day::VARCHAR, count(*), sum(sales)::DOUBLE, NULL, NULL FROM lines GROUP BY day
UNION ALL SELECT 'week', printf('%02d', week), count(*), sum(sales)::DOUBLE, NULL, NULL FROM lines GROUP BY week"""

_ACTIVITY_CTE = f"""{LINES_CTE},
activity (measure, value, unit) AS (
    SELECT 'line_value', (100 * sales)::BIGINT, 100 FROM lines
    UNION ALL SELECT 'basket_value', (100 * sum(sales))::BIGINT, 100 FROM lines GROUP BY basket_id
    UNION ALL SELECT 'basket_quantity', sum(quantity)::BIGINT, 1 FROM lines GROUP BY basket_id
    UNION ALL SELECT 'basket_products', count(DISTINCT product_id), 1 FROM lines GROUP BY basket_id
    UNION ALL SELECT 'household_baskets', count(DISTINCT basket_id), 1 FROM lines GROUP BY household_id
    UNION ALL SELECT 'household_spend', (100 * sum(sales))::BIGINT, 100 FROM lines GROUP BY household_id
    UNION ALL SELECT 'household_campaigns', count(*), 1 FROM campaigns GROUP BY household_id
    UNION ALL SELECT 'household_redemptions', count(*), 1 FROM coupon_redemptions GROUP BY household_id
    UNION ALL SELECT 'coupon_products', count(DISTINCT product_id), 1 FROM coupons GROUP BY coupon_upc
    UNION ALL SELECT 'coupon_redemptions', count(*), 1
              FROM coupon_redemptions SEMI JOIN coupons USING (coupon_upc) GROUP BY coupon_upc
    UNION ALL SELECT 'product_placements', count(*), 1 FROM promotions GROUP BY product_id
    UNION ALL SELECT 'campaign_duration', end_date - start_date, 1 FROM campaign_descriptions
)"""

ACTIVITY_DISTRIBUTIONS = f"""
WITH {_ACTIVITY_CTE},
measures AS (
    SELECT unnest(['basket_value', 'basket_quantity', 'basket_products', 'household_baskets', 'household_spend',
                   'household_campaigns', 'household_redemptions', 'coupon_products', 'coupon_redemptions',
                   'product_placements']) AS measure
)
SELECT measure, count(v) AS units, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.95) AS p95, max(v) AS maximum, count(*) FILTER (v = 1) AS exactly_1,
       count(*) FILTER (v >= 5) AS at_least_5, count(*) FILTER (v >= 10) AS at_least_10
FROM measures LEFT JOIN (SELECT measure, value / unit AS v FROM activity) USING (measure) GROUP BY measure"""

SUMMARY_HISTOGRAMS = f"""
WITH {_ACTIVITY_CTE},
bin_counts (measure, bins) AS (
    VALUES ('line_value', 50), ('basket_value', 50), ('household_campaigns', 20), ('coupon_products', 20),
           ('coupon_redemptions', 20), ('product_placements', 20), ('household_redemptions', 15),
           ('campaign_duration', 15)
),
measured AS (SELECT * FROM activity JOIN bin_counts USING (measure)), {HISTOGRAMS_CTE}
SELECT * FROM histograms"""

DATASET_SUMMARY_REPORT = f"""
WITH {LINES_CTE}
SELECT * FROM (
    SELECT count(*) AS lines, count(DISTINCT household_id) AS households, count(DISTINCT product_id) AS products_sold,
           count(DISTINCT store_id) AS stores, count(DISTINCT basket_id) AS baskets, min(day) AS first_date,
           max(day) AS last_date, (max(day) - min(day) + 1)::INT AS days, min(week) AS first_week,
           max(week) AS last_week, sum(sales)::DOUBLE AS total_sales, avg(sales) AS mean_sales,
           median(sales_value) AS median_sales, max(sales_value) AS max_sales,
           sum(retail_disc::DECIMAL(18, 2))::DOUBLE AS retail_discounts,
           sum(coupon_disc::DECIMAL(18, 2))::DOUBLE AS coupon_discounts
    FROM lines
) POSITIONAL JOIN (
    SELECT count(*) AS profiles, count({" || ".join(DEMOGRAPHIC_ANSWERS)}) AS complete_profiles FROM demographics
) POSITIONAL JOIN (
    SELECT count(*) AS catalog_products, count(DISTINCT manufacturer_id) AS manufacturers,
           count(DISTINCT department) AS departments, count(DISTINCT product_category) AS categories,
           100 * count(package_size) / nullif(count(*), 0) AS package_size_pct
    FROM products
) POSITIONAL JOIN (
    SELECT count(*) AS exposures, count(DISTINCT campaign_id) AS sent_campaigns,
           (SELECT count(*) FROM campaign_descriptions) AS described_campaigns
    FROM campaigns
) POSITIONAL JOIN (
    SELECT count(*) AS coupon_rows, count(DISTINCT coupon_upc) AS coupons,
           count(DISTINCT product_id) AS coupon_products, count(DISTINCT campaign_id) AS coupon_campaigns
    FROM coupons
) POSITIONAL JOIN (
    SELECT count(*) AS redemptions, count(DISTINCT coupon_upc) AS redeemed_coupons,
           100 * count(DISTINCT coupon_upc) / nullif((SELECT count(DISTINCT coupon_upc) FROM coupons), 0)
               AS redeemed_coupon_pct
    FROM coupon_redemptions
) POSITIONAL JOIN (
    SELECT count(*) AS placements, count(DISTINCT product_id) AS promoted_products,
           count(DISTINCT store_id) AS promotion_stores, count(DISTINCT week) AS promotion_weeks,
           min(week) AS first_promotion_week, max(week) AS last_promotion_week
    FROM promotions
)"""
